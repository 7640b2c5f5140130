"""Evaluations of models across time, folds and segments."""

import datetime

import numpy as np
from tablecraft.plans import  retail, salary


def test_segment_migration(spark, sf001):
    customers = retail.segments_at_both(retail.invoice_lines(spark, sf001)).collect()
    now = {r.customer_id: r.segment for r in retail.rfm_segmentation(spark, sf001).collect()}
    assert {r.customer_id: r.to_segment for r in customers} == now
    rows = retail.rfm_segment_migration(spark, sf001).collect()
    assert sum(r.customers for r in rows) == len(now)
    shares = {}
    for r in rows:
        shares[r.from_segment] = shares.get(r.from_segment, 0) + r.share
    assert len(shares) > 3
    assert np.allclose(list(shares.values()), 1)
    assert np.isclose(sum(r.spend for r in rows), sum(r.spend for r in customers))
