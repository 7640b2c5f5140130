"""The jobs' write steps: tables, per-segment exports and reports land where asked, and are never replaced."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablecraft import jobs


def test_rfm_job_writes_table_and_segment_exports(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="rfm-job-"), "out")
    report = jobs.run_rfm(spark, sf0001, out)
    table = spark.read.parquet(f"{out}/customer_segments")
    ids = spark.read.option("header", True).csv(f"{out}/segment_ids")
    assert table.count() == ids.count()
    by_segment = {r.segment: r["count"] for r in table.groupBy("segment").count().collect()}
    assert {r["segment"]: r["customers"] for r in report["segments"]} == by_segment
    assert sorted(n[len("segment="):] for n in os.listdir(f"{out}/segment_ids") if n.startswith("segment=")) == sorted(by_segment)


def test_ingest_job_splits_valid_and_quarantine(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-job-"), "out")
    report = jobs.run_ingest(spark, sf0001, out)
    valid = spark.read.parquet(f"{out}/valid_lines")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() == report["status_counts"]["valid"]
    assert quarantine.count() == sum(v for k, v in report["status_counts"].items() if k != "valid")
    assert valid.select(F.countDistinct("invoice_month")).first()[0] >= 1
    assert quarantine.where(F.col("status") == "valid").count() == 0


def test_outputs_are_never_replaced(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="personas-job-"), "out")
    jobs.run_personas(spark, sf0001, out)
    with pytest.raises(Exception):
        jobs.run_personas(spark, sf0001, out)
    assert spark.read.parquet(f"{out}/personas").count() > 0
