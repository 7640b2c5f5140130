"""Cutting lineage at reuse points.

A per-customer summary feeds several jobs (quantile edges, ranks, model fits).
Checkpointing it once into the shared checkpoint folder means the fact table
is scanned once, and a lost executor recomputes from the written copy rather
than from the raw lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ..session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_PER_PARTITION = 10_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition to one partition per ``rows_per_partition`` rows.

    Model fitting passes over its input many times; after a shuffle a small
    table can sit in hundreds of near-empty partitions, each a task per pass.
    """
    n = df.count()
    return df.repartition(max(1, math.ceil(n / rows_per_partition)))
