"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes (as JSON text) up to which a derived side is broadcast; above it Spark's shuffle join is used.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` holds at most ``max_bytes``.

    The measure is one distributed sum over a small derived table (targets, neighbour
    lists, medians); a side that turns out large falls back to a shuffle join, which
    splits hot keys at runtime.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
