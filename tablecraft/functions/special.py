"""Special functions as Spark column expressions.

Spark SQL has no log-gamma or hypergeometric function.  Both are written
here with built-in arithmetic so they stay inside code generation:
log-gamma by the recurrence up to z + 8 followed by Stirling's series, and
the Gauss hypergeometric 2F1 as a fixed-length series folded with
``aggregate(sequence(...))``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0 (absolute error below 1e-13)."""
    shifted = z + 8.0
    prod = z * (z + 1.0) * (z + 2.0) * (z + 3.0) * (z + 4.0) * (z + 5.0) * (z + 6.0) * (z + 7.0)
    inv = F.lit(1.0) / shifted
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 360) - inv2 * (F.lit(1.0 / 1260) - inv2 * F.lit(1.0 / 1680)))
    )
    stirling = (shifted - 0.5) * F.log(shifted) - shifted + F.lit(_HALF_LOG_2PI) + series
    return stirling - F.log(prod)


def hyp2f1(a: Column, b: Column, c: Column, z: Column, terms: int = 400) -> Column:
    """Gauss 2F1(a, b; c; z) for |z| < 1 by its power series, ``terms`` terms."""
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc, k):
        kd = k.cast("double")
        t = acc["t"] * (a + kd - 1.0) * (b + kd - 1.0) / ((c + kd - 1.0) * kd) * z
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), init, step, lambda acc: acc["s"])
