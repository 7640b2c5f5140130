"""Column expressions shared by the jobs.

All helpers return ``pyspark.sql.Column`` objects built from built-in functions,
so they run inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(ts: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal (naive timestamp, no zone conversion)."""
    text = ts.isoformat(sep=" ") if isinstance(ts, datetime) else str(ts)
    return F.to_timestamp_ntz(F.lit(text))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (12:50 to next-but-one midnight is 1)."""
    return F.timestamp_diff("DAY", col_(start), col_(end))


def safe_ratio(num: str | Column, den: str | Column, offset: float = 0.0) -> Column:
    """``num / (den + offset)`` as double; a zero denominator gives NULL."""
    den_c = col_(den).cast("double") + F.lit(offset) if offset else col_(den).cast("double")
    return F.try_divide(col_(num).cast("double"), den_c)


def clamp(c: str | Column, low: float, high: float) -> Column:
    """Clamp to [low, high] as double; NULL stays NULL (unlike least/greatest)."""
    x = col_(c).cast("double")
    return F.when(x < F.lit(low), F.lit(float(low))).when(x > F.lit(high), F.lit(float(high))).otherwise(x)


def fixed_bins(c: str | Column, edges: Sequence[float], labels: Sequence[str], right: bool = True) -> Column:
    """Label fixed intervals (right-closed by default); values outside every interval give NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    x = col_(c)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi) if right else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(None).cast("string"))


def rule_labels(rules: Sequence[tuple[Column, str]]) -> Column:
    """Label by conditions where the last matching rule wins; no match gives NULL."""
    expr = None
    for cond, label in reversed(list(rules)):
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_across(cols: Iterable[str], value: str) -> Column:
    """Per row, how many of ``cols`` equal ``value``."""
    return F.size(F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x == F.lit(value))).cast("int")


def split_count(c: str | Column, sep: str = " ") -> Column:
    """Pieces when splitting on a literal separator, empty pieces included."""
    return F.size(F.split(col_(c), _regex_quote(sep), -1)).cast("int")


def token_prefix_count(c: str | Column, prefix: str) -> Column:
    """Whitespace-separated tokens that start with ``prefix``."""
    tokens = F.split(F.trim(col_(c)), r"\s+", -1)
    return F.size(F.filter(tokens, lambda t: t.startswith(prefix))).cast("int")


def extract_pattern(c: str | Column, regex: str, group: int = 1) -> Column:
    """First match's capture group, or NULL when there is no match."""
    return F.nullif(F.regexp_extract(col_(c), regex, group), F.lit(""))


# A passenger's title: the first run of ASCII letters after a blank and before a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def title_of(name: str | Column) -> Column:
    return extract_pattern(name, TITLE_PATTERN)


def compose_key(cols: Sequence[str | Column], sep: str = "_", upper: bool = True, trim: bool = True) -> Column:
    parts = []
    for c in cols:
        x = col_(c).cast("string")
        if trim:
            x = F.trim(x)
        parts.append(F.upper(x) if upper else x)
    return F.concat_ws(sep, *parts)


def regex_recode(c: str | Column, patterns: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label by the first anchored regular expression that matches the whole value."""
    x = col_(c).cast("string")
    expr = None
    for pattern, label in patterns:
        cond = x.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return expr.otherwise(fallback) if expr is not None else fallback


def lookup(key: str | Column, mapping: Mapping, value_type: str | None = None) -> Column:
    """Map values through a literal dictionary; unknown keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    out = F.element_at(F.create_map(*pairs), col_(key)) if pairs else F.lit(None)
    return out.cast(value_type) if value_type else out


def text_of(c: str | Column) -> Column:
    """Text form of a value: integers in decimal, text unchanged."""
    return col_(c).cast("string")


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def wilson_lower_bound(up: str | Column, down: str | Column, z: float = 1.959964) -> Column:
    """Lower end of the Wilson score interval of ``up / (up + down)``; 0 without votes."""
    n = col_(up).cast("double") + col_(down).cast("double")
    p = F.try_divide(col_(up).cast("double"), n)
    z2 = z * z
    bound = (p + F.lit(z2) / (2 * n) - F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))) / (
        1 + F.lit(z2) / n
    )
    return F.when(n == 0, F.lit(0.0)).otherwise(bound)


def _regex_quote(text: str) -> str:
    return re.escape(text)


