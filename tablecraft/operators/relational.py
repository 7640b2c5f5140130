"""Relational helpers where the obvious Spark call has different semantics.

Most projections, filters, joins and set operations are plain DataFrame calls;
these wrappers exist for the cases where missing values, ordering or exact
sizes need care.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import RANK, global_rank


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
                   types: Sequence[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Keep or drop columns by name, simple type name or regular expression on the name."""
    cols = list(df.columns)
    if keep is not None:
        cols = [c for c in cols if c in set(keep)]
    if types is not None:
        kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        cols = [c for c in cols if kinds[c] in set(types)]
    if pattern is not None:
        cols = [c for c in cols if re.search(pattern, c)]
    if drop is not None:
        cols = [c for c in cols if c not in set(drop)]
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Callable[[str], str]) -> DataFrame:
    if callable(mapping):
        return df.toDF(*[mapping(c) for c in df.columns])
    return df.withColumnsRenamed(dict(mapping))


def exclude_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Drop rows whose text contains ``pattern``; missing values stay."""
    return df.where(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def filter_or_missing(df: DataFrame, col: str, predicate: Column) -> DataFrame:
    return df.where(predicate | F.col(col).isNull())


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop("any", subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, col: str) -> DataFrame:
    """Blank text becomes missing, the rest a double (unparsable text also missing)."""
    return df.withColumn(col, F.nullif(F.trim(F.col(col)), F.lit("")).try_cast("double"))


def recode_values(df: DataFrame, col: str, mapping: Mapping, cast: str | None = None) -> DataFrame:
    """Replace listed values (e.g. No/Yes to 0/1); other values stay, then cast."""
    expr = F.col(col)
    for k, v in mapping.items():
        expr = F.when(F.col(col) == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(col, expr.cast(cast) if cast else expr)


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``n`` rows (or all), chosen by md5('<seed>:<key>'): reproducible on any partitioning."""
    return df.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), F.col(key)).limit(n)


def lookup_label(df: DataFrame, key: str, label: str, order_by: Sequence[str], ids: Sequence | None = None) -> DataFrame:
    """The first recorded label per key (by ``order_by``, then the label itself)."""
    src = df.where(F.col(label).isNotNull())
    if ids is not None:
        src = src.where(F.col(key).isin(list(ids)))
    order = F.struct(*[F.col(c) for c in order_by], F.col(label))
    return src.groupBy(key).agg(F.min_by(label, order).alias(label))


def join_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    shared = [c for c in left.columns if c in set(right.columns)]
    return left.join(right, shared, "inner")


def attach_by_key(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Add columns one-to-one by an explicit unique key (a left join)."""
    return left.join(right.select(key, *cols), key, "left")


def global_stats(df: DataFrame, cols: Sequence[str], stats: Sequence[str] = ("sum", "mean", "max", "median")) -> DataFrame:
    funcs = {"sum": F.sum, "mean": F.avg, "max": F.max, "min": F.min, "median": F.median, "count": F.count,
             "std": F.stddev_samp}
    return df.agg(*[funcs[s](c).alias(f"{c}_{s}") for c in cols for s in stats])


def segment_summary(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                    stats: Sequence[str] = ("count", "mean", "sum", "max", "std")) -> DataFrame:
    funcs = {"count": F.count, "mean": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "std": F.stddev_samp}
    return df.groupBy(*by).agg(*[funcs[s](c).alias(f"{c}_{s}") for c in cols for s in stats])


def pivot_wide(df: DataFrame, index: Sequence[str], col: str, value: str, agg: str = "mean",
               fill=None, values: Sequence | None = None, max_values: int = 1000) -> DataFrame:
    """Long to wide over a bounded domain of ``col`` (checked when not given)."""
    if values is None:
        found = df.select(col).distinct().limit(max_values + 1).collect()
        if len(found) > max_values:
            raise ValueError(f"{col} has more than {max_values} values; pivot needs a bounded domain")
        values = sorted(r[0] for r in found if r[0] is not None)
    funcs = {"mean": F.avg, "sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    out = df.groupBy(*index).pivot(col, list(values)).agg(funcs[agg](value))
    return out.fillna(fill) if fill is not None else out


def unpivot_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), name, value)


def rank_first(df: DataFrame, order_by: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Global 1..n rank; ties go to the later order columns (pass a unique key last)."""
    return global_rank(df, order_by, tie_breaker=False).withColumnRenamed(RANK, rank_col)


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)])


def top_k(df: DataFrame, by: str, k: int, tie_key: str) -> DataFrame:
    return df.orderBy(F.desc(by), F.asc(tie_key)).limit(k)


def head_tail(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    head = df.orderBy(*[F.asc(c) for c in order_by]).limit(n)
    tail = df.orderBy(*[F.desc(c) for c in order_by]).limit(n)
    return head.withColumn("part", F.lit("head")).unionByName(tail.withColumn("part", F.lit("tail")))


def slice_rows(df: DataFrame, order_by: Sequence[str], start: int, stop: int) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) of the ordered table."""
    return df.orderBy(*[F.asc(c) for c in order_by]).offset(start).limit(stop - start)


def union_all(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.unionByName(other, allowMissingColumns=True)


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None, order_by: Sequence[str] | None = None) -> DataFrame:
    """First row per ``subset`` value by ``order_by``; whole-row ``distinct`` without a subset."""
    if not subset:
        return df.distinct()
    if not order_by:
        return df.dropDuplicates(list(subset))
    w = Window.partitionBy(*subset).orderBy(*[F.asc(c) for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
