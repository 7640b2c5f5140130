"""Outlier fences, imputation, encoding and scaling as fit / transform pairs.

``fit`` runs one aggregate (or the shared exact-quantile sort) and keeps only
bounded statistics on the driver: a few numbers per column, or a vocabulary
checked against ``max_levels``.  ``transform`` is a single projection with the
statistics inlined as literals, so it fuses into whatever stage follows and
can be fitted on training rows and applied to any other rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clamp
from .joins import broadcast_if_small
from .materialize import materialize
from .ranking import exact_quantiles, exact_quantiles_grouped


class TooManyLevels(ValueError):
    """A column meant for encoding has more distinct values than allowed."""


# -- outliers ---------------------------------------------------------------


@dataclass(frozen=True)
class Fences:
    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], low_q: float = 0.05, high_q: float = 0.95, factor: float = 1.5):
        qs = exact_quantiles(df, cols, [low_q, high_q])
        bounds = {}
        for c in cols:
            lo, hi = qs[c]
            if lo is None:
                bounds[c] = (None, None)
            else:
                d = hi - lo
                bounds[c] = (lo - factor * d, hi + factor * d)
        return cls(bounds)

    def outside(self, c: str) -> Column:
        lo, hi = self.bounds[c]
        if lo is None:
            return F.lit(False)
        return (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))

    def cap(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: clamp(c, lo, hi) if lo is not None else F.col(c).cast("double") for c, (lo, hi) in self.bounds.items()}
        )

    def rows_outside(self, df: DataFrame, c: str) -> DataFrame:
        return df.where(self.outside(c))

    def report(self, df: DataFrame) -> DataFrame:
        """One row per column: fences, count beyond them and whether any exist."""
        counts = df.agg(*[F.count_if(self.outside(c)).alias(c) for c in self.bounds]).first()
        rows = [(c, lo, hi, counts[c], counts[c] > 0) for c, (lo, hi) in self.bounds.items()]
        return df.sparkSession.createDataFrame(
            rows, "column string, low double, up double, outliers bigint, has_outliers boolean"
        )


# -- imputation -------------------------------------------------------------


def sentinel_to_null(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) == F.lit(value), F.lit(None)).otherwise(F.col(c)) for c in cols})


@dataclass(frozen=True)
class MeanImputer:
    means: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]):
        row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
        return cls({c: row[c] for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.means.items()}
        )


@dataclass(frozen=True)
class MedianImputer:
    medians: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]):
        qs = exact_quantiles(df, cols, [0.5])
        return cls({c: qs[c][0] for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.medians.items()}
        )


def most_common(df: DataFrame, col: str):
    """The commonest non-null value, the smallest on ties (a distributed count plus a top-1)."""
    row = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(1)
        .first()
    )
    return None if row is None else row[0]


@dataclass(frozen=True)
class ModeImputer:
    modes: Mapping[str, object]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]):
        return cls({c: most_common(df, c) for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in self.modes.items()})


def impute_group_median(df: DataFrame, col: str, by: str, medians: DataFrame | None = None) -> DataFrame:
    """Fill gaps in ``col`` with the exact median of the row's ``by`` group."""
    med = materialize(medians if medians is not None else group_medians(df, col, by))
    return df.join(broadcast_if_small(med), by, "left").withColumn(col, F.coalesce(F.col(col).cast("double"), F.col("_median"))).drop(
        "_median"
    )


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    return exact_quantiles_grouped(df, by, col, [0.5]).withColumnRenamed("q0", "_median")


# -- encoding ---------------------------------------------------------------


def bounded_levels(df: DataFrame, col: str, max_levels: int = 1000) -> list:
    """Sorted distinct non-null values; raises when there are more than ``max_levels``."""
    vals = df.where(F.col(col).isNotNull()).select(col).distinct().limit(max_levels + 1).collect()
    if len(vals) > max_levels:
        raise TooManyLevels(f"{col} has more than {max_levels} levels")
    return sorted(v[0] for v in vals)


@dataclass(frozen=True)
class LabelEncoder:
    vocab: Mapping[str, list]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], max_levels: int = 1000):
        return cls({c: bounded_levels(df, c, max_levels) for c in cols})

    @classmethod
    def fit_binary(cls, df: DataFrame, cols: Sequence[str]):
        """Encode only the columns with exactly two distinct non-null values."""
        vocab = {}
        for c in cols:
            levels = bounded_levels(df, c, 2) if _at_most(df, c, 2) else []
            if len(levels) == 2:
                vocab[c] = levels
        return cls(vocab)

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, levels in self.vocab.items():
            m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
            out[c] = F.element_at(m, F.col(c)).cast("int")
        return df.withColumns(out)


def _at_most(df: DataFrame, col: str, k: int) -> bool:
    return df.where(F.col(col).isNotNull()).select(col).distinct().limit(k + 1).count() <= k


@dataclass(frozen=True)
class RareEncoder:
    """Values whose share of all rows is below ``threshold`` become ``label``.

    The fitted state is the set of frequent values, which has at most
    1 / threshold members, so it stays small however many rare values exist.
    """

    frequent: Mapping[str, list]
    label: str = "Rare"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], threshold: float = 0.01, label: str = "Rare"):
        n = df.count()
        frequent = {}
        for c in cols:
            counts = df.where(F.col(c).isNotNull()).groupBy(c).count()
            frequent[c] = [r[0] for r in counts.where(F.col("count") / F.lit(float(n)) >= threshold).collect()]
        return cls(frequent, label)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.when(F.col(c).isNull() | F.col(c).isin(vals), F.col(c)).otherwise(F.lit(self.label))
                for c, vals in self.frequent.items()
            }
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """``<col>_<value>`` 0/1 columns in sorted value order, the first level dropped by default."""

    vocab: Mapping[str, list]
    drop_first: bool = True

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], drop_first: bool = True, max_levels: int = 100):
        return cls({c: bounded_levels(df, c, max_levels) for c in cols}, drop_first)

    def output_columns(self) -> list[str]:
        out = []
        for c, levels in self.vocab.items():
            keep = levels[1:] if self.drop_first else levels
            out.extend(f"{c}_{v}" for v in keep)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c, levels in self.vocab.items():
            keep = levels[1:] if self.drop_first else levels
            for v in keep:
                new[f"{c}_{v}"] = F.when(F.col(c) == F.lit(v), 1).otherwise(0)
        return df.withColumns(new).drop(*self.vocab.keys())


def near_constant_indicators(df: DataFrame, col: str, threshold: float = 0.01, prefix: str | None = None) -> DataFrame:
    """Indicator columns ``<prefix><value>`` whose rarer value covers less than ``threshold`` of rows."""
    n = df.count()
    p = prefix if prefix is not None else f"{col}_"
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    share = F.least(F.col("count"), F.lit(n) - F.col("count")) / F.lit(float(n))
    return counts.select(
        F.concat(F.lit(p), F.col(col).cast("string")).alias("column"), share.alias("minority_share")
    ).where(F.col("minority_share") < threshold)


# -- scaling ----------------------------------------------------------------


@dataclass(frozen=True)
class ColumnScaler:
    """``(x - centre) / scale`` per column; a zero scale is treated as 1."""

    centre: Mapping[str, float]
    scale: Mapping[str, float]
    kind: str = field(default="standard")

    @classmethod
    def fit_standard(cls, df: DataFrame, cols: Sequence[str]):
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        return cls({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols}, "standard")

    @classmethod
    def fit_minmax(cls, df: DataFrame, cols: Sequence[str]):
        row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
        centre = {c: row[f"lo_{c}"] for c in cols}
        scale = {c: None if row[f"lo_{c}"] is None else float(row[f"hi_{c}"]) - float(row[f"lo_{c}"]) for c in cols}
        return cls(centre, scale, "minmax")

    @classmethod
    def fit_robust(cls, df: DataFrame, cols: Sequence[str]):
        qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
        centre = {c: qs[c][1] for c in cols}
        scale = {c: None if qs[c][0] is None else qs[c][2] - qs[c][0] for c in cols}
        return cls(centre, scale, "robust")

    def _sc(self, c: str) -> float:
        s = self.scale[c]
        return 1.0 if s is None or s == 0 else float(s)

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.centre:
            m = self.centre[c]
            x = F.col(c).cast("double")
            out[c] = (x - F.lit(float(m or 0.0))) / F.lit(self._sc(c))
        return df.withColumns(out)

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.col(c) * F.lit(self._sc(c)) + F.lit(float(self.centre[c] or 0.0)) for c in self.centre}
        )

