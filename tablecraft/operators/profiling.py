"""Table profiling: one long result table for many columns at once.

Each profile is a single pass: the requested columns are unpivoted into
``(column, value)`` pairs inside the scan stage and reduced with one grouped
aggregate, so the cost is one shuffle of partial aggregates however many
columns are profiled.  Exact quantiles come from the shared range-sorted
rank (``operators.ranking.exact_quantiles``), never from a one-task buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from .ranking import exact_quantiles


def long_form(df: DataFrame, cols: Sequence[str], value_type: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column, value)`` rows, one per input row and column."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(*keep, F.inline(entries))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def table_profile(df: DataFrame, probs: Sequence[float] = (0, 0.05, 0.5, 0.95, 0.99, 1)) -> DataFrame:
    """Type, row count, null count and quantiles of every column."""
    spark = df.sparkSession
    cols = df.columns
    nums = numeric_columns(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    ).first()
    qs = exact_quantiles(df, nums, list(probs)) if nums else {}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for c in cols:
        q = qs.get(c, [None] * len(probs))
        rows.append((c, types[c], counts["_rows"], counts[c], *[None if v is None else float(v) for v in q]))
    names = ["q00", "q05", "q50", "q95", "q99", "q100"] if len(probs) == 6 else [f"q{i}" for i in range(len(probs))]
    schema = "column string, type string, rows bigint, nulls bigint, " + ", ".join(f"{n} double" for n in names)
    return _frame(spark, rows, schema)


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column via map-side deduplicated pairs."""
    pairs = long_form(df, cols, "string").where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))


def encoding_candidates(df: DataFrame) -> DataFrame:
    """Which columns suit binary codes (text of 2 values), which indicators (3 to 10 values), and which neither."""
    kinds = df.sparkSession.createDataFrame(df.dtypes, "column string, type string")
    found = kinds.join(distinct_counts(df, df.columns), "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)))
    encoding = F.when((F.col("type") == "string") & (F.col("distinct") == 2), "binary").when(F.col("distinct").between(3, 10), "one_hot")
    return found.select("column", "type", "distinct", F.coalesce(encoding, F.lit("none")).alias("encoding"))


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """categorical / numeric / cardinal role of each column from its type and distinct count."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    dc = {r["column"]: r["distinct"] for r in distinct_counts(df, df.columns).collect()}
    rows = []
    for c in df.columns:
        d = dc.get(c, 0)
        t = types[c]
        if isinstance(t, StringType):
            role = "cardinal" if d > car_th else "categorical"
        elif d < cat_th:
            role = "categorical"
        else:
            role = "numeric"
        rows.append((c, t.simpleString(), d, role))
    return _frame(spark, rows, "column string, type string, distinct bigint, role string")


def category_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percentage of all rows for every non-null value; the column's null count."""
    long = long_form(df, cols, "string")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    rows = df.count()
    nulls = per_value.where(F.col("value").isNull()).select("column", F.col("count").alias("nulls"))
    out = (
        per_value.where(F.col("value").isNotNull())
        .join(F.broadcast(nulls), "column", "left")
        .select(
            "column", "value", "count",
            (F.lit(100.0) * F.col("count") / F.lit(rows)).alias("ratio"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        )
    )
    return out


def numeric_summary(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    spark = df.sparkSession
    long = long_form(df, cols)
    stats = {
        r["column"]: r
        for r in long.groupBy("column")
        .agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"),
        )
        .collect()
    }
    qs = exact_quantiles(df, cols, list(probs))
    rows = []
    for c in cols:
        s = stats.get(c)
        rows.append(
            (c, s["count"] if s else 0, s["mean"] if s else None, s["std"] if s else None, s["min"] if s else None,
             *qs[c], s["max"] if s else None)
        )
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    schema = (
        "column string, count bigint, mean double, std double, min double, "
        + ", ".join(f"{n} double" for n in names)
        + ", max double"
    )
    return _frame(spark, rows, schema)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width bin counts from min to max (last bin closed), empty bins included.

    With ``by`` the range and counts are computed per group; ``density`` is
    count / (non-null count x width), so each column's densities integrate to 1.
    """
    keys = ["column"] + ([by] if by else [])
    long = long_form(df, cols, keep=[by] if by else []).where(F.col("value").isNotNull())
    if by:
        long = long.where(F.col(by).isNotNull())
    ext = long.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"))
    ext = ext.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = long.join(F.broadcast(ext) if not by else ext, keys).withColumn(
        "bin",
        F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.lit(bins), (F.lit(1) + F.floor((F.col("value") - F.col("lo")) / F.col("w"))).cast("int"))
        ).cast("int"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ext.select(*keys, "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.try_divide(F.coalesce("count", F.lit(0)).cast("double"), F.col("n") * F.nullif(F.col("w"), F.lit(0.0))).alias(
            "density"
        ),
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = []
    for c in cols:
        q1, med, q3 = qs[c]
        iqr = None if q1 is None else q3 - q1
        fences.append((c, q1, med, q3, iqr, None if q1 is None else q1 - 1.5 * iqr, None if q1 is None else q3 + 1.5 * iqr))
    f = _frame(spark, fences, "column string, q1 double, median double, q3 double, iqr double, lf double, uf double")
    long = long_form(df, cols).where(F.col("value").isNotNull()).join(F.broadcast(f), "column")
    wh = long.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("high_whisker"),
    )
    beyond = long.join(F.broadcast(wh), "column").groupBy("column").agg(
        F.count_if((F.col("value") < F.col("low_whisker")) | (F.col("value") > F.col("high_whisker"))).alias("beyond")
    )
    return (
        f.join(wh, "column", "left")
        .join(beyond, "column", "left")
        .select("column", "q1", "median", "q3", "iqr", "low_whisker", "high_whisker",
                F.coalesce("beyond", F.lit(0)).cast("long").alias("beyond"))
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with gaps: missing count and percentage (2 places, half to even), largest first."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    rows = [(c, row[c], float(row[c]) * 100.0 / row["_rows"]) for c in cols if row[c] > 0]
    out = df.sparkSession.createDataFrame(rows, "column string, n_miss bigint, ratio double")
    return out.withColumn("ratio", F.bround("ratio", 2)).orderBy(F.desc("n_miss"))


def missing_vs_target(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Target mean and row count split by whether each gappy column is missing."""
    if cols is None:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
        cols = [c for c in df.columns if row[c] > 0]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, flag int, target_mean double, count bigint")
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.when(F.col(c).isNull(), 1).otherwise(0).alias("flag")) for c in cols]
    )
    return (
        df.select(F.col(target), F.inline(entries))
        .groupBy("column", "flag")
        .agg(F.avg(target).alias("target_mean"), F.count(F.lit(1)).alias("count"))
        .select("column", F.col("flag").cast("int"), "target_mean", "count")
    )


def pairwise_corr_frame(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation on pairwise-complete rows for each pair, in one aggregate.

    ``corr`` raises on a constant column under ANSI mode; the ratio of sample
    covariance to the product of sample deviations is guarded with
    ``try_divide`` instead, giving NULL for constant sides or fewer than 2 rows.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        cov = F.covar_samp(x, y)
        den = F.stddev_samp(x) * F.stddev_samp(y)
        aggs.append(F.try_divide(cov, F.nullif(den, F.lit(0.0))).alias(f"c{i}"))
    row = df.agg(*aggs).first()
    rows = [(a, b, None if row[f"c{i}"] is None else float(row[f"c{i}"])) for i, (a, b) in enumerate(pairs)]
    return df.sparkSession.createDataFrame(rows, "left string, right string, corr double")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    return pairwise_corr_frame(df, cols, pairs)


def redundant_columns(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Columns correlated above ``threshold`` (absolute) with any earlier column."""
    order = {c: i for i, c in enumerate(cols)}
    corr = correlation_matrix(df, cols).where(F.abs("corr") > threshold)
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    w = Window.partitionBy("right").orderBy(F.desc(F.abs("corr")), F.element_at(pos, F.col("left")))
    return (
        corr.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(F.col("right").alias("column"), F.col("left").alias("partner"), F.abs("corr").alias("abs_corr"))
    )


def target_correlations(df: DataFrame, target: str, features: Sequence[str], threshold: float = 0.5) -> DataFrame:
    pairs = [(f, target) for f in features]
    return pairwise_corr_frame(df, list(features) + [target], pairs).select(
        F.col("left").alias("feature"), "corr", (F.abs("corr") > threshold).alias("strong")
    )


def rare_report(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Per column and value: count, share of all rows and target mean; number of levels."""
    rows = df.count()
    long = long_form(df, cols, "string", keep=[target]).where(F.col("value").isNotNull())
    per_value = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"), F.avg(target).alias("target_mean")
    )
    levels = F.count(F.lit(1)).over(Window.partitionBy("column"))
    return per_value.select(
        "column", levels.alias("levels"), "value", "count",
        (F.col("count") / F.lit(float(rows))).alias("ratio"), "target_mean",
    )


def target_mean_by_category(df: DataFrame, target: Column | str, cols: Sequence[str]) -> DataFrame:
    rows = df.count()
    t = F.col(target) if isinstance(target, str) else target
    long = long_form(df.withColumn("_t", t), cols, "string", keep=["_t"])
    return long.groupBy("column", "value").agg(
        F.avg("_t").alias("target_rate"), F.count(F.lit(1)).alias("count")
    ).withColumn("ratio", F.lit(100.0) * F.col("count") / F.lit(float(rows)))


def feature_mean_by_target(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    long = long_form(df, cols, keep=[target])
    return long.groupBy(target, "column").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("count"))

