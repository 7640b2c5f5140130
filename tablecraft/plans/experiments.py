"""Two-arm experiment analysis: summaries, assumption checks and significance tests.

Every statistic is reduced in Spark to a few numbers per experiment (counts,
means, variances, rank sums, tie counts); only those per-experiment rows pass
through the vectorised p-value helpers.  Shapiro-Wilk needs the sorted sample
of one arm, so it runs per (experiment, arm) group with ``applyInPandas``; a
group is one arm's daily series, bounded by the experiment's length in days.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distributions import f_p_value, normal_two_sided_p, shapiro_wilk, t_p_value
from ..sources.tables import read_table

METRICS = ["impression", "click", "purchase", "earning"]
CONTROL, TEST = "control", "test"
ALPHA = 0.05


def experiment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment days with rows sent twice counted once."""
    return read_table(spark, data_dir, "experiment_days").distinct()


def metric_values(days: DataFrame, metric: str = "purchase") -> DataFrame:
    return days.where(F.col(metric).isNotNull()).select("experiment_id", "arm", F.col(metric).cast("double").alias("x"))


def experiment_summary_of(days: DataFrame, metrics=METRICS) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])
    return (
        days.select("experiment_id", "arm", F.inline(entries))
        .groupBy("experiment_id", "arm", "metric")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("v").isNull()).alias("missing"),
            F.sum("v").alias("total"),
            F.avg("v").alias("mean"),
        )
    )


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_summary_of(experiment_rows(spark, data_dir))


def _pick(arm: str, c: str):
    return F.max(F.when(F.col("arm") == arm, F.col(c)))


def arm_moments(values: DataFrame) -> DataFrame:
    """One row per experiment with both arms: n, mean and sample variance of each."""
    per_arm = values.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var")
    )
    wide = per_arm.groupBy("experiment_id").agg(
        _pick(CONTROL, "n").alias("n1"), _pick(CONTROL, "mean").alias("m1"), _pick(CONTROL, "var").alias("v1"),
        _pick(TEST, "n").alias("n2"), _pick(TEST, "mean").alias("m2"), _pick(TEST, "var").alias("v2"),
    )
    return wide.where(F.col("n1").isNotNull() & F.col("n2").isNotNull())


def student_t(moments: DataFrame) -> DataFrame:
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ["n1", "n2", "m1", "m2", "v1", "v2"])
    df = (n1 + n2 - 2).cast("double")
    pooled = F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, df)
    t = F.try_divide(m1 - m2, F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = moments.select("experiment_id", t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", t_p_value("t", "df"))


def welch_t(moments: DataFrame) -> DataFrame:
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ["n1", "n2", "m1", "m2", "v1", "v2"])
    a, b = v1 / n1, v2 / n2
    t = F.try_divide(m1 - m2, F.sqrt(a + b))
    df = F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))
    out = moments.select("experiment_id", t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", t_p_value("t", "df"))


def levene(values: DataFrame) -> DataFrame:
    """Brown-Forsythe form of Levene's test: ANOVA F on |x - arm median|."""
    medians = values.groupBy("experiment_id", "arm").agg(F.median("x").alias("med"))
    z = values.join(medians, ["experiment_id", "arm"]).select(
        "experiment_id", "arm", F.abs(F.col("x") - F.col("med")).alias("z")
    )
    per_arm = z.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("z").alias("zbar"), F.sum("z").alias("zsum"),
        F.coalesce(F.var_samp("z") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("within"),
    )
    per_exp = per_arm.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"), F.sum("zsum").alias("zsum"),
        F.sum("within").alias("within"),
        F.collect_list(F.struct("n", "zbar")).alias("arms"),
    ).where(F.col("k") == 2)
    grand = F.col("zsum") / F.col("N")
    between = F.aggregate(
        "arms", F.lit(0.0), lambda acc, s: acc + s["n"] * (s["zbar"] - grand) * (s["zbar"] - grand)
    )
    df1 = F.col("k") - 1
    df2 = F.col("N") - F.col("k")
    stat = F.try_divide(between / df1, F.col("within") / df2)
    out = per_exp.select("experiment_id", stat.alias("statistic"), df1.cast("long").alias("df1"), df2.cast("long").alias("df2"))
    return out.withColumn("p_value", f_p_value("statistic", "df1", "df2"))


def mann_whitney(values: DataFrame) -> DataFrame:
    """U of the control arm, normal approximation with tie and continuity corrections."""
    by_exp = Window.partitionBy("experiment_id")
    ranked = values.withColumns(
        {
            "_r": F.rank().over(by_exp.orderBy("x")),
            "_t": F.count(F.lit(1)).over(Window.partitionBy("experiment_id", "x")),
        }
    ).withColumn("_mid", F.col("_r") + (F.col("_t") - 1) / 2.0)
    per_exp = ranked.groupBy("experiment_id").agg(
        F.sum(F.when(F.col("arm") == CONTROL, F.col("_mid"))).alias("r1"),
        F.count_if(F.col("arm") == CONTROL).alias("n1"),
        F.count_if(F.col("arm") == TEST).alias("n2"),
        # each tie group contributes (t^3 - t) once: spread over its t rows
        F.sum((F.pow("_t", 3) - F.col("_t")) / F.col("_t")).alias("ties"),
    ).where((F.col("n1") > 0) & (F.col("n2") > 0))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    nn = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12.0 * ((nn + 1) - F.col("ties") / (nn * (nn - 1))))
    z = F.try_divide(F.greatest(F.abs(u - mu) - 0.5, F.lit(0.0)), sigma)
    out = per_exp.select("experiment_id", u.alias("u"), z.alias("_z"))
    return out.withColumn("p_value", normal_two_sided_p("_z")).drop("_z")


def _shapiro_group(pdf: pd.DataFrame) -> pd.DataFrame:
    w, p = shapiro_wilk(pdf["x"].to_numpy(float))
    return pd.DataFrame(
        {"experiment_id": [pdf["experiment_id"].iloc[0]], "arm": [pdf["arm"].iloc[0]], "n": [len(pdf)],
         "w": [w], "p_value": [p]}
    )


def normality(values: DataFrame) -> DataFrame:
    sized = values.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("experiment_id", "arm")))
    return (
        sized.where(F.col("_n") >= 3)
        .drop("_n")
        .groupBy("experiment_id", "arm")
        .applyInPandas(_shapiro_group, "experiment_id long, arm string, n long, w double, p_value double")
    )


def experiment_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return normality(metric_values(experiment_rows(spark, data_dir)))


def experiment_variance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return levene(metric_values(experiment_rows(spark, data_dir)))


def experiment_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_t(arm_moments(metric_values(experiment_rows(spark, data_dir))))


def experiment_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_t(arm_moments(metric_values(experiment_rows(spark, data_dir))))


def experiment_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return mann_whitney(metric_values(experiment_rows(spark, data_dir)))


def ab_test_decision(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Pick Mann-Whitney, Welch or Student per experiment from normality and variance checks."""
    values = metric_values(experiment_rows(spark, data_dir)).cache()
    moments = arm_moments(values)
    sw = normality(values).groupBy("experiment_id").agg(F.min("p_value").alias("sw_p"), F.count(F.lit(1)).alias("sw_arms"))
    lev = levene(values).select("experiment_id", F.col("p_value").alias("lev_p"))
    st = student_t(moments).select("experiment_id", F.col("t").alias("st_t"), F.col("p_value").alias("st_p"))
    we = welch_t(moments).select("experiment_id", F.col("t").alias("we_t"), F.col("p_value").alias("we_p"))
    mw = mann_whitney(values).select("experiment_id", F.col("u").alias("mw_u"), F.col("p_value").alias("mw_p"))
    j = (
        moments.select("experiment_id", F.col("m1").alias("control_mean"), F.col("m2").alias("test_mean"))
        .join(sw, "experiment_id", "left")
        .join(lev, "experiment_id", "left")
        .join(st, "experiment_id", "left")
        .join(we, "experiment_id", "left")
        .join(mw, "experiment_id", "left")
    )
    non_normal = F.coalesce(F.col("sw_p") < alpha, F.lit(False)) | F.coalesce(F.col("sw_arms") < 2, F.lit(True))
    test = (
        F.when(non_normal, F.lit("mann_whitney"))
        .when(F.col("lev_p") < alpha, F.lit("welch"))
        .otherwise(F.lit("student"))
    )
    j = j.withColumn("test", test)
    stat = F.when(F.col("test") == "mann_whitney", F.col("mw_u")).when(F.col("test") == "welch", F.col("we_t")).otherwise(F.col("st_t"))
    p = F.when(F.col("test") == "mann_whitney", F.col("mw_p")).when(F.col("test") == "welch", F.col("we_p")).otherwise(F.col("st_p"))
    return j.select(
        "experiment_id", "control_mean", "test_mean", "test", stat.alias("statistic"), p.alias("p_value"),
        (p < alpha).alias("reject"),
    )


def experiment_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many experiments each test was chosen for, and the share of those that rejected."""
    return ab_test_decision(spark, data_dir).groupBy("test").agg(
        F.count(F.lit(1)).alias("experiments"), F.avg(F.col("reject").cast("double")).alias("reject_share")
    )


# Reference SQL (DuckDB) for the statistics that SQL can state exactly.
_VALUES_SQL = """v AS (SELECT DISTINCT * FROM experiment_days),
x AS (SELECT experiment_id, arm, purchase::DOUBLE AS x FROM v WHERE purchase IS NOT NULL)"""

EXPERIMENT_SUMMARY_SQL = "WITH v AS (SELECT DISTINCT * FROM experiment_days)\n" + "\nUNION ALL ".join(
    f"SELECT experiment_id, arm, '{m}' AS metric, count(*) AS days, count(*) FILTER (WHERE {m} IS NULL) AS missing, "
    f"sum({m}) AS total, avg({m}) AS mean FROM v GROUP BY experiment_id, arm"
    for m in METRICS
)


# Each step of the funnel as result per opportunity.
FUNNEL_RATES = {"click_rate": ("click", "impression"), "purchase_rate": ("purchase", "click"), "earning_rate": ("earning", "purchase")}
NORMAL_975 = 1.959964


def funnel_lift(days: DataFrame) -> DataFrame:
    """Both arms' ratio per funnel step, with the difference and its 95% interval.

    Standard errors are those of a ratio of sums over days.  Days that lack either
    number are left out of a rate; a value that would divide by 0 is null.
    """
    both = {name: F.col(y).isNotNull() & F.col(x).isNotNull() for name, (y, x) in FUNNEL_RATES.items()}
    entries = F.array(*[
        F.struct(F.lit(name).alias("rate"), *[F.when(both[name], F.col(c)).alias(a) for a, c in zip("yx", pair)])
        for name, pair in FUNNEL_RATES.items()
    ])
    arm = ["experiment_id", "rate", "arm"]
    rows = days.where(F.col("arm").isin(CONTROL, TEST)).select("experiment_id", "arm", F.inline(entries))
    own = Window.partitionBy(*arm)
    rated = rows.withColumn("ratio", F.try_divide(F.sum("y").over(own), F.sum("x").over(own)))
    n = F.count("x")
    spread = F.sqrt(F.try_divide(n, n - 1) * F.sum(F.pow(F.col("y") - F.col("ratio") * F.col("x"), 2)))
    arms = rated.groupBy(*arm).agg(F.max("ratio").alias("ratio"), F.try_divide(spread, F.sum("x")).alias("se"))
    sides = arms.groupBy("experiment_id", "rate").agg(
        F.count(F.lit(1)).alias("arms"),
        *[F.max(F.when(F.col("arm") == a, F.col(c))).alias(f"{a}_{c}") for a in (CONTROL, TEST) for c in ("ratio", "se")],
    )
    difference = F.col("test_ratio") - F.col("control_ratio")
    margin = F.lit(NORMAL_975) * F.sqrt(F.pow("control_se", F.lit(2)) + F.pow("test_se", F.lit(2)))
    return sides.where(F.col("arms") == 2).select(
        "experiment_id", "rate", F.col("control_ratio").alias("control_rate"), F.col("test_ratio").alias("test_rate"),
        (F.try_divide("test_ratio", "control_ratio") - 1).alias("lift"), difference.alias("difference"),
        (difference - margin).alias("low"), (difference + margin).alias("high"),
    )


def experiment_funnel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_lift(experiment_rows(spark, data_dir))


EXPERIMENT_FUNNEL_LIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM experiment_days),
v AS (SELECT experiment_id, arm, 'click_rate' AS rate, click AS y, impression AS x FROM d
      UNION ALL SELECT experiment_id, arm, 'purchase_rate', purchase, click FROM d
      UNION ALL SELECT experiment_id, arm, 'earning_rate', earning, purchase FROM d),
r AS (SELECT experiment_id, arm, rate, sum(y) / nullif(sum(x), 0) AS r, sum(x) AS sx, count(*) AS n
      FROM v WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
e AS (SELECT experiment_id, arm, rate, any_value(r) AS r,
             sqrt(any_value(n) / nullif(any_value(n) - 1, 0) * sum((y - r * x) ** 2)) / nullif(any_value(sx), 0) AS se
      FROM v JOIN r USING (experiment_id, arm, rate) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT experiment_id, arm, rate FROM v)
SELECT c.experiment_id, c.rate, a.r AS control_rate, b.r AS test_rate, b.r / nullif(a.r, 0) - 1 AS lift, b.r - a.r AS difference,
       b.r - a.r - 1.959964 * sqrt(a.se ** 2 + b.se ** 2) AS low, b.r - a.r + 1.959964 * sqrt(a.se ** 2 + b.se ** 2) AS high
FROM k c JOIN k t ON c.experiment_id = t.experiment_id AND c.rate = t.rate AND c.arm = 'control' AND t.arm = 'test'
LEFT JOIN e a ON a.experiment_id = c.experiment_id AND a.rate = c.rate AND a.arm = 'control'
LEFT JOIN e b ON b.experiment_id = c.experiment_id AND b.rate = c.rate AND b.arm = 'test'
"""
