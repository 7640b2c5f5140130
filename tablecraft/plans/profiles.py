"""Profiling jobs over the passenger, patient, player and subscriber tables.

Each job is one or two grouped aggregates over an unpivoted long form; see
``operators.profiling`` for why that scales with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as prof
from ..sources.tables import read_table

# Measurement columns of the patient table, in table order.
PATIENT_MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "diabetes_pedigree", "age"]
# Categorical passenger columns profiled level by level.
PASSENGER_CATEGORIES = ["sex", "pclass", "embarked", "sibsp", "parch", "survived"]
PASSENGER_RARE_COLUMNS = ["sex", "pclass", "embarked", "sibsp", "parch"]
# Numeric player statistics in table order.
PLAYER_NUMERIC = [
    "atbat", "hits", "hmrun", "runs", "rbi", "walks", "years", "catbat", "chits", "chmrun", "cruns", "crbi",
    "cwalks", "putouts", "assists", "errors", "salary",
]
SUMMARY_PERCENTILES = [0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_profile(read_table(spark, data_dir, "passengers"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_roles(read_table(spark, data_dir, "passengers"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_summary(read_table(spark, data_dir, "passengers"), PASSENGER_CATEGORIES)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return prof.numeric_summary(df, [c for c in df.columns if c != "patient_id"], SUMMARY_PERCENTILES)


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(read_table(spark, data_dir, "patients"), PATIENT_MEASURES, 20)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(read_table(spark, data_dir, "patients"), PATIENT_MEASURES)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_report(read_table(spark, data_dir, "passengers"))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_vs_target(read_table(spark, data_dir, "passengers"), "survived")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(read_table(spark, data_dir, "patients"), PATIENT_MEASURES + ["outcome"])


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.redundant_columns(read_table(spark, data_dir, "players"), PLAYER_NUMERIC, 0.90)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_correlations(
        read_table(spark, data_dir, "players"), "salary", [c for c in PLAYER_NUMERIC if c != "salary"], 0.5
    )


def rare_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.rare_report(read_table(spark, data_dir, "passengers"), "survived", PASSENGER_RARE_COLUMNS)


def target_mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "subscribers")
    skip = {"customer_id", "tenure", "monthly_charges", "total_charges", "churn"}
    cols = [c for c in df.columns if c not in skip]
    churn = F.when(F.col("churn") == "Yes", 1).when(F.col("churn") == "No", 0)
    return prof.target_mean_by_category(df, churn, cols).select(
        "column", "value", F.col("target_rate").alias("churn_rate"), "count", "ratio"
    )


def feature_mean_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_mean_by_target(read_table(spark, data_dir, "patients"), "outcome", PATIENT_MEASURES).select(
        "outcome", "column", "mean", "count"
    )


def _unpivot_sql(table: str, cols, cast: str, extra: str = "") -> str:
    parts = [f"SELECT {extra}'{c}' AS \"column\", CAST({c} AS {cast}) AS value FROM {table}" for c in cols]
    return "\nUNION ALL ".join(parts)


_P_LONG = _unpivot_sql("passengers", PASSENGER_CATEGORIES, "VARCHAR")
_Q_NAMES = ", ".join(
    f"quantile_cont(value, {p}) AS p{int(round(p * 100)):02d}" for p in SUMMARY_PERCENTILES
)

# Reference SQL (DuckDB) for the profiling jobs.
CATEGORY_SUMMARY_SQL = f"""
WITH l AS ({_P_LONG}),
t AS (SELECT count(*) AS n FROM passengers),
nl AS (SELECT "column", count(*) FILTER (WHERE value IS NULL) AS nulls FROM l GROUP BY "column")
SELECT l."column", value, count(*) AS count, 100.0 * count(*) / t.n AS ratio, CAST(nl.nulls AS BIGINT) AS nulls
FROM l JOIN nl USING ("column"), t WHERE value IS NOT NULL GROUP BY l."column", value, t.n, nl.nulls
"""

NUMERIC_SUMMARY_SQL = f"""
WITH l AS ({_unpivot_sql("patients", ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "diabetes_pedigree", "age", "outcome"], "DOUBLE")})
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       {_Q_NAMES}, max(value) AS max
FROM l GROUP BY "column"
"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH l AS ({_unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE")}),
e AS (SELECT "column", min(value) AS lo, max(value) AS hi, count(value) AS n, (max(value) - min(value)) / 20.0 AS w
      FROM l GROUP BY "column"),
b AS (SELECT l."column", CASE WHEN w = 0 THEN 1 ELSE least(20, CAST(1 + floor((value - lo) / w) AS INTEGER)) END AS bin
      FROM l JOIN e USING ("column") WHERE value IS NOT NULL),
c AS (SELECT "column", bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT e.*, CAST(range AS INTEGER) AS bin FROM e, range(1, 21))
SELECT g."column", g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count,
       CASE WHEN w = 0 THEN NULL ELSE coalesce(cnt, 0) / (n * w) END AS density
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""

BOX_STATS_SQL = f"""
WITH l AS ({_unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE")}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY "column"),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(value) FROM l WHERE l."column" = q."column" AND value >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
             (SELECT max(value) FROM l WHERE l."column" = q."column" AND value <= q3 + 1.5 * (q3 - q1)) AS high_whisker
      FROM q)
SELECT w.*, (SELECT CAST(count(*) AS BIGINT) FROM l WHERE l."column" = w."column"
             AND (value < low_whisker OR value > high_whisker)) AS beyond FROM w
"""

_P_ALL = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]

MISSING_REPORT_SQL = "WITH m AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_miss, count(*) AS n FROM passengers"
    for c in _P_ALL
) + ")\nSELECT \"column\", n_miss, round_even(100.0 * n_miss / n, 2) AS ratio FROM m WHERE n_miss > 0"

MISSING_VS_TARGET_SQL = "WITH m AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS flag, survived, "
    f"(SELECT count(*) FROM passengers WHERE {c} IS NULL) AS gaps FROM passengers"
    for c in _P_ALL
) + ")\nSELECT \"column\", CAST(flag AS INTEGER) AS flag, avg(survived) AS target_mean, count(*) AS count FROM m WHERE gaps > 0 GROUP BY ALL"


def _corr_sql(table: str, pairs) -> str:
    parts = []
    for a, b in pairs:
        parts.append(
            f"SELECT '{a}' AS \"left\", '{b}' AS \"right\", "
            f"CASE WHEN count({a} + {b}) < 2 OR stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0 "
            f"OR stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0 THEN NULL "
            f"ELSE corr({a}, {b}) END AS corr FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_PM = PATIENT_MEASURES + ["outcome"]
CORRELATION_MATRIX_SQL = _corr_sql("patients", [(_PM[i], _PM[j]) for i in range(len(_PM)) for j in range(i + 1, len(_PM))])

REDUNDANT_COLUMNS_SQL = f"""
WITH c AS ({_corr_sql("players", [(PLAYER_NUMERIC[i], PLAYER_NUMERIC[j]) for i in range(len(PLAYER_NUMERIC)) for j in range(i + 1, len(PLAYER_NUMERIC))])}),
o AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(PLAYER_NUMERIC))}) o(name, pos)),
r AS (SELECT c."right" AS "column", c."left" AS partner, abs(corr) AS abs_corr,
             row_number() OVER (PARTITION BY c."right" ORDER BY abs(corr) DESC, o.pos) AS rn
      FROM c JOIN o ON o.name = c."left" WHERE abs(corr) > 0.9)
SELECT "column", partner, abs_corr FROM r WHERE rn = 1
"""

TARGET_CORRELATIONS_SQL = f"""
WITH c AS ({_corr_sql("players", [(f, "salary") for f in PLAYER_NUMERIC if f != "salary"])})
SELECT "left" AS feature, corr, abs(corr) > 0.5 AS strong FROM c
"""

RARE_CATEGORY_REPORT_SQL = f"""
WITH l AS ({_unpivot_sql("passengers", PASSENGER_RARE_COLUMNS, "VARCHAR", "survived, ")}),
t AS (SELECT count(*) AS n FROM passengers),
v AS (SELECT "column", value, count(*) AS count, avg(survived) AS target_mean FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", count(*) OVER (PARTITION BY "column") AS levels, value, count, count / t.n AS ratio, target_mean
FROM v, t
"""

_S_CATS = [
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "contract", "paperless_billing", "payment_method",
]
TARGET_MEAN_BY_CATEGORY_SQL = f"""
WITH l AS ({_unpivot_sql("subscribers", _S_CATS, "VARCHAR", "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS t, ")}),
n AS (SELECT count(*) AS n FROM subscribers)
SELECT "column", value, avg(t) AS churn_rate, count(*) AS count, 100.0 * count(*) / n.n AS ratio FROM l, n GROUP BY "column", value, n.n
"""

FEATURE_MEAN_BY_TARGET_SQL = f"""
WITH l AS ({_unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE", "outcome, ")})
SELECT outcome, "column", avg(value) AS mean, count(*) AS count FROM l GROUP BY ALL
"""

_P_NUM = ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]
TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    [
        f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
        + (
            ", ".join(f"quantile_cont({c}, {p}) AS q{n}" for p, n in [(0, "00"), (0.05, "05"), (0.5, "50"), (0.95, "95"), (0.99, "99"), (1, "100")])
            if c in _P_NUM
            else ", ".join(f"NULL::DOUBLE AS q{n}" for n in ["00", "05", "50", "95", "99", "100"])
        )
        + " FROM passengers"
        for c, t in [
            ("passenger_id", "bigint"), ("survived", "bigint"), ("pclass", "bigint"), ("name", "string"),
            ("sex", "string"), ("age", "double"), ("sibsp", "bigint"), ("parch", "bigint"), ("ticket", "string"),
            ("fare", "double"), ("cabin", "string"), ("embarked", "string"),
        ]
    ]
)

COLUMN_ROLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct, "
    + (
        f"CASE WHEN count(DISTINCT {c}) > 20 THEN 'cardinal' ELSE 'categorical' END"
        if t == "string"
        else f"CASE WHEN count(DISTINCT {c}) < 10 THEN 'categorical' ELSE 'numeric' END"
    )
    + " AS role FROM passengers"
    for c, t in [
        ("passenger_id", "bigint"), ("survived", "bigint"), ("pclass", "bigint"), ("name", "string"),
        ("sex", "string"), ("age", "double"), ("sibsp", "bigint"), ("parch", "bigint"), ("ticket", "string"),
        ("fare", "double"), ("cabin", "string"), ("embarked", "string"),
    ]
)


def encoding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each passenger column could be encoded for a model."""
    return prof.encoding_candidates(read_table(spark, data_dir, "passengers"))


ENCODING_CANDIDATES_SQL = """
WITH counts AS (
  UNPIVOT (SELECT count(DISTINCT columns(*)) FROM passengers) ON columns(*) INTO NAME "column" VALUE "distinct"),
kinds AS (
  SELECT column_name AS "column", lower(replace(column_type, 'VARCHAR', 'STRING')) AS type
  FROM (DESCRIBE passengers))
SELECT "column", type, "distinct",
  CASE WHEN type = 'string' AND "distinct" = 2 THEN 'binary' WHEN "distinct" BETWEEN 3 AND 10 THEN 'one_hot' ELSE 'none' END AS encoding
FROM counts JOIN kinds USING ("column")
"""
