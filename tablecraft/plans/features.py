"""Preparation and feature jobs for the patient, passenger, player, area and subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recipes
from ..functions.expressions import title_of
from ..operators.prep import (
    ColumnScaler,
    Fences,
    LabelEncoder,
    MeanImputer,
    MedianImputer,
    ModeImputer,
    RareEncoder,
    impute_group_median,
    near_constant_indicators,
    sentinel_to_null,
)
from ..sources.tables import read_table
from .profiles import PATIENT_MEASURES

# Patient measurements where 0 means "not measured".
PATIENT_SENTINEL_COLUMNS = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]
AREA_INDICATORS = ["child_mort", "exports", "health", "imports", "income", "inflation", "life_expec", "total_fer", "gdpp"]
PATIENT_COLUMNS = ["patient_id"] + PATIENT_MEASURES + ["outcome"]


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return Fences.fit(df, PATIENT_MEASURES, 0.05, 0.95).report(df)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return Fences.fit(df, ["insulin"], 0.05, 0.95).rows_outside(df, "insulin")


def outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return Fences.fit(df, PATIENT_MEASURES, 0.05, 0.95).cap(df).select(*PATIENT_COLUMNS)


def patient_sentinel_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = sentinel_to_null(read_table(spark, data_dir, "patients"), PATIENT_SENTINEL_COLUMNS, 0)
    return MeanImputer.fit(df, PATIENT_SENTINEL_COLUMNS).transform(df).select("patient_id", *PATIENT_SENTINEL_COLUMNS)


def passengers_with_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers").withColumn("title", title_of("name"))


def passenger_age_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers_with_title(spark, data_dir)
    return impute_group_median(df, "age", "title").select("passenger_id", "title", F.col("age").cast("double"))


def passenger_embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "passengers")
    return ModeImputer.fit(df, ["embarked"]).transform(df).select("passenger_id", "embarked")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "passengers")
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    enc = LabelEncoder.fit_binary(df, text)
    return enc.transform(df).select("passenger_id", *enc.vocab.keys())


def rare_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers_with_title(spark, data_dir)
    return RareEncoder.fit(df, ["title", "embarked"], 0.01).transform(df).select("passenger_id", "title", "embarked")


def near_constant_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_constant_indicators(passengers_with_title(spark, data_dir), "title", 0.01, "title_")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "area_indicators")
    return ColumnScaler.fit_standard(df, AREA_INDICATORS).transform(df).select("area_code", *AREA_INDICATORS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "patients")
    return ColumnScaler.fit_minmax(df, PATIENT_MEASURES).transform(df).select(*PATIENT_COLUMNS)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "passengers")
    return ColumnScaler.fit_robust(df, ["age", "fare"]).transform(df).select("passenger_id", "age", "fare")


def subscribers_parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Subscribers with ``total`` parsed from text and gaps filled by its exact median."""
    df = read_table(spark, data_dir, "subscribers").withColumn("total", recipes.parsed_total_charges())
    imputer = MedianImputer.fit(df, ["total"])
    return imputer.transform(df), imputer


SUBSCRIBER_FEATURES = [
    "tenure_year", "engaged", "no_prot", "young_not_engaged", "total_services", "any_streaming", "auto_payment",
    "avg_charges", "increase", "avg_service_fee",
]


def subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df, _ = subscribers_parsed(spark, data_dir)
    return recipes.subscriber_features(df).select("customer_id", *SUBSCRIBER_FEATURES)


def patient_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients").select("patient_id", recipes.patient_risk().alias("risk"))


PASSENGER_FEATURES = [
    "cabin_bool", "name_count", "name_word_count", "name_dr", "title", "family_size", "age_pclass", "is_alone",
    "age_cat", "sex_cat",
]


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.passenger_features(read_table(spark, data_dir, "passengers")).select(
        "passenger_id", *PASSENGER_FEATURES
    )


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.player_features(read_table(spark, data_dir, "players")).select(
        "player_id", *recipes.player_ratio_columns(), "years_level", "level_division", "season_progress"
    )


# Reference SQL (DuckDB) for the preparation and recipe jobs.
def _fence_cte(cols) -> str:
    q = ", ".join(
        f"quantile_cont({c}, 0.05) AS {c}_q1, quantile_cont({c}, 0.95) AS {c}_q3" for c in cols
    )
    f = ", ".join(
        f"{c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS {c}_lo, {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS {c}_hi" for c in cols
    )
    return f"q AS (SELECT {q} FROM patients), f AS (SELECT {f} FROM q)"


OUTLIER_FENCES_SQL = f"WITH {_fence_cte(PATIENT_MEASURES)}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}_lo AS low, {c}_hi AS up, "
    f"(SELECT count(*) FROM patients WHERE {c} < {c}_lo OR {c} > {c}_hi) AS outliers, "
    f"(SELECT count(*) FROM patients WHERE {c} < {c}_lo OR {c} > {c}_hi) > 0 AS has_outliers FROM f"
    for c in PATIENT_MEASURES
)

OUTLIER_ROWS_SQL = f"WITH {_fence_cte(['insulin'])}\nSELECT patients.* FROM patients, f WHERE insulin < insulin_lo OR insulin > insulin_hi"

OUTLIER_CAPPING_SQL = f"WITH {_fence_cte(PATIENT_MEASURES)}\nSELECT patient_id, " + ", ".join(
    f"CASE WHEN {c} < {c}_lo THEN {c}_lo WHEN {c} > {c}_hi THEN {c}_hi ELSE {c} END::DOUBLE AS {c}" for c in PATIENT_MEASURES
) + ", outcome FROM patients, f"

PATIENT_SENTINEL_IMPUTATION_SQL = "WITH m AS (SELECT " + ", ".join(
    f"avg(nullif({c}, 0)) AS {c}_m" for c in PATIENT_SENTINEL_COLUMNS
) + " FROM patients)\nSELECT patient_id, " + ", ".join(
    f"coalesce(nullif({c}, 0)::DOUBLE, {c}_m) AS {c}" for c in PATIENT_SENTINEL_COLUMNS
) + " FROM patients, m"

_TITLE_SQL = r"nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '')"

PASSENGER_AGE_GROUP_MEDIAN_SQL = f"""
WITH p AS (SELECT passenger_id, {_TITLE_SQL} AS title, age FROM passengers),
m AS (SELECT title, quantile_cont(age, 0.5) AS med FROM p WHERE title IS NOT NULL AND age IS NOT NULL GROUP BY title)
SELECT passenger_id, p.title, coalesce(age, med)::DOUBLE AS age FROM p LEFT JOIN m USING (title)
"""

PASSENGER_EMBARKED_MODE_SQL = """
WITH m AS (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
SELECT passenger_id, coalesce(passengers.embarked, (SELECT embarked FROM m)) AS embarked FROM passengers
"""

LABEL_ENCODE_SQL = """
SELECT passenger_id, CASE WHEN sex IS NULL THEN NULL
  ELSE (SELECT count(DISTINCT p2.sex) FROM passengers p2 WHERE p2.sex < p.sex) END::INTEGER AS sex
FROM passengers p
"""

RARE_ENCODE_SQL = f"""
WITH p AS (SELECT passenger_id, {_TITLE_SQL} AS title, embarked FROM passengers),
n AS (SELECT count(*) AS n FROM p),
rt AS (SELECT title FROM p, n WHERE title IS NOT NULL GROUP BY title, n.n HAVING count(*) / n.n < 0.01),
re AS (SELECT embarked FROM p, n WHERE embarked IS NOT NULL GROUP BY embarked, n.n HAVING count(*) / n.n < 0.01)
SELECT passenger_id,
       CASE WHEN title IN (SELECT title FROM rt) THEN 'Rare' ELSE title END AS title,
       CASE WHEN embarked IN (SELECT embarked FROM re) THEN 'Rare' ELSE embarked END AS embarked
FROM p
"""

NEAR_CONSTANT_FLAGS_SQL = f"""
WITH p AS (SELECT {_TITLE_SQL} AS title FROM passengers), n AS (SELECT count(*) AS n FROM p),
c AS (SELECT title, count(*) AS k FROM p WHERE title IS NOT NULL GROUP BY title)
SELECT 'title_' || title AS "column", least(k, n.n - k) / n.n AS minority_share FROM c, n WHERE least(k, n.n - k) / n.n < 0.01
"""

STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in AREA_INDICATORS
) + " FROM area_indicators)\nSELECT area_code, " + ", ".join(
    f"({c} - {c}_m) / CASE WHEN {c}_s = 0 THEN 1 ELSE {c}_s END AS {c}" for c in AREA_INDICATORS
) + " FROM area_indicators, s"

MINMAX_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in PATIENT_MEASURES
) + " FROM patients)\nSELECT patient_id, " + ", ".join(
    f"CASE WHEN {c}_hi = {c}_lo THEN ({c} - {c}_lo)::DOUBLE ELSE ({c} - {c}_lo)::DOUBLE / ({c}_hi - {c}_lo) END AS {c}"
    for c in PATIENT_MEASURES
) + ", outcome FROM patients, s"

ROBUST_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS {c}_m, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS {c}_r" for c in ["age", "fare"]
) + " FROM passengers)\nSELECT passenger_id, " + ", ".join(
    f"({c} - {c}_m) / CASE WHEN {c}_r = 0 THEN 1 ELSE {c}_r END AS {c}" for c in ["age", "fare"]
) + " FROM passengers, s"

SUBSCRIBER_FEATURES_SQL = """
WITH p AS (SELECT *, TRY_CAST(nullif(trim(total_charges), '') AS DOUBLE) AS t0 FROM subscribers),
m AS (SELECT quantile_cont(t0, 0.5) AS med FROM p),
s AS (
  SELECT p.*, coalesce(t0, med) AS total,
    ((phone_service = 'Yes')::INT + (internet_service = 'Yes')::INT + (online_security = 'Yes')::INT
     + (online_backup = 'Yes')::INT + (device_protection = 'Yes')::INT + (tech_support = 'Yes')::INT
     + (streaming_tv = 'Yes')::INT + (streaming_movies = 'Yes')::INT) AS svc,
    CASE WHEN contract IN ('One year', 'Two year') THEN 1 ELSE 0 END AS eng
  FROM p, m
)
SELECT customer_id,
  CASE WHEN tenure >= 0 AND tenure <= 12 THEN '0-1 Year' WHEN tenure > 12 AND tenure <= 24 THEN '1-2 Year'
       WHEN tenure > 24 AND tenure <= 36 THEN '2-3 Year' WHEN tenure > 36 AND tenure <= 48 THEN '3-4 Year'
       WHEN tenure > 48 AND tenure <= 60 THEN '4-5 Year' WHEN tenure > 60 AND tenure <= 72 THEN '5-6 Year' END AS tenure_year,
  eng::INTEGER AS engaged,
  CASE WHEN online_backup != 'No' OR device_protection != 'No' OR tech_support != 'No' THEN 1 ELSE 0 END::INTEGER AS no_prot,
  CASE WHEN eng = 0 AND senior_citizen = 0 THEN 1 ELSE 0 END::INTEGER AS young_not_engaged,
  svc::INTEGER AS total_services,
  CASE WHEN streaming_tv = 'Yes' OR streaming_movies = 'Yes' THEN 1 ELSE 0 END::INTEGER AS any_streaming,
  CASE WHEN payment_method IN ('Bank transfer (automatic)', 'Credit card (automatic)') THEN 1 ELSE 0 END::INTEGER AS auto_payment,
  total / (tenure + 0.1) AS avg_charges,
  total / (tenure + 0.1) / (monthly_charges + 1) AS increase,
  monthly_charges / (svc + 1) AS avg_service_fee
FROM s
"""

PATIENT_RISK_FEATURES_SQL = """
SELECT patient_id, 'risk_' || CAST(3 * (CASE WHEN age <= 25 THEN 0 WHEN age <= 35 THEN 1 WHEN age > 35 THEN 2 END)
  + (CASE WHEN pregnancies < 3 THEN 0 WHEN pregnancies < 10 THEN 1 WHEN pregnancies >= 10 THEN 2 END) + 1 AS VARCHAR) AS risk
FROM patients
"""

PASSENGER_FEATURES_SQL = f"""
SELECT passenger_id,
  CASE WHEN cabin IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS cabin_bool,
  length(name)::INTEGER AS name_count,
  len(string_split(name, ' '))::INTEGER AS name_word_count,
  len(list_filter(regexp_split_to_array(trim(name), '\\s+'), lambda x: starts_with(x, 'Dr')))::INTEGER AS name_dr,
  {_TITLE_SQL} AS title,
  sibsp + parch + 1 AS family_size,
  age * pclass AS age_pclass,
  CASE WHEN sibsp + parch = 0 THEN 'YES' ELSE 'NO' END AS is_alone,
  CASE WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature' WHEN age >= 56 THEN 'senior' END AS age_cat,
  (CASE WHEN age <= 21 THEN 'young' WHEN age <= 50 THEN 'mature' WHEN age > 50 THEN 'senior' END) || sex AS sex_cat
FROM passengers
"""


def _ratio_sql(a: str, b: str, name: str) -> str:
    return f"{a}::DOUBLE / nullif({b}, 0) AS {name}"


PLAYER_FEATURES_SQL = "SELECT player_id, " + ", ".join(
    [_ratio_sql(s, c, f"{s}_div_career") for s, c in recipes.SEASON_TO_CAREER]
    + [_ratio_sql(x, "atbat", f"{x}_div_atbat") for x in recipes.PER_ATBAT]
    + [_ratio_sql(x, "years", f"{x}_div_years") for x in recipes.PER_YEAR]
    + [_ratio_sql(x, "catbat", f"{x}_div_catbat") for x in recipes.PER_CAREER_ATBAT]
) + """,
  CASE WHEN years <= 3 THEN 'Junior_player' WHEN years <= 7 THEN 'Middle_player' WHEN years > 7 THEN 'Senior_player' END AS years_level,
  (CASE WHEN years <= 3 THEN 'Junior_player' WHEN years <= 7 THEN 'Middle_player' WHEN years > 7 THEN 'Senior_player' END)
    || (CASE division WHEN 'E' THEN '_East' WHEN 'W' THEN '_West' END) AS level_division,
  CASE WHEN league = 'A' AND newleague = 'A' THEN 'Same-A' WHEN league = 'N' AND newleague = 'N' THEN 'Same-N'
       WHEN league = 'A' AND newleague = 'N' THEN 'Higher' WHEN league = 'N' AND newleague = 'A' THEN 'Lower' END AS season_progress
FROM players
"""
