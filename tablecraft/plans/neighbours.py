"""Neighbour-based jobs: kNN classification and regression, local outlier factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..operators.neighbours import local_outlier_factor, nearest_neighbours
from ..operators.prep import ColumnScaler
from ..sources.tables import read_table
from .profiles import PATIENT_MEASURES
from .regression import PLAYER_STATS

K_VOTES = 5
LOF_K = 20
LOF_DROP = 10


def knn_outcome_classifier(spark: SparkSession, data_dir: str, k: int = K_VOTES) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    z = ColumnScaler.fit_standard(patients, PATIENT_MEASURES).transform(patients)
    nn = nearest_neighbours(z, z, "patient_id", PATIENT_MEASURES, k)
    labels = patients.select(F.col("patient_id").alias("rid"), F.col("outcome").alias("ro"))
    votes = nn.join(labels, "rid").groupBy("qid").agg(F.sum(F.when(F.col("ro") == 1, 1).otherwise(0)).alias("votes_1"))
    return patients.select("patient_id", "outcome").join(
        votes.withColumnRenamed("qid", "patient_id"), "patient_id", "left"
    ).select(
        "patient_id", "outcome", F.col("votes_1").cast("int"),
        F.when(F.col("votes_1") * 2 > k, 1).otherwise(0).cast("int").alias("prediction"),
    )


def knn_salary_regressor(spark: SparkSession, data_dir: str, k: int = K_VOTES) -> DataFrame:
    players = read_table(spark, data_dir, "players")
    z = ColumnScaler.fit_standard(players, PLAYER_STATS).transform(players)
    refs = z.where(F.col("salary").isNotNull())
    nn = nearest_neighbours(z, refs, "player_id", PLAYER_STATS, k)
    sal = players.select(F.col("player_id").alias("rid"), F.col("salary").alias("rs"))
    pred = nn.join(sal, "rid").groupBy("qid").agg(F.avg("rs").alias("prediction"))
    return players.select("player_id", "salary").join(pred.withColumnRenamed("qid", "player_id"), "player_id", "left")


def lof_scores(spark: SparkSession, data_dir: str, k: int = LOF_K) -> DataFrame:
    return local_outlier_factor(read_table(spark, data_dir, "patients"), "patient_id", PATIENT_MEASURES, k)


def lof_trimmed(patients: DataFrame, scores: DataFrame, drop: int = LOF_DROP) -> DataFrame:
    """Rows scoring at least the (drop+1)-th smallest score; a top-k gives the threshold."""
    scores = materialize(scores)
    edge = scores.orderBy(F.asc("score"), F.asc("patient_id")).limit(drop + 1).collect()
    if len(edge) < drop + 1:
        return patients
    threshold = edge[-1]["score"]
    keep = scores.where(F.col("score") >= F.lit(threshold)).select("patient_id")
    return patients.join(keep, "patient_id", "left_semi")


def lof_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    return lof_trimmed(patients, local_outlier_factor(patients, "patient_id", PATIENT_MEASURES, LOF_K))


def _std_sql(table: str, cols) -> str:
    stats = ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in cols)
    z = ", ".join(f"({c} - {c}_m) / CASE WHEN {c}_s = 0 THEN 1 ELSE {c}_s END AS {c}" for c in cols)
    return f"st AS (SELECT {stats} FROM {table}), z AS (SELECT {table}.*, {z.replace('AS ', 'AS z_')} FROM {table}, st)"


def _dist_sql(cols, a: str, b: str, prefix: str = "") -> str:
    return "sqrt(" + " + ".join(f"({a}.{prefix}{c} - {b}.{prefix}{c}) * ({a}.{prefix}{c} - {b}.{prefix}{c})" for c in cols) + ")"


# Reference SQL (DuckDB): brute-force neighbour search.
KNN_OUTCOME_CLASSIFIER_SQL = f"""
WITH {_std_sql("patients", PATIENT_MEASURES)},
d AS (SELECT a.patient_id AS q, b.patient_id AS r, b.outcome AS ro, {_dist_sql(PATIENT_MEASURES, "a", "b", "z_")} AS dist
      FROM z a JOIN z b ON a.patient_id != b.patient_id),
k AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, r) AS rk FROM d),
v AS (SELECT q, CAST(sum(CASE WHEN ro = 1 THEN 1 ELSE 0 END) AS INTEGER) AS votes_1 FROM k WHERE rk <= 5 GROUP BY q)
SELECT p.patient_id, p.outcome, v.votes_1, CAST(CASE WHEN v.votes_1 >= 3 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM patients p LEFT JOIN v ON v.q = p.patient_id
"""

KNN_SALARY_REGRESSOR_SQL = f"""
WITH {_std_sql("players", PLAYER_STATS)},
d AS (SELECT a.player_id AS q, b.player_id AS r, b.salary AS rs, {_dist_sql(PLAYER_STATS, "a", "b", "z_")} AS dist
      FROM z a JOIN z b ON a.player_id != b.player_id WHERE b.salary IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, r) AS rk FROM d),
v AS (SELECT q, avg(rs) AS prediction FROM k WHERE rk <= 5 GROUP BY q)
SELECT p.player_id, p.salary, v.prediction FROM players p LEFT JOIN v ON v.q = p.player_id
"""

_LOF_SQL = f"""
d AS (SELECT a.patient_id AS q, b.patient_id AS r, {_dist_sql(PATIENT_MEASURES, "a", "b")} AS dist
      FROM patients a JOIN patients b ON a.patient_id != b.patient_id),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, r) AS rk FROM d) WHERE rk <= 20),
kd AS (SELECT q AS r, dist AS kdist FROM k WHERE rk = 20),
lrd AS (SELECT k.q, 1.0 / (avg(greatest(k.dist, kd.kdist)) + 1e-10) AS lrd FROM k JOIN kd USING (r) GROUP BY k.q),
lof AS (SELECT k.q AS patient_id, -(avg(o.lrd) / any_value(s.lrd)) AS score
        FROM k JOIN lrd o ON o.q = k.r JOIN lrd s ON s.q = k.q GROUP BY k.q)"""

LOCAL_OUTLIER_FACTOR_SQL = f"WITH {_LOF_SQL}\nSELECT patient_id, score FROM lof"

LOF_TRIM_SQL = f"""WITH {_LOF_SQL},
t AS (SELECT score FROM lof ORDER BY score, patient_id LIMIT 1 OFFSET 10)
SELECT p.* FROM patients p JOIN lof USING (patient_id)
WHERE (SELECT count(*) FROM lof) < 11 OR lof.score >= (SELECT score FROM t)
"""
