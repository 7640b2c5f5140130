"""Command-line jobs: run an analysis over a data folder and write its outputs.

    python -m tablecraft.jobs rfm        --data DIR --out DIR
    python -m tablecraft.jobs clv        --data DIR --out DIR
    python -m tablecraft.jobs personas   --data DIR --out DIR
    python -m tablecraft.jobs churn      --data DIR --out DIR
    python -m tablecraft.jobs ingest     --data DIR --out DIR
    python -m tablecraft.jobs segments   --data DIR --out DIR   (k-means customers and areas)
    python -m tablecraft.jobs baskets    --data DIR --out DIR
    python -m tablecraft.jobs survival   --data DIR --out DIR
    python -m tablecraft.jobs diabetes   --data DIR --out DIR
    python -m tablecraft.jobs salary     --data DIR --out DIR
    python -m tablecraft.jobs tuned      --data DIR --out DIR   (full grid search; long-running)
    python -m tablecraft.jobs films      --data DIR --out DIR   (rating forecasts, ten unseen films per user)
    python -m tablecraft.jobs offers     --data DIR --out DIR   (one offer list per segment)
    python -m tablecraft.jobs backtest   --data DIR --out DIR   (lifetime value forecasts against what happened)
    python -m tablecraft.jobs migration  --data DIR --out DIR   (customers' segments at two dates)
    python -m tablecraft.jobs customers  --data DIR --out DIR   (streaming upsert, resumable)
    python -m tablecraft.jobs ratings    --data DIR --out DIR   (streaming upsert, resumable)

Each run needs a new output folder (existing outputs are never replaced); it
receives parquet tables (and CSV id lists for the RFM
segments) plus a JSON report (``report/``) of fitted parameters and checks.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators import profiling
from .operators.prep import Fences
from .plans import baskets, churn, clustering, ingest, lifetime, models, offers, personas, retail, salary, survival, taste
from .plans.evaluation import confusion_matrix, roc_auc
from .session import ensure_checkpoint_dir
from .sources.files import segment_export, write_table
from .sources.tables import read_table
from .streaming import customers, ratings


def _report(spark: SparkSession, out: str, payload: dict) -> None:
    """Write ``report.json`` next to the tables (any Hadoop file system)."""
    text = json.dumps(payload, indent=2, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{out}/report")


def run_rfm(spark: SparkSession, data: str, out: str) -> dict:
    seg = retail.rfm_segmentation(spark, data)
    write_table(seg, f"{out}/customer_segments")
    segment_export(seg, "customer_id", "segment", f"{out}/segment_ids")
    summary = [r.asDict() for r in retail.segment_summary(spark.read.parquet(f"{out}/customer_segments")).collect()]
    return {"segments": summary}


def run_clv(spark: SparkSession, data: str, out: str) -> dict:
    run = lifetime.customer_lifetime_value_run(spark, data)
    write_table(run.table, f"{out}/customer_value")
    return {"bgnbd": run.purchases.__dict__ | {"model": run.purchases.model.__dict__},
            "gamma_gamma": run.spend.__dict__ | {"model": run.spend.model.__dict__}}


def run_personas(spark: SparkSession, data: str, out: str) -> dict:
    seg = personas.persona_price_segments(spark, data)
    write_table(seg, f"{out}/personas")
    return {"segments": [r.asDict() for r in personas.segment_report(seg).collect()]}


def _rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def run_churn(spark: SparkSession, data: str, out: str) -> dict:
    table = models.subscriber_churn_table(spark, data)
    write_table(table.table, f"{out}/churn_features")
    parsed, _ = models.subscribers_parsed(spark, data)
    numeric = parsed.select("tenure", "monthly_charges", "total")
    subscribers = read_table(spark, data, "subscribers")
    write_table(churn.out_of_fold(subscribers), f"{out}/churn_scores")
    write_table(churn.fit_churn_model(subscribers).to_table(spark), f"{out}/churn_model")
    scores = spark.read.parquet(f"{out}/churn_scores")
    return {
        "score_auc": roc_auc(scores, "churn", "probability").first().auc,
        "score_confusion": _rows(confusion_matrix(scores, F.col("churn"), F.col("probability") >= 0.5)),
        "blank_total_charges_filled": table.blanks_filled,
        "numeric_profile": _rows(profiling.table_profile(numeric)),
        "column_roles": _rows(profiling.column_roles(parsed.drop("total_charges"))),
        "outlier_checks": _rows(Fences.fit(numeric, numeric.columns, 0.05, 0.95).report(numeric)),
    }


def run_segments(spark: SparkSession, data: str, out: str) -> dict:
    result = {}
    for name, seg in (("customers", clustering.customer_rfm_segmentation(spark, data)), ("areas", clustering.area_segmentation(spark, data))):
        write_table(seg.labels, f"{out}/{name}_clusters")
        result[name] = {"chosen_k": seg.chosen_k, "inertia": _rows(seg.inertia), "profile": _rows(seg.profile)}
    return result


def run_baskets(spark: SparkSession, data: str, out: str) -> dict:
    write_table(baskets.described_market_rules(spark, data), f"{out}/market_rules")
    write_table(baskets.basket_product_recommendation(spark, data), f"{out}/next_item")
    return {}


def run_survival(spark: SparkSession, data: str, out: str) -> dict:
    rep = models.passenger_survival_logistic_run(spark, data)
    write_table(rep.predictions, f"{out}/test_predictions")
    return {"confusion": _rows(rep.confusion), "report": _rows(rep.report), "test_auc": rep.test_auc,
            "cross_validation": rep.cv, "coefficients": _rows(rep.coefficients),
            "quality": _rows(survival.survival_model_validation(spark, data))}


def run_diabetes(spark: SparkSession, data: str, out: str) -> dict:
    rep = models.patient_diabetes_forest_run(spark, data)
    write_table(rep.predictions, f"{out}/test_predictions")
    return {"removed_outliers": _rows(rep.removed.select("patient_id")), "test_accuracy": rep.accuracy,
            "confusion": _rows(rep.confusion), "importances": _rows(rep.importances)}


def run_salary(spark: SparkSession, data: str, out: str) -> dict:
    rep = models.player_salary_linear_run(spark, data)
    write_table(rep.predictions, f"{out}/test_predictions")
    return {"metrics": rep.metrics, "coefficients": _rows(rep.coefficients), "quality": _rows(salary.salary_model_quality(spark, data))}


def run_films(spark: SparkSession, data: str, out: str) -> dict:
    rated = read_table(spark, data, "movie_ratings")
    test = taste.rating_test(rated)
    write_table(test.predictions, f"{out}/forecasts")
    write_table(taste.unseen_picks(test.model, rated, read_table(spark, data, "movies")), f"{out}/unseen_films")
    return {"root_mean_squared_error": test.errors()}


def run_offers(spark: SparkSession, data: str, out: str) -> dict:
    offers.segment_product_offers(spark, data).write.mode("errorifexists").partitionBy("segment").parquet(f"{out}/offers")
    return {"customers": _rows(spark.read.parquet(f"{out}/offers").groupBy("segment").agg(F.count_distinct("customer_id").alias("customers")))}


def run_backtest(spark: SparkSession, data: str, out: str) -> dict:
    run = lifetime.lifetime_value_backtest_run(retail.invoice_lines(spark, data))
    write_table(run.table, f"{out}/backtest")
    totals = [F.sum(c).alias(c) for c in run.table.columns if c.startswith(("expected", "actual"))]
    return {"purchases": run.purchases.model.__dict__, "spend": run.spend.model.__dict__, "totals": _rows(run.table.agg(*totals))}


def run_migration(spark: SparkSession, data: str, out: str) -> dict:
    write_table(retail.segments_at_both(retail.invoice_lines(spark, data)), f"{out}/customer_segments")
    return {"migration": _rows(retail.segment_migration(spark.read.parquet(f"{out}/customer_segments")))}


def run_ingest(spark: SparkSession, data: str, out: str) -> dict:
    tagged = ingest.invoice_ingest_validation(spark, data)
    ingest.write_ingest(tagged, f"{out}/valid_lines", f"{out}/quarantine")
    return {"status_counts": {r[0]: r[1] for r in tagged.groupBy("status").count().collect()}}


def run_customers(spark: SparkSession, data: str, out: str) -> dict:
    table = customers.run_customer_upsert(spark, f"{data}/invoice_lines*.parquet", f"{out}/table", f"{out}/checkpoint")
    return {"customers": table.count()}


def run_ratings(spark: SparkSession, data: str, out: str) -> dict:
    stats = ratings.run_rating_upsert(spark, f"{data}/movie_ratings*.parquet", f"{out}/table", f"{out}/checkpoint")
    write_table(stats, f"{out}/movie_stats")
    return {"movies": stats.count()}


def run_tuned(spark: SparkSession, data: str, out: str) -> dict:
    table = models.player_salary_tuned_models(spark, data)
    write_table(table, f"{out}/tuned_models")
    return {"models": _rows(table)}


JOBS = {
    "rfm": run_rfm, "clv": run_clv, "personas": run_personas, "churn": run_churn, "ingest": run_ingest,
    "customers": run_customers, "ratings": run_ratings, "segments": run_segments, "baskets": run_baskets,
    "survival": run_survival, "diabetes": run_diabetes, "salary": run_salary, "tuned": run_tuned,
    "films": run_films, "offers": run_offers, "backtest": run_backtest, "migration": run_migration,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tablecraft.jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True)
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablecraft-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    _report(spark, args.out, JOBS[args.job](spark, args.data, args.out))


if __name__ == "__main__":
    main()
