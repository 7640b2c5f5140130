"""Declared schemas of the input tables and a strict parquet reader.

Inputs are read with a declared ``StructType`` rather than an inferred one, so
that a file whose columns drifted fails loudly at planning time instead of
silently producing nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of every table the library reads, in file order.
TABLE_DDL = {
    "invoice_lines": (
        "invoice STRING, stock_code STRING, description STRING, quantity BIGINT, "
        "invoice_date TIMESTAMP_NTZ, price DOUBLE, customer_id BIGINT, country STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "persona_purchases": (
        "purchase_id BIGINT, price DOUBLE, source STRING, sex STRING, country STRING, age BIGINT"
    ),
    "experiment_days": (
        "experiment_id BIGINT, arm STRING, day DATE, impression DOUBLE, click DOUBLE, "
        "purchase DOUBLE, earning DOUBLE"
    ),
    "product_reviews": (
        "review_id BIGINT, product_id STRING, reviewer_id STRING, reviewer_name STRING, "
        "overall DOUBLE, summary STRING, review_text STRING, review_time TIMESTAMP_NTZ, "
        "day_diff BIGINT, helpful_yes BIGINT, total_vote BIGINT"
    ),
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "subscribers": (
        "customer_id STRING, gender STRING, senior_citizen BIGINT, partner STRING, "
        "dependents STRING, tenure BIGINT, phone_service STRING, multiple_lines STRING, "
        "internet_service STRING, online_security STRING, online_backup STRING, "
        "device_protection STRING, tech_support STRING, streaming_tv STRING, "
        "streaming_movies STRING, contract STRING, paperless_billing STRING, "
        "payment_method STRING, monthly_charges DOUBLE, total_charges STRING, churn STRING"
    ),
    "patients": (
        "patient_id BIGINT, pregnancies BIGINT, glucose BIGINT, blood_pressure BIGINT, "
        "skin_thickness BIGINT, insulin DOUBLE, bmi DOUBLE, diabetes_pedigree DOUBLE, "
        "age BIGINT, outcome BIGINT"
    ),
    "passengers": (
        "passenger_id BIGINT, survived BIGINT, pclass BIGINT, name STRING, sex STRING, "
        "age DOUBLE, sibsp BIGINT, parch BIGINT, ticket STRING, fare DOUBLE, cabin STRING, "
        "embarked STRING"
    ),
    "players": (
        "player_id BIGINT, player_name STRING, atbat BIGINT, hits BIGINT, hmrun BIGINT, "
        "runs BIGINT, rbi BIGINT, walks BIGINT, years BIGINT, catbat BIGINT, chits BIGINT, "
        "chmrun BIGINT, cruns BIGINT, crbi BIGINT, cwalks BIGINT, league STRING, "
        "division STRING, putouts BIGINT, assists BIGINT, errors BIGINT, salary DOUBLE, "
        "newleague STRING"
    ),
    "area_indicators": (
        "area_code STRING, area_name STRING, child_mort DOUBLE, exports DOUBLE, health DOUBLE, "
        "imports DOUBLE, income DOUBLE, inflation DOUBLE, life_expec DOUBLE, total_fer DOUBLE, "
        "gdpp DOUBLE"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a file's columns do not match the declared schema."""


def table_columns(name: str) -> list[str]:
    """Column names of a table in declared order (no Spark session needed)."""
    return [field.strip().split(" ")[0] for field in TABLE_DDL[name].split(",")]


def table_schema(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same table for a file stream, which takes a single file only through a pattern."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``strict`` the file footer is compared with the declaration first
    (names and types; only the footer is read) and a mismatch raises.
    """
    schema = table_schema(name)
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def check_schema(found: StructType, declared: StructType, what: str = "input") -> None:
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    problems = []
    for field in declared.fields:
        kind = got.get(field.name)
        if kind is None:
            problems.append(f"missing column {field.name}")
        elif kind != field.dataType.simpleString():
            problems.append(f"{field.name}: found {kind}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
