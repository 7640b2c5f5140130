"""Run a function over Arrow batches while every other column passes through."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.session import scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def identified(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows that have an id; nothing could refer to the others."""
    return docs.where(F.col(id_col).isNotNull())


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of the table is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Write a derived table to the cluster's shared checkpoint folder and continue from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 25


def likely(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Drop most rows whose column `name` has no match in `keys`, before a join shuffles them.

    The keys are marked in a bitmap of fixed size, half a million words at most, so it can
    always be broadcast.  A few other rows pass, more of them the more keys there are.
    """
    place = F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_marks"))
    return rows.join(F.broadcast(marks), word == F.col("_word")).where(bit.bitwiseAND(F.col("_marks")) != 0).select(rows.columns)


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    fields: dict[str, str],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Append (or replace) columns that `compute` makes from each batch of rows.

    `fields` maps each new column to its Spark type.  Columns named in `drop`
    reach `compute` but are not returned; columns of the same name as a new one
    are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in fields and f.name not in drop]
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields.items()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = compute(batch)
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [new[n] for n in fields], names=names + list(fields))

    return docs.mapInArrow(run, T.StructType(kept + added))
