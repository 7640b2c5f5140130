"""A parquet table upserted once per micro-batch, safe to replay, never overwritten.

Structured Streaming gives each micro-batch a batch id and replays the same
data under the same id after a failure.  Batch ``n`` reads the newest
committed version from a batch before ``n``, merges its rows and writes a new
attempt folder ``<path>/v=<n>/a=<uuid>``; Spark's ``_SUCCESS`` marker commits
it.  A replayed batch writes another attempt from the same inputs, and readers
take the first committed attempt of a version (all committed attempts of one
batch hold the same rows), so no row is counted twice and nothing is deleted.
Works on any Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _jvm_path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = self._jvm_path()
        return root.getFileSystem(conf), root

    def _committed(self) -> dict[int, str]:
        """Version number -> the first committed attempt folder."""
        fs, root = self._fs()
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("v="):
                continue
            attempts = sorted(
                a.getPath().getName()
                for a in fs.listStatus(st.getPath())
                if a.getPath().getName().startswith("a=") and fs.exists(self._jvm_path(name, a.getPath().getName(), "_SUCCESS"))
            )
            if attempts:
                out[int(name[2:])] = f"{self.path}/{name}/{attempts[0]}"
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def read_before(self, batch_id: int) -> DataFrame | None:
        committed = self._committed()
        older = [v for v in committed if v < batch_id]
        return self.spark.read.parquet(committed[max(older)]) if older else None

    def latest(self) -> DataFrame | None:
        committed = self._committed()
        return self.spark.read.parquet(committed[max(committed)]) if committed else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/v={batch_id:012d}/a={uuid.uuid4().hex}")
