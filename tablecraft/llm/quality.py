"""A text quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each
text.  Partitions sum their share of the normal equations, the sums are added up in
Spark, and one small ridge system gives the weights.  Isotonic regression on binned
scores of the training rows then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, read_table, stored
from tablecraft.llm.words import find_words, text_slices

FOURIER_FEATURES = 192
RIDGE = 1e-4
BINS = 256
KERNEL_WIDTH = 4.0

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_CLASSES = [
    _LETTERS.upper(), _LETTERS, b"0123456789", b".,;:?", b"!", b"#$%&*@^~|<>{}[]\\/+=_", b"\n", bytes(range(128, 256)),
]
_TABLES = np.array([np.isin(np.arange(256), list(c)) for c in _CLASSES])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each whole text; a null counts as empty."""
    out = np.zeros((len(texts), len(_CLASSES) + 7))
    for row, end, data, offsets in text_slices(texts):
        size = np.maximum(np.diff(offsets), 1)
        words = find_words(data, offsets)
        owner, count = words.text_of_word(), np.diff(words.bounds)
        per_word = np.maximum(count, 1)
        length = words.ends - words.starts
        again = np.zeros(len(owner), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        _, first = np.unique(words.hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        block = out[row:end]
        for i, table in enumerate(_TABLES):
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            block[:, i] = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
        block[:, -7] = np.log1p(count)
        block[:, -6] = np.minimum(np.diff(offsets) / per_word, 50)
        for i, chosen in enumerate([length <= 3, again, first, length == 1, length > 12], -5):
            block[:, i] = np.bincount(owner[chosen], minlength=end - row) / per_word
    return out


@dataclass
class QualityModel:
    """Everything that scoring needs; a few thousand numbers at any corpus size."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1, never falling as the ridge score rises."""
        return np.interp(self.raw(statistics), self.knots, self.levels)


def fourier_features(points: np.ndarray) -> np.ndarray:
    """Random features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(20)
    directions = rng.normal(size=(points.shape[1], FOURIER_FEATURES)) / KERNEL_WIDTH
    waves = np.cos(points @ directions + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)) * np.sqrt(2 / FOURIER_FEATURES)
    return np.column_stack([waves, np.ones(len(points))])


def pooled(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence in weighted least squares."""
    blocks: list[list[float]] = []
    for level, weight in zip(levels.tolist(), weights.tolist(), strict=True):
        blocks.append([level, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit(training: DataFrame) -> QualityModel | None:
    """Fit on rows of `statistics` (array) and `label` (0 or 1); None without rows."""
    width = len(_CLASSES) + 7
    at = [F.get("statistics", F.lit(i)) for i in range(width)]
    moments = training.agg(F.count("*"), *[f(c) for c in at for f in (F.avg, F.stddev_pop)]).first()
    total = moments[0]
    if not total:
        return None
    centre, scale = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            waves = fourier_features((_points(batch) - centre) / scale)
            system += waves.T @ np.column_stack([waves, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(system))), pa.array(list(system))], names=["line", "sums"])

    def added(table: pa.Table) -> pa.Table:
        parts = np.stack(table.column("sums").to_numpy())
        return pa.table({"line": table.column("line").slice(0, 1), "sums": pa.array([parts.sum(axis=0)])})

    kind = "line long, sums array<double>"
    lines = training.mapInArrow(sums, kind).groupBy("line").applyInArrow(added, kind).orderBy("line").collect()
    system = np.array([line.sums for line in lines])
    weights = np.linalg.solve(system[:, :-1] + RIDGE * total * np.eye(len(system)), system[:, -1])
    model = QualityModel(centre, scale, weights, np.zeros(1), np.zeros(1))

    def binned(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"bin": pa.array(np.clip(np.floor(model.raw(_points(batch)) * BINS), -BINS, 2 * BINS).astype(np.int64))}

    bins = add_columns(training, binned, {"bin": "long"}, drop=("statistics",)).groupBy("bin").agg(F.count("*").alias("n"), F.avg("label").alias("level")).orderBy("bin").collect()
    model.knots = (np.array([b.bin for b in bins]) + 0.5) / BINS
    model.levels = pooled(np.array([b.level for b in bins]), np.array([b.n for b in bins]))
    return model


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn `quality` of the labelled documents that are not held out; rows without a label of 0 or 1 are left out."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"statistics": pa.array(list(text_statistics(batch.column("text"))), pa.list_(pa.float64()))}

    statistics = add_columns(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text"), compute, {"statistics": "array<double>"}, drop=("text",))
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit(stored(statistics.join(known, "doc_id").drop("doc_id")))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add `score`, the probability that a text is good, to every row.

    Null texts are scored as empty ones.  Without a model every score is 0.5.  A column
    `score` is replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = model.score(text_statistics(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
        return {"score": pa.array(scores)}

    return add_columns(docs, compute, {"score": "double"})


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_on_documents(docs, read_table(spark, sf_dir, "labels"))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
