"""Substring de-duplication: long passages that an earlier document already holds.

Seed and extend.  Winnowing picks, for every window of `length` words, the
smallest hash among its `SEED_WORDS`-word runs; two equal windows always pick
the same run, so a shared window never lacks a shared seed.  Neighbouring
windows with one seed form a span.  Documents meet on seeds; a seed found in two
documents or more is extended both ways to its whole span:

* equal spans match in full, so the smallest document id decides for all;
* where one seed has different spans, each distinct span is compared window by
  window, once for all documents that hold it.

Spans that touch join into maximal repeats.  No pair of documents is ever
written, so a passage in a third of all documents costs one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, identified, read_table, stored
from tablecraft.llm.words import Words, find_words, runs, span_sums, text_slices

SEED_WORDS = 5
_SECOND_BASE = 0xA24BAED4963EE407


def _spans(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of windows that share a seed: seed, span hash, first window, number of windows."""
    grams = runs(words.hashes, SEED_WORDS)
    count = len(words.hashes) - length + 1
    if count < 1:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    least = grams[:count].copy()
    for shift in range(1, length - SEED_WORDS + 1):
        np.minimum(least, grams[shift : shift + count], out=least)
    doc = words.text_of_word()
    whole = np.flatnonzero(doc[:count] == doc[length - 1 :])
    new = np.ones(len(whole), bool)
    new[1:] = (least[whole][1:] != least[whole][:-1]) | (np.diff(whole) != 1)
    first = whole[new]
    number = np.diff(np.append(np.flatnonzero(new), len(whole)))
    return least[first] >> np.uint64(24), span_sums(words.hashes, first, first + number + length - 1), first, number


def _seeds(docs: DataFrame, length: int) -> DataFrame:
    """One row for each distinct span of each document: seed, span, doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                seed, span, first, _ = _spans(words, length)
                owner = ids[row + np.searchsorted(words.bounds, first, side="right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(span.view(np.int64)), pa.array(owner)], names=["seed", "span", "id"])

    return docs.mapInArrow(run, "seed long, span long, id long")


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """Every window of the spans listed in `spans`: its place in the span and a 128-bit key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("id").to_numpy(), batch.column("spans")
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                _, span, first, number = _spans(words, length)
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                listed = wanted.slice(row, end - row)
                asked = listed.flatten().to_numpy().view(np.uint64)
                asked_by = np.repeat(np.arange(end - row), np.diff(listed.offsets.to_numpy()))
                # a span counts where its own document asks for it, and once for each document
                found = np.isin(_paired(owner, span), _paired(asked_by, asked))
                chosen = np.flatnonzero(found)
                chosen = chosen[np.unique(_paired(owner[chosen], span[chosen]), return_index=True)[1]]
                sizes = number[chosen]
                step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start = np.repeat(first[chosen], sizes) + step
                left, right = runs(words.hashes, length)[start], runs(words.hashes, length, _SECOND_BASE)[start]
                arrays = [left.view(np.int64), right.view(np.int64), np.repeat(span[chosen], sizes).view(np.int64), step.astype(np.int32), ids[row + np.repeat(owner[chosen], sizes)]]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["left", "right", "span", "step", "id"])

    return docs.mapInArrow(run, "left long, right long, span long, step int, id long")


def _paired(owner: np.ndarray, span: np.ndarray) -> np.ndarray:
    """One key for a document of the slice and a span."""
    return span ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _cut(length: int):
    """Remove the words under repeated windows from each text."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        verdicts = batch.column("verdicts")
        texts, counts, removed, repeats = [], [], [], []
        for row, end, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            _, span, first, number = _spans(words, length)
            bounds = np.searchsorted(first, words.bounds)
            for i in range(end - row):
                low, high = int(words.bounds[i]), int(words.bounds[i + 1])
                text = data[offsets[i] : offsets[i + 1]]
                known = verdicts[row + i].as_py() if verdicts[row + i].is_valid else None
                gone = np.zeros(high - low + 1, np.int64)
                if known:
                    steps = {v["span"]: v["steps"] for v in known}
                    for s, at, n in zip(span[bounds[i] : bounds[i + 1]].view(np.int64).tolist(), (first[bounds[i] : bounds[i + 1]] - low).tolist(), number[bounds[i] : bounds[i + 1]].tolist(), strict=True):
                        if s in steps:
                            for a, b in [(0, n - 1)] if steps[s] is None else [(x, x) for x in steps[s]]:
                                gone[at + a] += 1
                                gone[min(at + b + length, high - low)] -= 1
                lost = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], lost.view(np.int8), [0]])))
                if len(edges):
                    starts = np.append(words.starts[low:high] - offsets[i], len(text))
                    cuts = starts[edges].tolist()
                    raw = text.tobytes()
                    text = b"".join(raw[a:b] for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(raw)], strict=True))
                    texts.append(text.decode())
                else:
                    texts.append(text.tobytes().decode())
                counts.append(high - low)
                removed.append(int(lost.sum()))
                repeats.append([{"first_word": a, "end_word": b} for a, b in edges.reshape(-1, 2).tolist()])
        return {
            "text": pa.array(texts, pa.string()),
            "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "repeats": pa.array(repeats, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))),
        }

    return compute


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Cut from each text all words under a window of `length` words that also starts in a document with a smaller id.

    Words are runs of anything but blanks.  Returns the rows of `docs` with `text`
    shortened, `n_words` and `n_removed` counted on the input, and `repeats`, the
    maximal removed runs as word numbers.  Documents without repeats keep their text
    byte for byte.  A null text counts as empty and comes back empty; texts shorter
    than a window stay; rows that share an id count as one document; rows without an
    id are left out.  Columns of `docs` named like a returned one are replaced.
    """
    docs = identified(docs)
    slim = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    spans = _seeds(slim, length)
    shared = spans.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("seed")
    met = stored(spans.join(shared, "seed"))

    classes = met.groupBy("span").agg(F.min("id").alias("first_id"), F.min("seed").alias("seed"))
    unlike = classes.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    asked = classes.join(unlike, "seed").groupBy(F.col("first_id").alias("key")).agg(F.collect_list("span").alias("spans"))

    packed = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct(*docs.columns).alias("row"))
    windows = _windows(packed.join(asked.hint("shuffle_hash"), "key").select(F.col("key").alias("id"), "row.text", "spans"), length)
    windows = stored(windows)
    earliest = windows.groupBy("left", "right").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    partial = windows.join(earliest, ["left", "right"]).where("low < id").groupBy("span").agg(F.sort_array(F.collect_set("step")).alias("steps"))

    judged = met.join(classes.join(partial, "span", "left").drop("seed"), "span")
    judged = judged.where("first_id < id or steps is not null").select("id", "span", F.when(F.col("first_id") == F.col("id"), F.col("steps")).alias("steps"))
    verdicts = judged.groupBy(F.col("id").alias("key")).agg(F.collect_list(F.struct("span", "steps")).alias("verdicts"))
    joined = packed.join(verdicts.hint("shuffle_hash"), "key", "left").select("row.*", "verdicts")
    return add_columns(joined, _cut(length), {"text": "string", "n_words": "long", "n_removed": "long", "repeats": "array<struct<first_word:long,end_word:long>>"}, drop=("verdicts",))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left in each document once every 13-word window known from an earlier document is cut."""
    done = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
