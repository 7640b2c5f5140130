"""Phrase collocations: the word pairs and triples of each language that stick together.

A best-first branch-and-bound search over phrase prefixes.  One pass counts all words and
pairs.  The count of a pair bounds the score of every triple that starts with it, so only
pairs whose bound reaches the threshold are extended, most promising first, and a second
pass counts triples of those alone.  The threshold falls until the wanted number of
phrases survives above it in each language; no unopened triple can then change the result.

Counting tasks know the open pairs from a bitmap of fixed size.  A pair that passes it by
chance is merely counted for nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import read_table, stored
from tablecraft.llm.words import LOWER_ASCII, hash_spans, mix

BLOCK_BYTES = 1 << 20
TEXTS_AT_ONCE = 250
BITMAP_BITS = 1 << 25
SHARES = 256

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAPS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut text where no phrase can run across."""
    breaks, start = np.flatnonzero(BREAKS[data]), 0
    while start < len(data):
        end = len(data)
        if end - start > BLOCK_BYTES:
            after = np.searchsorted(breaks, start + BLOCK_BYTES)
            if after and breaks[after - 1] > start:
                end = int(breaks[after - 1]) + 1
            elif after < len(breaks):
                end = int(breaks[after]) + 1
        yield data[start:end]
        start = end


def _words(block: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the place of each word among them, and the piece it stands in."""
    inside = np.zeros(len(block) + 2, np.int8)
    inside[1:-1] = ~GAPS[block]
    steps = np.diff(inside)
    starts = np.flatnonzero(steps == 1)
    borders = np.column_stack([starts, np.flatnonzero(steps == -1)]).astype(np.int32).ravel()
    if not len(starts):
        return pa.array([], pa.string()), starts, starts
    spans = pa.StringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(block)))
    coded = spans.take(pa.array(np.arange(0, len(borders) - 1, 2))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.cumsum(BREAKS[block], dtype=np.int32)[starts]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(langs.indices.to_numpy() == code)
            for start in range(0, len(own), TEXTS_AT_ONCE):
                texts = batch.column("text").take(pa.array(own[start : start + TEXTS_AT_ONCE])).drop_null()
                data = np.frombuffer("\n".join(texts.to_pylist()).encode(), np.uint8)
                for block in _blocks(LOWER_ASCII[data]):
                    yield lang, *_words(block)
                pa.default_memory_pool().release_unused()  # the worker shares its executor's memory


def _join(words: pa.Array, *places: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in places), " ")


def _counted(lang: str, phrases: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(n), pa.string()), phrases, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of neighbours; an entry of size 0 holds the number of all words."""
    for lang, words, place, piece in _by_language(batches):
        yield _counted(lang, pa.array([""]), 0, np.array([len(place)]))
        if len(place):
            yield _counted(lang, words, 1, np.bincount(place, minlength=len(words)))
            pairs, n = np.unique((place[:-1] * len(words) + place[1:])[piece[:-1] == piece[1:]], return_counts=True)
            yield _counted(lang, _join(words, *np.divmod(pairs, len(words))), 2, n)


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    words = pa.concat_arrays([words.cast(pa.large_string())])
    offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return hash_spans(data, offsets[:-1], offsets[1:]) ^ np.uint64(zlib.crc32(lang.encode()))


def _marks(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place in a bitmap of each pair of words, from their hashes."""
    return (mix(first * np.uint64(3) + last) % np.uint64(BITMAP_BITS)).astype(np.int64)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Mark all phrases, eight to a byte; built in Spark, half a million words reach the driver at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pc.equal(langs.indices, code))
                at = _marks(_word_hashes(lang, own.column("first")), _word_hashes(lang, own.column("last")))
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], names=["word", "bits"])

    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    found = phrases.select("lang", first.alias("first"), last.alias("last")).mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bitmap.astype("<i8").view(np.uint8)


def _marked(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (bitmap[marks >> 3] >> (marks & 7).astype(np.uint8)) & 1 == 1


def _count_triples(texts: DataFrame, opened: DataFrame, frequent: DataFrame) -> DataFrame:
    """Triples that start with an opened pair and end with a frequent one."""
    opens, common = _bitmap(opened), _bitmap(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, place, piece in _by_language(batches):
            if len(place) < 3:
                continue
            pairs, pair = np.unique(place[:-1] * len(words) + place[1:], return_inverse=True)
            hashes = _word_hashes(lang, words)
            marks = _marks(*(hashes[at] for at in np.divmod(pairs, len(words))))
            at = np.flatnonzero((piece[:-2] == piece[2:]) & _marked(opens, marks)[pair[:-1]] & _marked(common, marks)[pair[1:]])
            triples, n = np.unique(pair[at] * len(words) + place[at + 2], return_counts=True)
            first, last = np.divmod(triples, len(words))
            yield _counted(lang, _join(words, *np.divmod(pairs[first], len(words)), last), 3, n)

    return texts.mapInArrow(run, "lang string, phrase string, size int, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def _scored(phrases: DataFrame, counts: DataFrame, first_words: int) -> DataFrame:
    """Cut phrases after their first words: counts `l` and `r` of both sides, and the score."""
    first = F.substring_index("phrase", " ", first_words)
    parts = phrases.withColumn("first", first).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = "(cast(a as decimal(20, 0)) * a * 1000000) div (cast(l as decimal(20, 0)) * r)"
    return parts.select("lang", "phrase", "a", "l", "r", F.expr(exact).alias("score"))


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """The score that `wanted` pairs of each language reach, 0 if there are fewer."""
    by_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy("lang").orderBy(F.desc("score"))
    reached = by_score.withColumn("above", F.sum("n").over(upwards))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("score"))), F.lit(0)).alias("least"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))  # so that no task ranks a whole language
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = 2000, least_count: int = 10) -> DataFrame:
    """The `top` phrases of two or three words of each language, by how seldom their parts stand apart.

    Words are parted by blanks, phrases don't cross `.,;:!?` or line ends, and A to Z are
    lower-cased.  A phrase needs `least_count` occurrences `a`.  Of its cuts into two parts
    with `l` and `r` occurrences, the lowest score counts: a million times a * a / (l * r),
    rounded down.  A pair goes if a triple around it has half its occurrences or more.  Ties
    go to the larger count, then to the first phrase in byte order.  `n` is the number of
    words of the language.  Texts without a language are taken for `und`; a null text is
    empty; repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = texts.mapInArrow(_count_pairs, "lang string, phrase string, size int, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    counts = stored(counts.where((F.col("n") >= least_count) | (F.col("size") == 0)))
    frequent = counts.where("size = 2").select("lang", "phrase", F.col("n").alias("a"))
    pairs = stored(_scored(frequent, counts, 1))
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)

    wanted = 2 * top
    while True:
        least = stored(_thresholds(pairs, wanted))
        limited = pairs.join(F.broadcast(least), "lang") if least.count() < 10_000 else pairs.join(least, "lang")
        running = limited.where("score >= least")
        # a pair may also be dropped for a triple that begins one word earlier
        begun = running.groupBy("lang", first.alias("joint")).agg(F.min("a").alias("rarest"))
        bounded = limited.withColumn("joint", last).join(begun, ["lang", "joint"], "left")
        opened = bounded.where("(cast(a as decimal(20, 0)) * 1000000) div l >= least or 2 * a >= rarest")
        triples = stored(_count_triples(texts, opened, frequent).where(F.col("a") >= least_count))

        cuts = _scored(triples, counts, 1).withColumn("cut", F.lit(1)).unionByName(_scored(triples, counts, 2).withColumn("cut", F.lit(2)))
        lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("low"))
        lowest = lowest.select("lang", "phrase", "low.a", "low.l", "low.r", "low.score").join(least, "lang")
        inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
        around = triples.select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        alone = running.join(around, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a").drop("longer")
        found = stored(alone.unionByName(lowest.where("score >= least")))

        settled = found.groupBy("lang").agg(F.count("*").alias("n"))
        if least.where("least > 0").join(settled, "lang", "left").where(F.coalesce("n", F.lit(0)) < top).isEmpty():
            break
        wanted *= 8
    words = counts.where("size = 0").select("lang", "n")
    return _best(found.drop("least"), top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
