"""Spelling variants: words that differ from another by one letter, and the form that each stands for.

Two words that are one edit apart share the first or the last half of their letters, so
words meet in groups of equal halves.  Within a group, tiles of words are compared all at
once as matrices of code points: the common prefix and suffix of two such words reach the
longer one's length less one.  Only a count and the most frequent match leave a tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.batches import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
TILE_WORDS = 1_000
HELD_WORDS = 200_000

_LOWER = {code: code + 32 for code in range(65, 91)}


def count_words(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """Occurrences `n` of every word of `least_letters` letters or more, with A to Z lower-cased."""

    def batch_of(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for word, n in Counter(LETTERS.findall(text.as_py() or "")).items():
                    if len(word) >= least_letters:
                        found[word.translate(_LOWER)] += n
                if len(found) > HELD_WORDS:
                    yield batch_of(found)
                    found = Counter()
        yield batch_of(found)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[bytes], pad: int) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(word.ljust(width, bytes([pad])) for word in words), np.uint8).reshape(len(words), width)


def common_start(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each left word with each right one."""
    a, b = _matrix(left, 0), _matrix(right, 1)
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for i in range(min(a.shape[1], b.shape[1])):
        same &= a[:, i, None] == b[None, :, i]
        if not same.any():
            break
        length += same
    return length


def one_edit_apart(left: list[bytes], right: list[bytes], longest: int, half: int | None) -> np.ndarray:
    """Which words are one edit apart and `longest` letters long, the longer one.

    Pairs that share their first `half` letters are left out, as they meet elsewhere.
    """
    start = common_start(left, right)
    end = common_start([word[::-1] for word in left], [word[::-1] for word in right])
    a, b = np.array(list(map(len, left)))[:, None], np.array(list(map(len, right)))[None, :]
    near = (start + end >= longest - 1) & (np.maximum(a, b) == longest) & (abs(a - b) <= 1) & ~((start == a) & (a == b))
    return near if half is None else near & (start < half)


def _compare(table: pa.Table) -> pa.Table:
    """Number of near words, and the first by falling count, of each word of a tile."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    longest, first_half, low, high = (table.column(c)[0].as_py() for c in ("longest", "first_half", "low", "high"))
    block = table.column("block").to_numpy()
    sides = [table.filter(pa.array(block == b)) for b in (low, high)]
    out: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    if all(map(len, sides)):
        words = [side.column("word").to_pylist() for side in sides]
        near = one_edit_apart(*([w.encode("latin-1") for w in side] for side in words), longest, None if first_half else longest // 2)
        for own, other, links in ((0, 1, near), (1, 0, near.T))[: 1 + (low != high)]:
            counts, n = links.sum(axis=1), sides[other].column("n").to_numpy()
            for i in np.flatnonzero(counts):
                best = int(links[i].argmax())
                for name, value in zip(out, (words[own][i], int(counts[i]), words[other][best], int(n[best])), strict=True):
                    out[name].append(value)
    return pa.table([pa.array(out[c], t) for c, t in zip(out, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], names=list(out))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: their number, and the one with the largest `n` (ties: first in code-point order)."""
    size, keys = F.char_length("word"), []
    for more in (0, 1):  # the longer word of a pair has as many letters, or one more
        longest = size + more
        half = F.floor(longest / 2).cast("int")
        keys.append(F.struct(longest.alias("longest"), F.lit(True).alias("first_half"), F.substr("word", F.lit(1), half).alias("letters")))
        keys.append(F.struct(longest.alias("longest"), F.lit(False).alias("first_half"), F.substr("word", size - (longest - half) + 1).alias("letters")))
    met = stored(words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*"))
    key = ["longest", "first_half", "letters"]
    groups = met.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1").withColumn("blocks", F.ceil(F.col("members") / TILE_WORDS).cast("int"))
    dealt = met.join(groups, key).withColumn("block", F.pmod(F.hash("word"), "blocks"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = tiles.select(*key, "low", "high", "block", "word", "n").groupBy(*key, "low", "high").applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow `form` from word to word: `root` is the last.  Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Group the words of all texts with the frequent words that they are a slip of.

    Words are runs of Latin letters (A to Z lower-cased) with `least_letters` or more that
    occur `least_count` times.  Two are near if one inserted, deleted or replaced letter
    parts them.  Returns `word`, `form` (its most frequent near word, if that is at least
    twice as frequent), `root` (the last word on the way from form to form, or the word
    itself), `n`, `n_near` and `form_n`.  Null and empty texts have no words; repeated rows
    count each time; other columns play no part.
    """
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count))
    found = words.join(near_words(words), "word", "left")
    clear = F.col("form_n") >= 2 * F.col("n")
    found = stored(found.select("word", F.when(clear, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
