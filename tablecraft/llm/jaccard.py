"""Groups of documents that share most of their word n-grams.

A token-group matrix join.  Each document is a set of hashed n-grams.

* Equal sets are joined first, so exact copies cost one set.
* Candidates come from set parts: two sets that link differ in so few n-grams that,
  dealt into enough parts by hash, at least one part is the same in both.  Documents
  meet on hashes of whole parts, so a passage shared by many documents brings none
  together, and no link is missed.
* Documents that meet are grouped under the smallest id that each meets, in as many
  groups as their size asks for, and compared with that leader and with each other.
  This settles most of a large cluster of near copies with one copy of each text.
* What is left are documents that meet others without being tied to them yet.  A group
  keeps the union of its n-grams as a bitmap of hashed columns.  Such a document opens
  another group only if they meet on one of its rarer parts, as any link does, and if its
  overlap with that union could reach the threshold.
* Only labels leave a group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, identified, likely, read_table, stored
from tablecraft.llm.components import components
from tablecraft.llm.words import LOWER_ASCII, find_words, mix, runs, span_sums, text_slices

LEVEL_RATIO = 1.3
GROUP_SHINGLES = 500_000
GROUP_MEMBERS = 1_000
KNOWN_SETS = 1_000_000
MOST_SHARED = 100  # shared parts that a link is asked for at most
_PART, _LEVEL, _CONTENT = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


@dataclass
class Sets:
    """Distinct n-grams of several texts, ascending within each text."""

    grams: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Sets:
    """The set of word n-grams of each text; shorter texts have their whole word sequence as the only one."""
    words = find_words(LOWER_ASCII[data], offsets)
    grams, count = runs(words.hashes, length), np.diff(words.bounds)
    whole = span_sums(words.hashes, words.bounds[:-1], words.bounds[1:])
    sets = []
    for i, (start, n) in enumerate(zip(words.bounds[:-1].tolist(), count.tolist(), strict=True)):
        own = np.sort(grams[start : start + n - length + 1]) if n >= length else whole[i : i + (n > 0)]
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    return Sets(np.concatenate(sets) if sets else grams[:0], np.array([len(s) for s in sets], np.int64))


@cache
def size_levels(percent: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size classes up to sets of `most` n-grams: their largest size, number of parts, and parts that may be empty.

    Linked sets of at most h n-grams each differ in at most 2h(100-p)/(100+p); with one
    part more than that, one part agrees.  The spare parts keep this true when some
    parts are empty, as those are not worth meeting on; a tenth more makes links share
    several parts, which texts with a common passage seldom do.
    """
    tops, parts, spares = [], [], []
    low = 1
    while not tops or tops[-1] < most:
        top = max(low, int(low * LEVEL_RATIO))
        differ = 2 * top * (100 - percent) // (100 + percent)
        empty = (differ + 1) * np.exp(-low / (differ + 1))
        spare = int(np.ceil(empty + 4 * np.sqrt(empty))) + differ // 10 if differ else 0
        tops.append(top)
        parts.append(differ + 1 + spare if differ else 0)
        spares.append(spare)
        low = top + 1
    return np.array(tops), np.array(parts), np.array(spares)


def part_hashes(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all parts on which a set may meet others, the number of the set, and how many parts a link shares.

    At least one part more than the spare ones agrees in linked sets; of these, only parts
    that are empty in the set itself can be missing here.
    """
    largest = sets.sizes * 100 // percent  # of the sets that may link with each
    tops, parts, spares = size_levels(percent, 1 << int(largest.max(initial=1)).bit_length())
    own, last = np.searchsorted(tops, sets.sizes), np.searchsorted(tops, largest)
    hashes, owners, least = [], [], []
    for step in range(int((last - own).max(initial=0)) + 1):
        level = np.minimum(own + step, last)
        texts = np.flatnonzero((own + step <= last) & (sets.sizes > 0) & (parts[level] > 0))
        if not len(texts):
            continue
        number, sizes = parts[level[texts]], sets.sizes[texts]
        first = np.cumsum(number) - number
        grams = sets.grams[np.repeat(sets.starts[texts] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        place = np.repeat(first, sizes) + ((mix(grams) >> np.uint64(32)).astype(np.int64) % np.repeat(number, sizes))
        content = np.zeros(number.sum(), np.uint64)
        np.add.at(content, place, mix(grams ^ _CONTENT))
        text = np.repeat(np.arange(len(texts)), number)
        empty = np.bincount(place, minlength=len(content)) == 0
        over = spares[level[texts]] - np.bincount(text[empty], minlength=len(texts))
        many = over < 0
        part = (np.arange(len(content)) - first[text]).astype(np.uint64)
        keep = ~empty | many[text]
        hashes.append(mix(content + part * _PART + level[texts][text].astype(np.uint64) * _LEVEL)[keep])
        owners.append(texts[text][keep])
        least.append(np.clip(over + 1, 1, MOST_SHARED)[text][keep])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(least)


def linked(queries: Sets, group: Sets, percent: int) -> np.ndarray:
    """Which queries link with which members of a group; only groups whose union can reach the threshold are opened."""
    links = np.zeros((len(queries.sizes), len(group.sizes)), bool)
    union, column = np.unique(group.grams, return_inverse=True)
    for i, (start, size) in enumerate(zip(queries.starts.tolist(), queries.sizes.tolist(), strict=True)):
        own = queries.grams[start : start + size]
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if 100 * len(at) >= percent * size:
            row = np.zeros(len(union), np.int32)
            row[at] = 1
            common = np.add.reduceat(row[column], group.starts)
            links[i] = 100 * common >= percent * (size + group.sizes - common)
    return links


def bitmaps(sets: Sets) -> pa.ListArray:
    """The hashed columns of each set, in 64-bit words; two to four columns for each n-gram."""
    columns = 64 << np.ceil(np.log2(np.maximum(sets.sizes / 32, 1))).astype(np.int64)
    ends = np.cumsum(columns)
    bits = np.zeros(ends[-1] if len(ends) else 0, bool)
    bits[np.repeat(ends - columns, sets.sizes) + (sets.grams % np.repeat(columns, sets.sizes).astype(np.uint64)).astype(np.int64)] = True
    words = np.packbits(bits, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends // 64), pa.int32()), pa.array(words))


def _unions(members: DataFrame) -> DataFrame:
    """The bitmap union of each group, as wide as its narrowest member."""
    width = members.groupBy("group").agg(F.min(F.size("bitmap")).alias("width"))
    words = members.select("group", F.posexplode("bitmap").alias("at", "word")).join(width, "group")
    words = words.groupBy("group", (F.col("at") % F.col("width")).alias("at")).agg(F.bit_or("word").alias("word"))
    return words.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")).select(F.col("group").alias("other"), F.col("words.word").alias("union"))


def _may_open(percent: int):
    """Whether so few columns of a query are missing from a group's union that a member could link with it."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        opens = []
        for own, union, size in zip(batch.column("bitmap"), batch.column("union"), batch.column("n_shingles").to_pylist(), strict=True):
            own, union = own.values.to_numpy(), union.values.to_numpy()
            width = min(len(own), len(union))
            own, union = (np.bitwise_or.reduce(x.reshape(-1, width), axis=0) for x in (own, union))
            opens.append(100 * int(np.bitwise_count((own & ~union).view(np.uint64)).sum()) <= (100 - percent) * size)
        return {"opens": pa.array(opens, pa.bool_())}

    return compute


def _labels(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of one comparison."""
    left, right = left.copy(), right.copy()
    while True:
        new_left = np.minimum(left, np.where(links, right, np.iinfo(np.int64).max).min(axis=1))
        new_right = np.minimum(right, np.where(links, new_left[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def set_codes(sets: Sets, salt: np.uint64) -> np.ndarray:
    """A 64-bit code of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.grams ^ salt))])
    return (sums[sets.starts + sets.sizes] - sums[sets.starts]).view(np.int64)


def _all_sets(texts: pa.Array, length: int) -> Sets:
    found = [shingle_sets(data, offsets, length) for _, _, data, offsets in text_slices(texts)]
    return Sets(np.concatenate([s.grams for s in found]), np.concatenate([s.sizes for s in found]))


def _compare(length: int, percent: int):
    """Label each member and visitor of a group with the smallest id that it reaches there."""

    def run(table: pa.Table) -> pa.Table:
        sides = [table.filter(pa.compute.invert(table.column("visitor"))), table.filter(table.column("visitor"))]
        ids, sets = [], []
        for side in sides:
            found = _all_sets(side.column("text"), length) if len(side) else Sets(np.zeros(0, np.uint64), np.zeros(0, np.int64))
            ids.append(side.column("id").to_numpy()[found.sizes > 0])  # an id that met others may also have a text without words
            sets.append(Sets(found.grams, found.sizes[found.sizes > 0]))
        if len(ids[1]):
            labels = np.concatenate(_labels(linked(sets[0], sets[1], percent), *ids))
        else:
            labels, _ = _labels(linked(sets[0], sets[0], percent), ids[0], ids[0])
        ids = np.concatenate(ids)
        return pa.table({"high": ids[ids > labels], "low": labels[ids > labels]})

    return run


def _divided(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Deal the rows of each key into parts of bounded size; `number` names the part."""
    n = F.greatest(F.sum("weight") / GROUP_SHINGLES, F.count("*") / GROUP_MEMBERS)
    parts = rows.groupBy(key).agg(F.ceil(n).alias("parts"))
    return rows.join(parts, key).withColumn(number, F.pmod(F.xxhash64("id"), "parts")).drop("parts")


def rarest_parts(rows: DataFrame) -> DataFrame:
    """Rows of the parts on which a document looks for other groups: those that the fewest groups hold.

    A link shares at least `least` of a document's parts, so it shares one of all but the
    `least - 1` most common ones.  A document with fewer parts than `least` has no link left.
    """
    own = Window.partitionBy("id", "least")
    ranked = rows.withColumn("parts", F.count("*").over(own)).withColumn("place", F.row_number().over(own.orderBy("groups", "part")))
    return ranked.where("place <= parts - least + 1").drop("parts", "place")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of `length`-word n-grams have a Jaccard similarity of `percent` per cent or more.

    Words are runs of anything but blanks, with A to Z lower-cased.  Returns doc_id,
    `n_shingles` and `component_id`, the smallest id reachable over links.  A text without
    words, or null, links with nothing.  Rows that share an id are one document with
    several texts; rows without an id are left out.
    """
    slim = identified(docs).select(F.col("doc_id").cast("long").alias("id"), "text")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, length)
                codes = [pa.array(set_codes(sets, salt)) for salt in (_PART, _LEVEL)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, end - row), pa.array(sets.sizes), *codes, bitmaps(sets)], names=["id", "n_shingles", "code", "check", "bitmap"])

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()  # a set's copies in the same task add nothing
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, length)
                codes = set_codes(sets, _PART)
                new = np.array([code not in known and not known.add(code) for code in codes.tolist()], bool)
                sets = Sets(sets.grams[np.repeat(new, sets.sizes)], sets.sizes[new])
                part, owner, least = part_hashes(sets, percent)
                columns = [pa.array(part.view(np.int64)), pa.array(codes[new][owner]), pa.array(least.astype(np.int8))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "code", "least"])
            if len(known) > KNOWN_SETS:
                known.clear()

    rows = stored(slim.mapInArrow(prints, "id long, n_shingles long, code long, check long, bitmap array<long>"))
    equal = rows.where("n_shingles > 0").groupBy("n_shingles", "code", "check").agg(F.min("id").alias("low"))
    copies = rows.join(equal, ["n_shingles", "code", "check"]).where("id > low").select(F.col("id").alias("high"), "low")

    # one shuffle of the parts serves to drop copies, to count and to keep what several sets share
    parts = slim.mapInArrow(meetings, "part long, code long, least byte").repartition("part").distinct()
    shared = parts.withColumn("n", F.count("*").over(Window.partitionBy("part"))).where("n > 1")
    met = stored(shared.join(equal.select("code", F.col("low").alias("id"), "n_shingles"), "code").select("part", "id", "n_shingles", "least").distinct())

    least = met.groupBy("part").agg(F.min("id").alias("leader"))
    led = met.join(least, "part").groupBy("id").agg(F.min("leader").alias("leader"), F.max("n_shingles").alias("weight"))
    groups = stored(_divided(led, "leader", "division").select("id", "weight", "leader", F.xxhash64("leader", "division").alias("group")))
    at_home = stored(groups.select("group", "id").unionByName(groups.select("group", F.col("leader").alias("id"))).distinct())
    compare = _compare(length, percent)
    near = stored(likely(slim, at_home, "id").join(at_home, "id").withColumn("visitor", F.lit(False)).groupBy("group").applyInArrow(compare, "high long, low long"))

    tied = components(near)
    seen = met.select("part", "id", "least").join(groups.join(tied.withColumnRenamed("node", "id"), "id", "left"), "id").withColumn("tie", F.coalesce("component", "id"))
    mixed = seen.groupBy("part").agg(F.min("tie").alias("first"), F.max("tie").alias("last"), F.count_distinct("group").alias("groups")).where("first < last and groups > 1")
    seen = seen.join(mixed, "part").select("part", "id", "least", "group", "weight", "tie", "first", "groups")
    others = seen.groupBy("part", F.col("group").alias("other")).agg(F.min("tie").alias("lowest"))
    shares = rarest_parts(seen.where("tie > first")).join(others, "part").where("tie > lowest and group != other")
    queries = stored(shares.select("id", "weight", "other").distinct())
    members = groups.join(queries.select(F.col("other").alias("group")).distinct(), "group").join(rows.select("id", "bitmap"), "id")
    asked = queries.join(rows.select("id", "n_shingles", "bitmap"), "id").join(_unions(members), "other")
    asked = add_columns(asked, _may_open(percent), {"opens": "boolean"}, drop=("bitmap", "union", "n_shingles")).where("opens")
    visits = stored(_divided(asked.select("id", "weight", "other").distinct(), "other", "division").select("id", "other", "division"))
    hosts = visits.select("other", "division").distinct().join(groups.select(F.col("group").alias("other"), "id"), "other")
    both = stored(visits.withColumn("visitor", F.lit(True)).unionByName(hosts.withColumn("visitor", F.lit(False))))
    far = likely(slim, both, "id").join(both, "id").groupBy("other", "division").applyInArrow(compare, "high long, low long")

    reached = components(copies.unionByName(tied.select(F.col("node").alias("high"), F.col("component").alias("low"))).unionByName(far))
    out = rows.join(reached.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def with_similarity(pairs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Add `similar`: whether the columns `text` and `other` link as in `similar_documents`."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        similar = []
        for pair in zip(batch.column("text").to_pylist(), batch.column("other").to_pylist(), strict=True):
            sets = _all_sets(pa.array(pair, pa.string()), length)
            common = len(np.intersect1d(sets.grams[: sets.sizes[0]], sets.grams[sets.sizes[0] :], assume_unique=True))
            similar.append(common > 0 and 100 * common >= percent * (len(sets.grams) - common))
        return {"similar": pa.array(similar, pa.bool_())}

    return add_columns(pairs, compute, {"similar": "boolean"})


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word n-grams, over any chain of links."""
    return similar_documents(read_table(spark, sf_dir, "documents"), length=3, percent=90)
