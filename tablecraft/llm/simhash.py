"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into parts, and bits that tend to agree come into the same part.  If
two fingerprints differ in d bits, then for any thresholds that add up to d - parts + 1 they
differ by no more than the threshold in at least one part.  So each fingerprint may choose
its own: it spends more where few others resemble it, by dynamic programming over estimated
numbers of candidates.  It then looks up every part value within the thresholds and
compares whole fingerprints there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import identified, read_table, stored
from tablecraft.llm.components import components

WIDTHS = (22, 21, 21)
MOST_FLIPS = 2
SEED = 42
HOT_KEY = 10_000
BUCKET_ROWS = 200_000
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, length: int = 4) -> int:
    """A bit is set if more than half of the hashes of all word n-grams have it; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.array(list(map(len, words)))
    ends = np.cumsum(sizes + 1) - 1
    length = min(length, len(words))
    spans = zip((ends - sizes)[: len(words) - length + 1].tolist(), ends[length - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def group_bits(together: np.ndarray) -> list[list[int]]:
    """Deal the bits into parts, each with the bits that correlate most with its first one.

    `together` counts the fingerprints that have both of two bits, its last row and column all.
    """
    share = together / max(together[-1, -1], 1)
    alone = share[-1, :-1]
    spread = np.sqrt(alone * (1 - alone))
    scale = np.outer(spread, spread)
    link = np.abs(np.divide(share[:-1, :-1] - np.outer(alone, alone), scale, out=np.zeros_like(scale), where=scale > 0))
    left, parts = set(range(64)), []
    for width in WIDTHS:
        first = max(left, key=lambda i: (sum(link[i, j] for j in left), -i))
        part = sorted(left, key=lambda i: (i != first, -link[first, i], i))[:width]
        left -= set(part)
        parts.append(sorted(part))
    return parts


def part_values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, moved together."""
    value = np.zeros(len(prints), np.int64)
    for place, bit in enumerate(bits):
        value |= ((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return value


def within(histogram: np.ndarray) -> np.ndarray:
    """For 0 to MOST_FLIPS flipped bits, how many entries lie exactly so far from each value."""
    near = np.zeros((MOST_FLIPS + 1, len(histogram)))
    near[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        near[1:] += near[:-1][:, values ^ (1 << bit)]
    return near


def choose_thresholds(costs: np.ndarray, total: int) -> np.ndarray:
    """The cheapest thresholds that add up to `total`, for each fingerprint.

    `costs[p, t]` holds the cost of threshold t - 1 in part p; a threshold of -1 skips it.
    """
    parts, choices, n = costs.shape
    budget = total + parts  # in steps above -1
    best = np.full((budget + 1, n), np.inf)
    best[0] = 0
    taken = []
    for p in range(parts):
        options = np.full((choices, budget + 1, n), np.inf)
        for t in range(min(choices, budget + 1)):
            options[t, t:] = best[: budget + 1 - t] + costs[p, t]
        taken.append(options.argmin(axis=0))
        best = options.min(axis=0)
    left, chosen = np.full(n, budget), np.zeros((parts, n), np.int64)
    for p in reversed(range(parts)):
        chosen[p] = taken[p][left, np.arange(n)]
        left -= chosen[p]
    return chosen - 1


def tie(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest that it reaches."""
    nodes, place = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = place[: len(high)], place[len(high) :]
    label = np.arange(len(nodes))
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            moved = label < np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def _compare(distance: int):
    """Compare each probe of a bucket with the fingerprints that have its part value."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        probe = table.column("probe").to_numpy()
        key, prints, ids = (table.column(c).to_numpy() for c in ("key", "print", "id"))
        own_key, own, own_id = key[~probe], prints[~probe], ids[~probe]
        key, prints, ids = key[probe], prints[probe], ids[probe]
        first = np.searchsorted(own_key, key)
        number = np.searchsorted(own_key, key, side="right") - first
        ends = np.cumsum(number)
        high, low, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < len(key):
            done = ends[at - 1] if at else 0
            end = max(int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")), at + 1)
            n = number[at:end]
            asker = np.repeat(np.arange(at, end), n)
            found = np.repeat(first[at:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            near = (np.bitwise_count((prints[asker] ^ own[found]).view(np.uint64)) <= distance) & (ids[asker] != own_id[found])
            a, b = ids[asker[near]], own_id[found[near]]
            high, low = tie(np.concatenate([high, np.maximum(a, b)]), np.concatenate([low, np.minimum(a, b)]))
            at = end
        return pa.table({"high": high, "low": low})

    return run


def _bits_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of every two bits; the last row and column stand for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column("print").to_numpy()).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.column_stack([np.unpackbits(raw, axis=1, bitorder="little"), np.ones(len(raw), np.uint8)]).astype(np.float64)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(65 * 65)), pa.array(total.astype(np.int64).ravel())], names=["pair", "n"])

    together = np.zeros(65 * 65)
    for row in prints.select("print").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        together[row.pair] = row.n
    return together.reshape(65, 65)


def _halves(parts: list[list[int]]) -> list[list[int]]:
    return [half for bits in parts for half in (bits[: len(bits) // 2], bits[len(bits) // 2 :])]


def _neighbourhoods(prints: DataFrame, parts: list[list[int]]) -> list[np.ndarray]:
    """For each half of a part and each of its values, the share of fingerprints 0, 1 and 2 bits away."""
    halves = _halves(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(1 << len(bits), np.int64) for bits in halves]
        for batch in batches:
            own = batch.column("print").to_numpy().view(np.uint64)
            for total, bits in zip(totals, halves, strict=True):
                total += np.bincount(part_values(own, bits), minlength=len(total))
        for i, total in enumerate(totals):
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), i)), pa.array(some), pa.array(total[some])], names=["half", "value", "n"])

    histograms = [np.zeros(1 << len(bits)) for bits in halves]
    for row in prints.select("print").mapInArrow(run, "half long, value long, n long").groupBy("half", "value").agg(F.sum("n").alias("n")).collect():
        histograms[row.half][row.value] = row.n
    return [within(h / max(h.sum(), 1)) for h in histograms]


def _probes(prints: DataFrame, parts: list[list[int]], count: int, distance: int) -> DataFrame:
    """Every part value at which each fingerprint looks for others."""
    near, halves = _neighbourhoods(prints, parts), _halves(parts)
    flips = [[np.array([sum(1 << b for b in c) for c in combinations(range(len(bits)), k)], np.int64) for k in range(distance + 1)] for bits in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                rows = batch.slice(start, 4096)
                own, ids = rows.column("print").to_numpy(), rows.column("id").to_numpy()
                shares = [table[:, part_values(own.view(np.uint64), bits)] for table, bits in zip(near, halves, strict=True)]
                most = MOST_FLIPS if distance - len(parts) + 1 <= MOST_FLIPS * len(parts) else distance
                costs = np.zeros((len(parts), most + 2, len(own)))
                for p in range(len(parts)):
                    for t in range(most + 1):
                        apart = sum(shares[2 * p][a] * shares[2 * p + 1][t - a] for a in range(t + 1) if max(a, t - a) <= MOST_FLIPS)
                        costs[p, t + 1] = costs[p, t] + count * apart + len(flips[p][t])
                chosen = choose_thresholds(costs, distance - len(parts) + 1)
                for p, bits in enumerate(parts):
                    value = part_values(own.view(np.uint64), bits)
                    for t in range(most + 1):
                        some = np.flatnonzero(chosen[p] >= t)
                        key = (value[some, None] ^ flips[p][t]).ravel() * len(parts) + p
                        repeat = np.repeat(some, len(flips[p][t]))
                        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[repeat]), pa.array(ids[repeat])], names=["key", "print", "id"])

    return prints.mapInArrow(run, "key long, print long, id long")


def _homes(prints: DataFrame, parts: list[list[int]]) -> DataFrame:
    """Every fingerprint under each of its own part values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy().view(np.uint64)
            for p, bits in enumerate(parts):
                yield pa.RecordBatch.from_arrays([pa.array(part_values(own, bits) * len(parts) + p), batch.column("print"), batch.column("id")], names=["key", "print", "id"])

    return prints.mapInArrow(run, "key long, print long, id long")


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between fingerprints (`print`, `id`) that differ in at most `distance` bits.

    `distance` is at least 2.  Returned are links `high` to `low` that join the same ids as all links would.
    """
    count = prints.count()
    parts = group_bits(_bits_together(prints))
    homes, probes = stored(_homes(prints, parts)), stored(_probes(prints, parts, count, distance))
    hot = stored(homes.groupBy("key").agg(F.ceil(F.count("*") / HOT_KEY).alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    homes = homes.join(hot, "key", "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    probes = probes.join(hot, "key", "left").withColumn("share", F.pmod(F.xxhash64("id"), shares))
    both = homes.withColumn("probe", F.lit(False)).unionByName(probes.withColumn("probe", F.lit(True)))
    buckets = 1 + 50 * count // BUCKET_ROWS
    both = both.select("key", "print", "id", "probe", F.pmod(F.xxhash64("key", "share"), F.lit(buckets)).alias("bucket"))
    return both.groupBy("bucket").applyInArrow(_compare(distance), "high long, low long")


def near_duplicates(docs: DataFrame, length: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most `distance` bits, over any chain of links.

    Words are runs of anything but blanks, with A to Z lower-cased; fingerprints count
    repeated `length`-word n-grams each time.  Returns doc_id, `fingerprint` (16 hex digits)
    and `component_id`, the smallest id reachable.  A text without words, or null, has the
    fingerprint 0 and is linked like any other.  Rows without an id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), length) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "print"])

    rows = stored(identified(docs).select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(run, "id long, print long"))
    distinct = stored(rows.groupBy("print").agg(F.min("id").alias("id")))
    # one id may have several texts
    several = rows.join(distinct.withColumnRenamed("id", "low"), "print").where("id > low").select(F.col("id").alias("high"), "low")
    reached = components(near_fingerprints(distinct, distance).unionByName(several))
    out = rows.join(reached.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.coalesce("component", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose fingerprints differ in at most four bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
