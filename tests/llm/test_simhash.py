"""SimHash groups against a comparison of every two fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tablecraft.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest id that each id reaches, from pairs of id and fingerprint."""
    label = {i: i for i, _ in prints}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for x, (i, a) in enumerate(prints):
        for j, b in prints[:x]:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return {i: find(i) for i, _ in prints}


def test_documents(spark):
    rng = random.Random(8)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "one two three"), (906, "x " * 1_100_000)]
    for size in (5, 30, 200, 600):
        base = [rng.choice(["The", "of", f"w{rng.randrange(999)}", "Été"]) for _ in range(size)]  # made-up words
        for _ in range(30):
            copy = [w if rng.random() > 0.02 else f"n{rng.randrange(99)}" for w in base]
            rows.append((len(rows), " ".join(copy)))
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    want = groups(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints}
    assert len(set(want.values())) < len(want) - 20


@pytest.mark.parametrize("distance", [2, 4, 7])
def test_links_of_all_distances(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "HOT_KEY", 20)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rng, prints = random.Random(distance), {0: 1, (1 << 64) - 1: 2}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(40):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(0, 2 * distance)):
                flipped ^= 1 << bit
            prints.setdefault(flipped, len(prints) + 1)
    rows = [(int(np.uint64(p).astype(np.int64)), i) for p, i in prints.items()]
    found = simhash.near_fingerprints(spark.createDataFrame(rows, "print long, id long"), distance)
    reached = {r.node: r.component for r in simhash.components(found).collect()}
    assert {i: reached.get(i, i) for i in prints.values()} == groups([(i, p) for p, i in prints.items()], distance)


def test_thresholds_are_cheapest():
    costs = np.random.default_rng(3).random((3, 4, 50))
    chosen = simhash.choose_thresholds(costs, 2)
    assert (chosen.sum(axis=0) == 2).all()
    every = [(a, b, c) for a in range(4) for b in range(4) for c in range(4) if a + b + c == 5]
    best = np.min([costs[0, a] + costs[1, b] + costs[2, c] for a, b, c in every], axis=0)
    assert np.allclose(sum(costs[p, chosen[p] + 1, np.arange(50)] for p in range(3)), best)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
