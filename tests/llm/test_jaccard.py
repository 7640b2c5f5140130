"""The n-gram join against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablecraft.llm import jaccard
from tablecraft.llm.components import components
from tablecraft.llm.jaccard import rarest_parts, similar_document_groups, similar_documents


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def expected(rows, length, percent):
    sets = [(i, shingles(t, length)) for i, t in sorted(rows)]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= percent * (len(a) + len(b) - common):
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def got(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def near_copies(seed):
    """Invented texts: long and short originals, each with copies that have a few words changed."""
    rng = random.Random(seed)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(300)]
    rows = [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two"), (905, "one  two")]
    for size in (6, 12, 20, 35, 60, 90, 200, 500):
        base = rng.choices(words, k=size)
        for _ in range(22):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy = copy[: rng.randint(len(copy) * 8 // 10, len(copy))]
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_text_copies_of_a_large_cluster(spark, monkeypatch):
    """Twice the near copies may cost twice the text copies, not four times."""
    monkeypatch.setattr("tablecraft.llm.jaccard.GROUP_SHINGLES", 2_000)
    compared, plain = [], jaccard._compare

    def counting(length, percent):
        run, counter = plain(length, percent), spark.sparkContext.accumulator(0)
        compared.append(counter)

        def counted(table):
            counter.add(len(table))
            return run(table)

        return counted

    monkeypatch.setattr("tablecraft.llm.jaccard._compare", counting)
    rng, words = random.Random(4), [f"w{k}" for k in range(200)]
    for n in (200, 400):
        rows = [(i, " ".join([f"x{i}" if rng.random() < 0.01 else w for w in words])) for i in range(n)]
        assert {c for _, c in got(similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))).values()} == {c for _, c in expected(rows, 5, 80).values()}
    assert 200 <= compared[0].value
    assert compared[1].value < 3 * compared[0].value, [c.value for c in compared]


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_all_pairs(spark, length, percent, monkeypatch):
    rows = near_copies(length)
    monkeypatch.setattr("tablecraft.llm.jaccard.GROUP_SHINGLES", 900)  # several groups for each text
    docs = spark.createDataFrame([(i, t, "g") for i, t in rows], "doc_id long, text string, part string")
    assert got(similar_documents(docs, length, percent)) == expected(rows, length, percent)


def test_generated_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = expected(rows, 3, 90)
    assert got(similar_document_groups(spark, sf001)) == want
    assert len({c for _, c in want.values()}) < len(want)


def test_components_of_chains(spark):
    rng = np.random.default_rng(2)
    names = rng.permutation(400)
    pairs = [tuple(sorted((int(names[i]), int(names[i + 1])), reverse=True)) for i in range(399) if i % 100 != 99]
    result = {r.node: r.component for r in components(spark.createDataFrame(pairs, "high long, low long")).collect()}
    for start in range(0, 400, 100):
        chain = [int(x) for x in names[start : start + 100]]
        assert all(result.get(x, x) == min(chain) for x in chain)


@pytest.mark.parametrize("percent", [60, 30])
def test_texts_of_unlike_length(spark, percent):
    rows = []
    for i, size in enumerate((8, 30, 175, 400)):
        words = [f"w{i}x{k}" for k in range(size)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: -(-size * percent // 100)]))]
    assert got(similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), length=1, percent=percent)) == expected(rows, 1, percent)


def test_id_with_an_empty_text_too(spark):
    words = [f"w{k}" for k in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, ""), (1, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("n_shingles > 0")
    assert got(found) == {1: (96, 1), 2: (97, 1)}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_look_for_groups_on_their_rarer_parts(spark):
    rows = [(1, 3, part, part) for part in range(5)] + [(2, 3, part, part) for part in range(2)]
    kept = rarest_parts(spark.createDataFrame(rows, "id long, least int, part long, groups long"))
    assert sorted((r["id"], r["part"]) for r in kept.collect()) == [(1, 0), (1, 1), (1, 2)]
