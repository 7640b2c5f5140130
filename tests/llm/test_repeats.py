"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tablecraft.llm.repeats import remove_repeats, repeated_passages


def expected(rows, length):
    """Word counts and kept words by looking up every window in every document."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][s : s + length]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - length + 1):
            if first[tuple(own[s : s + length])] < i:
                gone.update(range(s, s + length))
        out[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    return out


def made_up_rows(seed):
    """Invented texts that share passages of many lengths, with blanks of several kinds and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"w{i}" for i in range(60)]
    source = [rng.choice(vocabulary) for _ in range(400)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "w1"), (1004, "w1 " * 40), (1005, "w1 " * 40)]
    for i in range(80):
        parts = []
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(380)
            parts += source[at : at + rng.randint(1, 40)] + [rng.choice(vocabulary) for _ in range(rng.randint(0, 9))]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "  ", "\x0b", "  "]) for w in parts)))
    return rows


@pytest.mark.parametrize("length", [7, 13])
def test_removed_words_equal_direct_search(spark, length):
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, seed string")
    got = {r.doc_id: r for r in remove_repeats(docs, length).collect()}
    want = expected(rows, length)
    assert got.keys() == want.keys()
    for i, (n, removed, kept) in want.items():
        assert (got[i].n_words, got[i].n_removed, re.findall(r"[^\x20\x09-\x0D]+", got[i].text)) == (n, removed, kept), i
        assert sum(r.end_word - r.first_word for r in got[i].repeats) == removed
        if not removed:
            assert got[i].text == (dict(rows)[i] or "")
    assert got[0].seed == "x"


def test_digest_on_generated_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = expected(rows, 13)
    for r in repeated_passages(spark, sf0001).collect():
        n, removed, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
