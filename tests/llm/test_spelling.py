"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablecraft.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = (forms[word], n, len(near), counts[forms[word]] if forms[word] else None)
    out = {}
    for word, (form, *rest) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, *rest)
    return out


def got(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("tile", [5, 1000])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rng = random.Random(tile)
    counts = Counter({"aaaaa": 40, "aaaaaa": 12, "aaaaaaa": 3, "bébébé": 9, "bébébe": 4})  # made-up words
    while len(counts) < 250:
        word = "".join(rng.choices("abcÿ×", k=rng.randint(5, 8)))
        counts[word] = rng.choice([3, 3, 4, 6, 8, 12, 30, 100])
    words = [word.upper() if word.isascii() and i % 2 else word for i, word in enumerate(counts.elements())]
    rng.shuffle(words)
    rows = [(" ".join(words[i::50]) + " tiny rareword", None) for i in range(2)]
    rows += [("1".join(words[i::50]), "x") for i in range(2, 50)] + [(None, "x"), ("", "x"), ("a" * 3_000_000, None)]
    docs = spark.createDataFrame(rows, "text string, word string")
    assert got(spelling.spelling_variants(docs)) == expected(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("a b c",), (None,)], "text string")).count() == 0
