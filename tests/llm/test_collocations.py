"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tablecraft.llm import collocations


def expected(rows, top, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and n >= least and 2 * n >= a for p, n in own.items() if len(phrase) == 2):
                continue
            score, cut = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [3, 20, 2000])
def test_equals_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3_000)
    rng, rows = random.Random(top), [(None, "One two. " * 12), ("en", None), ("de", ""), ("fr", "."), ("xx", "a b c " * 20)]
    words = [f"w{i}" for i in range(25)] + ["É", "The", "é"]  # made-up words
    phrases = [rng.choices(words, k=rng.randint(2, 4)) for _ in range(25)]
    for i in range(150):
        text = [w for _ in range(30) for w in (rng.choice(phrases) if rng.random() < 0.5 else [rng.choice(words) + rng.choice(["", "", ".", "\n", "\t"])])]
        rows.append((rng.choice(["en", "en", "de"]), rng.choice([" ", "  "]).join(text)))
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, lang string, text string, phrase int")
    got = sorted(tuple(r) for r in collocations.collocations(docs, top).collect())
    assert got == expected(rows, top)


def test_generated_documents(spark, sf001):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in collocations.collocations(spark.read.parquet(f"{sf001}/documents.parquet"), 50, 40).collect())
    assert got == expected(rows, 50, 40)
    assert len(got) > 50


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
