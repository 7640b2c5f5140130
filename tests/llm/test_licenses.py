"""Licence labels against a direct search for phrases, and changed notices."""

from __future__ import annotations

import re

from tablecraft.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def check(got, rows):
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id]), r.doc_id
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_phrases_and_notices(spark):
    mit = next(t for t, label in NOTICES.items() if label == "mit-text").split()
    rows = [
        (1, None), (2, ""), (3, "... !"), (4, "mit"), (5, "MIT License, MIT-License mit licensed"), (6, "cc by by cc by"), (7, "GNU General Public\nLicense"),
        (8, " ".join(mit)), (9, "x y " + " ".join(mit[:8] + ["kindly"] + mit[8:])), (10, " ".join(mit[:6])), (11, "gnu general public public license"), (12, "écc by ccby mit license"),
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in [*rows, (5, dict(rows)[5])]], "doc_id long, text string, label string")
    got = scan_licenses(docs).collect()
    check(got, [*rows, (5, dict(rows)[5])])
    labels = {r.doc_id: r.labels for r in got}
    assert labels[8] == labels[9] == "mit-text"
    assert labels[10] == ""
    span = next(r.spans for r in got if r.doc_id == 9)[0]
    assert (span.first_word, span.end_word) == (2, 2 + len(mit) + 1)


def test_generated_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(scan_licenses(docs).collect(), [(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
