"""The corpus pipeline keeps clean documents and acts on every stage's decisions."""

from __future__ import annotations

import random

import corpus_pipeline


def after_quality(spark, rows):
    """Ids of all packed documents that start at the first token, from rows of id and text that count as good."""
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, "").checkpoint()
    return sorted(r.doc_id for r in docs.where("start = 0").collect())


def test_copies_of_several_lines_leave_nothing(spark):
    rng = random.Random(3)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(10)) for _ in range(12)]  # made-up words
    near = [line + " changed" if i in (4, 6) else line for i, line in enumerate(lines)]
    assert after_quality(spark, [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, "\n".join(near)), (4, "other text")]) == [1, 4]


def test_repeated_rows_are_packed_once(spark):
    assert after_quality(spark, [(1, "one text"), (1, "one text"), (2, "quite another"), (2, "with the same id")]) == [1, 2, 2]


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert docs.where("n_chars != char_length(text)").isEmpty()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] > counts[1] > counts[3] > counts[0] * 0.5
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
