"""Block naming against grouping by the whole text."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablecraft.llm.naming import duplicate_groups, exact_duplicates


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


ROWS = [(1, None), (2, ""), (3, "Äb c"), (4, "äb c"), (5, "ÄB C"), (6, "abcabcabc"), (7, "abcabc"), (8, "ABCabcabc"), (9, "abcabcabc" * 9), (10, "abcabcabc" * 9), (11, "abcabcabd" * 9), (12, "\n\r x\U0001f600y"), (13, "\n\r X\U0001f600y"), (14, "İ"), (14, "İ"), (15, "i̇"), (16, "K"), (17, "k")]


@pytest.mark.parametrize("bucket", [F.xxhash64, lambda part: F.xxhash64(part) % 3, lambda part: F.lit(7).cast("long")])
def test_groups_equal_whole_text_groups(spark, bucket):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS] + [(None, "x", 0)], "doc_id long, text string, name int")
    assert sorted(map(tuple, duplicate_groups(docs, block_chars=3, bucket=bucket).collect())) == expected(ROWS)


def test_generated_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_duplicates(spark, sf0001).collect())) == expected(rows)


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
