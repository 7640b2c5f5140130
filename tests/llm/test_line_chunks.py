"""Removal of repeated line blocks against a direct search for repeated pairs of lines."""

from __future__ import annotations

import random

from tablecraft.llm.line_chunks import chunks, deduplicated_lines, remove_repeated_chunks


def with_text(text):
    return [line for line in text.split("\n") if line.strip()]


def expected(rows):
    """Lines with text that are left when every pair of neighbours known from an earlier place goes."""
    seen, out = {}, {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [at for at, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b in zip(full, full[1:], strict=False):
            first = seen.setdefault("\n".join(lines[a : b + 1]), (i, a, b))
            if first[0] != i or first[2] < a:
                gone |= {a, b}
        out[i] = [lines[at] for at in full if at not in gone]
    return out


def test_equals_direct_count(spark):
    rng = random.Random(5)
    lines = [f"line {i}\r" if i % 7 == 0 else f"line {i}" for i in range(40)] + ["", "  "]  # made-up lines
    rows = [(500, None), (501, ""), (502, "\n\n\n"), (503, "x")]
    for i in range(60):
        at = rng.randrange(30)
        rows.append((i, "\n".join([*lines[at : at + rng.randint(1, 12)], *rng.choices(lines, k=rng.randint(0, 5))])))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, blocks int")
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert {i: with_text(r.text) for i, r in got.items()} == expected(rows)
    assert {x for _, t in rows for x in with_text(t or "")} == {x for r in got.values() for x in with_text(r.text)}
    assert got[0].blocks == 1
    assert sum(r.n_removed_lines for r in got.values()) > 20


def test_short_blocks_in_other_surroundings(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "new\na\nb\nend"), (3, "b\n\nc"), (4, "d\nb\nd"), (5, "x\nx\nx\nx\nx"), (6, "a\nb\n\nc\nd\n")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new\nend", 2), 3: ("", 3), 4: (rows[3][1], 0), 5: ("x\nx\n", 3), 6: ("", 5)}


def test_cuts_move_with_the_lines():
    block = [f"shared {i}" for i in range(60)]
    a, b = chunks("\n".join(["own", *block])), chunks("\n".join(["other", "two", "three", *block]))
    assert len(set(a) & set(b)) >= len(a) - 3
    assert "".join(a) == "\n".join(["own", *block])


def test_generated_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: with_text(r.text) for r in deduplicated_lines(spark, sf0001).collect()} == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0
