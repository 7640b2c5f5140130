"""Line de-duplication: blocks of lines that stand elsewhere in the corpus.

Two kinds of blocks are looked up, each by the SHA-256 of its bytes:

* chunks, cut where a rolling hash over the last two line hashes says so.  The cuts
  depend on the lines around them alone, so a block that was copied into another text
  gets the same cuts there, however far it is shifted;
* every two neighbouring lines with text.  They find what the chunks miss: blocks too
  short to hold a whole chunk, and the lines before the first cut and after the last.

The first occurrence of a block stays (smallest document id, then place in the text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, free_name, identified, read_table, stored

MEAN_LINES = 3
LEAST_LINES = 2


def _lines(text: str) -> list[str]:
    """The lines of a text with their line ends."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    return lines


def chunks(text: str, mean_lines: int = MEAN_LINES) -> list[str]:
    """Content-defined chunks of whole lines; joined they give the text again."""
    out, start, last = [], 0, 0
    lines = _lines(text)
    for i, line in enumerate(lines):
        now = xxhash.xxh64_intdigest(line.removesuffix("\n"))
        if (last * 31 + now) % (1 << 64) % mean_lines == 0:
            out.append("".join(lines[start : i + 1]))
            start = i + 1
        last = now
    out.append("".join(lines[start:]))
    return [chunk for chunk in out if chunk]


def _blocks(text: str, mean_lines: int, least_lines: int) -> set[tuple[int, int]]:
    """First line and number of lines of each chunk and each run of `least_lines` lines with text."""
    full = [i for i, line in enumerate(text.split("\n")) if line.strip()]
    found = {(a, b - a + 1) for a, b in zip(full, full[least_lines - 1 :], strict=False)}
    first = 0
    for chunk in chunks(text, mean_lines):
        lines = chunk.removesuffix("\n").split("\n")
        if sum(bool(line.strip()) for line in lines) >= least_lines:
            found.add((first, len(lines)))
        first += len(lines)
    return found


def _places(docs: DataFrame, mean_lines: int, least_lines: int) -> DataFrame:
    """Each block of each text: its place, number of lines and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.to_pydict(), []
            for key, copy, text in zip(rows["id"], rows["copy"], rows["text"], strict=True):
                lines = (text or "").encode().split(b"\n")
                for first, count in _blocks(text or "", mean_lines, least_lines):
                    found.append((key, copy, first, count, hashlib.sha256(b"\n".join(lines[first : first + count])).digest()))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["id", "copy", "first", "count", "block"])

    return docs.mapInArrow(run, "id long, copy long, first int, count int, block binary")


def remove_repeated_chunks(docs: DataFrame, mean_lines: int = MEAN_LINES, least_lines: int = LEAST_LINES) -> DataFrame:
    """Cut from each text the blocks of lines that an earlier place in the corpus holds byte for byte.

    A block has `least_lines` lines with text or more; blank lines between them belong to
    it.  Lines that repeat alone stay, and so does the first place of every line.  An
    earlier place in the same text counts if the two don't overlap.  Returns the rows of
    `docs` with `text` shortened, `n_lines` of the input, `n_removed_lines` and
    `copied_from`, the document in which most of the removed blocks stand first.  A null
    text counts as empty and comes back empty; rows with the same id and text count as
    one document; rows without an id are left out.  Columns of `docs` named like a
    returned one are replaced.
    """
    docs = identified(docs).drop("copied_from")
    blocks = free_name(docs, "blocks")
    packed = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("copy"), F.struct(*docs.columns).alias("row"))
    key = ["id", "copy"]
    places = stored(_places(packed.select(*key, "row.text"), mean_lines, least_lines))
    place = F.struct(*key, "first")
    common = places.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    places = places.join(common, "block")
    kept = places.groupBy("block").agg(F.min(place).alias("kept"))
    apart = (F.struct(*key) != F.struct("kept.id", "kept.copy")) | (F.col("first") >= F.col("kept.first") + F.col("count"))
    dropped = places.join(kept, "block").where(apart)
    dropped = dropped.groupBy(*key).agg(F.collect_set(F.struct("first", "count")).alias(blocks), F.mode("kept.id", True).alias("copied_from"))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts, totals, removed = [], [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column(blocks).to_pylist(), strict=True):
            text = text or ""
            gone = {i for b in dropped or [] for i in range(b["first"], b["first"] + b["count"])}
            texts.append("".join(line for i, line in enumerate(_lines(text)) if i not in gone) if gone else text)
            totals.append(text.count("\n") + 1 if text else 0)
            removed.append(len(gone))
        return {"text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()), "n_removed_lines": pa.array(removed, pa.int64())}

    joined = packed.join(dropped, key, "left").select("row.*", "copied_from", blocks)
    return add_columns(joined, cut, {"text": "string", "n_lines": "long", "n_removed_lines": "long"}, drop=(blocks,))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the blocks of lines that the corpus holds earlier."""
    return remove_repeated_chunks(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
