"""Pack documents into token sequences of one length with little padding.

Each document is encoded, ended by an end token and cut: full sequences first,
then the rest in pieces of at most half a sequence.  Documents are dealt by hash
into groups of bounded expected size; within a group, Karmarkar-Karp differencing
balances the rest pieces over near-equal windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import identified, read_table, stored
from tablecraft.llm.differencing import fill
from tablecraft.llm.tokens import read_ranks, token_ids

CAPACITY = 1024
END_TOKEN = 0
GROUP_PIECES = 4096


def cut_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each text, add the end token and cut it into pieces.

    Returns doc_id, `start` (tokens of the document before the piece), `length`,
    `doc_tokens` and `ids` (little-endian unsigned 32-bit).  A null text counts as
    empty and gives one piece with the end token; rows without an id are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    half = max(1, capacity // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(token_ids(ranks.value, text.as_py()), np.uint32(END_TOKEN)).astype("<u4")
                whole = len(ids) // capacity * capacity
                cuts = [*range(0, whole, capacity), *range(whole, len(ids), half), len(ids)]
                rows += [(doc_id, a, b - a, len(ids), ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    docs = identified(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its `sequence_id` and `offset`; all other columns pass through.

    Pieces need doc_id, start and `length`, at most `capacity`.  Offsets in a sequence
    run without gaps from 0.
    """
    pieces = stored(pieces)
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["packing_group"]).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = table.column("length").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        full = lengths == capacity
        sequence[full] = np.arange(full.sum())
        rest = np.flatnonzero(~full)
        for number, (_, members) in enumerate(fill(lengths[rest].tolist(), capacity), int(full.sum())):
            own = rest[sorted(members)]
            sequence[own] = number
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        sequence += key[0].as_py() << 40
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces with their place and a checksum instead of their ids."""
    pieces = cut_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
