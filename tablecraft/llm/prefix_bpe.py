"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string, its BPE encoding ends in exactly one token.
Storing that token for each prefix gives the encoding by walking back from the end.
A longer string keeps all stored tokens, so appends are exact; after an edit, only
the part up to where the stored tokens agree again is worked out anew.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import add_columns, read_table
from tablecraft.llm.tokens import PATTERN, parse_ranks, read_ranks
from tablecraft.llm.words import text_slices

CACHED_PIECES = 300_000
CACHED_BORDERS = 300_000
UNKNOWN = -1


class PrefixEncoder:
    """Encodes byte strings under a BPE vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.borders: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if left < rank and right < rank and self.adjacent(left, right):
                    self.merged[left, right] = rank
                    self.halves[rank] = left, right
                    break

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side when it encodes their joined bytes.

        Undoes the merges at the border from the last to the first.  A merge across
        the border that would have come earlier than the one undone rules the pair out.
        """
        merged, halves = self.merged, self.halves
        before = 1 << 62
        while True:
            if merged.get((left, right), before) < before:
                return False
            if left in halves and (left > right or right not in halves):
                before, left = left, halves[left][1]
            elif right in halves:
                before, right = right + 1, halves[right][0]
            else:
                return True

    def extend(self, data: bytes, last: list[int], until: Callable[[int], bool] | None = None) -> list[int]:
        """Add the last token of every prefix of `data` that `last` does not cover yet.

        last[i] belongs to the prefix of i + 1 bytes.  `until`, given the number of
        covered bytes, may end the work early.
        """
        get, longest, borders = self.ranks.get, self.longest, self.borders
        if len(borders) > CACHED_BORDERS:
            borders.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = get(data[start:end])
                if token is None:
                    continue
                if start:
                    border = last[start - 1], token
                    fits = borders.get(border)
                    if fits is None:
                        fits = borders[border] = self.adjacent(*border)
                    if not fits:
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary lacks byte {data[end - 1]}")
            if until is not None and until(end):
                break
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace data[start:end] by `new` and update the stored tokens near the edit alone."""
        changed, shift = data[:start] + new + data[end:], len(new) - (end - start)
        fresh, agreed = last[:start], 0

        def settled(covered: int) -> bool:
            nonlocal agreed
            agreed = agreed + 1 if covered > start + len(new) and fresh[-1] == last[covered - shift - 1] else 0
            return agreed >= self.longest

        self.extend(changed, fresh, settled)
        return changed, fresh + last[len(fresh) - shift :] if len(fresh) < len(changed) else fresh

    def walk(self, last: list[int]) -> tuple[int, ...]:
        """The encoding that the stored tokens describe."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return tuple(reversed(out))

    def encode(self, data: bytes) -> tuple[int, ...]:
        return self.walk(self.extend(data, []))

    def settle(self, data: bytes, last: list[int], end: int) -> None:
        """Store the last token of one prefix, and of those prefixes alone that it depends on.

        `last` has a place for each byte of `data`, with UNKNOWN where nothing is stored yet.
        """
        get, longest, borders = self.ranks.get, self.longest, self.borders
        start, waiting = max(0, end - longest), []
        while True:
            token = get(data[start:end])
            if token is not None and start:
                left = last[start - 1]
                if left == UNKNOWN:
                    waiting.append((start, end))
                    start, end = max(0, start - longest), start
                    continue
                fits = borders.get((left, token))
                if fits is None:
                    fits = borders[left, token] = self.adjacent(left, token)
                if not fits:
                    token = None
            if token is None:
                start += 1
                if start == end:
                    raise ValueError(f"the vocabulary lacks byte {data[end - 1]}")
                continue
            last[end - 1] = token
            if not waiting:
                return
            start, end = waiting.pop()

    def encode_all(self, pieces: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Encode many strings in sorted order, each from the prefix that it shares with the one before."""
        before, last = b"", []
        for piece in sorted(pieces):
            data = piece.encode()
            if len(self.borders) > CACHED_BORDERS:
                self.borders.clear()
            shared = len(commonprefix((before, data)))
            last[shared:] = [UNKNOWN] * (len(data) - shared)
            if data:
                self.settle(data, last, len(data))
            yield piece, self.walk(last)
            before = data


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tuple[PrefixEncoder, dict[str, bytes]]:
    """One encoder for each worker process, with the packed 32-bit ids of pieces it has met."""
    return PrefixEncoder(parse_ranks(ranks)), {}


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks).items()}


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of each whole text.

    Each match of the split pattern is encoded on its own; special tokens are ordinary
    text.  A null text counts as empty and has no ids.  A column `ids` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    pieces = regex.compile(PATTERN)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoder, known = _encoder(ranks.value)
        parts, ends = [], [0]
        for start, end, _, _ in text_slices(batch.column("text")):
            found = [pieces.findall(text.as_py() or "") for text in batch.column("text").slice(start, end - start)]
            new = set(chain.from_iterable(found)).difference(known)
            known.update((piece, array("i", ids).tobytes()) for piece, ids in encoder.encode_all(new))
            for own in found:
                parts.append(b"".join(map(known.__getitem__, own)))
                ends.append(ends[-1] + len(parts[-1]) // 4)
            if len(known) > CACHED_PIECES:
                known.clear()
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))}

    return add_columns(docs, compute, {"ids": "array<int>"})


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace `ids` by `decoded`, the bytes that the ids stand for; null ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokens = _tokens(ranks.value).__getitem__
        return {"decoded": pa.array([b"".join(map(tokens, ids.values.to_pylist() if ids.is_valid else [])) for ids in batch.column("ids")], pa.binary())}

    return add_columns(encoded, compute, {"decoded": "binary"}, drop=("ids",))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every text, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"))
    return decode_ids(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
