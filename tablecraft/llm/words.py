"""Vectorised words and rolling hashes over Arrow batches of texts.

A batch of texts is one byte buffer with offsets, so numpy can find every word
of every text at once.  Words get 64-bit polynomial hashes; runs of words get
hashes built from those.  All functions work on whole texts; `text_slices`
only bounds how many texts are looked at together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
LOWER_ASCII = _UPPER

#: Bytes that part words: blanks only, or everything but letters, digits and non-ASCII bytes.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD95  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of a run of texts: byte spans, 64-bit hashes, and each text's first word index."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # texts + 1 entries; text i holds words bounds[i]:bounds[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the longest table asked for is kept up to a few slices."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        table = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known = np.multiply.accumulate(table)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `limit` bytes.

    Yields (first row, end row, bytes, offsets into them); a null text is empty.
    A single text above the limit comes alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of values, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span."""
    return span_sums(_byte_codes()[data], starts, ends)


def find_words(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = BLANKS) -> Words:
    """All maximal runs of bytes that don't part words, within each text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~parts[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word must not run on into the next text
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(data, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int, base: int = _MULTIPLIER) -> np.ndarray:
    """Hash of every run of `length` neighbouring values; the run at i covers i to i + length - 1."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total *= np.uint64(base)
        total += hashes[i : i + len(total)]
    return mix(total)
