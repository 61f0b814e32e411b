"""Vectorised word and shingle hashes over Arrow text columns.

A word is a longest run of bytes other than space and the control
characters tab to carriage return. All texts of a batch are hashed at once
over their shared UTF-8 buffer, so whole texts are processed at memory
speed however long or short they are. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CODES = np.random.Generator(np.random.PCG64(20240917)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_LOWER_CODES = _CODES[_FOLDED]
_BASE = 0xD1342543DE82EF95

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False

# Texts are hashed in slices of about this many bytes, so that the working
# arrays of a task stay near 100 MB whatever the batch size.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, kept and extended as longer texts come."""

    def __init__(self, base: int):
        self.base = base
        self.table = np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.table) < count:
            steps = np.full(max(count, SLICE_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:count]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))


@dataclass
class Words:
    """The words of consecutive texts: one hash per word and each text's range of words."""

    hashes: np.ndarray       # uint64, one per word, text after text
    first: np.ndarray        # int64, texts + 1 entries: words of text i are first[i]:first[i+1]
    starts: np.ndarray       # int64, byte offset of each word within its text
    ends: np.ndarray         # int64, byte offset just after each word within its text

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the texts + 1 offsets into them; NULL texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` text bytes each; a longer text is a range of its own."""
    _, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(end, len(column))
        row = end


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; with ``lower``, A-Z count as a-z."""
    raw, offsets = text_buffer(column)
    inside = _IN_WORD[raw]
    edge = np.empty(len(raw) + 1, bool)
    edge[0], edge[-1] = False, False
    edge[1:-1] = inside[1:] & inside[:-1]
    edge[offsets] = False                     # True between two letters of one word
    starts = np.flatnonzero(inside & ~edge[:-1])
    ends = np.flatnonzero(inside & ~edge[1:]) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[raw] * _UP.upto(len(raw)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _DOWN.upto(len(raw) + 1)[starts]
    first = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(mix(hashes + (ends - starts).astype(np.uint64)), first, starts - base, ends - base)


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words inside one text, and the index of the run's first word."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    factor = 1
    for i in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % 2**64
        total += words.hashes[i:i + count] * np.uint64(factor)
    left = np.repeat(words.first[1:], np.diff(words.first))[:count] - np.arange(count)
    whole = np.flatnonzero(left >= width)
    return mix(total[whole]), whole
