"""Words of an Arrow text column as 64-bit hashes, computed without a Python loop per word.

A word is a run of bytes other than space and tab to carriage return (0x20, 0x09-0x0D), which in
UTF-8 is the same as `[^\\x20\\x09-\\x0D]+` on characters. Hashes depend on nothing but the word, so
tasks on any machine agree. Equal sequences always have equal hashes; different ones share a
64-bit hash with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, so the work arrays stay small.
PIECE_BYTES = 1 << 20

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but letters and digits.
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """The words of consecutive texts: byte spans in `data`, hashes, and where each text begins.

    Text i has the words first[i] to first[i + 1] - 1.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can pick a bucket."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=None)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=4)
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """step ** i and its inverse modulo 2 ** 64, for i below size."""
    out = []
    for base in (step, pow(step, -1, 1 << 64)):
        run = np.full(size, base, dtype=np.uint64)
        run[0] = 1
        out.append(np.multiply.accumulate(run))
    return out[0], out[1]


def _powers_for(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    if size <= 2 * PIECE_BYTES:
        return _powers(step, 2 * PIECE_BYTES)
    return _powers.__wrapped__(step, size)


def _sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about piece_bytes each; a longer text stands alone."""
    offsets, _ = text_buffers(column)
    at, n = 0, len(column)
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + piece_bytes, side="right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return ends.astype(np.int64), np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def hash_words(column: pa.Array, lower: bool = False, signs: bool = True) -> Words:
    """Split and hash every text of a column. With `lower`, A-Z hash as a-z. Without `signs`, words also end at ASCII signs."""
    offsets, data = text_buffers(column)
    base = int(offsets[0])
    offsets, data = offsets - base, data[base : int(offsets[-1])]
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    np.logical_not((_SPACE if signs else _SIGNS)[data], out=inside[1:-1])
    inner = inside[1:-1]
    begins = inner & ~inside[:-2]
    ends = inner & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    begins[cuts] = inner[cuts]
    ends[cuts - 1] = inner[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers_for(_BYTE_STEP, size + 1)
    total = _sums(_byte_values(lower)[data] * power[:size])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def hash_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `length` words, by the window's first word, and which of them lie in one text.

    Both arrays have one entry per word; entries of windows that would leave their text are marked False.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
    power, inverse = _powers_for(_WORD_STEP, n + 1)
    total = _sums(words.hashes * power[:n])
    to = np.minimum(np.arange(n) + length, n)
    last = np.repeat(words.first[1:], np.diff(words.first))
    whole = np.arange(n) + length <= last
    return mix((total[to] - total[:n]) * inverse[:n]), whole


def gather_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several spans in one row, and the offsets at which each span begins in it."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    return data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def join_words(words: Words, keep: np.ndarray | None = None) -> Words:
    """The same words with one space after each, and two at the end of a text. `keep` picks some of them.

    The hashes are passed on.
    """
    keep = np.arange(len(words.start)) if keep is None else np.flatnonzero(keep)
    first = np.searchsorted(keep, words.first)
    gap = np.ones(len(keep), dtype=np.int64)
    gap[first[1:][first[1:] > first[:-1]] - 1] = 2
    size = words.end[keep] - words.start[keep]
    begin = np.cumsum(size + gap) - size - gap
    out = np.full(int((size + gap).sum()), 32, dtype=np.uint8)
    bytes_, offsets = gather_bytes(words.data, words.start[keep], words.end[keep])
    out[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])] = bytes_
    return Words(out, begin, begin + size, words.hashes[keep], first)


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """A string column from byte spans."""
    bytes_, offsets = gather_bytes(data, start, end)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(bytes_))]
    return pa.LargeStringArray.from_buffers(len(start), *buffers[1:]).cast(pa.string())
