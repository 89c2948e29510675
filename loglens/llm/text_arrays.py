"""Vectorised word and byte hashing over Arrow text columns.

A batch of texts arrives from Spark as one UTF-8 buffer plus offsets.  These
helpers hash all of its words, or all of its byte windows, with a handful of
numpy passes, so no Python code runs per word.  Batches are cut into blocks of
a few megabytes to bound memory; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Weight of the j-th word of a shingle.
_WORD_WEIGHTS = np.array([pow(0xD1342543DE82EF95, j + 1, 1 << 64) for j in range(16)], dtype=np.uint64)

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        size = max(n, BLOCK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = np.cumprod(table)
    return _powers[name][:n]


@dataclass
class TextBlock:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1`` in one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks; null texts count as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextBlock(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``H`` with ``H[e] - H[s]`` proportional to a polynomial hash of ``data[s:e]``."""
    terms = _BYTE_VALUES[data]
    terms *= _power_table("up", _BASE, len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``; equal spans hash alike wherever they stand."""
    shift = _power_table("down", _INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def words(block: TextBlock, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word, and the index of each row's first word (rows + 1 entries).

    With ``lower``, A to Z count as a to z.
    """
    data, offsets = block.data, block.offsets
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(block.rows + 1, np.int64)
    solid = ~_IS_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(prefix_hashes(_LOWER[data] if lower else data), starts, stops)
    return hashes, np.searchsorted(starts, offsets)


def shingles(word_hashes: np.ndarray, row_starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles as ``(row, hash)``, sorted by row and hash.

    A row with fewer words yields its whole sequence as one shingle; a row
    without words yields none.
    """
    counts = np.diff(row_starts)
    row_of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(word_hashes)) - row_starts[row_of]
    full = np.flatnonzero(place + size <= counts[row_of])
    sums = np.zeros(len(full), dtype=np.uint64)
    for j in range(size):
        sums += word_hashes[full + j] * _WORD_WEIGHTS[j]
    short_words = np.flatnonzero(counts[row_of] < size)
    short_rows = np.flatnonzero((counts > 0) & (counts < size))
    if len(short_rows):
        totals = np.zeros(len(counts), dtype=np.uint64)
        np.add.at(totals, row_of[short_words], word_hashes[short_words] * _WORD_WEIGHTS[place[short_words]])
        sums = np.concatenate([sums, totals[short_rows] + counts[short_rows].astype(np.uint64)])
    rows = np.concatenate([row_of[full], short_rows])
    hashes = mix(sums)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.uint16 if len(counts) < 65_536 else np.int64), kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
