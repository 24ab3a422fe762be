"""Words and their hashes for whole Arrow batches of texts.

A word is a run of word bytes of the UTF-8 text.  All hashing is done with a
few numpy passes over the bytes of many texts at once, so no Python object is
made per word.  Memory follows ``BLOCK_BYTES`` (or one longer text), whatever
the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240603).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, _U), np.ones(1, _U))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Everything but the space and the five ASCII control characters from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first:_last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        ones = np.full(size, _BASE, _U), np.full(size, _INVERSE, _U)
        for table in ones:
            table[0] = 1
        _powers = tuple(np.multiply.accumulate(table) for table in ones)
    return _powers


@dataclass
class Block:
    """Words of consecutive texts: word ``i`` belongs to text ``row[i]`` and ends the bytes ``start[i]:end[i]``."""

    first: int
    size: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Text ``r`` of the block has the words ``bounds[r]:bounds[r + 1]``."""
        return np.searchsorted(self.row, np.arange(self.size + 1))


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit hash for each run of ``k`` consecutive word hashes."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, k, _U)
    for i in range(k):
        out = mix(out * _U(_BASE) + hashes[i:i + n])
    return out


def beginnings(block: Block, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, a hash of so many first bytes of each word; the hash of the whole word if it is shorter."""
    h, out = np.zeros(len(block.start), _U), []
    for i in range(max(sizes)):
        inside = np.minimum(block.start + i, len(block.data) - 1)
        h = h * _U(_BASE) + _BYTE_VALUES[LOWER[block.data[inside]]]
        if i + 1 in sizes:
            out.append(np.where(block.end - block.start > i, mix(h ^ _U(i + 1)), block.hashes))
    return out


def blocks(texts: pa.Array, is_word: np.ndarray) -> Iterator[Block]:
    """The words of every text, lower-cased in ASCII, in blocks of texts.  A null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        cuts = offsets[first:last + 1] - offsets[first]
        yield _block(first, data[offsets[first]:offsets[last]], cuts, is_word)
        first = last


def _block(first: int, data: np.ndarray, cuts: np.ndarray, is_word: np.ndarray) -> Block:
    size, inside = len(cuts) - 1, is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))
    row = np.searchsorted(cuts, start, "right") - 1
    return Block(first, size, data, start, end, row, hashes)
