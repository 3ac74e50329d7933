"""Vectorised scanning of whole text columns inside Arrow tasks.

A batch of texts is one byte buffer.  Words are the runs of bytes other than
ASCII white space, found for all texts at once; each gets a 64-bit hash that
depends on its bytes alone.  Work arrays stay small because long buffers are
handled in blocks that end at word borders, so a text of any length is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; longer texts are a slice of their own.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 19
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.frombuffer(np.random.RandomState(11).bytes(2048), dtype=np.uint64)
_BYTE_KEYS_LOWER = _BYTE_KEYS[_LOWER]
_STEP = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Texts(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch as UTF-8 bytes."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte span of every word; words of text i are ``ptr[i]:ptr[i + 1]``."""
    start: np.ndarray
    end: np.ndarray
    ptr: np.ndarray


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null: empty) in slices of about ``slice_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, off, buf = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(off, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buf, np.uint8) if buf is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1
        hi = min(n, max(hi, lo + 1))
        yield Texts(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def words_of(texts: Texts) -> Words:
    """Spans of all words (runs without ASCII white space) of ``texts``."""
    return runs_of(texts, ~_IS_SPACE[texts.data])


def runs_of(texts: Texts, solid: np.ndarray) -> Words:
    """Spans of the longest runs of bytes for which ``solid`` holds, text by text."""
    n = len(solid)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(texts.count + 1, np.int64))
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        up = np.full(size, _STEP, np.uint64)
        down = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every byte span; spans must be in ascending order.

    Equal bytes give equal hashes wherever they stand.  ``fold_case`` treats
    A-Z as a-z.
    """
    keys = _BYTE_KEYS_LOWER if fold_case else _BYTE_KEYS
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        base = start[a]
        b = max(a + 1, int(np.searchsorted(end, base + _BLOCK, "right")))
        part = data[base:end[b - 1]]
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(keys[part] * up[:len(part)], out=total[1:])
        s = start[a:b] - base
        out[a:b] = (total[end[a:b] - base] - total[s]) * down[s]
        a = b
    return mix(out)


def sums_by_text(values: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive positions of ``ptr``."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, dtype=None if values.dtype.kind == "f" else np.int64)])
    return total[ptr[1:]] - total[ptr[:-1]]


class HashCache:
    """Values of recently seen 64-bit keys in a table of fixed size.

    Two keys with one slot replace each other, so the memory does not grow with
    the vocabulary; a lost value is worked out again.
    """

    def __init__(self, size_bits: int = 20, dtype: type = np.int32):
        self.mask = np.uint64((1 << size_bits) - 1)
        self.keys = np.zeros(1 << size_bits, np.uint64)
        self.values = np.zeros(1 << size_bits, dtype)

    def look_up(self, keys: np.ndarray, compute) -> np.ndarray:
        """Value of every key; ``compute(positions)`` gives those of new ones, each once."""
        slot = (keys & self.mask).astype(np.int64)
        out = self.values[slot]
        missing = np.flatnonzero((self.keys[slot] != keys) | (keys == 0))
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            values = np.asarray(compute(missing[first]), self.values.dtype)
            out[missing] = values[back]
            at = (new & self.mask).astype(np.int64)
            self.keys[at], self.values[at] = new, values
            # Keys that share a slot may have been written in any order; keep the pair consistent.
            kept = self.keys[at] == new
            self.values[at[kept]] = values[kept]
        return out
