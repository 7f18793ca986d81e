"""Words of whole Arrow text batches as NumPy arrays of positions and hashes.

Words are runs of bytes outside a separator set.  All separators are ASCII, so
splitting UTF-8 bytes equals splitting code points, and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows of text handled at once; a longer text is still handled whole.
#: Arrays take some 50 times the bytes, and workers keep that memory.
CHUNK_BYTES, CHUNK_ROWS = 1 << 18, 1 << 15

_WORD_BASE, _GRAM_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SECOND_BASE = 0xD6E8FEB86659FD93


def _separators(codes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = _separators([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and lower-case letters (texts are lower-cased first).
NOT_ALPHANUMERIC = _separators([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@cache
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64, for i below ``n``."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        a = np.full(n, b, np.uint64)
        a[0] = 1
        both.append(np.multiply.accumulate(a))
    return tuple(both)


def _table_size(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


class Chunk:
    """The words of a few texts.

    ``start`` and ``end`` are byte positions in ``data`` per word, ``doc`` is the
    word's text, and text ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool):
        self.data = data = _LOWER[data] if lower else data
        self.offsets, self.n = offsets, len(offsets) - 1
        inside = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = edge[:-1].copy()
        begins[1:] |= ~inside[:-1]
        ends = edge[1:].copy()
        ends[:-1] |= ~inside[1:]
        self.inside = inside
        self.start = np.flatnonzero(inside & begins)
        self.end = np.flatnonzero(inside & ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(self.n), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, of its bytes alone."""
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + CHUNK_BYTES)))
            high = self.end[to - 1]
            power, inverse = _powers(_WORD_BASE, _table_size(high - low))
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum((self.data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
            s, e = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
            at = to
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def span(self, i: int, n: int) -> bytes:
        """``n`` words from word ``i`` on, joined by one space."""
        return b" ".join(self.word(j) for j in range(i, i + n))

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without some words, the others joined by single spaces."""
        keep = np.flatnonzero(~gone)
        level = np.zeros(len(self.data) + 1, np.int8)
        level[self.start[keep]] += 1
        level[self.end[keep]] -= 1
        take = np.cumsum(level[:-1], dtype=np.int8) > 0
        joint = self.end[keep[:-1][self.doc[keep[:-1]] == self.doc[keep[1:]]]]
        data = self.data.copy()
        data[joint], take[joint] = 0x20, True
        ends = np.r_[0, np.cumsum(take)][self.offsets].astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), self.n, [None, pa.py_buffer(ends), pa.py_buffer(data[take])]).cast(pa.string())

    def whole(self, size: int) -> np.ndarray:
        """For each run of ``size`` words, whether it lies in one text."""
        if len(self.doc) < size:
            return np.zeros(0, bool)
        return self.doc[size - 1 :] == self.doc[: len(self.doc) - size + 1]


def grams(hashes: np.ndarray, size: int, second: bool = False) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; ``second`` picks an independent one."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    step = 1 << 17
    power, inverse = _powers(_SECOND_BASE if second else _GRAM_BASE, _table_size(step + size))
    out = np.empty(n, np.uint64)
    for at in range(0, n, step):
        part = hashes[at : at + step + size - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        m = len(part) - size + 1
        out[at : at + m] = mix((total[size:] - total[:-size]) * inverse[:m])
    return out


def chunks(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[tuple[int, Chunk]]:
    """Split a column of texts (null: empty) into chunks; yields the first row and the chunk."""
    for row, data, offsets in slices(texts):
        yield row, Chunk(data, offsets, separators, lower)


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of about ``CHUNK_BYTES``: the first row, their bytes, and where each text begins and ends."""
    row = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = pc.fill_null(part.cast(pa.large_binary()), b"")
        if not len(part):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            to = min(to, at + CHUNK_ROWS)
            yield row + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to
        row += len(part)
