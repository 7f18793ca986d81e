"""Distinct word shingles of texts as sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eventlens.llm.words import chunks, grams, mix

#: Shingles are compared by this many bits of their hash.
BITS = 48


class Shingles:
    """The shingle sets of a few texts, one after another.

    ``item`` holds the hashes, ascending within a text; text ``i`` has those from
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, doc: np.ndarray, item: np.ndarray, n: int):
        self.doc, self.item, self.n = doc, item, n
        self.first = np.searchsorted(doc, np.arange(n + 1))
        self.count = np.diff(self.first)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash per set, equal for equal sets; 0 for an empty one."""
        out = np.zeros(self.n, np.uint64)
        full = np.flatnonzero(self.count)
        if len(full):
            total = np.add.reduceat(mix(self.item + np.uint64(1)), self.first[full])
            out[full] = mix(total + self.count[full].astype(np.uint64))
        return out


def shingles(texts, size: int) -> Iterator[tuple[int, Shingles]]:
    """Sets of ``size``-word shingles, A-Z lower-cased; yields the first row and its texts' sets.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    for row, part in chunks(texts, lower=True):
        hashes = part.hashes()
        whole = part.whole(size)
        doc, item = [part.doc[: len(whole)][whole]], [grams(hashes, size)[whole]]
        for short in range(1, size):
            few = np.flatnonzero(part.count == short)
            if len(few):
                doc.append(few)
                item.append(grams(hashes, short)[part.first[few]])
        both = np.concatenate(doc).astype(np.uint64) << np.uint64(BITS)
        both |= np.concatenate(item) >> np.uint64(64 - BITS)
        both = np.unique(both)
        yield row, Shingles((both >> np.uint64(BITS)).astype(np.int64), both & np.uint64((1 << BITS) - 1), part.n)
