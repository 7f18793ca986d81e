"""Token counts of texts under a byte-level BPE vocabulary, without making the tokens.

A text splits into short pieces, and the symbols of a piece (its bytes) merge in
pairs, the pair of lowest rank first.  The pairs wait in a heap and the symbols
form a linked list, so a piece of n bytes takes O(n log n) steps however long it
is.  Its count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family split text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct pieces that a worker remembers, and as many older ones.
REMEMBERED = 300_000
#: Longer pieces are counted anew each time, which bounds the memory of what is remembered.
LONGEST = 60


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in such vocabularies: visible ones for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def count_symbols(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """The number of symbols left of ``piece`` when no pair of neighbours can merge."""
    symbols: list[str | None] = list(piece)
    left, n = len(symbols), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(piece, piece[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i] if i < n else n
        if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (new := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[new], h, new))
    return left


class Remembered(dict):
    """Answers of ``find`` for short texts; the newest and those lately used are kept."""

    def __init__(self, find: Callable, most: int = REMEMBERED):
        super().__init__()
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.find(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.find(key) if value is None else value
        return value


#: A word may be taken without its surroundings unless white space of several characters starts with two spaces.
UNEVEN = regex.compile(r"  (?=\p{White_Space}|\Z)")


class TokenCounter:
    """Counts the tokens of texts by the vocabulary file at ``path`` (JSON, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        special = [regex.escape(t["content"]) for t in content.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None
        self.symbols = byte_symbols()
        self.pieces = Remembered(lambda p: count_symbols(p.encode().decode("latin-1").translate(self.symbols), self.ranks))
        self.words = Remembered(lambda word: self.plain(" " + word))

    def plain(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def part(self, text: str) -> int:
        if "  " in text and UNEVEN.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + sum(map(self.words.__getitem__, words))

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return self.part(text)
        parts = self.special.split(text)
        return sum(map(self.part, parts)) + len(parts) - 1


@cache
def counter(path: str) -> TokenCounter:
    """One counter per worker and vocabulary."""
    return TokenCounter(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.record_batch([batch.column(0), pa.array([count(t) if t else 0 for t in texts], pa.int64()), batch.column(2)], ["id", "n_tokens", "n_bytes"])

    return run


def count_tokens(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Count each text's tokens, without begin, end or padding tokens.

    ``vocabulary`` is the path of a byte-level BPE file in JSON, readable on every
    machine.  Its special tokens count as one token where their text occurs.
    Returns a row per input row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null text is empty.  There is
    no shuffle; a worker remembers the counts of a bounded number of words.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = texts.mapInArrow(_count(vocabulary), f"id {kind}, n_tokens long, n_bytes long")
    return counts.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
