"""Packing tokenised texts into training sequences by vector best fit.

A sequence has room for a number of tokens, of documents and of attention cost
(the sum of squared piece lengths).  Pieces are placed longest first, each into
the open sequence that it fits under every limit and leaves with the smallest
weighted norm of what remains free.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.token_counts import PIECES, byte_symbols

#: Pieces that are packed together; more hardly fill sequences better.
GROUP_PIECES = 10_000
#: White space this long is encoded by itself: the encoder's pattern keeps a step per character of it, and has room for a million.
LONG_SPACE = 100_000
SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")
#: What free tokens, documents and attention cost weigh: tokens decide, the others break ties.
WEIGHTS = (1.0, 1e-7, 1e-7)


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, by the byte-level BPE file (JSON) at ``path``."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte = {c: b for b, c in byte_symbols().items()}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.space = Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        for run in SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # the last character belongs to what follows, unless that is a special token or nothing
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            parts += self.plain(text[at : run.start()]), self.space.encode_to_numpy(text[run.start() : end]).tobytes()
            at = end
        return b"".join([*parts, self.plain(text[at:])])

    def plain(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").tobytes()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker and vocabulary."""
    return Encoder(path)


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = (encode(text) if text else b"") + end
                at, to = 0, (len(ids) // 4 - 1) % capacity + 1
                for piece in range(-(-len(ids) // (4 * capacity))):
                    rows.append((i, piece, at, to - at, crc32(ids[4 * at : 4 * to])))
                    at, to = to, to + capacity
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def tokenize(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of texts: at most ``capacity`` ids each, ``end_id`` after the last.

    Only longer documents are cut, and then all pieces but the first are full.
    Returns ``id, piece, start, length, ids_crc32``.  A null text is empty.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_pieces(vocabulary, capacity, end_id), f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int, documents: int, cost: float, weights=WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, placed in the given order (longest first)."""
    full = np.array([capacity, documents, cost], float)
    scale = np.array(weights) / full**2
    least = lengths.min(initial=capacity)
    free, at = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    open_, used = 0, 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        need = np.array([n, 1, n * n], float)
        left = free[:open_] - need
        fits = (left >= 0).all(1)
        if fits.any():
            k = int(np.argmin(np.where(fits, left**2 @ scale, np.inf)))
        else:
            k, open_ = open_, open_ + 1
            free[k], at[k] = full, used
            used += 1
        sequence[i], offset[i] = at[k], capacity - free[k, 0]
        free[k] -= need
        if free[k, 0] < least or free[k, 1] < 1:  # nothing more fits: close it
            open_ -= 1
            free[k], at[k] = free[open_], at[open_]
    return sequence, offset


def _pack(capacity: int, documents: int, cost: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_fit(np.asarray(table["length"]), capacity, documents, cost)
        table = table.drop_columns("part")
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence)).append_column("offset", pa.array(offset))

    return run


def pack(pieces: DataFrame, capacity: int = 1024, documents: int | None = None, cost: float | None = None) -> DataFrame:
    """Place pieces (``id, piece, start, length, ids_crc32``) into as few sequences as best fit finds.

    ``documents`` and ``cost`` limit the pieces of a sequence and their summed
    squared lengths; by default neither binds.  Adds ``sequence_id`` and
    ``offset``, the piece's place, without gaps from 0.  Pieces are dealt by hash
    into groups of about ``GROUP_PIECES``, packed each in a task; a group leaves
    about one sequence partly filled.  Full pieces are sequences by themselves and
    are not shuffled.  A piece longer than ``capacity`` raises an error in its task.
    """
    documents, cost = documents or capacity, cost or float(capacity) ** 2
    pieces = stored(pieces, "pieces")
    alone = pieces.where(F.col("length") == capacity)
    alone = alone.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.where(F.col("length") != capacity)
    parts = max(1, -(-rest.count() // GROUP_PIECES))
    rest = rest.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    return rest.groupBy("part").applyInArrow(_pack(capacity, documents, cost), alone.schema).union(alone)
