"""Passages that repeat across documents, found by hashes of blocks and windows.

All documents are cut into content-defined reference blocks, indexed by the hash
of their content.  Each block of a document is looked up among those of documents
with smaller ids.  Of a block that is not there as a whole, the windows are looked
up one by one.  What is found is merged where it overlaps: these are the repeated
passages.

A block is a run of windows with the same anchor, the smallest hash of a few
consecutive words in the window.  The same window has the same anchor wherever it
occurs, so only blocks whose anchor occurs in several documents need a closer look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.words import chunks, grams, mix

#: Words that make an anchor.
ANCHOR_WORDS = 8


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    n, span = len(x) - width + 1, 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[:n], x[width - span : width - span + n])


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = min(ANCHOR_WORDS, window)
        for batch in batches:
            for row, part in chunks(batch.column(2)):
                at = np.flatnonzero(part.whole(window))
                if not len(at):
                    continue
                hashes = part.hashes()
                anchor = _smallest(grams(hashes, few), window - few + 1)[at]
                content = grams(hashes, window, second=True)[at]
                doc = part.doc[at]
                new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])])
                count = np.diff(np.r_[new, len(at)])
                place = np.arange(len(at)) - np.repeat(new, count)
                content = np.add.reduceat(mix(content + mix(place.astype(np.uint64))), new)
                rows = pa.array(row + doc[new])
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((at[new] - part.first[doc[new]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor[new].view(np.int64)), pa.array(content.view(np.int64))],
                    ["id", "version", "first", "windows", "anchor", "content"],
                )

    return run


def _spread(column: pa.Array, field: str) -> np.ndarray:
    return np.asarray(column.flatten().field(field))


def _windows(window: int):
    """Every window of the given blocks with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            ends = np.r_[0, np.cumsum(np.asarray(column.value_lengths()))]
            first, count, anchor = (_spread(column, k) for k in ("first", "windows", "anchor"))
            for row, part in chunks(batch.column(2)):
                low, high = ends[row], ends[row + part.n]
                doc = np.repeat(np.arange(part.n), np.diff(ends[row : row + part.n + 1]))
                n = count[low:high]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(first[low:high], n) + step
                doc = np.repeat(doc, n)
                content = grams(part.hashes(), window, second=True)[part.first[doc] + at]
                rows = pa.array(row + doc)
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at.astype(np.int32)),
                     pa.array(np.repeat(anchor[low:high], n)), pa.array(content.view(np.int64))],
                    ["id", "version", "first", "anchor", "content"],
                )

    return run


def _cut(window: int):
    """Merge the repeated windows of each text to spans and leave their words out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            ends = np.r_[0, np.cumsum(np.asarray(column.value_lengths().fill_null(0)))]
            first, count = (_spread(column, k) for k in ("first", "windows"))
            for row, part in chunks(batch.column(1)):
                low, high = ends[row], ends[row + part.n]
                doc = np.repeat(np.arange(part.n), np.diff(ends[row : row + part.n + 1]))
                depth = np.zeros(len(part.start) + 1, np.int64)
                begin = part.first[doc] + first[low:high]
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + count[low:high] + window - 1, -1)
                repeated = np.cumsum(depth[:-1]) > 0
                fresh = np.ones(len(repeated), bool)  # a span ends with its text, at the latest
                fresh[1:] = ~repeated[:-1] | (part.doc[1:] != part.doc[:-1])
                edge = np.flatnonzero(repeated & fresh)
                before = np.r_[0, np.cumsum(repeated)]
                until = np.r_[edge[1:], len(repeated)]
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(edge, part.first).astype(np.int32)),
                    pa.StructArray.from_arrays(
                        [pa.array((edge - part.first[part.doc[edge]]).astype(np.int32)), pa.array((before[until] - before[edge]).astype(np.int32))],
                        ["first", "words"],
                    ),
                )
                yield pa.record_batch(
                    [batch.column(0).slice(row, part.n), pa.array(part.count), pa.array(before[part.first[1:]] - before[part.first[:-1]]), spans, part.without(repeated)],
                    ["id", "n_words", "n_removed", "spans", "text"],
                )

    return run


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove passages of at least ``window`` words that also stand in a document with a smaller id.

    Words are runs of anything but ASCII white space, taken unchanged.  A word
    goes if any window over it also starts in a document with a smaller id; all
    windows are judged on the texts as given.  Returns a row per input row:
    ``id_col``, ``n_words``, ``n_removed``, ``spans`` (first word and length of
    each removed passage) and ``text``, the kept words joined by single spaces.

    A null text has no words.  A row without id keeps its text and is no
    reference for others.  Rows that share an id are judged apart and never
    against each other.  Work grows with the text: one row per block is
    shuffled, then single windows near the ends of factors only.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    blocks = f"id {kind}, version long, first int, windows int, anchor long, content long"
    blocks = stored(texts.where("id is not null").mapInArrow(_blocks(window), blocks), "blocks")

    shared = blocks.groupBy("anchor").agg(
        F.min("id").alias("earliest"), F.max("id").alias("latest"), (F.min("content") != F.max("content")).alias("differ")
    )
    near = stored(blocks.join(shared.where("earliest < latest").drop("latest"), "anchor"), "shared-blocks")
    span = ["id", "version", "first", "windows"]
    same = near.where("not differ and id > earliest").select(span)
    mixed = near.where("differ").drop("earliest")
    mixed = mixed.join(mixed.groupBy("anchor", "content").agg(F.min("id").alias("earliest")), ["anchor", "content"])

    rest = mixed.where("id = earliest").groupBy("id", "version").agg(F.collect_list(F.struct("first", "windows", "anchor")).alias("blocks"))
    single = texts.join(rest, ["id", "version"]).select("id", "version", "text", "blocks")
    single = stored(single.mapInArrow(_windows(window), f"id {kind}, version long, first int, anchor long, content long"), "windows")
    known = single.groupBy("anchor", "content").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    single = single.join(known, ["anchor", "content"]).where("id > earliest").withColumn("windows", F.lit(1))

    found = same.union(mixed.where("id > earliest").select(span)).union(single.select(span))
    found = found.groupBy("id", "version").agg(F.collect_list(F.struct("first", "windows")).alias("found"))
    result = texts.join(found, ["id", "version"], "left").select("id", "text", "found")
    result = result.mapInArrow(_cut(window), f"id {kind}, n_words long, n_removed long, spans array<struct<first: int, words: int>>, text string")
    return result.withColumnRenamed("id", id_col)
