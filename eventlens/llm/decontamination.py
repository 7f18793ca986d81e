"""Removing benchmark texts from training documents.

The word windows of the benchmark go to every task as a hash set; tasks scan the
windows of their documents, and a hit counts once its words are compared.  A
benchmark too large for one such set is split, and every part scans the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlens.llm.words import NOT_ALPHANUMERIC, chunks, grams

#: Bytes of benchmark text sent to every task at once.
PART_BYTES = 16 << 20

SPANS = "array<struct<first: int, words: int, items: array<string>>>"


class Windows:
    """All windows of the given items: ``size`` consecutive words, or all words of a shorter item."""

    def __init__(self, items: list[Row], size: int):
        self.items: dict[bytes, list[str]] = {}
        found: dict[int, set[int]] = {}
        for row, part in chunks(pa.array([r.text for r in items], pa.string()), NOT_ALPHANUMERIC, lower=True):
            hashes = part.hashes()
            for i in range(part.n):
                n = min(size, int(part.count[i]))
                if n:
                    low, high = part.first[i], part.first[i + 1]
                    found.setdefault(n, set()).update(grams(hashes[low:high], n).tolist())
                    for k in range(low, high - n + 1):
                        names = self.items.setdefault(part.span(k, n), [])
                        name = items[row + i].item
                        if name is not None and name not in names:
                            names.append(name)
        self.hashes = {n: np.array(sorted(x), np.uint64) for n, x in found.items()}
        self.some = {}
        for n, x in self.hashes.items():  # a quick first test on 20 bits of the hash
            self.some[n] = np.zeros(1 << 20, bool)
            self.some[n][x >> np.uint64(44)] = True

    def hits(self, part) -> Iterator[tuple[int, int, list[str]]]:
        """The first word, length and items of every window that occurs in the chunk's texts."""
        hashes = part.hashes()
        for n, known in self.hashes.items():
            if len(hashes) < n:
                continue
            own = grams(hashes, n)
            at = np.flatnonzero(self.some[n][own >> np.uint64(44)] & part.whole(n))
            place = np.minimum(np.searchsorted(known, own[at]), len(known) - 1)
            for i in at[known[place] == own[at]].tolist():
                if (items := self.items.get(part.span(i, n))) is not None:
                    yield i, n, items


def _scan(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch.column(2), NOT_ALPHANUMERIC, lower=True):
                spans: dict[int, list[dict]] = {}
                for i, n, items in windows.hits(part):
                    doc = int(part.doc[i])
                    spans.setdefault(doc, []).append({"first": i - int(part.first[doc]), "words": n, "items": items})
                found = sorted(spans)
                rows = pa.array([row + i for i in found], pa.int64())
                kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("items", pa.list_(pa.string()))]))
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array([spans[i] for i in found], kind)], ["id", "version", "spans"])

    return run


def _mark(windows: Windows | None):
    """Count each text's words and those in hits, and leave the latter out of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            given = batch.column("spans").to_pylist() if windows is None else None
            rest = ["row"] if "row" in batch.schema.names else []
            for row, part in chunks(texts, NOT_ALPHANUMERIC, lower=True):
                hit, items = np.zeros(len(part.start), bool), {}
                if windows is not None:
                    spans = ((i, n, x, int(part.doc[i])) for i, n, x in windows.hits(part))
                else:
                    spans = ((int(part.first[d]) + s["first"], s["words"], s["items"], d) for d in range(part.n) for s in given[row + d] or ())
                for i, n, names, doc in spans:
                    hit[i : i + n] = True
                    items.setdefault(doc, set()).update(names)
                total = np.r_[0, np.cumsum(hit)][part.first]
                clean = texts.slice(row, part.n).to_pylist()
                for doc in items:
                    clean[doc] = _cut(clean[doc], part, hit, doc)
                yield pa.record_batch(
                    [batch.column(0).slice(row, part.n), pa.array(part.count), pa.array(np.diff(total)),
                     pa.array([sorted(items.get(i, ())) for i in range(part.n)], pa.list_(pa.string())), pa.array(clean, pa.string()),
                     *(batch.column(name).slice(row, part.n) for name in rest)],
                    ["id", "n_words", "n_hit", "items", "text", *rest],
                )

    return run


def _cut(text: str, part, hit: np.ndarray, doc: int) -> str:
    """The text without its hit words and what stands between neighbouring ones."""
    data, low = text.encode(), int(part.offsets[doc])
    kept, at = [], 0
    words = np.flatnonzero(hit[part.first[doc] : part.first[doc + 1]]) + part.first[doc]
    for run in np.split(words, np.flatnonzero(np.diff(words) > 1) + 1):
        kept.append(data[at : part.start[run[0]] - low])
        at = int(part.end[run[-1]]) - low
    return b"".join([*kept, data[at:]]).decode()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", size: int = 10, part_bytes: int = PART_BYTES, rows: bool = False,
) -> DataFrame:
    """Find benchmark passages in documents and cut them out.

    Words are ASCII letters (lower-cased), digits and everything beyond ASCII.  A
    document word is hit if it lies in an occurrence of a benchmark window.
    Returns a row per input row: ``id_col``, ``n_words``, ``n_hit``, ``items``
    (ids, as text, of the items with occurring windows, sorted) and ``text`` (the
    document without hit passages, unchanged if there are none).  With ``rows``,
    a struct ``row`` holds the input's other columns.  A null text has no words
    and stays null; items without words or text are ignored, and one without id
    hits words but is not named.

    Up to ``part_bytes`` of benchmark text there is one scan and no shuffle.  A
    larger benchmark takes a scan per part and a join of what they found.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    others = [F.struct(*(F.col(c) for c in documents.columns if c != text_col)).alias("row")] if rows else []
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *others)
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema}
    schema = f"id {kinds['id']}, n_words long, n_hit long, items array<string>, text string" + (f", row {kinds['row']}" if rows else "")

    def part(k: int) -> Windows:
        return Windows(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect(), size)

    if parts <= 1:
        return texts.mapInArrow(_mark(part(0) if parts else Windows([], size)), schema).withColumnRenamed("id", id_col)
    texts = texts.withColumn("version", F.xxhash64("text"))
    found = [texts.select("id", "version", "text").mapInArrow(_scan(part(k)), f"id {kinds['id']}, version long, spans {SPANS}") for k in range(parts)]
    found = reduce(DataFrame.union, found).groupBy("id", "version").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    same = texts["id"].eqNullSafe(found["id"]) & (texts["version"] == found["version"])
    joined = texts.join(found, same, "left").drop(found["id"]).drop("version")
    return joined.mapInArrow(_mark(None), schema).withColumnRenamed("id", id_col)
