"""Near-duplicate texts: an exact Jaccard join on word shingles by parity sketches.

Every shingle flips one bit of a long sketch.  Shingles two sets share cancel out,
so sketches differ in at most as many bits as the sets differ in shingles.  A pair
above the similarity threshold differs in at most ``d`` shingles, so of more than
``d`` pieces of the sketch some are equal (pigeonhole).  Sets of similar size join
on those pieces; what meets is verified on the sets themselves.

For the pieces the sketch is far wider than its bits are many and is never written
out: a piece is the hash of the bits set in it.  Common phrases make many unlike
texts meet, so what met is first screened by the distance of whole, narrow sketches,
and only texts that pass are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.shingles import BITS, shingles
from eventlens.llm.storage import stored
from eventlens.llm.words import mix
from eventlens.session import materialize

#: Most shingles and texts that are compared with as many others at once.
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 4_000
#: Stands for as many sketch pieces as there are shingles.
EACH = 1 << BITS


@cache
def bands(percent: int) -> dict[str, np.ndarray]:
    """Size bands of sets, each half as large again as the last, or so large that sets are only similar to those of the next band.

    ``low`` is the smallest size in the band and ``reach`` the largest that can
    be similar to a set of the band; ``most`` is in how many shingles such a pair differs at most.  ``pieces`` is the number of sketch pieces (0
    where only equal sets are similar) and ``spare`` how many of them may be empty
    while a similar pair still shares one that is not.  Below some 65 percent small sets
    can't fill enough pieces for that; there every shingle is a piece (``EACH``), as
    similar sets share one.
    """
    low = [1]
    while low[-1] < 1 << 31:
        low.append(max(ceil(low[-1] * 1.5), -(-low[-1] * 100 // percent)))
    reach, differ, pieces, spare = [], [], [], []
    for a, b in zip(low, low[1:]):
        top = (b - 1) * 100 // percent
        most = (b - 1 + top) * (100 - percent) // (100 + percent)
        n = most + 1
        while most and n < 3 * most + 2:
            empty = n * (1 - 1 / n) ** a
            if n > most + ceil(empty + 2 * sqrt(empty)):
                break
            n += max(1, n // 256)
        if most and n * (1 - (1 - 1 / n) ** a) < most + 1 and percent < 70:
            n = EACH
        reach.append(top)
        differ.append(most)
        pieces.append(n if most else 0)
        spare.append(EACH if n == EACH else n - most - 1)
    return {k: np.array(v, np.int64) for k, v in {"low": low[:-1], "reach": reach, "most": differ, "pieces": pieces, "spare": spare}.items()}


def _pieces(doc, item, node, band, percent) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join keys of sets in their ``band``: the key and the set's ``node`` per piece that is not empty.

    Two similar sets may share only empty pieces.  Then both have more of them
    than the band spares, so such sets are dealt out again by another hash.
    """
    table, turn = bands(percent), 0
    while len(doc):
        pieces = table["pieces"][band[doc]].astype(np.uint64)
        piece = np.where(pieces == EACH, item, (item * pieces) >> np.uint64(BITS))
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (piece[1:] != piece[:-1])])
        at = doc[new]
        place = piece[new] + (band[at].astype(np.uint64) << np.uint64(32)) + np.uint64(turn << 48)
        yield mix(np.bitwise_xor.reduceat(mix(item), new) ^ mix(place)), node[at]
        full = np.bincount(at, minlength=len(band))
        again = (full > 0) & (table["pieces"][band] - full > table["spare"][band])
        again = again[doc]
        turn += 1
        doc, item = doc[again], mix(item[again] + np.uint64(turn)) >> np.uint64(64 - BITS)
        order = np.lexsort((item, doc))
        doc, item = doc[order], item[order]


def _sketch(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = bands(percent), set()
        for batch in batches:
            for _, sets in shingles(batch.column(0), size):
                node = sets.fingerprints()
                new = np.zeros(sets.n, bool)
                for i in np.flatnonzero(sets.count):  # copies within a task have the same keys
                    if (x := int(node[i])) not in seen:
                        seen.add(x)
                        new[i] = True
                own = np.searchsorted(table["low"], np.maximum(sets.count, 1), "right") - 1
                below = np.maximum(own - 1, 0)
                for band, takes in ((own, new), (below, new & (own > 0) & (sets.count <= table["reach"][below]))):
                    mask = (takes & (table["pieces"][band] > 0))[sets.doc]
                    for turn, (key, at) in enumerate(_pieces(sets.doc[mask], sets.item[mask], np.arange(sets.n), band, percent)):
                        over = np.bincount(at, minlength=sets.n) - table["most"][band] - 1
                        columns = key.view(np.int64), node[at].view(np.int64), (turn << 8) + band[at], over[at]
                        yield pa.record_batch([pa.array(c) for c in columns], ["key", "node", "deal", "over"])

    return run


def _rarest(keys: DataFrame) -> DataFrame:
    """Keys that sets share, without the commonest ones of each set.

    At most ``most`` pieces of a set are missing in a similar one.  So with all pieces
    in one order, the rarest first, the first piece both have is among the first
    ``most + 1`` of either, and the ``over`` others needn't meet.  A text
    that has only a few common phrases in common with others thus meets none.
    """
    keys = keys.repartition("key").distinct().withColumn("sets", F.count("*").over(Window.partitionBy("key"))).where("sets > 1")
    commonest = Window.partitionBy("node", "deal").orderBy(F.desc("sets"), "key")
    return keys.withColumn("rank", F.row_number().over(commonest)).where("rank > over").select("key", "node")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: each key's first node with each of the others."""
    last_key = last_node = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = (np.asarray(c) for c in batch.columns)
        new = np.r_[key[0] != last_key, key[1:] != key[:-1]]
        at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first = np.where(at < 0, last_node if last_node is not None else 0, node[at])
        last_key, last_node = key[-1], first[-1]
        apart = first != node
        pairs = np.unique(np.stack([first[apart], node[apart]]), axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def narrow_sketch(item: np.ndarray) -> np.ndarray:
    """A parity sketch of 64-bit words, with two to four bits for each shingle, at least 256."""
    width = 1 << max(8, len(item).bit_length() + 1)
    place = (item & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=width) & 1, bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with ``words`` words, no more than it has."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingles(batch.column(1), size):
                sketches = [narrow_sketch(sets.item[a:b]).tobytes() for a, b in zip(sets.first, sets.first[1:])]
                yield pa.record_batch(
                    [batch.column(0).slice(row, sets.n), batch.column(2).slice(row, sets.n), pa.array(sets.count), pa.array(sets.fingerprints().view(np.int64)), pa.array(sketches, pa.binary())],
                    ["id", "place", "n_shingles", "node", "sketch"],
                )

    return run


class _Group:
    """Sets that may be similar; links those that are into stars, one per component."""

    def __init__(self):
        self.node: list[int] = []
        self.side: list[int] = []
        self.size: list[int] = []
        self.sketch: list[np.ndarray] = []
        self.item: list[np.ndarray] = []  # empty while only sketches are compared

    def links(self, percent: int, across: bool) -> Iterator[tuple[int, int]]:
        order = np.argsort(self.size, kind="stable")
        node, side, size = (np.array(x)[order] for x in (self.node, self.side, self.size))
        words = min(map(len, self.sketch))
        sketch = np.stack([fold(self.sketch[i], words) for i in order])
        item = [self.item[i] for i in order] if self.item else None
        parent = list(range(len(order)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for i in range(len(order) - 1):
            end = np.searchsorted(size, size[i] * 100 // percent, "right")
            if end <= i + 1:
                continue
            most = (size[i] + size[i + 1 : end]) * (100 - percent) // (100 + percent)
            apart = np.bitwise_count(sketch[i + 1 : end] ^ sketch[i]).sum(1, dtype=np.int64)
            for j in np.flatnonzero((apart <= most) & ((side[i + 1 : end] != side[i]) | (not across))) + i + 1:
                if root(i) != root(j):
                    if item is not None:
                        both = size[i] + size[j] - len(np.union1d(item[i], item[j]))
                        if 100 * both < percent * (size[i] + size[j] - both):
                            continue
                    parent[root(j)] = root(i)
        for i in range(len(order)):
            if (r := root(i)) != i:
                yield int(node[r]), int(node[i])


_BLOCK = ["component", "band", "i", "j"]


def _compare(percent: int, size: int | None):
    """Links within each block: by the sketches given or, with ``size``, by the shingles of the texts given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, _Group()

        def links():
            found = list(group.links(percent, last[2] != last[3])) if len(group.node) > 1 else []
            return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        def rows(batch):
            """Set size, sketch and shingles of each row; None where an id stands for another text."""
            if size is None:
                for n, sketch in zip(batch.column("n").to_pylist(), batch.column("sketch").to_pylist()):
                    yield n, np.frombuffer(sketch, np.uint64), None
                return
            node = np.asarray(batch.column("node"))
            for row, sets in shingles(batch.column("text"), size):
                same = sets.fingerprints().view(np.int64) == node[row : row + sets.n]
                for i in range(sets.n):
                    item = sets.item[sets.first[i] : sets.first[i + 1]]
                    yield (len(item), narrow_sketch(item), item) if same[i] else None

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in _BLOCK))
            for key, side, node, row in zip(keys, batch.column("side").to_pylist(), batch.column("node").to_pylist(), rows(batch)):
                if key != last:
                    if len(group.node) > 1:
                        yield links()
                    last, group = key, _Group()
                if row is not None:
                    group.node.append(node)
                    group.side.append(side)
                    group.size.append(row[0])
                    group.sketch.append(row[1])
                    if size is not None:
                        group.item.append(row[2])
        if len(group.node) > 1:
            yield links()

    return run


def _lookup(values: np.ndarray, at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values.tolist())), at + 1)


def _blocks(member: DataFrame, percent: int) -> DataFrame:
    """Deal ``member`` (``component, node, n`` and more) out so that every pair of similar size meets in some block.

    A component's sets split by size band, and large bands into several sides that
    meet two by two.
    """
    table = bands(percent)
    own = F.size(F.filter(F.array(*map(F.lit, table["low"].tolist())), lambda x: x <= F.col("n"))) - 1
    member = member.withColumn("own", own)
    below = F.when((F.col("own") > 0) & (F.col("n") <= _lookup(table["reach"], F.greatest("own", F.lit(1)) - 1)), F.col("own") - 1)
    member = materialize(member.withColumn("band", F.explode(F.array_compact(F.array("own", below)))).drop("own"))
    sides = F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int")
    sides = member.groupBy("component", "band").agg(sides.alias("sides"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    member = member.join(sides, ["component", "band"]).withColumn("side", F.pmod(F.hash("node"), "sides"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    return member.withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other")).drop("sides", "other")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` on ``size``-word shingles.

    Returns a row per input row: ``id_col``, ``n_shingles`` (distinct shingles)
    and ``component_id``, the smallest id reachable by links.  A text without
    words (or null) has no shingles and is linked with nothing.  A row without
    id joins its component but never names it; where no row has an id, ``component_id``
    is null.  Rows may share an id.  No link
    is lost: texts that share a sketch piece form clusters, and all pairs of similar
    size within one are compared inside tasks, on blocks of bounded size.  Copies count once, and only links that connect are returned.

    Sets are told apart by 64-bit hashes: below some billion distinct texts the
    expected number of confused ones is under one.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("place", F.xxhash64("id", "text"))
    kind = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.mapInArrow(_describe(size), f"id {kind}, place long, n_shingles long, node long, sketch binary"), "shingle-sets")
    row = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("row")
    one = sets.where("n_shingles > 0").groupBy("node").agg(row, F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    one = one.select("node", "row.id", "row.place", "n", "sketch")

    keys = texts.select("text").mapInArrow(_sketch(size, percent), "key long, node long, deal long, over long")
    met = components(_rarest(keys).repartition("key").sortWithinPartitions("key", "node").mapInArrow(_meet, "a long, b long"))
    screened = _blocks(one.drop("id", "place").join(met, "node"), percent)
    screened = screened.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK).mapInArrow(_compare(percent, None), "a long, b long")

    close = one.select("node", "place", "n").join(components(screened), "node")
    # copies without an id have one place, so only one of them is read again
    texts = texts.where("id is not null").union(texts.where("id is null").dropDuplicates(["place"])).drop("id")
    close = _blocks(close, percent).join(texts, "place").repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)
    linked = components(close.mapInArrow(_compare(percent, size), "a long, b long"))

    named = one.select("node", "id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.select("node", "component", "id")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    result = sets.join(named, "node", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
