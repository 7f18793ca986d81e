"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize

#: Edges a task joins up at once.
BLOCK_EDGES = 1_000_000

#: Parts into which every node's larger neighbours are dealt.  Spark splits larger
#: parts further when it finds them skewed, which it can't do right on an aggregate.
PARTS = 4


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (integer columns ``a``, ``b``) with its component's smallest node.

    Returns ``node, component``.  Edges are rewired towards smaller neighbours
    until every node points at its component's smallest one (large-star and
    small-star steps), so the number of passes grows with the logarithm of the
    longest path, and a node with very many edges is only ever aggregated, never
    collected.  Before each pass tasks join up the edges they hold, which leaves
    fewer and shorter paths.  Nulls, loops and repeated edges are ignored; without
    edges the result is empty.  Each pass is checkpointed in the session's shared folder.
    """
    pairs = _joined_up(edges)
    while not _all_stars(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # every node's larger neighbours, and the node, point at its smallest neighbour or itself
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        low = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        above = both.where("b > a").withColumn("part", F.pmod(F.hash("b"), F.lit(PARTS)))
        large = above.join(low, ["a", "part"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        # every node and its smaller neighbours point at the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        pairs = _joined_up(
            small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        )
    pairs = pairs.distinct()
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _joined_up(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes, with ``a > b``.

    Repeated edges go first, so that the tasks, which hold edges by larger node, get each once.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    return materialize(edges.distinct().repartition("a").mapInArrow(_stars, "a long, b long"))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append(np.stack([np.asarray(c) for c in batch.columns]))
        n += batch.num_rows
        if n >= BLOCK_EDGES:
            yield _star(np.concatenate(held, axis=1))
            held, n = [], 0
    if n:
        yield _star(np.concatenate(held, axis=1))


def _star(edges: np.ndarray) -> pa.RecordBatch:
    """Point every node of these edges at the smallest one it is connected with."""
    node, (a, b) = np.unique(edges, return_inverse=True)
    low = np.arange(len(node))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    moved = low != np.arange(len(node))
    return pa.record_batch([pa.array(node[moved]), pa.array(node[low[moved]])], ["a", "b"])


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node points at one other at most, and no node both points and is pointed at."""
    ends = pairs.select(F.col("a").alias("node"), "b").union(pairs.select("b", F.lit(None)))
    ends = ends.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.count_if(F.col("b").isNull()).alias("pointed"))
    return ends.where("low <> high or low is not null and pointed > 0").isEmpty()
