"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of a tree per group; every ``FANOUT`` neighbouring digests are hashed
into one of the next level, until one is left.  The groups' roots are the leaves of one
more tree, whose root stands for the dataset.

Builders take aligned blocks of ``FANOUT ** LEVELS`` leaves.  Each appends the digests of its subtree
to a log in the order in which they complete (postorder), so a subtree is one run of the
log, and the place of any node follows from the sizes of the subtrees before it.  A proof
looks its siblings up at these places.  Roots of blocks are the leaves of further blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.operators.numbering import numbered

FANOUT, LEVELS = 16, 3
#: Characters of a digest.
WIDTH = 64


def leaf(values: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for null, else the value's length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(count: int, most: int = LEVELS) -> int:
    """Levels above the leaves in a block of a tree with ``count`` leaves, ``most`` at a time."""
    return next((h for h in range(most) if FANOUT**h >= count), most)


def place(level: int, number: int, leaves: int, top: int) -> int:
    """Where the log of ``leaves`` leaves and ``top`` further levels has node ``number`` of ``level``.

    Before it stand all nodes up to its level that end with its last leaf or earlier, and
    the higher ones that ended before that leaf.
    """
    end = min((number + 1) * FANOUT**level, leaves)
    lower = sum(-(-end // FANOUT**k) for k in range(level + 1))
    return lower + sum((end - 1) // FANOUT**k for k in range(level + 1, top + 1)) - 1


def append(leaves: list[str], top: int) -> list[str]:
    """All digests of a subtree of ``top`` levels above ``leaves``, in the order in which they complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(top + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < top and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = "".join(waiting[level]), []
        add(level + 1, digest(run))

    for node in leaves:
        add(0, node)
    for level in range(top):  # the last run of a level may be short
        if waiting[level]:
            close(level)
    return log


def _builder(levels: int):
    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("number")
        first = nodes.slice(0, 1).to_pylist()[0]
        top = height(first["count"], levels)
        log = "".join(append(nodes["digest"].to_pylist(), top))
        return pa.table({"tree": [first["tree"]], "first": [first["number"]], "count": [first["count"]], "leaves": [len(nodes)], "top": [top], "log": [log]})

    return build


def build_log(nodes: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The log of all trees whose leaves are ``nodes`` (``tree``, ``number``, ``count`` of the tree, ``digest``).

    One table for the leaves, one for the roots of their blocks, and so on; each has a row
    per block: ``tree``, ``first`` (number of its first leaf), ``count``, ``leaves``,
    ``top`` (levels above them), ``log``, and ``done`` if its root is the tree's.
    """
    block, tables = FANOUT**levels, []
    while not tables or not nodes.isEmpty():
        grouped = nodes.groupBy("tree", F.expr(f"number div {block}"))
        built = grouped.applyInArrow(_builder(levels), "tree string, first long, count long, leaves long, top long, log string")
        tables.append(stored(built.withColumn("done", F.col("count") <= block), "manifest-log"))
        nodes = tables[-1].where("not done").select(
            "tree", F.expr(f"first div {block}").alias("number"), F.expr(f"(count + {block - 1}) div {block}").alias("count"), F.right("log", F.lit(WIDTH)).alias("digest")
        )
    return tables


def roots(log: list[DataFrame]) -> DataFrame:
    """The root of each tree: ``tree``, ``digest``."""
    return reduce(DataFrame.union, (t.where("done").select("tree", F.right("log", F.lit(WIDTH)).alias("digest")) for t in log))


def _below(log: str, leaves: int, top: int) -> list[str]:
    """The digests of each level below a block's root, looked up at their places in its log."""
    found = []
    for level in range(top):
        places = (WIDTH * place(level, k, leaves, top) for k in range(-(-leaves // FANOUT**level)))
        found.append("".join(log[p : p + WIDTH] for p in places))
    return found


def siblings(levels: list[str], number: int) -> list[str]:
    """For each level from leaf ``number`` upwards, the siblings before the node on its way and those after it."""
    path = []
    for text in levels:
        run, at = number // FANOUT * FANOUT * WIDTH, number * WIDTH
        path += text[run:at], text[at + WIDTH : run + FANOUT * WIDTH]
        number //= FANOUT
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(path[::2], path[1::2]):
        node = digest(before + node + after)
    return node


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            below, leaves = _below(row["log"], row["leaves"], row["top"]), range(row["leaves"])
            above = pa.array([siblings(below, k) + row["above"] for k in leaves], pa.list_(pa.string()))
            yield pa.record_batch([pa.array([row["tree"]] * len(leaves)), pa.array([row["first"] + k for k in leaves]), above], ["tree", "number", "above"])


def _with_paths(log: list[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """The blocks of leaves with ``above``, the siblings from their root on; ``tops`` has those of each tree's root."""
    blocks = log[-1].join(tops, "tree")
    for table in log[-2::-1]:
        higher = blocks.mapInArrow(_leaf_paths, "tree string, number long, above array<string>")
        higher = higher.select("tree", (F.col("number") * block).alias("first"), "above")
        done = table.where("done").join(tops, "tree")
        blocks = done.union(table.where("not done").join(higher, ["tree", "first"]).select(done.columns))
    return blocks


def _prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    block = blocks.to_pylist()[0]
    below = _below(block["log"], block["leaves"], block["top"])
    paths = [siblings(below, n - block["first"]) + block["above"] for n in rows["number"].to_pylist()]
    proofs = [digest("".join(path)) for path in paths]
    folded = [fold(node, path) for node, path in zip(rows["found"].to_pylist(), paths)]
    return rows.select(["id", "leaf", "tree"]).append_column("proof", pa.array(proofs)).append_column("folded", pa.array(folded))


def verify_rows(documents: DataFrame, columns: list[str], found: dict[str, Column] | None = None, id_col: str = "doc_id", group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents`` and check every row, as found later, against it.

    A leaf covers ``columns``; leaves are ordered by ``id_col`` within their ``group_col``
    (null first, then in byte order).  ``found`` gives the later value of columns; others are
    unchanged.  Returns a row per input row: ``id_col``, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (of all siblings up to the root), ``folded_root``
    (from the leaf as found and these siblings) and ``verified``.

    A builder makes ``levels`` of a tree at once.  Null ids come first; rows with equal ids
    are ordered by their leaf.  No rows give no rows.
    """
    block = FANOUT**levels
    found = found or {}
    as_found = leaf([found.get(c, F.col(c)) for c in columns])
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), group.alias("tree"), leaf([F.col(c) for c in columns]).alias("leaf"), as_found.alias("found"))
    rows = stored(numbered(stored(rows, "leaves"), ["tree"], ["id", "leaf"], count="count"), "numbered-leaves")

    log = build_log(rows.select("tree", "number", "count", F.col("leaf").alias("digest")), levels)
    groups = stored(numbered(roots(log), [], ["tree"], count="count"), "groups")
    top_log = build_log(groups.select(F.lit("").alias("tree"), "number", "count", "digest"), levels)
    top = _with_paths(top_log, documents.sparkSession.createDataFrame([("", [])], "tree string, above array<string>"), block)
    tops = top.mapInArrow(_leaf_paths, "tree string, number long, above array<string>").select("number", "above")
    root = roots(top_log).first()
    groups = groups.join(tops, "number").withColumn("root", F.lit(root and root.digest))

    blocks = _with_paths(log, groups.select("tree", "above"), block)
    kind = rows.schema["id"].dataType.simpleString()
    proved = rows.groupBy("tree", F.expr(f"number div {block}")).cogroup(blocks.groupBy("tree", F.expr(f"first div {block}")))
    proved = proved.applyInArrow(_prove, f"id {kind}, leaf string, tree string, proof string, folded string")
    return proved.join(groups.select("tree", F.col("digest").alias("subroot"), "root"), "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
