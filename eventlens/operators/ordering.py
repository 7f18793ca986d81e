"""Neighbouring rows in time order without one task per key.

``lead``/``lag`` over ``Window.partitionBy(key).orderBy(ts)`` sends every row of
a key to a single task; with a hot key (one operation or series holding a third
of all rows) that task holds a third of the data.  ``with_neighbour`` computes
the same result per (key, time bucket): inside a bucket an ordinary window
gives the neighbour, and a row at a bucket edge takes it from the nearest
non-empty bucket through a summary that has one row per key and bucket.  The
buckets bound the work per task; the summary grows with the time span, not
with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   cols: Sequence[str], *, direction: str = "next", name: str = "_nb") -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the next (or previous) row of the key.

    ``order`` must be a total order within a key (add tie-breakers), with the
    first column non-null; ``bucket`` must be non-decreasing in that order
    (e.g. ``date_trunc('hour', ts)``).  Rows without a neighbour get null.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    nxt = direction == "next"
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order)
    wr = Window.partitionBy(*keys, "_bk").orderBy(*[F.col(c).desc() for c in order])
    payload = F.struct(*cols)
    b = b.withColumns({
        name: (F.lead(payload).over(w) if nxt else F.lag(payload).over(w)),
        "_edge": (F.row_number().over(w) == 1) if nxt else (F.row_number().over(wr) == 1),
    })
    # The rows that need a neighbour from another bucket are exactly those the
    # in-bucket window left without one (the payload struct itself is never null).
    b = b.withColumn("_tail", F.col(name).isNull())
    # The row each bucket hands to its neighbour bucket: its first row when
    # looking forward (the previous bucket's tail needs it), its last row
    # when looking back.  One row per key and bucket.
    edges = b.filter("_edge").select(*keys, "_bk", payload.alias("_hand"))
    bw = Window.partitionBy(*keys).orderBy("_bk")
    edges = edges.withColumn("_from", F.lead("_hand").over(bw) if nxt else F.lag("_hand").over(bw))
    e = edges.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col("_bk").alias("_e_bk"), "_from")
    cond = reduce(lambda x, y: x & y,
                  [b[k].eqNullSafe(e[f"_e_{k}"]) for k in keys] + [b["_bk"] == e["_e_bk"]])
    joined = b.join(e, cond, "left")
    return joined.withColumn(name, F.when(F.col("_tail"), F.col("_from")).otherwise(F.col(name))) \
        .select(*df.columns, name)


def with_prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   value: str, name: str = "_prior_max") -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the key's rows strictly earlier in ``order``.

    Computed per (key, bucket) with a running window, plus the maximum carried
    in from the key's earlier buckets through a one-row-per-bucket summary.
    """
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.max(value).over(w))
    summary = b.groupBy(*keys, "_bk").agg(F.max(value).alias("_bmax"))
    sw = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(sw)).select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_bk").alias("_s_bk"), "_carry")
    cond = reduce(lambda x, y: x & y,
                  [b[k].eqNullSafe(summary[f"_s_{k}"]) for k in keys] + [b["_bk"] == summary["_s_bk"]])
    joined = b.join(summary, cond, "left")
    return joined.withColumn(name, F.greatest("_within", "_carry")).select(*df.columns, name)
