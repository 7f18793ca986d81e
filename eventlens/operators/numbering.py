"""Consecutive numbers for the rows of each key, whatever share of all rows a key holds.

``row_number`` over a window would sort all rows of a key in one task.  Here rows are
sorted by ranges of key and order, so that a large key spreads over many tasks; each
task numbers its own rows, and running totals of the tasks' counts give where each begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import run_dir


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "number", count: str | None = None) -> DataFrame:
    """Add ``name``, the place of each row (from 0) among those with equal ``keys`` by ``order``.

    Nulls are equal as keys and come first in the order; which of several rows equal in
    ``order`` comes first is open.  ``count`` names a further column for the key's number of
    rows.  The sorted rows are stored once, so numbers stay the same when a task is repeated.
    """
    taken = {c.lower() for c in df.columns}
    part, place, start = (next(f"{c}{i}" for i in range(len(taken) + 1) if f"{c}{i}" not in taken) for c in ("part", "place", "start"))
    tie = F.monotonically_increasing_id()
    path = run_dir(df.sparkSession, "numbered")
    ordered = df.withColumn(place, tie).repartitionByRange(*keys, *order, place).sortWithinPartitions(*keys, *order, place)
    ordered.withColumns({part: F.spark_partition_id(), place: tie}).write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.withColumn(part, F.lit(0)).schema).parquet(path)

    sizes = ordered.groupBy(*keys, part).agg(F.count("*").alias("size"), F.min(place).alias("from"))
    before = Window.partitionBy(*keys).orderBy(part)
    sizes = sizes.select(F.struct(
        *(F.col(k).alias(f"key{i}") for i, k in enumerate(keys)), F.col(part).alias("part"),
        (F.sum("size").over(before) - F.col("size") - F.col("from")).alias("first"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("all"),
    ).alias(start))
    at = F.col(start)
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(at[f"key{i}"]) for i, k in enumerate(keys)), F.col(part) == at["part"])
    numbers = {name: F.col(place) + at["first"]} | ({count: at["all"]} if count else {})
    return ordered.join(sizes, same).select(*df.columns, *(value.alias(c) for c, value in numbers.items()))
