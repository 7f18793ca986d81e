"""Exact quantiles without gathering a column in one task.

Equal values are counted first, so a frequent value is one row.  The counts are
then dealt out by ranges of the value: each range's total tells which ranges hold
the ranks asked for, and only those are numbered.  All ranks share the same
passes, and the method is the same at every size.  Quantiles interpolate linearly
between the values of rank ``p * (n - 1)`` (from 0), like ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize


def exact_quantiles(values: DataFrame, probs: Sequence[float], n: int | None = None) -> list[float | None]:
    """Exact quantiles of column ``x`` (nulls and NaN already removed); None without values."""
    if n is None:
        n = values.count()
    if n == 0:
        return [None for _ in probs]
    places = [p * (n - 1) for p in probs]
    ranks = sorted({f(at) for at in places for f in (math.floor, math.ceil)})

    counts = values.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    counts = materialize(counts.repartitionByRange("x").withColumn("part", F.spark_partition_id()))
    # one row per partition, so this window stays small
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("c").alias("total"))
    parts = parts.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    holds = [(F.col("before") <= r) & (F.col("before") + F.col("total") > r) for r in ranks]
    parts = parts.filter(F.exists(F.array(*holds), lambda h: h)).select("part", "before")

    upto = F.col("before") + F.sum("c").over(Window.partitionBy("part").orderBy("x"))
    numbered = counts.join(parts, "part").select("x", upto.alias("upto"))
    found = numbered.agg(*[F.min(F.when(F.col("upto") > r, F.col("x"))) for r in ranks]).first()
    value = dict(zip(ranks, map(float, found)))
    return [value[math.floor(at)] + (at - math.floor(at)) * (value[math.ceil(at)] - value[math.floor(at)])
            for at in places]
