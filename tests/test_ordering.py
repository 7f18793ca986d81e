"""Bucketed neighbours and running maxima against plain per-key windows and direct loops."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.ordering import with_neighbour, with_prior_max


@pytest.fixture(scope="module")
def rows(spark):
    random.seed(11)
    # a hot key with half the rows, a null key, many ties in the ordering value
    data = [(random.choice(["hot", "hot", "a", None]), random.randint(0, 300), random.randint(0, 2))
            for _ in range(4000)]
    return spark.createDataFrame(data, "k string, t long, v long")


@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbour_equals_window_with_ties(spark, rows, direction):
    got = with_neighbour(rows, ["k"], ["t", "v"], F.floor(F.col("t") / 17), ["t", "v"],
                         direction=direction)
    w = Window.partitionBy("k").orderBy("t", "v")
    fn = F.lead if direction == "next" else F.lag
    want = rows.withColumn("_nb", fn(F.struct("t", "v")).over(w))
    def proj(d):
        return d.select("k", "t", "v", F.col("_nb.t").alias("nt"), F.col("_nb.v").alias("nv"))

    assert proj(got).exceptAll(proj(want)).count() == 0
    assert proj(want).exceptAll(proj(got)).count() == 0


def test_prior_max_equals_loop(spark, rows):
    data = [(r.k, r.t, r.v, i) for i, r in enumerate(rows.collect())]
    df = spark.createDataFrame(data, "k string, t long, v long, i long")
    got = {r.i: r._prior_max for r in
           with_prior_max(df, ["k"], ["t", "i"], F.floor(F.col("t") / 23), "v").collect()}
    for k in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[3]))
        best = None
        for d in seq:
            assert got[d[3]] == best
            best = d[2] if best is None else max(best, d[2])
