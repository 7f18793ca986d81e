"""Keyed tables: an upsert leaves alone what it has no keys of."""

import os
import random

from eventlens.session import run_dir
from eventlens.sources.sinks import read_versioned, upsert, write_version


def parts(table):
    return {os.path.dirname(f) for f in table.inputFiles()}


def test_only_touched_parts_are_written(spark):
    rng, path, want = random.Random(1), f"{run_dir(spark, 'upserts')}/table", {}
    assert read_versioned(spark, path) is None
    for size in (500, 3, 40, 0, 1):
        rows = [(rng.choice([None, *range(600)]), "é", rng.random()) for _ in range(size)]
        before = parts(read_versioned(spark, path)) if want else set()
        upsert(spark, spark.createDataFrame(rows, "id int, `a b` string, value double"), path, ["id"], order="value")
        newest = {}
        for r in rows:
            newest[r[0]] = max(r, newest.get(r[0], r), key=lambda x: x[2])
        want |= newest
        table = read_versioned(spark, path)
        assert sorted(map(tuple, table.collect()), key=str) == sorted(want.values(), key=str)
        if size in (0, 1, 3):
            assert len(before - parts(table)) <= size
    write_version(spark, table.where("id = 7"), path, ["id"])
    assert read_versioned(spark, path).count() == (7 in want)
    write_version(spark, table.limit(0), path, ["id"])
    assert read_versioned(spark, path).count() == 0 and read_versioned(spark, path).columns == table.columns
