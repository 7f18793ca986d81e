"""Row numbers across tasks against a direct count."""

import random
from collections import defaultdict

from eventlens.operators.numbering import numbered


def test_numbers_of_a_large_key(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b", "a", "a"]), rng.choice([None, *range(400)]), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "part0 string, at int, place0 int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(table, ["part0"], ["at"], "n", "all").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.place0 for r in found) == list(range(3000))
    groups = defaultdict(list)
    for r in found:
        groups[r.part0].append(r)
    for group in groups.values():
        group.sort(key=lambda r: r.n)
        assert [r.n for r in group] == list(range(len(group)))
        assert {r.all for r in group} == {len(group)}
        order = [(r.at is not None, r.at or 0) for r in group]
        assert order == sorted(order)


def test_numbers_without_keys_or_rows(spark):
    table = spark.range(50).repartition(5)
    assert [(r.id, r.number) for r in numbered(table, [], ["id"]).orderBy("id").collect()] == [(i, i) for i in range(50)]
    assert numbered(table.limit(0), ["id"], ["id"]).count() == 0
