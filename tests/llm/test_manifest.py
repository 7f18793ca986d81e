"""The manifest against a plain tree of the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm.manifest import append, height, place, verify_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes``, and the siblings of each up to it."""
    proofs, where, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for i, at in enumerate(where):
            proofs[i] += "".join(d for k, d in enumerate(runs[at // 16]) if k != at % 16)
            where[i] = at // 16
        level = [sha("".join(r)) for r in runs]
    return level[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 1000, 4096])
def test_places_in_the_log(leaves):
    names = [str(i) for i in range(leaves)]
    for top in {height(leaves), 3}:
        log = append(names, top)
        level = names
        for k in range(top + 1):
            assert [log[place(k, i, leaves, top)] for i in range(len(level))] == level
            level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        assert len(set(log)) == len(log) == place(top, 0, leaves, top) + 1


def check(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, number int").repartition(5)
    lowered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = sorted(map(tuple, verify_rows(table, ["doc_id", "source", "text"], {"text": lowered}, **options).collect()), key=str)
    line = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, line(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([line(r) for r in groups[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names]) if names else (None, [])
    want = []
    for s, top in zip(names, tops):
        for r, proof in zip(groups[s], trees[s][1]):
            changed = r[0] is not None and r[0] % 3 == 0 and r[2] is not None and r[2] != r[2].lower()
            want.append((r[0], line(r), trees[s][0], root, sha(proof + top), changed))
    assert [r[:5] for r in got] == [w[:5] for w in sorted(want, key=str)]
    for r, w in zip(got, sorted(want, key=str)):
        assert r[6] == (not w[5]) == (r[5] == root)


def test_groups_of_all_sizes(spark):
    rows = [(i, "big", f"Text {i}", 0) for i in range(5000)]
    rows += [(10_000 + i, f"s{i % 20}" if i % 7 else None, "É" * (i % 3), 0) for i in range(100)]
    rows += [(20_000, "", None, 0), (None, "", "a", 1), (None, None, "A", 1), (7, "twice", "x", 0), (7, "twice", "x", 0), (7, "twice", "Y", 0)]
    check(spark, rows)


def test_further_blocks(spark):
    check(spark, [(i, "ab"[i % 5 == 0], str(i), 0) for i in range(700)] + [(1000 + i, f"s{i}", "Z", 0) for i in range(40)], levels=1)


def test_one_row_and_none(spark):
    check(spark, [(3, None, None, 0)])
    check(spark, [])
