"""The similarity join against brute force over all pairs of made-up texts."""

import random
import re

import pytest

from corpus_pipeline import distinct_documents
from eventlens.llm import near_duplicates as nd
from eventlens.llm.components import components


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_texts(seed, n=260):
    """Originals of many lengths and copies with a few words changed, some with a shared passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(12))
    texts = ["", None, "one", "One", "two words", "a b c", "a b  c\n", " \t\n"]
    while len(texts) < n:
        if len(texts) < 60 or rng.random() < 0.3:
            words = [word() for _ in range(rng.choice([3, 8, 11, 12, 13, 20, 40, 90, 300]))]
            if rng.random() < 0.3:
                words.append(passage)
        else:
            words = (rng.choice(texts[8:]) or "x").split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
                words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2), (3, 80, 3), (2, 65, 4), (3, 60, 5), (1, 50, 6), (3, 100, 7)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, seed):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 20)
    rows = made_up_texts(seed)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(table, size=size, percent=percent).collect()}
    assert got == expected(rows, size, percent)


def test_every_similar_pair_shares_a_key():
    """Pigeonhole: sets that differ as much as the threshold allows still meet, at every size."""
    import numpy as np

    rng = np.random.default_rng(4)
    for percent in (80, 90):
        table = nd.bands(percent)
        for n in (9, 10, 14, 21, 40, 95, 400, 3000):
            for _ in range(20):
                most = (2 * n) * (100 - percent) // (100 + percent) // 2
                a = rng.choice(1 << 48, n + most, replace=False).astype(np.uint64)
                pair = [np.sort(a[:n]), np.sort(a[most:])]
                if not most:
                    continue
                band = np.array([np.searchsorted(table["low"], n, "right") - 1])
                keys = []
                for x in pair:
                    found = nd._pieces(np.zeros(n, np.int64), x, np.zeros(1, np.uint64), band, percent)
                    keys.append({int(k) for key, _ in found for k in key})
                assert keys[0] & keys[1]


def test_texts_without_an_id(spark):
    """They are compared like others, and links may run through them."""
    words = [f"w{i}" for i in range(40)]
    near = lambda *changed: " ".join("x" if i in changed else w for i, w in enumerate(words))
    rows = [(7, near()), (None, near(0)), (None, near(0)), (8, near(0, 1, 2, 3)), (None, "other " + near(20)[::-1]), (None, near(20)[::-1]), (9, "alone")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1, percent=90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 7), (0, 7), (7, 7), (8, 7), (9, 9)]


def test_odd_rows(spark):
    """Null ids and texts, repeated ids, extra columns and an empty table."""
    rows = [(None, "a b c d e f g h", 1), (3, "a b c d e f g h", 2), (3, "other words here", 3), (2, "other words here", 4), (9, None, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in nd.near_duplicates(table).collect())
    assert got == [(0, 4, 3), (2, 1, 2), (3, 1, 2), (3, 4, 3), (9, 0, 9)]
    assert nd.near_duplicates(table.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 199)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def test_one_row_stays_of_each_group(spark):
    """Repeated rows, copies without an id, and different texts that share an id."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (None, d), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, distinct_documents(spark, table, "").collect()), key=str)
    assert got == sorted([(1, a), (None, b), (3, c), (4, d), (5, None)], key=str)


def test_texts_that_share_only_a_passage_rarely_meet(spark):
    rng = random.Random(9)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(300)) + " " + passage for _ in range(60)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    keys = table.mapInArrow(nd._sketch(5, 80), "key long, node long, deal long, over long")
    sharing = keys.join(keys.groupBy("key").count().where("count > 1"), "key").select("node").distinct().count()
    assert sharing > 30 and nd._rarest(keys).select("node").distinct().count() < 10
