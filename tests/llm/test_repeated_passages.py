"""Removal of repeated passages against a direct reading of its definition, on made-up texts."""

import random
import re

import pytest

from eventlens.llm.repeated_passages import remove_repeats


def expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, seed", [(50, 1), (12, 2), (5, 3)])
def test_equals_definition(spark, window, seed):
    rng = random.Random(seed)
    vocabulary = ["é", "b", "cc", "Dd", "eee,", "f.", "g"] * 2 + [f"w{i}" for i in range(60)]
    texts = ["", None, " \n", "x " * 400, "x " * 90, "a b " * 80]
    for _ in range(110):
        parts = []
        for _ in range(rng.randint(1, 4)):
            if texts and rng.random() < 0.6:
                w = (rng.choice(texts) or "").split()
                k = rng.randrange(len(w) + 1)
                parts += w[k : k + rng.choice([window - 1, window, window + 1, 3 * window])]
            else:
                parts += [rng.choice(vocabulary) for _ in range(rng.randint(1, 2 * window))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    ids = list(range(10, 10 + len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts)) + [(None, texts[-1]), (ids[9], texts[12]), (ids[9], texts[9])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = remove_repeats(table, window=window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == expected(rows, window)
    for r in got:
        assert sum(s.words for s in r.spans) == r.n_removed


def test_empty_table_and_other_columns(spark):
    table = spark.createDataFrame([(1, "a b", "z")], "page long, body string, first string")
    assert [tuple(r)[:3] for r in remove_repeats(table, "page", "body").collect()] == [(1, 2, 0)]
    assert remove_repeats(table.limit(0), "page", "body").count() == 0
