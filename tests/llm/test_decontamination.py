"""Benchmark passages in documents against a direct reading of the definition, on made-up texts."""

import random
import re

import pytest

from eventlens.llm.decontamination import find_leaks


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, size):
    windows = {}
    for item, text in items:
        w = words_of(text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    out = []
    for doc, text in texts:
        w, hit, names = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names |= windows[tuple(w[k : k + n])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in names if x is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", [1 << 20, 900])
def test_equals_definition(spark, part_bytes):
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "Bé", "c3", "日本", "dd", "E-e", "f_g", "hh"] + [f"w{i}" for i in range(40)])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 2, 4, 9, 10, 25])))) for i in range(40)]
    items += [(77, items[5][1]), (None, " ".join(word() for _ in range(30))), (78, None), (79, " .,- ")]
    texts = [(0, None), (1, ""), (2, " \n!")]
    for i in range(3, 120):
        parts = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            source = words_of(rng.choice(items)[1])
            k = rng.randrange(len(source) + 1)
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = [x.upper() if rng.random() < 0.2 and x.isascii() else x for x in source[k : k + rng.choice([4, 10, 20])]]
        texts.append((i, rng.choice([" ", ", ", "\n"]).join(parts)))
    texts += [texts[50], (50, "other"), (None, texts[60][1])]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(documents, benchmark, part_bytes=part_bytes).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == expected(texts, items, 10)
    given = dict(texts[3:-3])
    for r in got:
        if r.n_hit == 0 and r.doc_id in given and r.doc_id != 50:
            assert r.text == given[r.doc_id]


def test_text_without_passages_and_other_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, f"Keep this. {passage.upper()}, and é this!", "x")], "doc_id long, text string, version string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    row = find_leaks(documents, benchmark, rows=True).first()
    assert row.text == "Keep this. , and é this!" and row.row.version == "x" and row["items"] == ["5"]
    assert find_leaks(documents, benchmark.limit(0)).first().n_hit == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0
