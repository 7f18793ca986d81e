"""The classifier's statistics against plain counts, and its accuracy on held-out made-up texts."""

import random
import re

from eventlens.llm.quality_rules import STATISTICS, score_quality, statistics, tree_rules


def plain(text):
    text = text or ""
    words, lines, n = re.split(r"\s+", text), text.split("\n"), len(text)
    share = lambda characters: sum(c in characters for c in text) / max(n, 1)
    return {
        "n_words": len(words), "word_length": n / len(words), "distinct_words": len(set(words)) / len(words),
        "repeated_words": sum(a == b for a, b in zip(words, words[1:])) / len(words),
        "lone_symbols": sum(w in set("#$%&*+/<=>@\\^_`{|}~[]") for w in words),
        "words_per_line": len(words) / len(lines), "distinct_lines": len(set(lines)) / len(lines),
        "capitals": sum(c.isupper() for c in text) / max(n, 1), "digits": share("0123456789"),
        "symbols": share("#$%&*+/<=>@\\^_`{|}~[]"), "stops": share(".,;:"), "calls": share("!?"),
    }


def test_statistics(spark):
    texts = [None, "", " ", "One one one | two\nÉté 12%!", "\n\n", "a a a\n# # #\na a a", "x" * 100_000 + " x x"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in statistics(table, "id").collect():
        want = plain(texts[r.id])
        assert all(abs(r[name] - want[name]) < 1e-12 for name in STATISTICS), (texts[r.id], r, want)


def made_up(rng, junk):
    words = ["".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 120))]
    if junk == 1:
        words = [w + "$$" for w in words]
    if junk == 2:
        words = words[:4] * 20
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(5)
    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    rows = [(i, made_up(rng, kind), 5.0, "x") for i, kind in enumerate(kinds)] + [(900, None, 1.0, "y"), (None, "", 1.0, "y"), (3, "again", 1.0, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words double, stats string").repartition(4)
    labels = [(i, int(not kind)) for i, kind in enumerate(kinds) if i % 3] + [(None, 1), (901, None), (4, 1), (4, 0)]
    got = score_quality(table, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [r.predicted == (not kinds[r.doc_id]) for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0 and r.doc_id != 3]
    assert sum(held_out) >= 0.98 * len(held_out)


def test_few_labels(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.predicted for r in score_quality(table, labels).collect()} == {1}
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).count() == 0


def test_rules_of_a_tree():
    trees = """Forest
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     If (feature 0 <= 2.0)
      Predict: 0.0
     Else (feature 0 > 2.0)
      Predict: 1.0
    Else (feature 1 > 0.5)
     Predict: 1.0
"""
    low, short, long = ("word_length", False, 0.5), ("n_words", False, 2.0), ("n_words", True, 2.0)
    assert tree_rules(trees) == {frozenset({low}), frozenset({low, short}), frozenset({low, long}), frozenset({("word_length", True, 0.5)})}
