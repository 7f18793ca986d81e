"""Quality counts against a direct reading of their definition; likeness on made-up trusted and junk texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm.quality import BUCKETS, best_threshold, judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def made_up(rng, junk):
    word = lambda: "".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7)))
    return " ".join(word() + (rng.choice(["###", "$$$", "%%%"]) if junk else "") for _ in range(rng.randint(50, 200)))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [None, "", "é", "a b c a b c", "x\nx\n\n\n x\nx", " \n \n|<>", "one two three " * 40, "a b " * 30 + made_up(rng, False)]
    good = [made_up(rng, False) for _ in range(60)]
    bad = [made_up(rng, True) for _ in range(20)]
    rows = list(enumerate(texts + good + bad))
    first_bad = len(texts) + len(good)
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, good int").repartition(3)
    labels = [(i, int(i < first_bad)) for i in range(len(texts), len(rows), 3)] + [(None, 1), (4, None)]
    got = {r.doc_id: r for r in judge_quality(table, spark.createDataFrame(labels, "doc_id long, quality int"), rows=True).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text), text
        assert r.row.text == text
        if i >= len(texts):
            assert r.kept == (i < first_bad)


def test_without_labels_or_rows(spark):
    table = spark.createDataFrame([(1, "word " + " ".join(map(str, range(60))))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(table, none).first().kept
    assert judge_quality(table.limit(0), none).count() == 0


def test_best_threshold(spark):
    """Against a try of every cut, with scores spread over several ranges."""
    rng = random.Random(8)
    for spread in (5, 40, 400):
        good = [rng.randint(0, spread) / 8 for _ in range(150)]
        bad = [rng.randint(-spread, spread // 2) / 8 for _ in range(90)]
        scores = sorted({*good, *bad})
        wrong = lambda cut: sum(x < cut for x in good) * len(bad) + sum(x > cut for x in bad) * len(good)
        want = min((wrong((a + b) / 2), a - b, a, (a + b) / 2) for a, b in zip(scores, scores[1:]))[-1]
        table = spark.createDataFrame([(x, good.count(x), bad.count(x)) for x in scores], "score double, good long, bad long")
        assert best_threshold(table) == want
    assert best_threshold(table.where("good = 0")) == best_threshold(table.limit(0)) == float("-inf")


def test_every_label_counts(spark):
    """A text of one four-byte run scores the log ratio of the run's shares among all trusted and all texts."""
    n = 20_050
    table = spark.range(n + 1).selectExpr("id as doc_id", f"if(id < {n}, 'good', 'junk') as text")
    labels = spark.range(n + 1).selectExpr("id as doc_id", f"int(id < {n}) as quality")
    got = dict(judge_quality(table, labels).select(F.col("doc_id") < n, "score").distinct().collect())
    share = lambda found, runs: math.log((found + 1) / (runs + BUCKETS))
    assert math.isclose(got[True], share(n, n) - share(n, n + 1), rel_tol=1e-6)
    assert math.isclose(got[False], share(0, n) - share(1, n + 1), rel_tol=1e-6)
