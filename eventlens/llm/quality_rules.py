"""A quality classifier of readable rules, compiled into one Spark expression.

Shallow trees are fitted to statistics of labelled texts.  Every path from a root is a
rule, a few comparisons that must all hold.  A logistic regression with an L1 penalty
gives most rules the weight 0; the others add up to a text's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored

#: Labelled texts that rules are learned from.
LABELLED = 40_000

SYMBOLS = "#$%&*+/<=>@\\^_`{|}~[]"
#: Statistics of a text, as expressions over ``text``, its length ``chars``, its ``words``, ``lines`` and ``marks`` (all but letters, digits and space).
STATISTICS = {
    "n_words": lambda: F.size("words"),
    "word_length": lambda: F.col("chars") / F.size("words"),
    "distinct_words": lambda: F.size(F.array_distinct("words")) / F.size("words"),
    "repeated_words": lambda: F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))) / F.size("words"),
    "lone_symbols": lambda: F.size(F.filter("words", lambda w: (F.length(w) == 1) & F.contains(F.lit(SYMBOLS), w))),
    "words_per_line": lambda: F.size("words") / F.size("lines"),
    "distinct_lines": lambda: F.size(F.array_distinct("lines")) / F.size("lines"),
    "capitals": lambda: _share(F.regexp_count("text", F.lit(r"\p{Lu}"))),
    "digits": lambda: _share(F.regexp_count("text", F.lit("[0-9]"))),
    "symbols": lambda: _share(_marks(SYMBOLS)),
    "stops": lambda: _share(_marks(".,;:")),
    "calls": lambda: _share(_marks("!?")),
}

#: A comparison: name of the statistic, whether it must be above, and the limit.
Test = tuple[str, bool, float]


def _share(count: Column) -> Column:
    return count / F.greatest("chars", F.lit(1))


def _marks(characters: str) -> Column:
    return F.length("marks") - F.length(F.translate("marks", characters, ""))


def statistics(texts: DataFrame, keep: str) -> DataFrame:
    """Column ``keep`` and all ``STATISTICS`` of the whole ``text`` of each row (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    parts = texts.select(
        keep, text.alias("text"), F.length(text).alias("chars"), F.split(text, r"\s+").alias("words"),
        F.split(text, "\n").alias("lines"), F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "").alias("marks"),
    )
    return parts.select(keep, *(value().cast("double").alias(name) for name, value in STATISTICS.items()))


@dataclass
class RuleEnsemble:
    """Rules with their weights; a text's score is the logistic function of the sum of those that hold."""

    base: float
    weights: dict[frozenset[Test], float]

    def score(self) -> Column:
        """The score as an expression over the columns of ``statistics``."""
        total = reduce(lambda a, b: a + b, (F.when(holds(rule), w).otherwise(0.0) for rule, w in self.weights.items()), F.lit(self.base))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """Each rule as text with its weight, the strongest first."""
        ordered = sorted(self.weights.items(), key=lambda r: -abs(r[1]))
        return [f"{w:+.3f} if " + " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}" for name, above, limit in sorted(rule)) for rule, w in ordered]


def holds(rule: frozenset[Test]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in sorted(rule)))


def tree_rules(trees: str) -> set[frozenset[Test]]:
    """Every path from a root to a node below it, read from a forest's description."""
    names, rules, path = list(STATISTICS), set(), []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", trees, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (names[int(feature)], sign == ">", float(limit)))]
        rules.add(frozenset(test for _, test in path))
    return rules


def fit_rules(labelled: DataFrame, penalty: float = 1e-3) -> RuleEnsemble:
    """Learn from ``statistics`` and their ``label`` (1.0 or 0.0); without both labels the score is 0.5, or near the only one."""
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        only = labelled.first()
        return RuleEnsemble(0.0 if only is None else 4.0 if only.label else -4.0, {})
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, maxBins=64, featureSubsetStrategy="onethird", seed=7, featuresCol="features")
    trees = forest.fit(labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted(tree_rules(trees.toDebugString), key=sorted)
    kept = labelled.select("label", array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules))).alias("features"))
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100, tol=1e-4).fit(stored(kept, "rule-values"))
    return RuleEnsemble(float(weighed.intercept), {rule: float(w) for rule, w in zip(rules, weighed.coefficients) if w})


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: int = LABELLED) -> DataFrame:
    """The likelihood that each whole text is good, learned from ``labels`` (``id_col``, ``quality`` 1 or 0).

    Up to ``labelled`` of the labels, chosen by a hash of their id, are used; ids that are
    null or have both labels aren't.  Returns ``id_col``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5 on) for each input row.  A null text is empty.
    """
    chosen = labels.where(f"`{id_col}` is not null and quality in (0, 1)").groupBy(F.col(id_col).alias("id"))
    chosen = chosen.agg(F.min("quality").cast("double").alias("label"), F.max("quality").alias("other")).where("label = other")
    chosen = chosen.select("id", "label").orderBy(F.xxhash64("id"), "id").limit(labelled)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the chosen ids are bounded by `labelled`, so they may go to every task
    known = statistics(texts.join(F.broadcast(chosen), "id"), "label")
    model = fit_rules(stored(known, "labelled-statistics"))
    scored = statistics(texts, "id").select(F.col("id").alias(id_col), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
