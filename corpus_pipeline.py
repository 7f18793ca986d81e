"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact, pack.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written and
read again as the next stage's ``docs``.  All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import find_leaks
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.packing import pack, tokenize
from eventlens.llm.quality import judge_quality
from eventlens.llm.queries import vocabulary
from eventlens.llm.secrets import redact_secrets
from eventlens.llm.storage import stored
from eventlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, read_table(spark, folder, "labels"), rows=True).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, that with the smallest id, of each group alike in 0.8 of their five-word shingles.

    Rows are told apart by id and text, as different texts may share an id or have none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    keyed = docs.withColumn("key", key)
    groups = near_duplicates(keyed.select("key", "text"), id_col="key", size=5, percent=80)
    seen = groups.groupBy("key").agg(F.min(F.col("key") == F.col("component_id")).alias("first"), F.count("*").alias("copies"))
    seen = stored(seen.where("not first or copies > 1"), "repeated-rows")
    single = keyed.join(seen, "key", "left_anti")
    repeated = keyed.join(seen.where("first").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their benchmark passages; one that has no other words goes."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"), rows=True).where("n_hit = 0 or n_hit < n_words")
    return leaks.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked."""
    return redact_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every token piece in sequences of 1,024 tokens."""
    return pack(tokenize(docs, vocabulary())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scans", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
