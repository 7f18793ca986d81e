"""The corpus operators applied to stored tables.

Every function takes ``(spark, folder)``, where the folder holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and returns a row per
document, page, piece or finding of the whole table.  The tokenizer's vocabulary is
looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import find_leaks
from eventlens.llm.html_text import extract_text
from eventlens.llm.manifest import verify_rows
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.packing import pack, tokenize
from eventlens.llm.quality import judge_quality
from eventlens.llm.quality_rules import score_quality
from eventlens.llm.repeated_passages import remove_repeats
from eventlens.llm.secrets import scan_secrets
from eventlens.llm.storage import stored
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.url_rules import Rule, judge_urls
from eventlens.llm.warc import index_archives, read_records, write_archives
from eventlens.llm.whitening import whiten
from eventlens.session import run_dir
from eventlens.sources.tables import read_table

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]

#: The time stamped on archived pages.
CRAWL_DATE = "2025-03-10T12:30:00Z"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they exceed a training sequence."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, likeness to trusted texts, and verdict."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words repeat benchmark passages, and of which items."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and read every record back.

    A revisit has no payload of its own; its size is that of the page it refers to.
    """
    archives = stored(write_archives(read_table(spark, folder, "pages"), run_dir(spark, "archives"), CRAWL_DATE), "archives-written")
    records = read_records(stored(index_archives(archives), "archive-index"))
    records = stored(records.select("record_id", "record_type", "refers_to", "payload_digest", "found_digest", F.octet_length("payload").cast("long").alias("size")), "records")
    full = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"), F.col("found_digest").alias("payload_digest"))
    full = full.agg(F.max("size").alias("full_size"))
    whole = F.col("record_type") == "response"
    page_id = lambda c: F.col(c).cast(read_table(spark, folder, "pages").schema["page_id"].dataType)
    return records.join(full, ["refers_to", "payload_digest"], "left").select(
        page_id("record_id").alias("page_id"), F.when(whole, F.col("size")).otherwise(F.col("full_size")).alias("payload_bytes"),
        F.when(whole, F.col("found_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_id("refers_to").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every token piece of every document in training sequences of 1,024 tokens."""
    return pack(tokenize(read_table(spark, folder, "documents"), vocabulary())).withColumnRenamed("id", "doc_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the forest's verdict."""
    return scan_secrets(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.9 on three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the four leading components of all, scaled to deviation 1."""
    return whiten(read_table(spark, folder, "embeddings"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether it still fits after some texts lost their capitals."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.when(changed, F.translate("text", capitals, small)).otherwise(F.col("text"))
    documents = read_table(spark, folder, "documents")
    return verify_rows(documents, ["doc_id", "source", "lang", "n_chars", "text"], {"text": found})


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, by rules learned from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
