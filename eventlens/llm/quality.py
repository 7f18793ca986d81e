"""Quality rules for texts: counts that flag junk, and likeness to trusted texts.

Every four bytes of a text count into one of ``BUCKETS`` hash buckets.  The
buckets' shares among trusted texts and in the whole corpus are two multinomials;
a text's score is the mean log ratio of the two over its own four-byte runs, so it
doesn't depend on length.  Texts of the corpus's junk score low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import stored
from eventlens.llm.words import chunks, grams, slices
from eventlens.session import materialize

GRAM_BYTES, BUCKETS = 4, 1 << 16

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the byte run that begins at each position."""
    n = max(0, len(data) - GRAM_BYTES + 1)
    value = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        value = (value << np.uint32(8)) | data[k : k + n]
    return ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs in each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            bucket = _buckets(data)
            inside = np.ones(len(data), bool)
            for k in range(1, GRAM_BYTES):  # a run ends with its text
                inside[np.maximum(offsets[1:] - k, offsets[:-1])[np.diff(offsets) > 0]] = False
            total += np.bincount(bucket[inside[: len(bucket)]], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def _log_shares(texts: DataFrame) -> np.ndarray:
    """The logarithm of each bucket's share of all runs in ``texts``, each counted once more than it is found."""
    counts = np.ones(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] += n
    return np.log(counts) - np.log(counts.sum())


def _likeness(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(ratio[_buckets(data)])]
    end = np.maximum(offsets[1:] - GRAM_BYTES + 1, offsets[:-1])
    low = np.minimum(offsets[:-1], len(total) - 1)
    return (total[np.minimum(end, len(total) - 1)] - total[low]) / np.maximum(end - offsets[:-1], 1)


def _repeated(part) -> np.ndarray:
    """Words of each text in three-word windows found twice or more in it."""
    at = np.flatnonzero(part.whole(3))
    hit = np.zeros(len(part.start), bool)
    if len(at):
        item = (part.doc[at].astype(np.uint64) << np.uint64(48)) | (grams(part.hashes(), 3)[at] >> np.uint64(16))
        ordered = np.sort(item)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            place = np.minimum(np.searchsorted(twice, item), len(twice) - 1)
            for k in range(3):
                hit[at[twice[place] == item] + k] = True
    return np.diff(np.r_[0, np.cumsum(hit)][part.first])


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = (text or "").split("\n")
    if len(set(lines)) == len(lines):
        return 0
    worded = [line for line in lines if line.strip(" \t\v\f\r")]
    return len(worded) - len(set(worded))


def _judge(ratio: np.ndarray, field: int | None = None):
    """Counts and score of each text; with ``field``, the text is that field of a row, which is handed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, given = batch.columns
            texts = given if field is None else given.field(field)
            for row, part in chunks(texts):
                per_text = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][part.offsets])
                yield pa.record_batch(
                    [ids.slice(row, part.n), pa.array(part.count),
                     pa.array(per_text(part.inside & (part.data & 0xC0 != 0x80))), pa.array(per_text(_SYMBOLS[part.data])),
                     pa.array([_repeated_lines(t) for t in texts.slice(row, part.n).to_pylist()], pa.int64()),
                     pa.array(_repeated(part)), pa.array(_likeness(part.data, part.offsets, ratio)),
                     *([] if field is None else [given.slice(row, part.n)])],
                    ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", *([] if field is None else ["row"])],
                )

    return run


def best_threshold(scores: DataFrame) -> float:
    """The score that parts trusted from rejected texts with the fewest errors, as a share of each kind.

    ``scores`` holds each ``score`` once, with the number of ``good`` and ``bad`` texts that
    have it.  Of equally good thresholds, the middle of the widest gap between scores.
    Running totals are taken within ranges of the score, so no task sees all of them.
    """
    good, bad, n = scores.agg(F.sum("good"), F.sum("bad"), F.count("*")).first()
    if not good or not bad or n < 2:
        return -np.inf
    ranges = materialize(scores.repartitionByRange("score").withColumn("part", F.spark_partition_id()))
    # one row per range, so these windows stay small
    order = Window.orderBy("part")
    before = lambda c: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"{c}_before")
    parts = ranges.groupBy("part").agg(F.min("score").alias("first"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    parts = parts.select("part", before("good"), before("bad"), F.lead("first").over(order).alias("next"))
    within = Window.partitionBy("part").orderBy("score")
    upto = lambda c: (F.col(f"{c}_before") + F.sum(c).over(within)).cast("decimal(19,0)")
    cuts = ranges.join(parts, "part").select(
        "score", F.coalesce(F.lead("score").over(within), "next").alias("above"),
        (upto("good") * F.lit(bad).cast("decimal(19,0)") - upto("bad") * F.lit(good).cast("decimal(19,0)")).alias("wrong"),
    )
    best = cuts.where("above is not null").agg(F.min(F.struct("wrong", (F.col("score") - F.col("above")).alias("gap"), "score", "above"))).first()[0]
    return (best.score + best.above) / 2


_BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def judge_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: bool = False) -> DataFrame:
    """Judge every text by counting rules and by its likeness to trusted texts.

    ``labels`` (``id_col``, ``quality`` 1 or 0) marks trusted and rejected texts; an id with
    both labels is rejected.  All trusted texts give the target distribution, and all
    labelled ones that pass the counting rules the threshold.  The corpus's distribution counts all texts.

    Returns a row per input row: ``id_col``; ``n_words``; ``word_chars`` (code points
    in words); ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that
    equal an earlier one); ``n_repeat_words`` (words in three-word windows found twice
    or more); ``base_failed`` (under 50 words, or over half of them repeated); ``score``
    (mean log ratio) and ``kept``.  With ``rows``, a struct ``row`` holds the input row.
    A null text is empty.  Without trusted or without rejected texts only the counting
    rules decide.
    """
    labelled = labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1))
    labelled = labelled.groupBy(F.col(id_col).alias("id")).agg((F.min("quality") == 1).alias("trusted"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # labels grow with the texts, so they don't go to every task
    trusted = texts.join(labelled.where("trusted").hint("merge"), "id", "left_semi")
    ratio = _log_shares(trusted) - _log_shares(texts)

    counts = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
    known = texts.mapInArrow(_judge(ratio), counts).where(f"not ({_BASE_FAILED})").select("id", "score").join(labelled, "id")
    known = known.groupBy("score").agg(F.count_if("trusted").alias("good"), F.count_if(~F.col("trusted")).alias("bad"))
    threshold = best_threshold(stored(known, "labelled-scores"))

    if rows:  # the text goes to Python once, as part of its row
        whole = documents.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
        judged = whole.mapInArrow(_judge(ratio, documents.columns.index(text_col)), f"{counts}, row {whole.schema['row'].dataType.simpleString()}")
    else:
        judged = texts.mapInArrow(_judge(ratio), counts)
    judged = judged.withColumn("base_failed", F.expr(_BASE_FAILED)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    return judged.withColumnRenamed("id", id_col)
