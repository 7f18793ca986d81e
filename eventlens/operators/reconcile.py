"""Accounting for broker records after landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ingest import tag_records
from eventlens.schemas import ACTIVITY_TOPIC, TRANSACTION_TOPIC
from eventlens.session import materialize

#: Landed and quarantined rows name their record by these columns.
POSITION_SCHEMA = "partition int, offset long"
#: What identifies an event that may be delivered more than once; readings have no such ID.
IDENTITIES = {ACTIVITY_TOPIC: "event_id", TRANSACTION_TOPIC: "transaction_id"}


def reconcile(records: DataFrame, topic: str, landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per hour of broker time, where the records of ``topic`` ended up.

    Every record counts in exactly one of: ``quarantined`` (breaks its contract and is in
    quarantine); ``repeated`` (its event came in an earlier valid record); ``landed`` (any
    other valid record that is in the landed table); ``lost`` (the rest).  ``landed`` and
    ``quarantined`` are the stored tables, with the ``partition`` and ``offset`` of each row.
    """
    identity = IDENTITIES.get(topic)
    found = tag_records(records, topic, keep=("topic", "partition", "offset"))
    found = materialize(found.select("partition", "offset", "processing_time", "valid", F.col(identity).alias("id") if identity else F.lit(None).cast("string").alias("id")))
    place = F.struct("processing_time", "partition", "offset")
    first = found.where("valid and id is not null").groupBy("id").agg(F.min(place).alias("first"))

    stored = landed.select("partition", "offset", F.lit(1).alias("landed"), F.lit(0).alias("kept_out"))
    stored = stored.union(quarantined.select("partition", "offset", F.lit(0), F.lit(1)))
    stored = stored.groupBy("partition", "offset").agg(F.max("landed").alias("landed"), F.max("kept_out").alias("kept_out"))
    rows = found.join(first, "id", "left").join(stored, ["partition", "offset"], "left")
    fate = (F.when(~F.col("valid"), F.when(F.col("kept_out") == 1, "quarantined"))
            .when(place > F.col("first"), "repeated").when(F.col("landed") == 1, "landed"))
    rows = rows.select(F.date_trunc("hour", "processing_time").alias("hour"), F.coalesce(fate, F.lit("lost")).alias("fate"))
    counts = (F.count_if(F.col("fate") == name).alias(name) for name in ("landed", "repeated", "quarantined", "lost"))
    return rows.groupBy(F.lit(topic).alias("topic"), "hour").agg(F.count("*").alias("records"), *counts)
