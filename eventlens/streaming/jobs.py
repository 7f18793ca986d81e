"""Streaming jobs.

Each job is built from the same batch operators (decoding, validation,
rollups, checks) and started with its own checkpoint, so a restart resumes
where it stopped without losing or repeating rows: file sinks are exactly-once
through their checkpoints, and ``foreachBatch`` writers are idempotent per
batch id.

The activity job lands validated events once and the four rollups read the
landed lake, so the broker is read once for landing instead of once per
rollup.  Rollups use a 10-minute event-time watermark, emit closed windows
only (append mode) and drop rows later than the watermark; state is evicted as
the watermark passes.  Deduplication of re-deliveries is bounded by a
watermark on broker time, so its state does not grow with history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import with_time_parts
from eventlens.operators import ingest, rollups
from eventlens.operators.quality.checks import evaluate
from eventlens.operators.quality.suites import build_suite
from eventlens.schemas import ACTIVITY_TOPIC, SENSOR_TOPIC, TRANSACTION_TOPIC
from eventlens.sources.sinks import upsert, write_batch
from eventlens.streaming.sources import table_stream


@dataclass(frozen=True)
class Trigger:
    """``available_now`` drains what is there and stops; otherwise a processing-time interval."""

    available_now: bool = False
    interval: str = "5 seconds"

    def apply(self, writer):
        return writer.trigger(availableNow=True) if self.available_now \
            else writer.trigger(processingTime=self.interval)


DRAIN = Trigger(available_now=True)

#: What names a record in its topic; landed and quarantined rows keep it.
POSITION = ["topic", "partition", "offset"]
ACTIVITY_COLUMNS = ["event_id", "user_id", "session_id", "timestamp", "event_type", "page_url",
                    "referrer_url", "device_info", "geo_data", "product_id", "product_category",
                    "product_price", "quantity", "custom_attributes", "processing_time"]
ACTIVITY_PARTS = ["event_year", "event_month", "event_day", "event_hour"]
SENSOR_COLUMNS = ["sensor_id", "timestamp", "location", "readings", "status",
                  "maintenance_required", "processing_time"]
TRANSACTION_COLUMNS = ["transaction_id", "user_id", "timestamp", "product_id", "product_name",
                       "product_category", "quantity", "amount", "payment_method", "status",
                       "store_id", "is_online", "processing_time"]


def _unique(name: str) -> str:
    """Query names must be unique among a session's active queries."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str,
               partition_by=(), mode: str = "append", fmt: str = "parquet") -> StreamingQuery:
    w = (df.writeStream.format(fmt).outputMode(mode).queryName(_unique(name))
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return trigger.apply(w).start()


def _quarantine(tagged: DataFrame, path: str, checkpoint: str, trigger: Trigger,
                name: str) -> StreamingQuery:
    return _file_sink(ingest.quarantine(tagged), path, checkpoint, trigger, name)


def land_activity(envelope: DataFrame, lake: str, quarantine: str, checkpoints: str,
                  trigger: Trigger = DRAIN) -> list[StreamingQuery]:
    """Decode and validate activity records; land every delivery of a valid event by event hour,
    however late, and quarantine the rest with their raw text and reasons.

    ``first_deliveries`` reads the lake once per event ID."""
    tagged = ingest.tag_records(envelope, ACTIVITY_TOPIC)
    landed = landed_activity(envelope)
    return [
        _file_sink(landed, lake, f"{checkpoints}/activity", trigger, "land_activity", ACTIVITY_PARTS),
        _quarantine(tagged, quarantine, f"{checkpoints}/activity_quarantine", trigger,
                    "quarantine_activity"),
    ]


def landed_activity(envelope: DataFrame) -> DataFrame:
    """Every delivery of a valid activity event, with event-time parts."""
    tagged = ingest.tag_records(envelope, ACTIVITY_TOPIC)
    return with_time_parts(tagged.filter("valid").select(*POSITION, *ACTIVITY_COLUMNS))


def first_deliveries(landed: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a landed table: the delivery that the broker stored first."""
    first = F.min_by(F.struct(*landed.columns), F.struct("processing_time", "partition", "offset")).alias("row")
    return landed.groupBy(F.col(key).alias("_key")).agg(first).select("row.*")


def landed_activity_stream(spark: SparkSession, lake: str,
                           schema: T.StructType | None = None) -> DataFrame:
    """The landed lake read back as a stream (the schema may come from the landing plan)."""
    return table_stream(spark, lake, schema or spark.read.parquet(lake).schema)


ROLLUPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "session_activity": lambda ev: rollups.session_activity(ev),
    "product_performance": lambda ev: rollups.product_performance(ev),
    "user_behavior": lambda ev: rollups.user_behavior(ev, device="device_info.device_type"),
    "geo_activity": lambda ev: rollups.geo_activity(ev, country="geo_data.country",
                                                    city="geo_data.city"),
}


def stream_rollup(events: DataFrame, rollup: Callable[[DataFrame], DataFrame],
                  delay: str = "10 minutes") -> DataFrame:
    """A windowed rollup on a stream with an event-time watermark (append mode: closed windows)."""
    return rollup(events.withWatermark("timestamp", delay))


def start_rollups(events: DataFrame, out_dir: str, checkpoints: str, trigger: Trigger = DRAIN,
                  delay: str = "10 minutes") -> list[StreamingQuery]:
    """The four activity rollups, each to its own table and checkpoint.

    Re-delivered events count once; events later than ``delay`` are left out."""
    once = events.withWatermark("timestamp", delay).dropDuplicates(["event_id", "timestamp"])
    return [_file_sink(fn(once), f"{out_dir}/{name}",
                       f"{checkpoints}/{name}", trigger, f"rollup_{name}")
            for name, fn in ROLLUPS.items()]


def land_sensors(envelope: DataFrame, lake: str, quarantine: str, checkpoints: str,
                 trigger: Trigger = DRAIN) -> list[StreamingQuery]:
    """Valid sensor readings by date and location (every delivery kept); others quarantined."""
    tagged = ingest.tag_records(envelope, SENSOR_TOPIC)
    landed = with_time_parts(tagged.filter("valid").select(*POSITION, *SENSOR_COLUMNS), hour=False)
    # folder names lose a value's type and emptiness, so the column itself stays in the files
    landed = landed.withColumn("at_location", F.col("location"))
    return [
        _file_sink(landed, lake, f"{checkpoints}/sensors", trigger, "land_sensors",
                   ["event_year", "event_month", "event_day", "at_location"]),
        _quarantine(tagged, quarantine, f"{checkpoints}/sensor_quarantine", trigger,
                    "quarantine_sensors"),
    ]


def land_transactions(envelope: DataFrame, lake: str, quarantine: str, checkpoints: str,
                      trigger: Trigger = DRAIN) -> list[StreamingQuery]:
    """Every delivery of a valid transaction by date; others quarantined."""
    tagged = ingest.tag_records(envelope, TRANSACTION_TOPIC)
    landed = with_time_parts(tagged.filter("valid").select(*POSITION, *TRANSACTION_COLUMNS), hour=False)
    return [
        _file_sink(landed, lake, f"{checkpoints}/transactions", trigger, "land_transactions",
                   ["event_year", "event_month", "event_day"]),
        _quarantine(tagged, quarantine, f"{checkpoints}/transaction_quarantine", trigger,
                    "quarantine_transactions"),
    ]


LANDINGS = {ACTIVITY_TOPIC: land_activity, SENSOR_TOPIC: land_sensors, TRANSACTION_TOPIC: land_transactions}


def land_raw_text(envelope: DataFrame, path: str, checkpoints: str,
                  trigger: Trigger = DRAIN) -> StreamingQuery:
    """Every record's value as text (invalid UTF-8 replaced), with its envelope."""
    raw = envelope.select(F.col("key").cast("string").alias("key_text"),
                          ingest.value_text(F.col("value")).alias("value_text"),
                          "topic", "partition", "offset", "timestamp")
    return _file_sink(raw, path, f"{checkpoints}/raw_text", trigger, "land_raw_text")


def hourly_sales_upserts(spark: SparkSession, txns: DataFrame, target: str, checkpoints: str,
                         trigger: Trigger = DRAIN) -> StreamingQuery:
    """Sales by hour of day kept in the state store; each micro-batch's changed hours are
    upserted into the target table keyed on ``hour``."""
    totals = rollups.hourly_sales(txns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, batch, target, ["hour"])

    w = (totals.writeStream.outputMode("update").queryName(_unique("hourly_sales_upserts"))
         .option("checkpointLocation", f"{checkpoints}/hourly_sales").foreachBatch(merge))
    return trigger.apply(w).start()


def stream_checks(events: DataFrame, suite: list[dict], results: str, checkpoints: str,
                  trigger: Trigger = DRAIN) -> StreamingQuery:
    """Run a check suite on each micro-batch; results land under their batch id, so a retried
    batch replaces its own rows."""
    checks = build_suite(suite)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            outs = evaluate(batch, checks)
        finally:
            batch.unpersist()
        rows = [(batch_id, i, ch.name, o.passed, o.message)
                for i, (ch, o) in enumerate(zip(checks, outs))]
        df = batch.sparkSession.createDataFrame(
            rows, "batch_id bigint, position int, name string, passed boolean, message string")
        write_batch(df.drop("batch_id"), results, batch_id)

    w = (events.writeStream.queryName(_unique("stream_checks"))
         .option("checkpointLocation", f"{checkpoints}/checks").foreachBatch(run))
    return trigger.apply(w).start()


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
