"""Streaming queries run to completion over the stored tables.

Each query replays a stored table as a stream, drains it with an
``availableNow`` trigger into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), and returns what the job landed.  The same jobs
run continuously against a broker by passing a Kafka ``TopicSource`` and a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import rollups
from eventlens.plans import activity
from eventlens.operators.publish import to_topic_records
from eventlens.operators.quality.suites import ACTIVITY_SUITE
from eventlens.operators.reconcile import POSITION_SCHEMA, reconcile
from eventlens.schemas import ACTIVITY_TOPIC, ENVELOPE, SENSOR_TOPIC, TRANSACTION_TOPIC
from eventlens.schemas import SHOP_TRANSACTIONS as TXN_SCHEMA
from eventlens.session import run_dir
from eventlens.sources.sinks import append, read_versioned
from eventlens.sources.tables import ACTIVITY_LOG, SENSOR_READINGS, SHOP_TRANSACTIONS, TOPIC_RECORDS, read_table, table_path
from eventlens.streaming import carts, jobs
from eventlens.streaming.sources import TopicSource, table_stream, topic_stream


def _activity_stream(spark, base_dir):
    path = table_path(base_dir, ACTIVITY_LOG)
    return table_stream(spark, path, spark.read.parquet(path).schema)


def _rollup(spark: SparkSession, base_dir: str, name: str,
            fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    out = run_dir(spark, name)
    events = _activity_stream(spark, base_dir)
    q = jobs._file_sink(jobs.stream_rollup(events, fn), f"{out}/table", f"{out}/checkpoint",
                        jobs.DRAIN, name)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_session_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rollup(spark, base_dir, "stream_session_rollup", rollups.session_activity)


def stream_product_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rollup(spark, base_dir, "stream_product_rollup", rollups.product_performance)


def stream_user_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rollup(spark, base_dir, "stream_user_rollup", rollups.user_behavior)


def stream_geo_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rollup(spark, base_dir, "stream_geo_rollup", rollups.geo_activity)


def _topics(spark, base_dir, *topics) -> DataFrame:
    return topic_stream(spark, TopicSource(path=table_path(base_dir, TOPIC_RECORDS),
                                           topics=tuple(topics)))


def activity_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land valid activity by event hour, quarantine the rest, then run the four rollups
    from the landed lake; returns the landed events, once per event ID."""
    out = run_dir(spark, "activity_stream_job")
    lake = f"{out}/activity"
    jobs.await_all(jobs.land_activity(_topics(spark, base_dir, "user-activity"), lake,
                                      f"{out}/quarantine", f"{out}/checkpoints"))
    jobs.await_all(jobs.start_rollups(jobs.landed_activity_stream(spark, lake), f"{out}/rollups",
                                      f"{out}/checkpoints"))
    return jobs.first_deliveries(spark.read.parquet(lake), "event_id").select(*jobs.ACTIVITY_COLUMNS, *jobs.ACTIVITY_PARTS)


def sensor_landing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "sensor_landing_job")
    jobs.await_all(jobs.land_sensors(_topics(spark, base_dir, "iot-sensors"), f"{out}/sensors",
                                     f"{out}/quarantine", f"{out}/checkpoints"))
    return spark.read.parquet(f"{out}/sensors").select(
        *jobs.SENSOR_COLUMNS, "event_year", "event_month", "event_day")


def transaction_landing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "transaction_landing_job")
    jobs.await_all(jobs.land_transactions(_topics(spark, base_dir, "transactions"),
                                          f"{out}/transactions", f"{out}/quarantine",
                                          f"{out}/checkpoints"))
    return jobs.first_deliveries(spark.read.parquet(f"{out}/transactions"), "transaction_id").select(
        *jobs.TRANSACTION_COLUMNS, "event_year", "event_month", "event_day")


def landing_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all three topics, then account for every broker record by the stored tables."""
    out = run_dir(spark, "landing_reconciliation_job")
    records = read_table(spark, base_dir, TOPIC_RECORDS)
    accounts = []
    for topic, land in jobs.LANDINGS.items():
        at = f"{out}/{topic}"
        jobs.await_all(land(_topics(spark, base_dir, topic), f"{at}/landed", f"{at}/quarantine", f"{at}/checkpoints"))
        stored = [spark.read.schema(POSITION_SCHEMA).parquet(f"{at}/{name}") for name in ("landed", "quarantine")]
        accounts.append(reconcile(records, topic, *stored))
    return reduce(DataFrame.union, accounts)


def topic_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the landed tables as keyed records of their topics, to be replayed by the landing jobs."""
    path = f"{run_dir(spark, 'topic_publish_job')}/topic_records"
    tables = {ACTIVITY_TOPIC: ACTIVITY_LOG, SENSOR_TOPIC: SENSOR_READINGS, TRANSACTION_TOPIC: SHOP_TRANSACTIONS}
    append(to_topic_records({topic: read_table(spark, base_dir, name) for topic, name in tables.items()}), path)
    stored = spark.read.schema(ENVELOPE).parquet(path)
    return stored.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic", "partition", "offset")


def raw_text_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "raw_text_landing")
    jobs.land_raw_text(_topics(spark, base_dir), f"{out}/raw", f"{out}/checkpoints") \
        .awaitTermination()
    return spark.read.parquet(f"{out}/raw")


def hourly_sales_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "hourly_sales_upsert_job")
    txns = table_stream(spark, table_path(base_dir, SHOP_TRANSACTIONS), TXN_SCHEMA)
    jobs.hourly_sales_upserts(spark, txns, f"{out}/hourly_sales", f"{out}/checkpoints") \
        .awaitTermination()
    return read_versioned(spark, f"{out}/hourly_sales").select(
        "hour", "total_sales", "transaction_count")


def abandoned_carts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carts of the activity stream that were neither bought nor emptied within a day."""
    out = run_dir(spark, "abandoned_carts_job")
    carts.keep_carts(_activity_stream(spark, base_dir), f"{out}/carts", f"{out}/checkpoints").awaitTermination()
    return carts.abandoned_carts(spark, f"{out}/carts")


ABANDONED_CARTS_JOB_SQL = """
WITH rows AS (
  SELECT user_id, product_id, "timestamp" AS ts, event_type, quantity * product_price AS value FROM activity_log)
SELECT user_id, product_id, ts AS added_at, max(value) AS cart_value
FROM rows c
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND (SELECT max(ts) FROM rows) >= ts + INTERVAL 24 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM rows e
    WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND e.event_type IN ('purchase', 'remove_from_cart')
      AND e.ts > c.ts AND e.ts <= c.ts + INTERVAL 24 HOUR)
GROUP BY ALL
"""


def stream_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_quality_job")
    jobs.stream_checks(_activity_stream(spark, base_dir), ACTIVITY_SUITE, f"{out}/results",
                       f"{out}/checkpoints").awaitTermination()
    return spark.read.parquet(f"{out}/results").select(
        F.col("batch_id").cast("bigint"), "position", "name", "passed", "message")


def _closed(sql: str) -> str:
    """Windows a 10-minute watermark has closed once every row has been seen."""
    return (f"SELECT * FROM ({sql}) WHERE window_end <= "
            "(SELECT max(\"timestamp\") FROM activity_log) - INTERVAL 10 MINUTE")


STREAM_SESSION_ROLLUP_SQL = _closed(activity.SESSION_ACTIVITY_SQL)
STREAM_PRODUCT_ROLLUP_SQL = _closed(activity.PRODUCT_PERFORMANCE_SQL)
STREAM_USER_ROLLUP_SQL = _closed(activity.USER_BEHAVIOR_SQL)
STREAM_GEO_ROLLUP_SQL = _closed(activity.GEO_ACTIVITY_SQL)
HOURLY_SALES_UPSERT_JOB_SQL = activity.HOURLY_SALES_SQL
