"""Data-quality gauge queries over the landed tables and the broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, monitoring, series
from eventlens.operators.quality import gauges
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.sources.tables import (
    ACTIVITY_LOG,
    METRIC_SAMPLES,
    SENSOR_READINGS,
    SHOP_TRANSACTIONS,
    TOPIC_RECORDS,
    read_table,
)

# Shipped value ranges per source, inclusive.
ACTIVITY_RANGES = [("product_price", 0.01, 10000.0), ("quantity", 1.0, 100.0)]
SENSOR_RANGES = [("readings.temperature", -40.0, 100.0), ("readings.humidity", 0.0, 100.0),
                 ("readings.pressure", 950.0, 1050.0), ("readings.battery_level", 0.0, 100.0)]
TRANSACTION_RANGES = [("amount", 0.01, 10000.0), ("quantity", 1.0, 100.0)]


def null_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.null_rate({
        "user_activity": (read_table(spark, base_dir, ACTIVITY_LOG),
                          ["user_id", "event_type", "referrer_url", "product_id"]),
        "transactions": (read_table(spark, base_dir, SHOP_TRANSACTIONS), ["payment_method"]),
    })


NULL_RATE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT 'data_quality_null_rate' AS metric, 'user_activity' AS source, '{f}' AS field,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS ts,
       count(*) FILTER (WHERE "{f}" IS NULL) / count(*) AS value
FROM activity_log GROUP BY 4""" for f in ("user_id", "event_type", "referrer_url", "product_id")]
    + ["""SELECT 'data_quality_null_rate', 'transactions', 'payment_method',
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE,
       count(*) FILTER (WHERE payment_method IS NULL) / count(*)
FROM shop_transactions GROUP BY 4"""])


def schema_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    env = read_table(spark, base_dir, TOPIC_RECORDS)
    return gauges.schema_violations(ingest.topic_validity(env))


def duplicate_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.duplicate_rate(read_table(spark, base_dir, ACTIVITY_LOG))


DUPLICATE_RATE_SQL = """
SELECT 'data_quality_duplicate_rate' AS metric, 'user_activity' AS source,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS ts,
       count(*) - count(DISTINCT event_id) AS duplicates,
       (count(*) - count(DISTINCT event_id)) / count(*) AS value
FROM activity_log GROUP BY 3
"""


def freshness_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.freshness_seconds({
        "user_activity": read_table(spark, base_dir, ACTIVITY_LOG),
        "iot_sensors": read_table(spark, base_dir, SENSOR_READINGS),
        "transactions": read_table(spark, base_dir, SHOP_TRANSACTIONS),
    }, AS_OF)


FRESHNESS_SECONDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS source, max("timestamp") AS newest,
       (epoch_us({AS_OF_SQL}) - epoch_us(max("timestamp"))) / 1000000.0 AS value
FROM {t} WHERE "timestamp" <= {AS_OF_SQL}"""
    for s, t in (("user_activity", "activity_log"), ("iot_sensors", "sensor_readings"),
                 ("transactions", "shop_transactions")))


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.range_violations({
        "user_activity": (read_table(spark, base_dir, ACTIVITY_LOG), ACTIVITY_RANGES),
        "iot_sensors": (read_table(spark, base_dir, SENSOR_READINGS), SENSOR_RANGES),
        "transactions": (read_table(spark, base_dir, SHOP_TRANSACTIONS), TRANSACTION_RANGES),
    })


def _range_sql(source, table, field, expr, lo, hi):
    x = (f"CASE WHEN lower(CAST({expr} AS VARCHAR)) LIKE '%nan' THEN NULL "
         f"ELSE CAST({expr} AS DOUBLE) END")
    return f"""SELECT '{source}' AS source, '{field}' AS field,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS ts,
       count({x}) AS checked, count(*) FILTER (WHERE {x} < {lo} OR {x} > {hi}) AS violations
FROM {table} GROUP BY 3"""


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_range_sql("user_activity", "activity_log", f, f, lo, hi) for f, lo, hi in ACTIVITY_RANGES]
    + [_range_sql("iot_sensors", "sensor_readings", f, f, lo, hi) for f, lo, hi in SENSOR_RANGES]
    + [_range_sql("transactions", "shop_transactions", f, f, lo, hi)
       for f, lo, hi in TRANSACTION_RANGES])


def anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.anomaly_score({
        "user_activity": (read_table(spark, base_dir, ACTIVITY_LOG), "product_price"),
        "transactions": (read_table(spark, base_dir, SHOP_TRANSACTIONS), "amount"),
    })


def tolerance_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return gauges.tolerance_gate(read_table(spark, base_dir, ACTIVITY_LOG), [
        ("user_id", None, None), ("session_id", None, None), ("event_type", None, None),
        ("latitude", -90, 90), ("longitude", -180, 180)])


TOLERANCE_GATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS missing_fraction,
       {f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) / count(*)" if lo is not None else "0.0"}
           AS out_of_range_fraction,
       count(*) FILTER (WHERE "{c}" IS NULL) / count(*) <= 0.05
       AND {f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) / count(*)" if lo is not None else "0.0"}
           <= 0.01 AS passed
FROM activity_log GROUP BY 1"""
    for c, lo, hi in (("user_id", None, None), ("session_id", None, None),
                      ("event_type", None, None), ("latitude", -90, 90),
                      ("longitude", -180, 180)))


ANOMALY_SCORE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{field}' AS field,
       bucket + INTERVAL 1 HOUR AS ts, max_z,
       CASE WHEN max_z = 0 THEN 0.0 ELSE max_z / (max_z + 0.75) END AS value
FROM (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket, max(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE abs(x - m) / s END) AS max_z
      FROM (SELECT "timestamp" AS ts, CAST({field} AS DOUBLE) AS x FROM {table}
            WHERE {field} IS NOT NULL AND lower(CAST({field} AS VARCHAR)) NOT LIKE '%nan') v,
           (SELECT avg(CAST({field} AS DOUBLE)) AS m, stddev_samp(CAST({field} AS DOUBLE)) AS s
            FROM {table}
            WHERE {field} IS NOT NULL AND lower(CAST({field} AS VARCHAR)) NOT LIKE '%nan') st
      GROUP BY 1) w"""
    for source, table, field in (("user_activity", "activity_log", "product_price"),
                                 ("transactions", "shop_transactions", "amount")))


def gauge_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard bands of three gauges: duplicate rate per hour (red at 0.01), freshness per
    source at the report time (red at 100 s) and queue size per 5 minutes (red at 1,000)."""
    dup = duplicate_rate(spark, base_dir).select(
        F.lit("duplicate_rate").alias("gauge"), F.col("source").alias("subject"), "ts", "value",
        monitoring.threshold_band(F.col("value"), monitoring.DUPLICATE_RATE_STEPS).alias("band"))
    fresh = freshness_seconds(spark, base_dir).select(
        F.lit("freshness_seconds").alias("gauge"), F.col("source").alias("subject"),
        F.lit(AS_OF).cast("timestamp").alias("ts"), "value",
        F.when(F.col("value").isNotNull(),
               monitoring.threshold_band(F.col("value"), monitoring.FRESHNESS_STEPS)).alias("band"))
    queue = series.gauge_series(read_table(spark, base_dir, METRIC_SAMPLES)).select(
        F.lit("queue_size").alias("gauge"), F.col("labels_json").alias("subject"),
        F.col("window_start").alias("ts"), "value",
        monitoring.threshold_band(F.col("value"), monitoring.QUEUE_SIZE_STEPS).alias("band"))
    return dup.unionByName(fresh).unionByName(queue)
