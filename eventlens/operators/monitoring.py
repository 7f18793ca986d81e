"""Service and pipeline monitoring measured from records.

Probe rounds roll up into service health; broker envelopes give per-topic
throughput; decoded events give the delay between event time and broker time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import interval_seconds


def probe_health() -> Column:
    """Health of one probe row: http by status code (null expected means 200)."""
    expected = F.coalesce(F.col("expected_status"), F.lit(200))
    http = (F.when(F.col("error").isNotNull(), "error")
            .when(F.col("status_code") == expected, "healthy").otherwise("unhealthy"))
    return (F.when(F.col("type") == "http", http)
            .when(F.col("type").isin("kafka", "spark"), "healthy").otherwise("unknown"))


def service_health(probes: DataFrame) -> DataFrame:
    """Per probe round: healthy and total services, overall status, unhealthy names."""
    rows = probes.withColumn("health", probe_health())
    agg = rows.groupBy("round_ts").agg(
        F.count_if(F.col("health") == "healthy").alias("healthy_services"),
        F.count(F.lit(1)).alias("total_services"),
        F.array_sort(F.collect_list(F.when(F.col("health") != "healthy", F.col("service"))))
        .alias("unhealthy_names"))
    return agg.select("round_ts", "healthy_services", "total_services",
                      F.when(F.col("healthy_services") == F.col("total_services"), "healthy")
                      .otherwise("degraded").alias("overall_status"), "unhealthy_names")


def topic_throughput(envelope: DataFrame, size: str = "1 minute") -> DataFrame:
    """Messages, bytes, rates and partitions seen per topic and broker-time window."""
    secs = float(interval_seconds(size))
    agg = envelope.groupBy("topic", F.window("timestamp", size)).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("partition").alias("partitions"))
    return agg.select("topic", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "messages", "bytes",
                      (F.col("messages") / secs).alias("messages_per_second"),
                      (F.col("bytes") / secs).alias("bytes_per_second"), "partitions")


def processing_delay(decoded: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records, records per second and mean broker-minus-event delay per broker-time window."""
    secs = float(interval_seconds(size))
    delay = (F.unix_micros("processing_time") - F.unix_micros("timestamp")) / 1000.0
    agg = decoded.groupBy(F.window("processing_time", size)).agg(
        F.count(F.lit(1)).alias("records"), F.avg(delay).alias("mean_delay_ms"))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "records",
                      (F.col("records") / secs).alias("records_per_second"), "mean_delay_ms")


def threshold_band(value: Column, steps: Sequence[tuple[float, str]], base: str = "green") -> Column:
    """The name of the highest step whose threshold is at or below ``value``."""
    out: Column = F.lit(base)
    for threshold, name in sorted(steps):
        out = F.when(value >= F.lit(threshold), F.lit(name)).otherwise(out)
    return out


# Dashboard threshold steps: failing checks turn yellow at 1 and red at 5.
FAILING_CHECK_STEPS = [(1, "yellow"), (5, "red")]
DUPLICATE_RATE_STEPS = [(0.01, "red")]
FRESHNESS_STEPS = [(100, "red")]
QUEUE_SIZE_STEPS = [(1000, "red")]
