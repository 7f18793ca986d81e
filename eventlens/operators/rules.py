"""The shipped alert rules as presets of rule evaluation.

Each rule names the figure it watches (a selected series, a counter rate, or
a derived percentage), a comparison, a hold time and a severity.  Metric names
are those of the stored samples (records processed, errors, null rate, schema
violations, failing checks, anomaly score, processing time, queue size), which
the shipped rule files write with a different prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import series
from eventlens.operators.alerts import Rule, evaluate_points
from eventlens.session import materialize


def _grid(points: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    return points.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi))) \
        .select("labels_json", "ts", "value")


def _rate(metric: str):
    def points(samples, lo, hi):
        return _grid(series.counter_rate(samples, metric), lo, hi)
    return points


def _cpu(samples, lo, hi):
    cpu = series.cpu_usage_percent(samples)
    return _grid(cpu.withColumn("labels_json", F.to_json(F.create_map(
        F.lit("instance"), F.col("instance")))), lo, hi)


def _memory(samples, lo, hi):
    return _grid(series.memory_used_percent(samples, lo, hi), lo, hi)


def _disk(samples, lo, hi):
    return _grid(series.disk_used_percent(samples, lo, hi), lo, hi)


def _processing(samples, lo, hi):
    return _grid(series.mean_processing_seconds(samples), lo, hi)


def _lag_by_group(samples, lo, hi):
    points = series.select_series(samples, "kafka_consumergroup_lag", start=lo, end=hi)
    agg = series.aggregate_series(points, "sum", ["consumergroup"])
    return _grid(agg.withColumnRenamed("group_json", "labels_json"), lo, hi)


# The shipped rules: name, watched figure, comparison and threshold, hold, severity.
SHIPPED_RULES: tuple[Rule, ...] = (
    Rule("KafkaBrokerDown", "up", "==", 0, "2 minutes", "critical", (("job", "=", "kafka"),)),
    Rule("KafkaUnderReplicatedPartitions", "kafka_server_replicamanager_underreplicatedpartitions",
         ">", 0, "5 minutes", "warning"),
    Rule("KafkaHighConsumerLag", "kafka_consumergroup_lag", ">", 10000, "5 minutes", "warning",
         points=_lag_by_group),
    Rule("SparkMasterDown", "up", "==", 0, "2 minutes", "critical", (("job", "=", "spark-master"),)),
    Rule("SparkWorkerDown", "up", "==", 0, "2 minutes", "warning", (("job", "=", "spark-worker"),)),
    Rule("SparkExecutorFailure", "spark_executor_failures_total", ">", 0, "5 minutes", "warning"),
    Rule("DataGeneratorDown", "up", "==", 0, "2 minutes", "critical",
         (("job", "=", "data-generator"),)),
    Rule("SparkProcessorDown", "up", "==", 0, "2 minutes", "critical",
         (("job", "=", "spark-processor"),)),
    Rule("LowThroughputRate", "stream_events_processed_total", "<", 10, "5 minutes", "warning",
         points=_rate("stream_events_processed_total")),
    Rule("HighNullRate", "data_quality_null_rate", ">", 0.1, "5 minutes", "warning"),
    Rule("SchemaViolations", "data_quality_schema_violations", ">", 0, "5 minutes", "warning"),
    Rule("DataQualityChecksFailing", "data_quality_checks_failing", ">", 0, "5 minutes", "warning"),
    Rule("AnomalyDetected", "data_quality_anomaly_score", ">", 0.8, "5 minutes", "warning"),
    Rule("HighCpuUsage", "node_cpu_seconds_total", ">", 80, "5 minutes", "warning", points=_cpu),
    Rule("HighMemoryUsage", "node_memory_MemAvailable_bytes", ">", 85, "5 minutes", "warning",
         points=_memory),
    Rule("HighDiskUsage", "node_filesystem_avail_bytes", ">", 85, "5 minutes", "warning",
         points=_disk),
    Rule("HighErrorRate", "stream_errors_total", ">", 0.1, "5 minutes", "warning",
         points=_rate("stream_errors_total")),
    Rule("ProcessingTimeHigh", "stream_processing_seconds_sum", ">", 2, "5 minutes", "warning",
         points=_processing),
    Rule("QueueSizeHigh", "stream_queue_size", ">", 1000, "5 minutes", "critical"),
    Rule("NoEventsProcessed", "stream_events_processed_total", "==", 0, "5 minutes", "critical",
         points=_rate("stream_events_processed_total")),
)


def evaluate_rules(samples: DataFrame, rules: Sequence[Rule] = SHIPPED_RULES) -> DataFrame:
    """Alert episodes of every rule over the samples' span, stacked into one table."""
    lo, hi = series.span_minutes(samples)
    parts = []
    for rule in rules:
        if rule.points is None:
            pts = series.select_series(samples, rule.metric, rule.matchers, rule.step,
                                       rule.lookback, lo, hi).select("labels_json", "ts", "value")
        else:
            pts = rule.points(samples, lo, hi)
        parts.append(evaluate_points(materialize(pts), rule, hi, lo))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
