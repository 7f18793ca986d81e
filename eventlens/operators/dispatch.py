"""Notices made from the alerts that fire at one time."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.labels import label_value
from eventlens.operators.alerts import distinct_alerts, receivers

#: What each alert says; a name in braces stands for the alert's label of that name, ``value`` for its value.
DESCRIPTIONS = {
    "KafkaBrokerDown": "Kafka broker {instance} has been down for more than 2 minutes.",
    "KafkaUnderReplicatedPartitions": "Broker {instance} has {value} under-replicated partitions for more than 5 minutes.",
    "KafkaHighConsumerLag": "Consumer group {consumergroup} has a lag of {value} messages.",
    "SparkMasterDown": "Spark master {instance} has been down for more than 2 minutes.",
    "SparkWorkerDown": "Spark worker {instance} has been down for more than 2 minutes.",
    "SparkExecutorFailure": "Spark application {application_id} has {value} executor failures.",
    "DataGeneratorDown": "Data generator {instance} has been down for more than 2 minutes.",
    "SparkProcessorDown": "Spark processor {instance} has been down for more than 2 minutes.",
    "LowThroughputRate": "Processing throughput for {source} is below 10 records per second.",
    "HighNullRate": "Source {source} field {field} has a null rate of {value} (>10%) for more than 5 minutes.",
    "SchemaViolations": "Source {source} has {value} schema violations in the last 5 minutes.",
    "DataQualityChecksFailing": "{value} data quality checks are failing for source {source}.",
    "AnomalyDetected": "Source {source} field {field} has an anomaly score of {value} (>0.8).",
    "HighCpuUsage": "Instance {instance} has CPU usage above 80% for more than 5 minutes.",
    "HighMemoryUsage": "Instance {instance} has memory usage above 85% for more than 5 minutes.",
    "HighDiskUsage": "Instance {instance} mount point {mountpoint} has disk usage above 85% for more than 5 minutes.",
    "HighErrorRate": "Error rate is above 0.1 errors per second for the last 5 minutes",
    "ProcessingTimeHigh": "Average processing time is above 2 seconds for the last 5 minutes",
    "QueueSizeHigh": "Processing queue size is above 1000 items for the last 5 minutes",
    "NoEventsProcessed": "No events have been processed in the last 5 minutes",
}


def filled(template: str) -> Column:
    """A description with the alert's labels and value; a missing label is empty."""
    parts = re.split(r"\{(\w+)\}", template)
    value = lambda name: F.col("value").cast("string") if name == "value" else label_value(F.col("labels"), name)
    return F.concat(*(value(part) if i % 2 else F.lit(part) for i, part in enumerate(parts)))


def describe(descriptions: dict[str, str] = DESCRIPTIONS) -> Column:
    """The description of an alert by its name; empty for an unknown one."""
    text = F.lit("")
    for name, template in descriptions.items():
        text = F.when(F.col("alertname") == name, filled(template)).otherwise(text)
    return text


def firing_alerts(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Distinct alerts that fire at ``as_of``, by default when the newest one fired."""
    as_of = as_of or alerts.agg(F.max("fired_at")).first()[0]
    now = F.lit(as_of).cast("timestamp")
    return distinct_alerts(alerts.where((F.col("fired_at") <= now) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > now))))


def dispatch_alerts(alerts: DataFrame, as_of: datetime | None = None, descriptions: dict[str, str] = DESCRIPTIONS) -> DataFrame:
    """One notice per receiver and group of alerts with equal name, job and severity that fire at ``as_of``.

    A warning is left out while a critical alert of the same name and instance fires.
    ``details`` names each alert by its other labels; ``descriptions`` follow in the same order.
    """
    label = lambda name: label_value(F.col("labels"), name)
    firing = firing_alerts(alerts, as_of).withColumns({"name": label("alertname"), "instance": label("instance"), "severity": label("severity"), "job": label("job")})
    critical = firing.where("severity = 'critical'").select("name", "instance", F.lit("warning").alias("severity"))
    rest = firing.join(critical, ["name", "instance", "severity"], "left_anti")
    others = F.filter(F.map_entries("labels"), lambda e: ~e["key"].isin("alertname", "severity") & (e["value"] != ""))
    details = F.array_join(F.transform(F.array_sort(others), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), ", ")
    notices = rest.select(
        F.explode(receivers()).alias("receiver"), F.col("name").alias("alertname"), "job", "severity", F.named_struct(F.lit("details"), details, F.lit("description"), describe(descriptions)).alias("alert")
    ).groupBy("receiver", "alertname", "job", "severity").agg(F.count("*").alias("firing_count"), F.array_sort(F.collect_list("alert")).alias("alerts"))
    title = F.concat(F.lit("[FIRING:"), F.col("firing_count").cast("string"), F.lit("] "), F.col("alertname"))
    return notices.select("receiver", "alertname", "job", "severity", "firing_count", title.alias("title"), F.col("alerts.details").alias("details"), F.col("alerts.description").alias("descriptions"))
