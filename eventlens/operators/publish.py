"""Landed tables back to topic records, in the form in which they once arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ingest import to_keyed_records
from eventlens.operators.numbering import numbered
from eventlens.schemas import ACTIVITY_TOPIC, DEVICE_INFO, ENVELOPE, GEO_DATA, SENSOR_TOPIC, TRANSACTION_TOPIC

#: Partitions of each topic.
PARTITIONS = {ACTIVITY_TOPIC: 3, SENSOR_TOPIC: 5, TRANSACTION_TOPIC: 8}


def nest_activity(activity: DataFrame) -> DataFrame:
    """Flat landed activity in the nested shape of its topic; custom attributes become an object again."""
    flat = {*DEVICE_INFO.names, *GEO_DATA.names, "custom_attributes", "created_at"}
    return activity.select(
        *(c for c in activity.columns if c not in flat), F.struct(*DEVICE_INFO.names).alias("device_info"),
        F.struct(*GEO_DATA.names).alias("geo_data"), F.try_parse_json("custom_attributes").alias("custom_attributes"),
    )


def to_topic_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One record per row of each topic's table, with the columns of a stored topic.

    Records with equal keys share a partition; those without a key are spread.  Offsets count
    from 0 in each partition, in the order of event time, which also stands for broker time.
    """
    rows = []
    for topic, table in tables.items():
        table = nest_activity(table) if topic == ACTIVITY_TOPIC else table
        records = to_keyed_records(table, topic, keep=("timestamp",))
        partition = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(PARTITIONS[topic])).cast("int")
        rows.append(records.withColumn("partition", partition))
    records = numbered(reduce(DataFrame.unionByName, rows), ["topic", "partition"], ["timestamp"], "offset")
    return records.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields))
