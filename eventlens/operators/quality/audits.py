"""Hourly SQL-style audits of the landed activity table.

Each audit covers rows with ``timestamp >= as_of - 1 hour`` (no upper bound)
and returns one row with its counts, ``failure_count`` (the counts summed, so a
row can count twice), ``total_records``, a PASS/FAIL status and
``check_timestamp = as_of``.  Each is a single aggregate over one scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rollups import trailing

HISTORY_COLUMNS = ["check_name", "check_type", "status", "failure_count", "total_records",
                   "check_timestamp", "details"]


def _audit(events: DataFrame, as_of: datetime, check_name: str, check_type: str,
           counts: dict[str, Column], distinct: bool = False) -> DataFrame:
    recent = trailing(events, as_of, timedelta(hours=1))
    agg = recent.agg(F.count(F.lit(1)).alias("total_records"),
                     *[c.alias(k) for k, c in counts.items()])
    failures = sum((F.col(k) for k in counts), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(check_name).alias("check_name"), F.lit(check_type).alias("check_type"),
        F.when(failures == 0, "PASS").otherwise("FAIL").alias("status"),
        failures.alias("failure_count"), "total_records", *counts.keys(),
        F.lit(as_of).cast("timestamp").alias("check_timestamp"))


def audit_completeness(events: DataFrame, as_of: datetime) -> DataFrame:
    return _audit(events, as_of, "null_check", "completeness", {
        "null_user_ids": F.count_if(F.col("user_id").isNull()),
        "null_timestamps": F.count_if(F.col("timestamp").isNull()),
        "null_event_types": F.count_if(F.col("event_type").isNull()),
    })


def audit_validity(events: DataFrame, as_of: datetime) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return _audit(events, as_of, "value_range_check", "validity", {
        "negative_prices": F.count_if(F.col("product_price") < 0),
        "negative_quantities": F.count_if(F.col("quantity") < 0),
        "invalid_latitudes": F.count_if((lat < -90) | (lat > 90)),
        "invalid_longitudes": F.count_if((lon < -180) | (lon > 180)),
    })


def audit_uniqueness(events: DataFrame, as_of: datetime) -> DataFrame:
    """Rows minus distinct non-null IDs: every null ID counts as a duplicate."""
    recent = trailing(events, as_of, timedelta(hours=1))
    agg = recent.agg(F.count(F.lit(1)).alias("total_records"),
                     F.count_distinct("event_id").alias("distinct_ids"))
    dups = (F.col("total_records") - F.col("distinct_ids")).cast("bigint")
    return agg.select(
        F.lit("uniqueness_check").alias("check_name"), F.lit("uniqueness").alias("check_type"),
        F.when(dups == 0, "PASS").otherwise("FAIL").alias("status"),
        dups.alias("failure_count"), "total_records", dups.alias("duplicate_events"),
        F.lit(as_of).cast("timestamp").alias("check_timestamp"))


def as_history_rows(audit: DataFrame) -> DataFrame:
    """An audit row in the stored shape: the specific counts move into JSON details."""
    fixed = set(HISTORY_COLUMNS)
    extra = [c for c in audit.columns if c not in fixed]
    return audit.select(*HISTORY_COLUMNS[:-1],
                        F.to_json(F.struct(*extra)).alias("details"))
