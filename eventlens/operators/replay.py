"""All hourly batch runs of a landed history at once.

A run at a whole hour sees the rows that had landed by then.  Instead of reading the
history once per run, every row is counted from the first run that sees it: audits cover it
in the one or two runs whose trailing hour holds it, and KPIs add up what each landing hour
brought to an event hour, including users not seen in that hour before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_between
from eventlens.operators.anomalies import kpi_long
from eventlens.operators.series import last_against_history, severity


def _hour_from(ts: str) -> Column:
    """The first whole hour at or after ``ts``."""
    return F.date_trunc("hour", F.col(ts) + F.expr("interval 1 hour - interval 1 microsecond"))


def _runs(first: Column, last: Column) -> Column:
    """A row for every hourly run from ``first`` to ``last``; none if they are the wrong way round."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("interval 1 hour"))))


def last_run(events: DataFrame) -> datetime | None:
    """The first whole hour at which all of ``events`` had landed."""
    return events.agg(F.max("created_at").alias("created_at")).select(_hour_from("created_at")).first()[0]


def audited_hours(events: DataFrame, last: datetime | None) -> DataFrame:
    """Counts over the trailing hour of each run up to ``last``, for its audits and metadata."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    end = F.least(F.date_trunc("hour", F.col("timestamp") + F.expr("interval 1 hour")), F.lit(last).cast("timestamp"))
    return events.withColumn("as_of", _runs(_hour_from("created_at"), end)).groupBy("as_of").agg(
        F.count("*").alias("total_records"), F.count_distinct("event_id").alias("distinct_ids"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_ids"), F.count_if(F.col("event_type").isNull()).alias("null_event_types"),
        F.count_if(F.col("product_price") < 0).alias("negative_prices"), F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
        F.count_if((latitude < -90) | (latitude > 90)).alias("invalid_latitudes"), F.count_if((longitude < -180) | (longitude > 180)).alias("invalid_longitudes"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )


def replayed_audits(hours: DataFrame) -> DataFrame:
    """Three rows per run, in the form of the check history."""
    repeats = (F.col("total_records") - F.col("distinct_ids")).alias("duplicate_events")
    audits = {
        ("null_check", "completeness"): ["null_user_ids", "null_event_types"],
        ("value_range_check", "validity"): ["negative_prices", "negative_quantities", "invalid_latitudes", "invalid_longitudes"],
        ("uniqueness_check", "uniqueness"): ["duplicate_events"],
    }
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.lit(kind).alias("check_type"), sum(map(F.col, counts), F.lit(0)).alias("failure_count"), F.to_json(F.struct(*counts)).alias("details"))
        for (name, kind), counts in audits.items()
    ]
    rows = hours.select("*", repeats).select(F.col("as_of").alias("check_timestamp"), "total_records", F.inline(F.array(*rows)))
    status = F.when(F.col("failure_count") == 0, "PASS").otherwise("FAIL").alias("status")
    return rows.select("check_timestamp", "check_name", "check_type", status, "failure_count", "total_records", "details")


def replayed_metadata(hours: DataFrame) -> DataFrame:
    """One row of run metadata per run, created at its time."""
    return hours.select(
        F.col("last_timestamp").alias("last_processed_timestamp"), F.col("total_records").alias("total_records_processed"),
        F.floor(seconds_between(F.col("first_timestamp"), F.col("last_timestamp"))).alias("processing_duration_seconds"),
        F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message"), F.col("as_of").alias("created_at"),
    )


def replayed_kpis(events: DataFrame, last: datetime | None) -> DataFrame:
    """The KPIs of the trailing day's hours as each run up to ``last`` saw them: ``as_of`` and the KPI row."""
    rows = events.select("*", F.date_trunc("hour", "timestamp").alias("hour_timestamp"), _hour_from("created_at").alias("seen"))
    sale = F.when(F.col("event_type") == "purchase", F.col("quantity") * F.col("product_price"))
    brought = rows.groupBy("hour_timestamp", "seen").agg(
        F.count("*").alias("total_events"), F.lit(0).cast("long").alias("unique_users"), F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
        F.coalesce(F.sum(sale), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    users = rows.where("user_id is not null").groupBy("hour_timestamp", "user_id").agg(F.min("seen").alias("seen"))
    users = users.groupBy("hour_timestamp", "seen").agg(F.count("*").alias("unique_users"))
    brought = brought.unionByName(users.withColumns({"total_events": F.lit(0).cast("long"), "purchase_count": F.lit(0).cast("long"), "revenue": F.lit(0).cast("decimal(38,2)")}))
    end = F.least(F.col("hour_timestamp") + F.expr("interval 24 hours"), F.lit(last).cast("timestamp"))
    kpis = brought.withColumn("as_of", _runs(F.col("seen"), end)).groupBy("as_of", "hour_timestamp")
    sums = {c: F.sum(c).alias(c) for c in ("total_events", "unique_users", "purchase_count")}
    return kpis.agg(*sums.values(), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def replayed_anomalies(kpis: DataFrame) -> DataFrame:
    """Each run's newest KPI hour scored against the earlier ones that it saw."""
    long = kpi_long(kpis, keep=["as_of"])
    scored = last_against_history(long, ["as_of", "metric_name"], "hour_timestamp", "value", zero_std_scores_zero=False)
    return scored.select(
        "metric_name", F.col("as_of").alias("timestamp"), "value", "expected_value", (F.abs("z") * 100).alias("deviation_percentage"), severity(F.col("z")).alias("severity")
    )
