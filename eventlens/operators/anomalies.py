"""KPI history and z-score anomalies of the hourly KPIs.

KPI rows are one per hour, so their count grows with the time span, not with
the event volume; the scoring below still avoids windows over a whole metric:
the latest hour is scored by aggregate + join, and the backfill explodes each
hour into the (at most 23) later hours whose history it belongs to, then
aggregates per target hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.series import last_against_history, severity

# KPI columns scored by the anomaly check, under their metric names.
KPI_METRICS = {
    "hourly_events": "total_events",
    "hourly_revenue": "revenue",
    "hourly_unique_users": "unique_users",
}


def events_for_trailing_hours(events: DataFrame, as_of: datetime,
                              span: timedelta = timedelta(hours=24)) -> DataFrame:
    """The events whose clock hour starts at or after ``as_of - span``.

    ``date_trunc('hour', ts) >= t`` holds exactly when ``ts`` is at or after
    ``t`` rounded up to a whole hour; stated on the bare timestamp, the bound
    reaches the Parquet scan, so KPIs of the trailing day never read the rest
    of history.
    """
    lo = as_of - span
    if lo.tzinfo is not None:
        lo = lo.astimezone(timezone.utc)
    start = lo if lo == lo.replace(minute=0, second=0, microsecond=0) else \
        lo.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    return events.filter(F.col("timestamp") >= F.lit(start))


def kpi_history(hourly: DataFrame, as_of: datetime, span: timedelta = timedelta(hours=24)) -> DataFrame:
    """KPI rows with ``hour_timestamp >= as_of - span`` (no upper bound), in time order."""
    recent = hourly.filter(F.col("hour_timestamp") >= F.lit(as_of - span))
    w = Window.orderBy("hour_timestamp")
    return (recent.withColumn("ordinal", F.row_number().over(w).cast("int"))
            .select("ordinal", "hour_timestamp", "total_events", "unique_users", "purchase_count",
                    "revenue")
            .orderBy("hour_timestamp"))


def kpi_long(hourly: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """KPI rows unpivoted to ``(metric_name, hour_timestamp, value)``."""
    return hourly.select(*keep, "hour_timestamp", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(c).cast("double").alias("value"))
        for m, c in KPI_METRICS.items()])))


def kpi_anomalies(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Latest KPI hour against the earlier hours of the trailing day (population z-score).

    Zero spread gives no row; LOW rows are kept; ``timestamp`` is ``as_of``.
    """
    recent = hourly.filter(F.col("hour_timestamp") >= F.lit(as_of - timedelta(hours=24)))
    scored = last_against_history(kpi_long(recent), ["metric_name"], "hour_timestamp", "value",
                                  zero_std_scores_zero=False)
    return scored.select("metric_name", F.lit(as_of).cast("timestamp").alias("timestamp"),
                         "value", "expected_value",
                         (F.abs("z") * 100).alias("deviation_percentage"),
                         severity(F.col("z")).alias("severity"))


def kpi_backfill(hourly: DataFrame, window_hours: int = 23) -> DataFrame:
    """Score every KPI hour against its metric's KPI rows in ``[h - 23 h, h)``."""
    long = kpi_long(hourly)
    hist = (long.withColumn("d", F.explode(F.sequence(F.lit(1), F.lit(window_hours))))
            .withColumn("target", F.col("hour_timestamp") + F.make_dt_interval(hours=F.col("d")))
            .groupBy("metric_name", "target")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")))
    cur = long.withColumnRenamed("hour_timestamp", "target")
    scored = cur.join(hist, ["metric_name", "target"]).filter(F.col("std") != 0)
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return scored.select("metric_name", F.col("target").alias("timestamp"), "value",
                         F.col("mean").alias("expected_value"),
                         (F.abs(z) * 100).alias("deviation_percentage"),
                         severity(z).alias("severity"))


def latest_run(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Newest run (by ``created_at``) whose last processed time is in the trailing hour."""
    recent = runs.filter(F.col("last_processed_timestamp") >= F.lit(as_of - timedelta(hours=1)))
    return (recent.orderBy(F.col("created_at").desc(), F.col("job_name").asc(),
                           F.col("last_processed_timestamp").desc())
            .limit(1)
            .select("job_name", "total_records_processed", "processing_duration_seconds", "status",
                    "created_at"))


def latest_anomalies(history: DataFrame) -> DataFrame:
    """The newest scored row per metric of an anomaly history (ties: larger deviation)."""
    cols = ["value", "expected_value", "deviation_percentage", "severity"]
    newest = history.groupBy("metric_name").agg(F.max(F.struct("timestamp", *cols)).alias("r"))
    return newest.select("metric_name", "r.timestamp", *[f"r.{c}" for c in cols])
