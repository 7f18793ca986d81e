"""What a service crew needs to know about each sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_between
from eventlens.session import materialize


def _longest(start: str, end: str) -> Column:
    return F.max(seconds_between(F.col(start), F.col(end)))


def longest_silence(times: DataFrame) -> DataFrame:
    """Per sensor the longest time between neighbouring distinct timestamps; null if there is only one.

    Gaps are measured within each hour, then between one hour's last and the next one's first.
    """
    hourly = Window.partitionBy("sensor_id", "hour").orderBy("timestamp")
    gaps = times.withColumn("before", F.lag("timestamp").over(hourly)).groupBy("sensor_id", "hour")
    gaps = gaps.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), _longest("before", "timestamp").alias("within"))
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("first"))
    gaps = gaps.withColumn("between", seconds_between(before, F.col("first")))
    return gaps.groupBy("sensor_id").agg(F.max(F.greatest("within", "between")).alias("longest_silence"))


def _runs(rows: DataFrame, span: list[str], apart: Column) -> DataFrame:
    """Join neighbouring rows (``start``, ``end``, ``low``, ``high``) of each ``span`` that hold one equal value.

    ``apart`` is a further reason, besides another value, to begin a new run at a row.
    """
    order = Window.partitionBy(*span).orderBy("start")
    same = (F.col("low") == F.col("high")) & (F.lag("low").over(order) == F.lag("high").over(order)) & (F.lag("low").over(order) == F.col("low"))
    rows = rows.withColumn("new", (~F.coalesce(same, F.lit(False)) | F.coalesce(apart, F.lit(False))).cast("long"))
    rows = rows.withColumn("run", F.sum("new").over(order))
    return rows.groupBy(*span, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("low").alias("low"), F.max("high").alias("high"))


def longest_stuck(times: DataFrame) -> DataFrame:
    """Per sensor the longest span in which all temperatures are equal, 0 without one.

    Runs of equal values are found within each hour.  Only an hour's first and last run can
    go on in another hour, so these alone are joined over the whole time.
    """
    rows = times.where("low is not null").select("sensor_id", "hour", F.col("timestamp").alias("start"), F.col("timestamp").alias("end"), "low", "high")
    runs = _runs(rows, ["sensor_id", "hour"], F.lit(False))
    ends = Window.partitionBy("sensor_id", "hour")
    runs = materialize(runs.withColumn("edge", (F.col("run") == F.min("run").over(ends)) | (F.col("run") == F.max("run").over(ends))).drop("run"))
    order = Window.partitionBy("sensor_id").orderBy("start")
    joined = _runs(runs.where("edge"), ["sensor_id"], F.col("hour") == F.lag("hour").over(order))
    spans = runs.select("sensor_id", "start", "end").union(joined.select("sensor_id", "start", "end"))
    return spans.groupBy("sensor_id").agg(_longest("start", "end").alias("longest_stuck"))


def sensor_service_report(readings: DataFrame) -> DataFrame:
    """Per sensor: last contact, longest silence, longest time stuck on one temperature, battery, maintenance flag.

    Null and NaN temperatures are skipped.  ``battery_level`` is the newest from 0 to 100,
    the lowest if several were sent at once.  Repeated rows change nothing.
    """
    warmth, battery = F.col("readings.temperature"), F.col("readings.battery_level")
    warmth = F.when(~F.isnan(warmth), warmth)
    times = readings.groupBy("sensor_id", "timestamp", F.date_trunc("hour", "timestamp").alias("hour"))
    times = materialize(times.agg(
        F.min(warmth).alias("low"), F.max(warmth).alias("high"),
        F.min(F.when(battery.between(0, 100), battery)).alias("battery"), F.max("maintenance_required").alias("maintenance"),
    ))
    latest = times.groupBy("sensor_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.max_by("battery", F.when(F.col("battery").isNotNull(), F.col("timestamp"))).alias("battery_level"),
        F.max_by("maintenance", "timestamp").alias("maintenance_required"),
    )
    report = latest.join(longest_silence(times), "sensor_id").join(longest_stuck(times), "sensor_id", "left")
    return report.select("sensor_id", "last_seen", "longest_silence", F.coalesce("longest_stuck", F.lit(0.0)).alias("longest_stuck"), "battery_level", "maintenance_required")
