"""KPI history, run metadata lookups and KPI anomaly queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import anomalies, rollups
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.session import run_dir
from eventlens.sources import sinks
from eventlens.sources.tables import ACTIVITY_LOG, RUN_HISTORY, read_table


def _recent_hourly(spark, base_dir):
    events = read_table(spark, base_dir, ACTIVITY_LOG)
    return rollups.hourly_metrics(anomalies.events_for_trailing_hours(events, AS_OF))


def kpi_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.kpi_history(_recent_hourly(spark, base_dir), AS_OF)


_HOURLY_SQL = """
  SELECT date_trunc('hour', "timestamp") AS hour_timestamp, count(*) AS total_events,
         count(DISTINCT user_id) AS unique_users,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         CAST(coalesce(sum(quantity * product_price) FILTER (WHERE event_type = 'purchase'), 0)
              AS DECIMAL(38,2)) AS revenue
  FROM activity_log GROUP BY 1
"""

KPI_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hour_timestamp) AS INTEGER) AS ordinal, *
FROM ({_HOURLY_SQL}) WHERE hour_timestamp >= {AS_OF_SQL} - INTERVAL 24 HOUR
"""


def latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.latest_run(read_table(spark, base_dir, RUN_HISTORY), AS_OF)


LATEST_RUN_SQL = f"""
SELECT job_name, total_records_processed, processing_duration_seconds, status, created_at
FROM run_history WHERE last_processed_timestamp >= {AS_OF_SQL} - INTERVAL 1 HOUR
ORDER BY created_at DESC, job_name ASC, last_processed_timestamp DESC LIMIT 1
"""


def kpi_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest KPI hour scored against the trailing day; rows are appended to an anomaly history."""
    scored = anomalies.kpi_anomalies(_recent_hourly(spark, base_dir), AS_OF)
    sinks.append_stamped(scored, f"{run_dir(spark, 'kpi_anomalies')}/anomaly_history", AS_OF)
    return scored


_LONG_SQL = f"""
  SELECT hour_timestamp, 'hourly_events' AS metric_name, CAST(total_events AS DOUBLE) AS value
  FROM h UNION ALL
  SELECT hour_timestamp, 'hourly_revenue', CAST(revenue AS DOUBLE) FROM h UNION ALL
  SELECT hour_timestamp, 'hourly_unique_users', CAST(unique_users AS DOUBLE) FROM h
"""

KPI_ANOMALIES_SQL = f"""
WITH h AS ({_HOURLY_SQL}),
l AS ({_LONG_SQL}),
r AS (SELECT * FROM l WHERE hour_timestamp >= {AS_OF_SQL} - INTERVAL 24 HOUR),
last AS (SELECT metric_name, max(hour_timestamp) AS lt FROM r GROUP BY 1),
s AS (SELECT r.metric_name, avg(value) AS mean, stddev_pop(value) AS std
      FROM r JOIN last USING (metric_name) WHERE hour_timestamp < lt GROUP BY 1),
x AS (SELECT r.metric_name, value FROM r JOIN last USING (metric_name) WHERE hour_timestamp = lt)
SELECT x.metric_name, {AS_OF_SQL} AS "timestamp", value, mean AS expected_value,
       abs((value - mean) / std) * 100 AS deviation_percentage,
       CASE WHEN abs((value - mean) / std) > 3 THEN 'HIGH'
            WHEN abs((value - mean) / std) > 2 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM x JOIN s USING (metric_name) WHERE std <> 0
"""

KPI_BACKFILL_SQL = f"""
WITH h AS ({_HOURLY_SQL}),
l AS ({_LONG_SQL}),
s AS (SELECT c.metric_name, c.hour_timestamp, c.value, avg(p.value) AS mean,
             stddev_pop(p.value) AS std
      FROM l c JOIN l p ON p.metric_name = c.metric_name
       AND p.hour_timestamp >= c.hour_timestamp - INTERVAL 23 HOUR
       AND p.hour_timestamp < c.hour_timestamp
      GROUP BY 1, 2, 3)
SELECT metric_name, hour_timestamp AS "timestamp", value, mean AS expected_value,
       abs((value - mean) / std) * 100 AS deviation_percentage,
       CASE WHEN abs((value - mean) / std) > 3 THEN 'HIGH'
            WHEN abs((value - mean) / std) > 2 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM s WHERE std <> 0
"""


def latest_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest anomaly score per KPI metric, from every hour scored against its trailing day."""
    hourly = rollups.hourly_metrics(read_table(spark, base_dir, ACTIVITY_LOG))
    return anomalies.latest_anomalies(anomalies.kpi_backfill(hourly))


LATEST_ANOMALIES_SQL = f"""
SELECT metric_name, "timestamp", value, expected_value, deviation_percentage, severity
FROM (SELECT *, row_number() OVER (PARTITION BY metric_name
                                   ORDER BY "timestamp" DESC, value DESC, expected_value DESC)
                AS rn
      FROM ({KPI_BACKFILL_SQL}))
WHERE rn = 1
"""
