"""Reports on the sensor fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import service
from eventlens.operators.peers import peer_anomalies
from eventlens.sources.tables import SENSOR_READINGS, read_table


def sensor_service_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a service crew needs to know about each sensor."""
    return service.sensor_service_report(read_table(spark, base_dir, SENSOR_READINGS))


SENSOR_SERVICE_REPORT_SQL = """
WITH times AS (
  SELECT sensor_id, "timestamp" AS ts,
         min(readings.temperature) FILTER (WHERE NOT isnan(readings.temperature)) AS low,
         max(readings.temperature) FILTER (WHERE NOT isnan(readings.temperature)) AS high,
         min(readings.battery_level) FILTER (WHERE readings.battery_level BETWEEN 0 AND 100) AS battery,
         bool_or(maintenance_required) AS maintenance
  FROM sensor_readings GROUP BY ALL),
gaps AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts))) / 1e6 AS gap FROM times),
marked AS (
  SELECT *, CASE WHEN low = high AND lag(low) OVER w = low AND lag(high) OVER w = low THEN 0 ELSE 1 END AS new
  FROM times WHERE low IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM marked),
stuck AS (
  SELECT sensor_id, max(span) AS span
  FROM (SELECT sensor_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span FROM runs GROUP BY sensor_id, run) GROUP BY 1)
SELECT sensor_id, max(ts) AS last_seen, max(gap) AS longest_silence, coalesce(any_value(span), 0) AS longest_stuck,
       arg_max(battery, ts) FILTER (WHERE battery IS NOT NULL) AS battery_level, arg_max(maintenance, ts) AS maintenance_required
FROM gaps LEFT JOIN stuck USING (sensor_id) GROUP BY 1
"""


def sensor_peer_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that stand out from those of the same place and day."""
    return peer_anomalies(read_table(spark, base_dir, SENSOR_READINGS))


SENSOR_PEER_ANOMALIES_SQL = """
WITH measured AS (
  SELECT DISTINCT sensor_id, "timestamp", location, measure, value, CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM (
    SELECT sensor_id, "timestamp", location, 'temperature' AS measure, readings.temperature AS value FROM sensor_readings
    UNION ALL SELECT sensor_id, "timestamp", location, 'humidity', readings.humidity FROM sensor_readings
    UNION ALL SELECT sensor_id, "timestamp", location, 'pressure', readings.pressure FROM sensor_readings)
  WHERE location IS NOT NULL AND isfinite(value)),
apart AS (SELECT *, median(value) OVER (PARTITION BY measure, location, day) AS typical FROM measured),
spreads AS (SELECT *, median(abs(value - typical)) OVER (PARTITION BY measure, location, day) AS spread FROM apart)
SELECT sensor_id, "timestamp", location, measure, value, typical, abs(value - typical) / (1.4826 * spread) AS score
FROM spreads WHERE spread > 0 AND abs(value - typical) / (1.4826 * spread) > 3
"""
