"""Metric time-series, timed-operation and monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import ingest, monitoring, series
from eventlens.operators.quality.history import checks_failing
from eventlens.plans.quality import CHECKS_FAILING_SQL
from eventlens.schemas import ACTIVITY_TOPIC, ACTIVITY_WIRE
from eventlens.sources.tables import (
    ACTIVITY_LOG,
    CHECK_HISTORY,
    METRIC_SAMPLES,
    OPERATION_LOG,
    PROBE_LOG,
    TOPIC_RECORDS,
    read_table,
)


def _samples(spark, base_dir):
    return read_table(spark, base_dir, METRIC_SAMPLES)


def counter_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.counter_series(read_table(spark, base_dir, ACTIVITY_LOG))


def operation_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.operation_durations(read_table(spark, base_dir, OPERATION_LOG))


OPERATION_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM operation_log),
o AS (SELECT *, lead(phase) OVER w AS nphase, lead(ts) OVER w AS nts, lead(status) OVER w AS nstatus
      FROM r
      WINDOW w AS (PARTITION BY operation
                   ORDER BY ts, CASE WHEN phase = 'start' THEN 0 ELSE 1 END, status NULLS FIRST))
SELECT operation, ts AS start_ts,
       CASE WHEN nphase = 'end' THEN nts END AS end_ts,
       CASE WHEN nphase = 'end' THEN (epoch_us(nts) - epoch_us(ts)) / 1000000.0 END
           AS duration_seconds,
       CASE WHEN nphase = 'end' THEN nstatus ELSE 'in_progress' END AS status
FROM o WHERE phase = 'start'
"""


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.duration_histogram(operation_durations(spark, base_dir))


DURATION_HISTOGRAM_SQL = f"""
WITH d AS ({OPERATION_DURATIONS_SQL}),
runs AS (SELECT operation, duration_seconds AS d FROM d WHERE duration_seconds IS NOT NULL),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0,
                     'Infinity'::DOUBLE]) AS le)
SELECT operation, le, count(*) FILTER (WHERE d <= le) AS bucket_count,
       (SELECT sum(d) FROM runs r2 WHERE r2.operation = runs.operation) AS sum_seconds,
       (SELECT count(*) FROM runs r2 WHERE r2.operation = runs.operation) AS run_count
FROM runs, b GROUP BY operation, le
"""


def gauge_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.gauge_series(_samples(spark, base_dir), "stream_queue_size", "5 minutes")


def select_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.select_series(_samples(spark, base_dir), "up",
                                [("job", "=~", "spark-(master|worker)")])


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.counter_rate(_samples(spark, base_dir), "stream_events_processed_total")


def instant_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.instant_rate(_samples(spark, base_dir), "node_cpu_seconds_total")


def aggregate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    points = series.select_series(_samples(spark, base_dir), "kafka_consumergroup_lag")
    return series.aggregate_series(points, "sum", ["consumergroup"]).select(
        "metric", "group_json", "ts", "value")


def cpu_usage_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU busy percentage per instance: 100 - 100 x mean idle rate."""
    return series.cpu_usage_percent(_samples(spark, base_dir))


def mean_processing_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.mean_processing_seconds(_samples(spark, base_dir))


def combine_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory used as a percentage of total, per instance and tick."""
    return series.memory_used_percent(_samples(spark, base_dir))


def reduce_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.reduce_series(_samples(spark, base_dir), "data_quality_null_rate")


REDUCE_SERIES_SQL = """
WITH s AS (SELECT metric,
                  to_json(map_from_entries(list_sort(map_entries(labels)))) AS lj, ts, value
           FROM metric_samples WHERE metric = 'data_quality_null_rate'
             AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan'),
d AS (SELECT metric, lj, ts, max(value) AS value FROM s GROUP BY ALL)
SELECT metric, lj AS labels_json, arg_max(value, ts) AS last, max(value) AS max,
       avg(value) AS mean, sum(value) AS sum, count(*) AS samples
FROM d GROUP BY metric, lj
"""


def series_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.series_anomaly(_samples(spark, base_dir), "stream_queue_size", 2.0)


def service_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.service_health(read_table(spark, base_dir, PROBE_LOG))


SERVICE_HEALTH_SQL = """
WITH h AS (SELECT round_ts, service,
                  CASE WHEN type = 'http' THEN
                           CASE WHEN error IS NOT NULL THEN 'error'
                                WHEN status_code = coalesce(expected_status, 200) THEN 'healthy'
                                ELSE 'unhealthy' END
                       WHEN type IN ('kafka', 'spark') THEN 'healthy'
                       ELSE 'unknown' END AS health
           FROM probe_log)
SELECT round_ts, count(*) FILTER (WHERE health = 'healthy') AS healthy_services,
       count(*) AS total_services,
       CASE WHEN count(*) FILTER (WHERE health = 'healthy') = count(*) THEN 'healthy'
            ELSE 'degraded' END AS overall_status,
       coalesce(list_sort(list(service) FILTER (WHERE health <> 'healthy')), []) AS unhealthy_names
FROM h GROUP BY round_ts
"""


def topic_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.topic_throughput(read_table(spark, base_dir, TOPIC_RECORDS))


TOPIC_THROUGHPUT_SQL = """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       count(*) / 60.0 AS messages_per_second,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) / 60.0 AS bytes_per_second,
       count(DISTINCT "partition") AS partitions
FROM topic_records GROUP BY ALL
"""


def processing_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between event time and broker time of activity records; only the event time
    is parsed out of each record."""
    env = read_table(spark, base_dir, TOPIC_RECORDS).filter(F.col("topic") == ACTIVITY_TOPIC)
    decoded = ingest.decode(env, T.StructType([ACTIVITY_WIRE["timestamp"]]))
    return monitoring.processing_delay(decoded)


def threshold_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    failing = checks_failing(read_table(spark, base_dir, CHECK_HISTORY))
    return failing.select("suite", "ts", "failing",
                          monitoring.threshold_band(F.col("failing"),
                                                    monitoring.FAILING_CHECK_STEPS).alias("band"))


# ------------------------------------------------------------ SQL statements

def _samples_sql(metric: str, where: str = "") -> str:
    """Samples of one metric with sorted-label JSON, NaN dropped."""
    return f"""
  SELECT metric, to_json(map_from_entries(list_sort(map_entries(labels)))) AS labels_json,
         labels, ts, value
  FROM metric_samples
  WHERE metric = '{metric}' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan' {where}"""


def _select_sql(metric: str, where: str = "") -> str:
    """Latest sample in (t - 5 min, t] at each whole minute of the table's span."""
    return f"""
  WITH b AS (SELECT CAST(ceil(epoch_us(min(ts)) / 60000000.0) AS BIGINT) * 60000000 AS s_us,
                    CAST(floor(epoch_us(max(ts)) / 60000000.0) AS BIGINT) * 60000000 AS e_us
             FROM metric_samples),
  p AS ({_samples_sql(metric, where)}),
  k AS (SELECT p.*, b.s_us,
               greatest(0, CAST(ceil((epoch_us(ts) - s_us) / 60000000.0) AS BIGINT)) AS kmin,
               least(CAST(ceil((epoch_us(ts) - s_us + 300000000) / 60000000.0) AS BIGINT) - 1,
                     (e_us - s_us) // 60000000) AS kmax
        FROM p, b),
  t AS (SELECT metric, labels_json, labels, ts, value, s_us, unnest(range(kmin, kmax + 1)) AS k
        FROM k WHERE kmax >= kmin),
  r AS (SELECT *, row_number() OVER (PARTITION BY metric, labels_json, k
                                     ORDER BY ts DESC, value DESC) AS rn FROM t)
  SELECT metric, labels_json, labels, make_timestamp(s_us + k * 60000000) AS ts, value
  FROM r WHERE rn = 1"""


SELECT_SERIES_SQL = f"""
SELECT metric, labels_json, ts, value
FROM ({_select_sql("up", "AND regexp_full_match(coalesce(labels['job'], ''), 'spark-(master|worker)')")})
"""

AGGREGATE_SERIES_SQL = f"""
SELECT metric, '{{"consumergroup":' || to_json(coalesce(labels['consumergroup'], '')) || '}}'
           AS group_json, ts, CAST(sum(value) AS DOUBLE) AS value
FROM ({_select_sql("kafka_consumergroup_lag")})
GROUP BY ALL
"""

COMBINE_SERIES_SQL = f"""
SELECT a.labels_json, a.ts,
       CASE WHEN a.value = 0 THEN NULL ELSE 100.0 * (a.value - b.value) / a.value END AS value
FROM ({_select_sql("node_memory_MemTotal_bytes")}) a
JOIN ({_select_sql("node_memory_MemAvailable_bytes")}) b USING (labels_json, ts)
"""

GAUGE_SERIES_SQL = f"""
SELECT metric, labels_json, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       (array_agg(value ORDER BY ts DESC, value DESC))[1] AS value
FROM ({_samples_sql("stream_queue_size")})
GROUP BY ALL
"""

SERIES_ANOMALY_SQL = f"""
WITH s AS (SELECT metric, labels_json, ts, max(value) AS value
           FROM ({_samples_sql("stream_queue_size")}) GROUP BY ALL),
last AS (SELECT metric, labels_json, max(ts) AS lt FROM s GROUP BY ALL),
h AS (SELECT s.metric, s.labels_json, avg(value) AS mean, stddev_pop(value) AS std
      FROM s JOIN last USING (metric, labels_json) WHERE ts < lt GROUP BY ALL),
x AS (SELECT s.metric, s.labels_json, ts, value
      FROM s JOIN last USING (metric, labels_json) WHERE ts = lt),
z AS (SELECT x.*, h.mean, CASE WHEN h.std = 0 THEN 0.0 ELSE (value - h.mean) / h.std END AS z
      FROM x JOIN h USING (metric, labels_json))
SELECT metric, labels_json, ts, value, mean AS expected_value, abs(z) * 100 AS deviation_percentage,
       CASE WHEN abs(z) > 3 THEN 'HIGH' WHEN abs(z) > 2.0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM z
"""

COUNTER_SERIES_SQL = """
WITH r AS (SELECT event_type AS lbl, epoch_us("timestamp") AS us FROM activity_log
           WHERE event_type IS NOT NULL),
b AS (SELECT epoch_us(min("timestamp")) // 3600000000 + 1 AS first_k,
             CAST(ceil(epoch_us(max("timestamp")) / 3600000000.0) AS BIGINT) AS last_k
      FROM activity_log),
c AS (SELECT lbl, us // 3600000000 + 1 AS k, count(*) AS n FROM r GROUP BY ALL),
grid AS (SELECT lbl, unnest(range(first_k, last_k + 1)) AS k FROM (SELECT DISTINCT lbl FROM r), b)
SELECT 'events_total' AS metric, grid.lbl AS event_type, make_timestamp(grid.k * 3600000000) AS ts,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.lbl ORDER BY grid.k) AS BIGINT) AS value
FROM grid LEFT JOIN c USING (lbl, k)
"""

THRESHOLD_BANDS_SQL = f"""
SELECT suite, ts, failing,
       CASE WHEN failing >= 5 THEN 'red' WHEN failing >= 1 THEN 'yellow' ELSE 'green' END AS band
FROM ({CHECKS_FAILING_SQL})
"""
