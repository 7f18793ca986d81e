"""Batch jobs: the hourly chain, the KPI backfill, a quality-suite run and retention.

Each job reads the stored tables, writes its side outputs (history appends,
keyed upserts, rewritten tables) into a fresh folder under the session's
shared folder, and returns its main result.  The ``run_*`` functions take the
output folder explicitly for scheduled use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import alerts, anomalies, replay, rollups
from eventlens.operators.quality import audits
from eventlens.operators.quality.checks import evaluate, summarize
from eventlens.operators.quality.suites import SHIPPED_CONFIG, SUITES, build_suite, channels_of
from eventlens.plans.activity import HOURLY_METRICS_SQL
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.session import materialize, run_dir
from eventlens.sources import sinks
from eventlens.sources.tables import (
    ACTIVITY_LOG,
    CHECK_HISTORY,
    SENSOR_READINGS,
    SHOP_TRANSACTIONS,
    read_table,
)


def run_hourly_batch(spark: SparkSession, events: DataFrame, as_of: datetime, out: str) -> DataFrame:
    """Audit the trailing hour, upsert the previous hour's KPIs, score KPI anomalies after
    the upsert, and record run metadata.  Re-running an hour adds nothing."""
    for audit in (audits.audit_completeness, audits.audit_validity, audits.audit_uniqueness):
        sinks.append_stamped(audits.as_history_rows(audit(events, as_of)),
                             f"{out}/data_quality_checks", as_of, ["check_name"])
    kpi = rollups.hourly_metrics(events, as_of)
    sinks.upsert(spark, kpi, f"{out}/hourly_metrics", ["hour_timestamp"])
    recent = anomalies.events_for_trailing_hours(events, as_of)
    scored = anomalies.kpi_anomalies(rollups.hourly_metrics(recent), as_of)
    sinks.append_stamped(scored, f"{out}/anomaly_detection_results", as_of, ["metric_name"])
    sinks.append_stamped(rollups.run_metadata(events, as_of), f"{out}/dashboard_metadata", as_of)
    return sinks.read_versioned(spark, f"{out}/hourly_metrics").filter(
        F.col("hour_timestamp") == F.lit(rollups.previous_hour(as_of)[0]))


def hourly_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, ACTIVITY_LOG)
    return run_hourly_batch(spark, events, AS_OF, run_dir(spark, "hourly_batch_job"))


def run_kpi_backfill(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Recompute KPIs for every hour (a new version of the KPI table) and replace the
    anomaly history with every hour scored against its trailing 23 hours."""
    sinks.write_version(spark, rollups.hourly_metrics(events), f"{out}/hourly_metrics", ["hour_timestamp"])
    kpis = sinks.read_versioned(spark, f"{out}/hourly_metrics")
    sinks.write_version(spark, anomalies.kpi_backfill(kpis), f"{out}/anomaly_detection_results", ["metric_name", "timestamp"])
    return sinks.read_versioned(spark, f"{out}/anomaly_detection_results")


def kpi_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, ACTIVITY_LOG)
    return run_kpi_backfill(spark, events, run_dir(spark, "kpi_backfill_job"))


def run_schedule_replay(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Replay every hourly run over the landed history and build its histories under ``out``.

    Stores each run's audits, KPI row, KPI anomalies and metadata; a second replay adds nothing."""
    last = replay.last_run(events)
    hours = materialize(replay.audited_hours(events, last))
    kpis = materialize(replay.replayed_kpis(events, last))
    audited = materialize(replay.replayed_audits(hours))
    sinks.append_new(audited, f"{out}/data_quality_checks", ["check_timestamp", "check_name"])
    previous = kpis.where("hour_timestamp = as_of - interval 1 hour").drop("as_of")
    sinks.append_new(previous, f"{out}/hourly_metrics", ["hour_timestamp"])
    sinks.append_new(replay.replayed_anomalies(kpis), f"{out}/anomaly_detection_results", ["timestamp", "metric_name"])
    sinks.append_new(replay.replayed_metadata(hours), f"{out}/dashboard_metadata", ["created_at"])
    return audited.drop("details")


def schedule_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audits of every hourly run over the landed activity, as each run would have seen it."""
    return run_schedule_replay(spark, read_table(spark, base_dir, ACTIVITY_LOG), run_dir(spark, "schedule_replay_job"))


SCHEDULE_REPLAY_JOB_SQL = """
WITH runs AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('hour', min(created_at)) FROM activity_log),
    (SELECT date_trunc('hour', max(created_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) FROM activity_log), INTERVAL 1 HOUR)) AS as_of),
seen AS (
  SELECT as_of, count(*) AS n, count(*) - count(user_id) + count(*) - count(event_type) AS missing,
         count(*) FILTER (product_price < 0) + count(*) FILTER (quantity < 0) + count(*) FILTER (abs(latitude) > 90) + count(*) FILTER (abs(longitude) > 180) AS beyond,
         count(*) - count(DISTINCT event_id) AS repeats
  FROM runs JOIN activity_log ON created_at <= as_of AND "timestamp" >= as_of - INTERVAL 1 HOUR GROUP BY 1)
SELECT as_of AS check_timestamp, check_name, check_type, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status, failures AS failure_count, n AS total_records
FROM (SELECT as_of, n, 'null_check' AS check_name, 'completeness' AS check_type, missing AS failures FROM seen
      UNION ALL SELECT as_of, n, 'value_range_check', 'validity', beyond FROM seen
      UNION ALL SELECT as_of, n, 'uniqueness_check', 'uniqueness', repeats FROM seen)
"""


def run_quality_suite(spark: SparkSession, df: DataFrame, suite: str, check_timestamp: datetime,
                      out: str, run_id: int | None = None, entries: Sequence[Mapping] | None = None,
                      channels: Sequence[alerts.Channel] = alerts.DEFAULT_CHANNELS) -> DataFrame:
    """Run a source's suite, by default the shipped one; add results, the run summary and channel decisions to
    the histories under ``out``.  A rerun for the same time adds nothing.  A check that could
    not run counts as one failure."""
    entries = SUITES[suite] if entries is None else entries
    checks = build_suite(entries)
    outs = evaluate(df, checks)
    if run_id is None:  # one per suite and time
        run_id = int(check_timestamp.timestamp()) * 100 + list(SUITES).index(suite)
    total = df.count()
    # failure_count is a 32-bit column
    failures = [0 if o.passed else min(max(o.failures, 1), 2**31 - 1) for o in outs]
    rows = [(run_id, suite, i, ch.name, entries[i]["type"], o.passed, o.message, failures[i], total,
             check_timestamp)
            for i, (ch, o) in enumerate(zip(checks, outs))]
    results = spark.createDataFrame(
        rows, "run_id bigint, suite string, position int, check_name string, check_type string, "
              "passed boolean, message string, failure_count int, total_records bigint, "
              "check_timestamp timestamp")
    sinks.append_new(results, f"{out}/check_history", ["run_id", "position"])
    summary = summarize(results, ["run_id"], extra={"suite": F.max("suite")})
    sinks.append_new(summary, f"{out}/check_summaries", ["run_id"])
    sinks.append_new(alerts.pass_rate_alerts(summary, channels), f"{out}/alert_decisions", ["run_id", "channel"])
    return results.select("position", F.col("check_name").alias("name"), "passed", "message")


SUITE_TABLES = {"user_activity": ACTIVITY_LOG, "iot_sensors": SENSOR_READINGS,
                "transactions": SHOP_TRANSACTIONS}


def quality_suite_job(spark: SparkSession, base_dir: str, suite: str = "user_activity") -> DataFrame:
    df = read_table(spark, base_dir, SUITE_TABLES[suite])
    return run_quality_suite(spark, df, suite, AS_OF, run_dir(spark, "quality_suite_job"))


#: How the names of a source's checks begin in a configuration.
SUITE_PREFIXES = {"user_activity": "user_activity_", "iot_sensors": "iot_sensor_", "transactions": "transaction_"}


def run_configured_suites(spark: SparkSession, tables: Mapping[str, DataFrame], config: Mapping,
                          check_timestamp: datetime, out: str) -> DataFrame:
    """Run the checks of a configuration on their sources; add the results to the history under ``out``.

    Returns the stored checks of these runs with their suite's pass rate and the channels that
    fire.  Another ``check_timestamp`` adds runs, the same one nothing."""
    channels = channels_of(config)
    for suite, table in tables.items():
        entries = [e for e in config["checks"] if e["name"].startswith(SUITE_PREFIXES[suite])]
        run_quality_suite(spark, table, suite, check_timestamp, out, entries=entries, channels=channels)
    stored = spark.read.parquet(f"{out}/check_history").where(F.col("check_timestamp") == F.lit(check_timestamp))
    rates = stored.groupBy("run_id").agg(F.avg(F.col("passed").cast("int")).alias("pass_rate"))
    fired = spark.read.parquet(f"{out}/alert_decisions").groupBy("run_id").agg(F.sort_array(F.collect_set("channel")).alias("channels"))
    return stored.join(rates, "run_id").join(fired, "run_id", "left").select(
        "suite", "position", "check_name", "check_type", "passed", "pass_rate",
        F.coalesce("channels", F.array().cast("array<string>")).alias("channels"))


def configured_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shipped configuration's checks of all three sources, and the alert channels that fire."""
    tables = {suite: read_table(spark, base_dir, name) for suite, name in SUITE_TABLES.items()}
    return run_configured_suites(spark, tables, SHIPPED_CONFIG, AS_OF, run_dir(spark, "configured_quality_job"))


# Keep periods per landed table and its time column.
RETENTION = {
    ACTIVITY_LOG: ("timestamp", timedelta(days=7)),
    SENSOR_READINGS: ("timestamp", timedelta(days=1)),
    SHOP_TRANSACTIONS: ("timestamp", timedelta(days=30)),
    CHECK_HISTORY: ("check_timestamp", timedelta(days=30)),
}


def run_retention(spark: SparkSession, base_dir: str, as_of: datetime, out: str) -> DataFrame:
    """Rewrite each table with rows no older than its keep period (future rows kept) into
    ``out`` and report kept and dropped rows; rows without a time are dropped."""
    parts = []
    for table, (ts, keep) in RETENTION.items():
        df = read_table(spark, base_dir, table)
        keep_rows = F.col(ts) >= F.lit(as_of - keep)
        df.filter(keep_rows).write.mode("overwrite").parquet(f"{out}/{table}")
        parts.append(df.agg(F.count_if(keep_rows).alias("kept_rows"),
                            F.count_if(~F.coalesce(keep_rows, F.lit(False))).alias("dropped_rows"))
                     .select(F.lit(table).alias("source"), "kept_rows", "dropped_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_retention(spark, base_dir, AS_OF, run_dir(spark, "retention_job"))


HOURLY_BATCH_JOB_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL})
WHERE hour_timestamp = date_trunc('hour', {AS_OF_SQL}) - INTERVAL 1 HOUR
"""
