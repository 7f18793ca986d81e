from datetime import timedelta

from pyspark.sql import functions as F

from eventlens.operators import anomalies, rollups
from eventlens.operators.quality import history
from eventlens.operators.quality.suites import SUITES
from eventlens.plans import jobs, kpis, quality
from eventlens.plans.defaults import AS_OF
from eventlens.session import run_dir
from eventlens.sources.sinks import read_versioned
from eventlens.sources.tables import table_path
from tests.compare import assert_same, check_against_sql, duck, rows_of


def test_hourly_batch_rerun_keeps_one_kpi_row(spark, sf001):
    events = spark.read.parquet(table_path(sf001, "activity_log"))
    out = run_dir(spark, "hourly-test")
    first = rows_of(jobs.run_hourly_batch(spark, events, AS_OF, out))
    again = rows_of(jobs.run_hourly_batch(spark, events, AS_OF, out))
    assert first == again and len(first) == 1
    stored = read_versioned(spark, f"{out}/hourly_metrics")
    assert stored.count() == 1
    assert_same(first, rows_of(rollups.hourly_metrics(events, AS_OF)))
    assert spark.read.parquet(f"{out}/data_quality_checks").count() == 3
    assert spark.read.parquet(f"{out}/dashboard_metadata").count() == 1


def test_kpi_backfill_matches_sql(spark, sf001):
    assert check_against_sql(jobs.kpi_backfill_job(spark, sf001), sf001, kpis.KPI_BACKFILL_SQL) > 0


def test_quality_suite_job(spark, sf001):
    got = rows_of(jobs.quality_suite_job(spark, sf001))
    suite = rows_of(quality.activity_suite(spark, sf001))
    assert [(r[0], r[1], r[2]) for r in got] == [(r[0], r[1], r[3]) for r in suite]


def test_suite_histories_build_up_and_read_back(spark, sf001):
    out = run_dir(spark, "suite-history")
    for suite in [*jobs.SUITE_TABLES, "transactions"]:  # the last one again
        df = spark.read.parquet(table_path(sf001, jobs.SUITE_TABLES[suite]))
        jobs.run_quality_suite(spark, df, suite, AS_OF, out)
    stored = spark.read.parquet(f"{out}/check_history")
    sizes = {name: len(SUITES[name]) for name in jobs.SUITE_TABLES}
    assert {r.suite: r.total_checks for r in history.check_summary(stored).collect()} == sizes
    assert stored.count() == sum(sizes.values())
    assert spark.read.parquet(f"{out}/check_summaries").count() == 3
    newest = history.latest_results(stored).collect()
    assert len(newest) == sum(sizes.values())
    assert all((r.failure_count == 0) == r.passed and r.total_records > 0 for r in newest)


def test_configured_suites_keep_one_history(spark, sf001):
    out = run_dir(spark, "configured")
    tables = {suite: spark.read.parquet(table_path(sf001, name)) for suite, name in jobs.SUITE_TABLES.items()}
    run = lambda at, config=jobs.SHIPPED_CONFIG: rows_of(jobs.run_configured_suites(spark, tables, config, at, out))
    first = run(AS_OF)
    assert sorted(run(AS_OF), key=str) == sorted(first, key=str)
    shipped = {(s, i): q for s, f in (("user_activity", quality.activity_suite), ("iot_sensors", quality.sensor_suite), ("transactions", quality.transaction_suite))
               for i, q in ((r.position, r.passed) for r in f(spark, sf001).collect())}
    assert {r[:2]: r[4] for r in first} == shipped and len(first) == 13
    names = {(s, i): (e["name"], e["type"]) for s, entries in SUITES.items() for i, e in enumerate(entries)}
    assert {r[:2]: r[2:4] for r in first} == names
    for suite, _, _, _, _, rate, channels in first:
        passed = [v for (s, _), v in shipped.items() if s == suite]
        assert rate == sum(passed) / len(passed)
        assert list(channels) == [name for name, limit in (("email", 0.8), ("slack", 0.9)) if rate < limit]
    # made-up channels: one is off, one has nowhere to send to
    quiet = jobs.SHIPPED_CONFIG | {"alerting": {"email": {"enabled": False, "threshold": 2, "recipients": ["a@example.com"]}, "chat": {"enabled": True, "threshold": 2}}}
    assert {tuple(r[6]) for r in run(AS_OF + timedelta(hours=1), quiet)} == {()}
    assert spark.read.parquet(f"{out}/check_history").count() == 26
    assert history.latest_results(spark.read.parquet(f"{out}/check_history")).count() == 13


def test_retention_counts(spark, sf001):
    got = {r.source: (r.kept_rows, r.dropped_rows) for r in jobs.retention_job(spark, sf001).collect()}
    for table, (ts, keep) in jobs.RETENTION.items():
        df = spark.read.parquet(table_path(sf001, table))
        kept = df.filter(F.col(ts) >= F.lit(AS_OF - keep)).count()
        assert got[table] == (kept, df.count() - kept)


def test_upsert_rerun_changes_nothing(spark, sf001):
    from eventlens.sources import sinks

    txns = spark.read.parquet(table_path(sf001, "shop_transactions"))
    target = run_dir(spark, "upsert-test") + "/t"
    sinks.upsert(spark, txns, target, ["transaction_id"], order="timestamp")
    first = sorted(rows_of(sinks.read_versioned(spark, target)), key=repr)
    sinks.upsert(spark, txns, target, ["transaction_id"], order="timestamp")
    again = sorted(rows_of(sinks.read_versioned(spark, target)), key=repr)
    assert first == again
    assert len(first) == txns.select("transaction_id").distinct().count()
