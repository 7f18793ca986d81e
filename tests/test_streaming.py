"""Streams drained in one micro-batch must equal the batch operators on closed windows,
and a restart from the checkpoint must neither lose nor repeat rows."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.operators import ingest, rollups
from eventlens.operators.quality.suites import ACTIVITY_SUITE
from eventlens.plans import quality, streams
from eventlens.session import run_dir
from eventlens.sources.tables import table_path
from eventlens.streaming import jobs
from eventlens.streaming.sources import TopicSource, topic_stream
from tests.compare import assert_same, rows_of

ROLLUP_CASES = [
    (streams.stream_session_rollup, rollups.session_activity, False),
    (streams.stream_product_rollup, rollups.product_performance, False),
    (streams.stream_user_rollup, rollups.user_behavior, False),
    (streams.stream_geo_rollup, rollups.geo_activity, False),
]


@pytest.mark.parametrize("stream,batch,_", ROLLUP_CASES, ids=[c[0].__name__ for c in ROLLUP_CASES])
def test_stream_rollup_equals_batch_on_closed_windows(spark, sf001, stream, batch, _):
    events = spark.read.parquet(table_path(sf001, "activity_log"))
    cutoff = events.agg(F.max("timestamp")).first()[0] - timedelta(minutes=10)
    want = batch(events).filter(F.col("window_end") <= F.lit(cutoff))
    got = stream(spark, sf001)
    assert got.columns == want.columns
    assert_same(rows_of(got), rows_of(want))


def test_activity_landing_keeps_each_valid_event_once(spark, sf001):
    got = streams.activity_stream_job(spark, sf001)
    tagged = ingest.tag_activity(spark.read.parquet(table_path(sf001, "topic_records")))
    valid_ids = tagged.filter("valid").select("event_id").distinct().count()
    assert got.count() == valid_ids == got.select("event_id").distinct().count()
    bad = got.filter(F.col("event_hour") != F.hour("timestamp")).count()
    assert bad == 0


def test_sensor_and_transaction_landing(spark, sf001):
    env = spark.read.parquet(table_path(sf001, "topic_records"))
    sensors = streams.sensor_landing_job(spark, sf001)
    assert sensors.count() == ingest.tag_records(env, "iot-sensors").filter("valid").count()
    txns = streams.transaction_landing_job(spark, sf001)
    want = ingest.tag_records(env, "transactions").filter("valid") \
        .select("transaction_id").distinct().count()
    assert txns.count() == want


def test_raw_text_landing_keeps_every_record(spark, sf001):
    got = streams.raw_text_landing(spark, sf001)
    env = spark.read.parquet(table_path(sf001, "topic_records"))
    assert got.count() == env.count()
    assert got.select("topic", "partition", "offset").distinct().count() == env.count()


def test_hourly_sales_upserts_equal_batch(spark, sf001):
    got = streams.hourly_sales_upsert_job(spark, sf001)
    want = rollups.hourly_sales(spark.read.parquet(table_path(sf001, "shop_transactions")))
    assert_same(rows_of(got), rows_of(want))


def test_stream_checks_equal_suite(spark, sf001):
    got = sorted((r.position, r.name, r.passed) for r in streams.stream_quality_job(spark, sf001).collect())
    want = sorted((r.position, r.name, r.passed) for r in quality.activity_suite(spark, sf001).collect())
    assert got == want


def test_restart_from_checkpoint_repeats_nothing(spark, sf001):
    out = run_dir(spark, "restart-test")
    src = TopicSource(path=table_path(sf001, "topic_records"), topics=("user-activity",))
    for _ in range(2):
        jobs.await_all(jobs.land_activity(topic_stream(spark, src), f"{out}/lake",
                                          f"{out}/quarantine", f"{out}/ck"))
    lake = spark.read.parquet(f"{out}/lake")
    records = spark.read.parquet(table_path(sf001, "topic_records"))
    assert lake.count() == ingest.tag_activity(records).filter("valid").count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.select("partition", "offset").distinct().count()


def test_pipeline_lands_every_topic_and_resumes(spark, sf001):
    from eventlens.streaming.pipeline import start_pipeline

    out = run_dir(spark, "pipeline")
    src = TopicSource(path=table_path(sf001, "topic_records"))
    for _ in range(2):
        jobs.await_all(start_pipeline(spark, src, f"{out}/lake", f"{out}/ck", jobs.DRAIN))
    env = spark.read.parquet(table_path(sf001, "topic_records"))
    assert spark.read.parquet(f"{out}/lake/raw").count() == env.count()
    landed = spark.read.parquet(f"{out}/lake/activity")
    assert landed.count() == ingest.tag_activity(env).filter("valid").count() > 0
    for name in ("sensors", "transactions", "rollups/session_activity", "rollups/geo_activity"):
        assert spark.read.parquet(f"{out}/lake/{name}").count() > 0


def test_pipeline_runs_continuously_from_a_fresh_start(spark, sf001):
    from eventlens.streaming.pipeline import start_pipeline

    out = run_dir(spark, "pipeline-live")
    src = TopicSource(path=table_path(sf001, "topic_records"))
    queries = start_pipeline(spark, src, f"{out}/lake", f"{out}/ck", jobs.Trigger(interval="1 second"))
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert len(queries) == 11
    assert spark.read.parquet(f"{out}/lake/rollups/product_performance").count() > 0


def _record(event_id, timestamp, **other):
    """A made-up valid activity record."""
    return json.dumps({"event_id": event_id, "user_id": "u", "session_id": "s", "timestamp": timestamp,
                       "event_type": "view", "page_url": "/", **other})


def test_late_and_repeated_events_all_land(spark, tmp_path):
    """One file per micro-batch: an event three hours late, one re-delivered after three hours,
    a restart with new data, and records that nothing should choke on."""
    start = datetime(2025, 3, 3, 12)
    source = TopicSource(path=f"{tmp_path}/topic", topics=("user-activity",), max_files_per_trigger=1)
    bad = ["{'event_id': 'q'}", _record("x", 1) + " xyz", _record("x", 1) * 2, _record("far", 9223372036854775807),
           _record("clock", "12:30:00"), _record("minus", -1000), None]

    def deliver(at, values):
        rows = [(b"u", None if v is None else v.encode(), "user-activity", 0, hash((at, i)) % 10**9, start + timedelta(hours=at))
                for i, v in enumerate(values)]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp") \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")

    def land():
        jobs.await_all(jobs.land_activity(topic_stream(spark, source), f"{tmp_path}/lake", f"{tmp_path}/bad", f"{tmp_path}/ck"))

    deliver(0, [_record("a", "2025-03-03T12:00:00Z"), _record("dear", 1741003200000.0, product_price=1e13, quantity=1)])
    deliver(3, [_record("b", "2025-03-03T15:00:00"), _record("a", "2025-03-03T12:00:00Z"), *bad])
    deliver(0, [_record("late", "2025-03-03T12:00:01")])
    land()
    deliver(9, [_record("new", "2025-03-03T21:00:00"), _record("late", "2025-03-03T12:00:01")])
    land()
    landed = spark.read.parquet(f"{tmp_path}/lake")
    once = jobs.first_deliveries(landed, "event_id")
    assert sorted(r.event_id for r in once.collect()) == ["a", "b", "dear", "late", "new"]
    assert landed.count() == 7 and spark.read.parquet(f"{tmp_path}/bad").count() == len(bad)
    jobs.await_all(jobs.start_rollups(jobs.landed_activity_stream(spark, f"{tmp_path}/lake"), f"{tmp_path}/rollups", f"{tmp_path}/ck"))
