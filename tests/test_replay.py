"""All hourly runs at once against one run after another, on made-up events that land late."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.operators import anomalies, rollups
from eventlens.operators.quality import audits
from eventlens.plans import jobs
from eventlens.session import run_dir
from tests.compare import assert_same, check_against_sql, rows_of

SCHEMA = ("event_id string, user_id string, timestamp timestamp, event_type string, product_price decimal(10,2), quantity int, "
          "latitude decimal(10,8), longitude decimal(11,8), created_at timestamp")


def test_runs_equal_single_ones(spark):
    from decimal import Decimal

    rng = random.Random(8)
    start, rows = datetime(2025, 3, 3, 21), []
    for i in range(400):
        at = start + timedelta(minutes=rng.choice([rng.randint(0, 240), 60, 120]))
        landed = at + timedelta(minutes=rng.choice([0, 0, 1, 30, 60, 150, -5]))
        rows.append((f"e{rng.randint(0, 300)}", rng.choice(["u1", "u2", "u3", None]), at, rng.choice(["purchase", "view", None]),
                     Decimal(rng.choice(["-1.00", "2.50"])), rng.choice([1, -1, None]), Decimal(rng.choice([5, 95])), Decimal(rng.choice([5, 190])), landed))
    events = spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()
    out = run_dir(spark, "replay-test")
    jobs.run_schedule_replay(spark, events, out)
    jobs.run_schedule_replay(spark, events, out)

    want = {"data_quality_checks": [], "hourly_metrics": [], "anomaly_detection_results": [], "dashboard_metadata": []}
    runs = int(-(-(max(r[-1] for r in rows) - start).total_seconds() // 3600))
    for hour in range(runs + 1):
        as_of = (start + timedelta(hours=hour)).replace(tzinfo=timezone.utc)
        seen = events.where(F.col("created_at") <= F.lit(as_of))
        if not rollups.trailing(seen, as_of, timedelta(hours=1)).isEmpty():
            for audit in (audits.audit_completeness, audits.audit_validity, audits.audit_uniqueness):
                want["data_quality_checks"] += rows_of(audit(seen, as_of).select("check_timestamp", "check_name", "check_type", "status", "failure_count", "total_records"))
        want["hourly_metrics"] += rows_of(rollups.hourly_metrics(seen, as_of))
        want["anomaly_detection_results"] += rows_of(anomalies.kpi_anomalies(rollups.hourly_metrics(seen), as_of))
        want["dashboard_metadata"] += rows_of(rollups.run_metadata(seen, as_of).withColumn("created_at", F.lit(as_of)))
    for name, expected in want.items():
        assert expected
        assert_same(rows_of(spark.read.parquet(f"{out}/{name}").drop("details")), expected)


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert check_against_sql(jobs.schedule_replay_job(spark, folder), folder, jobs.SCHEDULE_REPLAY_JOB_SQL) > 0
