"""Plan properties that keep the queries cheap at scale."""

import pytest

from eventlens.operators.quality.checks import NullCheck, RangeCheck, evaluate
from eventlens.plans import activity, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_hour_filter_reaches_the_scan(spark, sf001):
    plan = _plan(quality.audit_validity(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<timestamp:timestamp,latitude" in plan
    assert "page_url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_rollup_reads_only_its_columns(spark, sf001):
    schema = _plan(activity.product_performance(spark, sf001)).split("ReadSchema: ")[1].split("\n")[0]
    assert "page_url" not in schema and "custom_attributes" not in schema


def _jobs_for(spark, fn) -> int:
    sc = spark.sparkContext
    group = f"count-{id(fn)}"
    sc.setJobGroup(group, "counting jobs")
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_suite_scans_do_not_grow_with_checks(spark, sf001):
    df = spark.read.parquet(f"{sf001}/activity_log.parquet")
    cols = ["event_id", "user_id", "session_id", "page_url", "browser", "os"]
    few = [NullCheck("n0", cols[:1]), RangeCheck("r0", [("quantity", 1, 100)])]
    many = [NullCheck(f"n{i}", [c]) for i, c in enumerate(cols)] + \
        [RangeCheck(f"r{i}", [("quantity", 1, 100 + i)]) for i in range(6)]
    assert _jobs_for(spark, lambda: evaluate(df, few)) == _jobs_for(spark, lambda: evaluate(df, many))
