import pytest

from eventlens.plans import activity
from tests.compare import check_against_sql

CASES = [
    (activity.hourly_metrics, activity.HOURLY_METRICS_SQL),
    (activity.session_activity, activity.SESSION_ACTIVITY_SQL),
    (activity.product_performance, activity.PRODUCT_PERFORMANCE_SQL),
    (activity.user_behavior, activity.USER_BEHAVIOR_SQL),
    (activity.geo_activity, activity.GEO_ACTIVITY_SQL),
    (activity.hourly_sales, activity.HOURLY_SALES_SQL),
    (activity.run_metadata, activity.RUN_METADATA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rollup_matches_sql(spark, sf001, query, sql):
    n = check_against_sql(query(spark, sf001), sf001, sql)
    assert n > 0


def test_approx_hourly_users_accuracy(spark, sf001):
    from datetime import datetime

    from pyspark.sql import functions as F

    from eventlens.operators import rollups

    events = spark.read.parquet(f"{sf001}/activity_log.parquet")
    j = rollups.approx_hourly_users(events).join(
        rollups.hourly_metrics(events).select("hour_timestamp", "unique_users"), "hour_timestamp")
    assert j.filter(F.col("approx_unique_users") != F.col("unique_users")).count() == 0
    # one made-up hour with 50,000 distinct users: above the sketch's exact range
    big = spark.range(50_000).select(F.concat(F.lit("user_"), F.col("id").cast("string")).alias("user_id"),
                                     F.lit(datetime(2025, 3, 3, 1, 30)).alias("timestamp"))
    est = rollups.approx_hourly_users(big).first()["approx_unique_users"]
    assert abs(est - 50_000) <= 0.05 * 50_000
