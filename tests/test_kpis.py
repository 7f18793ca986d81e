from datetime import datetime
from decimal import Decimal

import pytest

from eventlens.operators import anomalies, rollups, series
from eventlens.plans import kpis
from tests.compare import check_against_sql, rows_of

CASES = [
    (kpis.kpi_history, kpis.KPI_HISTORY_SQL),
    (kpis.kpi_anomalies, kpis.KPI_ANOMALIES_SQL),
    (kpis.latest_run, kpis.LATEST_RUN_SQL),
    (kpis.latest_anomalies, kpis.LATEST_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpis_match_sql(spark, sf001, query, sql):
    check_against_sql(query(spark, sf001), sf001, sql)


def test_backfill_matches_sql(spark, sf001):
    hourly = rollups.hourly_metrics(spark.read.parquet(f"{sf001}/activity_log.parquet"))
    assert check_against_sql(anomalies.kpi_backfill(hourly), sf001, kpis.KPI_BACKFILL_SQL) > 0


def _hist(spark, values):
    rows = [(datetime(2025, 3, 3, h), v, v, v, Decimal(v)) for h, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "hour_timestamp timestamp, total_events bigint, unique_users bigint, "
              "purchase_count bigint, revenue decimal(38,2)")


@pytest.mark.parametrize("last,sev", [(14, "LOW"), (16, "MEDIUM"), (17, "HIGH")])
def test_kpi_severity_levels(spark, last, sev):
    """History 8, 12 has mean 10 and std 2: z = 2 is LOW, 3 MEDIUM, 3.5 HIGH."""
    as_of = datetime(2025, 3, 3, 3)
    got = rows_of(anomalies.kpi_anomalies(_hist(spark, [8, 12, last]), as_of))
    assert {r[5] for r in got} == {sev}


def test_zero_spread(spark):
    as_of = datetime(2025, 3, 3, 3)
    assert rows_of(anomalies.kpi_anomalies(_hist(spark, [5, 5, 9]), as_of)) == []
    pts = spark.createDataFrame(
        [("m", {"a": "1"}, datetime(2025, 3, 3, 0, i), float(v)) for i, v in enumerate([5, 5, 9])],
        "metric string, labels map<string,string>, ts timestamp, value double")
    got = rows_of(series.series_anomaly(pts, "m"))
    assert got[0][5] == 0.0 and got[0][6] == "LOW"


def test_trailing_hours_filter_is_exact(spark, sf001):
    from datetime import timedelta

    events = spark.read.parquet(f"{sf001}/activity_log.parquet")
    for as_of in (datetime(2025, 3, 10, 12, 30), datetime(2025, 3, 10, 12, 0),
                  datetime(2025, 3, 12, 0, 0, 1)):
        full = rollups.hourly_metrics(events).filter(
            f"hour_timestamp >= timestamp'{as_of - timedelta(hours=24)}'")
        pruned = rollups.hourly_metrics(anomalies.events_for_trailing_hours(events, as_of))
        assert sorted(rows_of(full)) == sorted(rows_of(pruned))
