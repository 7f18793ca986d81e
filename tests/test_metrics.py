import pytest

from eventlens.plans import gauges, metrics
from tests.compare import check_against_sql, rows_of

CASES = [
    (metrics.operation_durations, metrics.OPERATION_DURATIONS_SQL),
    (metrics.duration_histogram, metrics.DURATION_HISTOGRAM_SQL),
    (metrics.reduce_series, metrics.REDUCE_SERIES_SQL),
    (metrics.service_health, metrics.SERVICE_HEALTH_SQL),
    (metrics.topic_throughput, metrics.TOPIC_THROUGHPUT_SQL),
    (gauges.null_rate, gauges.NULL_RATE_SQL),
    (gauges.duplicate_rate, gauges.DUPLICATE_RATE_SQL),
    (gauges.freshness_seconds, gauges.FRESHNESS_SECONDS_SQL),
    (gauges.range_violations, gauges.RANGE_VIOLATIONS_SQL),
    (gauges.tolerance_gate, gauges.TOLERANCE_GATE_SQL),
    (gauges.anomaly_score, gauges.ANOMALY_SCORE_SQL),
    (metrics.counter_series, metrics.COUNTER_SERIES_SQL),
    (metrics.gauge_series, metrics.GAUGE_SERIES_SQL),
    (metrics.aggregate_series, metrics.AGGREGATE_SERIES_SQL),
    (metrics.combine_series, metrics.COMBINE_SERIES_SQL),
    (metrics.series_anomaly, metrics.SERIES_ANOMALY_SQL),
    (metrics.threshold_bands, metrics.THRESHOLD_BANDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, sf001, query, sql):
    assert check_against_sql(query(spark, sf001), sf001, sql) > 0


NO_SQL = [metrics.counter_rate, metrics.instant_rate,
          metrics.cpu_usage_percent, metrics.mean_processing_seconds,
          metrics.processing_delay, gauges.schema_violations]


@pytest.mark.parametrize("query", NO_SQL, ids=[q.__name__ for q in NO_SQL])
def test_metric_runs(spark, sf001, query):
    assert len(rows_of(query(spark, sf001))) > 0


def test_select_series_matches_sql_at_larger_scale(spark, sf01):
    """The default matchers select spark-master/worker series, present at sf0.1."""
    assert check_against_sql(metrics.select_series(spark, sf01), sf01, metrics.SELECT_SERIES_SQL) > 0


def test_gauge_bands(spark, sf001):
    rows = rows_of(gauges.gauge_bands(spark, sf001))
    assert {r[0] for r in rows} == {"duplicate_rate", "freshness_seconds", "queue_size"}
    for gauge, _, _, value, band in rows:
        if value is None:
            continue
        red = {"duplicate_rate": 0.01, "freshness_seconds": 100, "queue_size": 1000}[gauge]
        assert band == ("red" if value >= red else "green")
