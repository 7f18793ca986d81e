import pytest

from eventlens.plans import quality
from tests.compare import check_against_sql, rows_of

CASES = [
    (quality.null_check, quality.NULL_CHECK_SQL),
    (quality.range_check, quality.RANGE_CHECK_SQL),
    (quality.uniqueness_check, quality.UNIQUENESS_CHECK_SQL),
    (quality.zscore_check, quality.ZSCORE_CHECK_SQL),
    (quality.iqr_check, quality.IQR_CHECK_SQL),
    (quality.custom_check, quality.CUSTOM_CHECK_SQL),
    (quality.audit_completeness, quality.AUDIT_COMPLETENESS_SQL),
    (quality.audit_validity, quality.AUDIT_VALIDITY_SQL),
    (quality.audit_uniqueness, quality.AUDIT_UNIQUENESS_SQL),
    (quality.check_summary, quality.CHECK_SUMMARY_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.checks_failing, quality.CHECKS_FAILING_SQL),
    (quality.latest_results, quality.LATEST_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf001, query, sql):
    assert check_against_sql(query(spark, sf001), sf001, sql) > 0


def test_suites_run(spark, sf001):
    act = rows_of(quality.activity_suite(spark, sf001))
    assert [r[1] for r in act] == ["user_activity_nulls", "user_activity_optional_nulls",
                                   "user_activity_unique_ids", "user_activity_event_type_values",
                                   "user_activity_schema", "user_activity_price_anomalies"]
    # decimal price and extra columns make the shipped schema check fail on the landed table
    assert act[4][3] is False
    assert len(rows_of(quality.sensor_suite(spark, sf001))) == 3
    assert len(rows_of(quality.transaction_suite(spark, sf001))) == 4
    rc = rows_of(quality.run_checks(spark, sf001))
    assert [r[0] for r in rc] == list(range(7))


def test_approx_iqr_close_to_exact(spark, sf001):
    exact = rows_of(quality.iqr_check(spark, sf001))[0]
    approx = rows_of(quality.approx_iqr_check(spark, sf001))[0]
    assert exact[1] == approx[1]
    assert abs(exact[2] - approx[2]) < 1.0 and abs(exact[3] - approx[3]) < 1.0
