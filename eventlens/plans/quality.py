"""Data-quality queries: single checks, shipped suites, audits and stored-result reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.quality import audits, history
from eventlens.operators.quality.checks import (
    CustomCheck,
    IqrCheck,
    NullCheck,
    RangeCheck,
    SchemaCheck,
    UniquenessCheck,
    ZScoreCheck,
    check_detail,
    custom_detail,
    evaluate,
    run_checks as run_check_list,
)
from eventlens.operators.quality.suites import (
    ACTIVITY_SCHEMA,
    ACTIVITY_SUITE,
    SENSOR_SUITE,
    TRANSACTION_SUITE,
    build_suite,
)
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.session import run_dir
from eventlens.sources import sinks
from eventlens.sources.tables import (
    ACTIVITY_LOG,
    CHECK_HISTORY,
    SENSOR_READINGS,
    SHOP_TRANSACTIONS,
    read_table,
)

REQUIRED_ACTIVITY = ["event_id", "user_id", "session_id", "timestamp", "event_type", "page_url"]


def _activity(spark, base_dir):
    return read_table(spark, base_dir, ACTIVITY_LOG)


# ------------------------------------------------------------- single checks

def null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    check = NullCheck("null_check", REQUIRED_ACTIVITY, 0.0)
    return check_detail(spark, _activity(spark, base_dir), check)


NULL_CHECK_SQL = """
WITH t AS (SELECT count(*) AS total,
       count(*) FILTER (WHERE event_id IS NULL) AS c0,
       count(*) FILTER (WHERE user_id IS NULL) AS c1,
       count(*) FILTER (WHERE session_id IS NULL) AS c2,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS c3,
       count(*) FILTER (WHERE event_type IS NULL) AS c4,
       count(*) FILTER (WHERE page_url IS NULL) AS c5
     FROM activity_log),
r AS (
  SELECT 0 AS position, 'event_id' AS column_name, c0 AS n, total FROM t UNION ALL
  SELECT 1, 'user_id', c1, total FROM t UNION ALL
  SELECT 2, 'session_id', c2, total FROM t UNION ALL
  SELECT 3, 'timestamp', c3, total FROM t UNION ALL
  SELECT 4, 'event_type', c4, total FROM t UNION ALL
  SELECT 5, 'page_url', c5, total FROM t),
s AS (SELECT position, column_name, n, total,
             CASE WHEN total = 0 THEN 0.0 ELSE n / total END AS frac FROM r)
SELECT CAST(position AS INTEGER) AS position, column_name, true AS found, n AS null_count,
       total AS total_records, frac AS null_fraction, frac <= 0.0 AS passed,
       bool_and(frac <= 0.0) OVER () AS check_passed
FROM s
"""


def range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    check = RangeCheck("range_check", [("product_price", 0.01, 10000), ("quantity", 1, 100)])
    return check_detail(spark, _activity(spark, base_dir), check)


RANGE_CHECK_SQL = """
WITH r AS (
  SELECT 0 AS position, 'product_price' AS column_name,
         count(*) FILTER (WHERE product_price < 0.01) AS below_min,
         count(*) FILTER (WHERE product_price > 10000) AS above_max,
         count(product_price) AS total
  FROM activity_log
  UNION ALL
  SELECT 1, 'quantity', count(*) FILTER (WHERE quantity < 1),
         count(*) FILTER (WHERE quantity > 100), count(quantity)
  FROM activity_log)
SELECT CAST(position AS INTEGER) AS position, column_name, true AS found, below_min, above_max,
       total, CASE WHEN total = 0 THEN 0.0 ELSE (below_min + above_max) / total END AS percentage,
       below_min + above_max = 0 AS passed,
       bool_and(below_min + above_max = 0) OVER () AS check_passed
FROM r
"""


def uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    check = UniquenessCheck("uniqueness_check", ["event_id"])
    return check_detail(spark, _activity(spark, base_dir), check)


UNIQUENESS_CHECK_SQL = """
WITH s AS (SELECT count(*) AS total, count(DISTINCT event_id) AS d,
                  count(*) FILTER (WHERE event_id IS NULL) AS z
           FROM activity_log)
SELECT CAST(0 AS INTEGER) AS position, 'event_id' AS column_name, true AS found,
       total - d - CASE WHEN z > 0 THEN 1 ELSE 0 END AS duplicates, total AS total_records,
       total - d - CASE WHEN z > 0 THEN 1 ELSE 0 END = 0 AS passed,
       total - d - CASE WHEN z > 0 THEN 1 ELSE 0 END = 0 AS check_passed
FROM s
"""


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    check = SchemaCheck("schema_check", ACTIVITY_SCHEMA)
    return check_detail(spark, _activity(spark, base_dir), check)


def zscore_check(spark: SparkSession, base_dir: str) -> DataFrame:
    check = ZScoreCheck("zscore_check", "product_price", 3.0)
    return check_detail(spark, _activity(spark, base_dir), check)


ZSCORE_CHECK_SQL = """
WITH x AS (SELECT CAST(product_price AS DOUBLE) AS v FROM activity_log
           WHERE product_price IS NOT NULL),
s AS (SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std FROM x),
o AS (SELECT count(*) AS out FROM x, s WHERE s.std > 0 AND abs(v - s.mean) / s.std > 3.0)
SELECT 'product_price' AS column_name, n, mean, std,
       CASE WHEN n = 0 THEN NULL WHEN n < 2 OR std = 0 THEN 0 ELSE out END AS outliers,
       CASE WHEN n = 0 THEN false WHEN n < 2 OR std = 0 THEN true ELSE out = 0 END AS passed
FROM s, o
"""


def _iqr(spark, base_dir, approx: bool) -> DataFrame:
    check = IqrCheck("iqr_check", "readings.temperature", 3.0, approx=approx)
    return check_detail(spark, read_table(spark, base_dir, SENSOR_READINGS), check)


def iqr_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _iqr(spark, base_dir, approx=False)


def approx_iqr_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _iqr(spark, base_dir, approx=True)


IQR_CHECK_SQL = """
WITH x AS (SELECT readings.temperature AS v FROM sensor_readings
           WHERE readings.temperature IS NOT NULL
             AND lower(CAST(readings.temperature AS VARCHAR)) NOT LIKE '%nan'),
q AS (SELECT count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM x),
f AS (SELECT n, q1, q3, q1 - 3.0 * (q3 - q1) AS lo, q3 + 3.0 * (q3 - q1) AS hi FROM q)
SELECT 'readings.temperature' AS column_name, n, q1, q3, lo AS lower_fence, hi AS upper_fence,
       (SELECT count(*) FROM x WHERE v < lo OR v > hi) AS outliers,
       n > 0 AND (SELECT count(*) FROM x WHERE v < lo OR v > hi) = 0 AS passed
FROM f
"""


# -------------------------------------------------------------- custom check

def purchase_has_amount() -> CustomCheck:
    """Every purchase carries a price and a quantity."""
    purchase = F.col("event_type") == "purchase"
    return CustomCheck(
        "purchase_has_amount",
        {"purchases": F.count_if(purchase),
         "bad": F.count_if(purchase & (F.col("product_price").isNull()
                                       | F.col("quantity").isNull()))},
        lambda v: v["bad"] == 0,
        description="Purchases carry a price and a quantity",
    )


def custom_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return custom_detail(spark, _activity(spark, base_dir), purchase_has_amount(),
                         {"purchases": "bigint", "bad": "bigint"})


CUSTOM_CHECK_SQL = """
SELECT 'purchase_has_amount' AS name,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'purchase'
                        AND (product_price IS NULL OR quantity IS NULL)) AS bad,
       count(*) FILTER (WHERE event_type = 'purchase'
                        AND (product_price IS NULL OR quantity IS NULL)) = 0 AS passed
FROM activity_log
"""


# -------------------------------------------------------------------- suites

def _suite(spark, df, entries) -> DataFrame:
    checks = build_suite(entries)
    outs = evaluate(df, checks)
    rows = [(i, ch.name, ch.check_type, o.passed) for i, (ch, o) in enumerate(zip(checks, outs))]
    return spark.createDataFrame(rows, "position int, name string, check_type string, passed boolean")


def activity_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, _activity(spark, base_dir), ACTIVITY_SUITE)


def sensor_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, read_table(spark, base_dir, SENSOR_READINGS), SENSOR_SUITE)


def transaction_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return _suite(spark, read_table(spark, base_dir, SHOP_TRANSACTIONS), TRANSACTION_SUITE)


def run_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity suite plus the custom purchase check, stamped with the run time."""
    checks = build_suite(ACTIVITY_SUITE) + [purchase_has_amount()]
    return run_check_list(spark, _activity(spark, base_dir), checks, AS_OF)


# -------------------------------------------------------------------- audits

def _audited(spark: SparkSession, audit: DataFrame, name: str) -> DataFrame:
    """Append the audit row to a check history (stamped ``as_of``) and return it."""
    sinks.append_stamped(audits.as_history_rows(audit),
                         f"{run_dir(spark, name)}/check_history", AS_OF)
    return audit


def audit_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audited(spark, audits.audit_completeness(_activity(spark, base_dir), AS_OF), "audit_completeness")


AUDIT_COMPLETENESS_SQL = f"""
WITH a AS (SELECT count(*) AS total_records,
                  count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
                  count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
                  count(*) FILTER (WHERE event_type IS NULL) AS null_event_types
           FROM activity_log WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR)
SELECT 'null_check' AS check_name, 'completeness' AS check_type,
       CASE WHEN null_user_ids + null_timestamps + null_event_types = 0 THEN 'PASS' ELSE 'FAIL' END
           AS status,
       null_user_ids + null_timestamps + null_event_types AS failure_count, total_records,
       null_user_ids, null_timestamps, null_event_types, {AS_OF_SQL} AS check_timestamp
FROM a
"""


def audit_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audited(spark, audits.audit_validity(_activity(spark, base_dir), AS_OF), "audit_validity")


AUDIT_VALIDITY_SQL = f"""
WITH a AS (SELECT count(*) AS total_records,
                  count(*) FILTER (WHERE product_price < 0) AS negative_prices,
                  count(*) FILTER (WHERE quantity < 0) AS negative_quantities,
                  count(*) FILTER (WHERE latitude < -90 OR latitude > 90) AS invalid_latitudes,
                  count(*) FILTER (WHERE longitude < -180 OR longitude > 180) AS invalid_longitudes
           FROM activity_log WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR)
SELECT 'value_range_check' AS check_name, 'validity' AS check_type,
       CASE WHEN negative_prices + negative_quantities + invalid_latitudes
                 + invalid_longitudes = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       negative_prices + negative_quantities + invalid_latitudes + invalid_longitudes
           AS failure_count,
       total_records, negative_prices, negative_quantities, invalid_latitudes, invalid_longitudes,
       {AS_OF_SQL} AS check_timestamp
FROM a
"""


def audit_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audited(spark, audits.audit_uniqueness(_activity(spark, base_dir), AS_OF), "audit_uniqueness")


AUDIT_UNIQUENESS_SQL = f"""
WITH a AS (SELECT count(*) AS total_records, count(DISTINCT event_id) AS d
           FROM activity_log WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR)
SELECT 'uniqueness_check' AS check_name, 'uniqueness' AS check_type,
       CASE WHEN total_records - d = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       total_records - d AS failure_count, total_records, total_records - d AS duplicate_events,
       {AS_OF_SQL} AS check_timestamp
FROM a
"""


# ------------------------------------------------------ stored-result reports

def _history(spark, base_dir):
    return read_table(spark, base_dir, CHECK_HISTORY)


def check_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.check_summary(_history(spark, base_dir))


_DISTINCT_RESULTS_SQL = """
  SELECT run_id, position, max(suite) AS suite, max(check_name) AS check_name,
         bool_or(passed) AS passed, max(check_timestamp) AS check_timestamp
  FROM check_history GROUP BY run_id, position
"""

CHECK_SUMMARY_SQL = f"""
WITH r AS ({_DISTINCT_RESULTS_SQL})
SELECT run_id, max(suite) AS suite, count(*) AS total_checks,
       count(*) FILTER (WHERE passed) AS passed_checks,
       count(*) FILTER (WHERE NOT passed) AS failed_checks,
       (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate
FROM r GROUP BY run_id
"""


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.quality_report(_history(spark, base_dir), "day")


QUALITY_REPORT_SQL = f"""
WITH r AS ({_DISTINCT_RESULTS_SQL})
SELECT date_trunc('day', check_timestamp) AS period_start, count(*) AS total_checks,
       count(*) FILTER (WHERE passed) AS passed_checks,
       count(*) FILTER (WHERE NOT passed) AS failed_checks,
       (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate
FROM r GROUP BY 1
"""


def checks_failing(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.checks_failing(_history(spark, base_dir))


CHECKS_FAILING_SQL = f"""
WITH r AS ({_DISTINCT_RESULTS_SQL})
SELECT 'data_quality_checks_failing' AS metric, suite,
       time_bucket(INTERVAL 1 HOUR, check_timestamp) + INTERVAL 1 HOUR AS ts,
       count(*) FILTER (WHERE NOT passed) AS failing, count(*) AS total
FROM r GROUP BY ALL
"""


def latest_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.latest_results(_history(spark, base_dir))


LATEST_RESULTS_SQL = """
SELECT DISTINCT suite, check_name, run_id, check_type, passed, message, failure_count,
       total_records, check_timestamp
FROM (SELECT *, rank() OVER (PARTITION BY suite, check_name
                             ORDER BY check_timestamp DESC, run_id DESC, position DESC) AS rk
      FROM check_history)
WHERE rk = 1
"""
