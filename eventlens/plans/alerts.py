"""Alert queries: channel decisions, digests, rule episodes, routing, inhibition, grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import alerts, rules
from eventlens.operators.dispatch import dispatch_alerts
from eventlens.operators.quality.history import check_summary
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.sources.tables import ALERT_EPISODES, CHECK_HISTORY, METRIC_SAMPLES, read_table


def pass_rate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.pass_rate_alerts(check_summary(read_table(spark, base_dir, CHECK_HISTORY)))


def failure_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.failure_digest(read_table(spark, base_dir, CHECK_HISTORY))


def evaluate_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.evaluate_rule(read_table(spark, base_dir, METRIC_SAMPLES), alerts.QUEUE_SIZE_HIGH)


def route_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.route_alerts(read_table(spark, base_dir, ALERT_EPISODES))


def inhibit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.inhibit_alerts(read_table(spark, base_dir, ALERT_EPISODES))


def group_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.group_alerts(read_table(spark, base_dir, ALERT_EPISODES), AS_OF)


def alert_dispatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notices due for the alerts firing when the newest of them fired."""
    return dispatch_alerts(read_table(spark, base_dir, ALERT_EPISODES))


_SUMMARY_SQL = """
  SELECT run_id, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed_checks,
         (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate
  FROM (SELECT run_id, position, bool_or(passed) AS passed, max(check_name) AS check_name
        FROM check_history GROUP BY run_id, position)
  GROUP BY run_id
"""

PASS_RATE_ALERTS_SQL = f"""
WITH s AS ({_SUMMARY_SQL}),
c AS (SELECT * FROM (VALUES ('email', 0.8), ('chat', 0.9)) AS t(channel, threshold))
SELECT run_id, channel, pass_rate, CAST(threshold AS DOUBLE) AS threshold
FROM s, c WHERE pass_rate < threshold
"""

FAILURE_DIGEST_SQL = """
WITH r AS (SELECT run_id, position, bool_or(passed) AS passed, max(check_name) AS check_name
           FROM check_history GROUP BY run_id, position),
a AS (SELECT run_id, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed_checks,
             coalesce(list(check_name ORDER BY position) FILTER (WHERE NOT passed), [])
                 AS failed_names
      FROM r GROUP BY run_id)
SELECT run_id, total_checks, passed_checks, total_checks - passed_checks AS failed_checks,
       printf('%.2f%%', round(passed_checks * 100.0 / total_checks, 2)) AS pass_rate_text,
       failed_names, failed_names[1:5] AS chat_names,
       CAST(greatest(len(failed_names) - 5, 0) AS BIGINT) AS chat_more
FROM a
"""

_DISTINCT_ALERTS_SQL = """
  SELECT DISTINCT alertname,
         to_json(map_from_entries(list_sort(map_entries(labels)))) AS labels_json,
         labels, severity, active_at, fired_at, resolved_at, value
  FROM alert_episodes
"""

ROUTE_ALERTS_SQL = f"""
WITH a AS (SELECT alertname, labels_json, active_at,
                  coalesce(labels['severity'], '') AS sev,
                  coalesce(labels['service'], '') AS svc
           FROM ({_DISTINCT_ALERTS_SQL})),
m AS (SELECT *, regexp_full_match(svc, 'kafka|zookeeper') AS m_kafka,
             regexp_full_match(svc, 'spark') AS m_spark,
             regexp_full_match(svc, 'data-quality') AS m_dq FROM a),
r AS (
  SELECT alertname, labels_json, active_at, 'pager' AS receiver FROM m WHERE sev = 'critical'
  UNION ALL SELECT alertname, labels_json, active_at, 'slack-notifications' FROM m
            WHERE sev = 'warning'
  UNION ALL SELECT alertname, labels_json, active_at, 'kafka-team' FROM m WHERE m_kafka
  UNION ALL SELECT alertname, labels_json, active_at, 'spark-team' FROM m
            WHERE m_spark AND NOT m_kafka
  UNION ALL SELECT alertname, labels_json, active_at, 'data-quality-team' FROM m
            WHERE m_dq AND NOT m_kafka AND NOT m_spark
  UNION ALL SELECT alertname, labels_json, active_at, 'team-emails' FROM m
            WHERE sev NOT IN ('critical', 'warning') AND NOT m_kafka AND NOT m_spark AND NOT m_dq)
SELECT DISTINCT * FROM r
"""

INHIBIT_ALERTS_SQL = f"""
WITH a AS (SELECT alertname, labels_json, active_at, fired_at,
                  coalesce(resolved_at, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS until,
                  coalesce(labels['severity'], '') AS sev,
                  coalesce(labels['alertname'], '') AS k_name,
                  coalesce(labels['instance'], '') AS k_instance
           FROM ({_DISTINCT_ALERTS_SQL}) WHERE fired_at IS NOT NULL)
SELECT w.alertname, w.labels_json, w.active_at,
       EXISTS (SELECT 1 FROM a c WHERE c.sev = 'critical' AND c.k_name = w.k_name
               AND c.k_instance = w.k_instance AND c.fired_at < w.until
               AND c.until > w.fired_at) AS inhibited
FROM a w WHERE w.sev = 'warning'
"""

GROUP_ALERTS_SQL = f"""
WITH a AS (SELECT * FROM ({_DISTINCT_ALERTS_SQL}) WHERE fired_at <= {AS_OF_SQL})
SELECT coalesce(labels['alertname'], '') AS alertname, coalesce(labels['job'], '') AS job,
       coalesce(labels['severity'], '') AS severity, count(*) AS alerts,
       count(*) FILTER (WHERE resolved_at IS NULL OR resolved_at > {AS_OF_SQL}) AS firing_count,
       CASE WHEN count(*) FILTER (WHERE resolved_at IS NULL OR resolved_at > {AS_OF_SQL}) > 0
            THEN 'firing' ELSE 'resolved' END AS status,
       coalesce(list_sort(list(DISTINCT labels['instance'])
                          FILTER (WHERE labels['instance'] IS NOT NULL)), []) AS instances
FROM a GROUP BY 1, 2, 3
"""


def throttle_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group notices due up to the report time under the shipped wait, interval and repeat."""
    return alerts.throttle_notifications(read_table(spark, base_dir, ALERT_EPISODES), AS_OF)


def shipped_rule_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes of all twenty shipped alert rules over the stored metric samples."""
    return rules.evaluate_rules(read_table(spark, base_dir, METRIC_SAMPLES))
