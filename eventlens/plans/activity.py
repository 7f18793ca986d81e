"""Activity rollups and hourly KPIs over the landed activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import rollups
from eventlens.plans.defaults import AS_OF, AS_OF_SQL
from eventlens.session import run_dir
from eventlens.sources import sinks
from eventlens.sources.tables import ACTIVITY_LOG, SHOP_TRANSACTIONS, read_table


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACTIVITY_LOG)


def hourly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_metrics(_activity(spark, base_dir))


HOURLY_METRICS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour_timestamp,
       count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       CAST(coalesce(sum(quantity * product_price) FILTER (WHERE event_type = 'purchase'), 0)
            AS DECIMAL(38,2)) AS revenue
FROM activity_log
GROUP BY 1
"""


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.session_activity(_activity(spark, base_dir))


SESSION_ACTIVITY_SQL = """
SELECT session_id, user_id,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       count(event_id) AS event_count,
       count(*) FILTER (WHERE event_type = 'view') AS page_views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM activity_log
GROUP BY ALL
"""


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.product_performance(_activity(spark, base_dir))


PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, product_category,
       time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(event_id) AS view_count,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       CAST(sum(quantity * product_price) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
           AS total_revenue
FROM activity_log
WHERE product_id IS NOT NULL
GROUP BY ALL
"""


def user_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.user_behavior(_activity(spark, base_dir))


USER_BEHAVIOR_SQL = """
SELECT user_id, device_type,
       time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(event_id) AS total_events,
       CAST(sum(product_price) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / count(product_price) FILTER (WHERE event_type = 'purchase') AS avg_purchase_value,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM activity_log
GROUP BY ALL
"""


def geo_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.geo_activity(_activity(spark, base_dir))


GEO_ACTIVITY_SQL = """
SELECT country, city,
       time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(event_id) AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       CAST(sum(quantity * product_price) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
           AS total_revenue
FROM activity_log
WHERE country IS NOT NULL
GROUP BY ALL
"""


def approx_hourly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.approx_hourly_users(_activity(spark, base_dir))


def hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.hourly_sales(read_table(spark, base_dir, SHOP_TRANSACTIONS))


HOURLY_SALES_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_sales,
       count(*) AS transaction_count
FROM shop_transactions
GROUP BY 1
"""


def run_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trailing hour's run metadata, also appended to a run history stamped ``as_of``."""
    row = rollups.run_metadata(_activity(spark, base_dir), AS_OF)
    sinks.append_stamped(row, f"{run_dir(spark, 'run_metadata')}/run_history", AS_OF)
    return row


RUN_METADATA_SQL = f"""
SELECT max("timestamp") AS last_processed_timestamp,
       count(*) AS total_records_processed,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000) AS BIGINT)
           AS processing_duration_seconds,
       'SUCCESS' AS status,
       CAST(NULL AS VARCHAR) AS error_message
FROM activity_log
WHERE "timestamp" >= {AS_OF_SQL} - INTERVAL 1 HOUR
HAVING count(*) > 0
"""
