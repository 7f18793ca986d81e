"""Store settlement and the sources of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.sales import attribute_sales, latest_states, sales_by_source, settle_stores
from eventlens.schemas import SHOP_TRANSACTIONS as SCHEMA
from eventlens.session import run_dir
from eventlens.sources.sinks import append
from eventlens.sources.tables import ACTIVITY_LOG, SHOP_TRANSACTIONS, read_table, table_path
from eventlens.streaming.settlement import keep_states, settlement
from eventlens.streaming.sources import table_stream

_STATES_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, status, store_id, user_id, amount) AS place
    FROM shop_transactions)
  WHERE place = 1
"""


def store_settlement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's days, from a stream of transactions that each count by their latest state."""
    out = run_dir(spark, "store_settlement_job")
    keep_states(table_stream(spark, table_path(base_dir, SHOP_TRANSACTIONS), SCHEMA), f"{out}/states", f"{out}/checkpoints").awaitTermination()
    return settlement(spark, f"{out}/states")


STORE_SETTLEMENT_JOB_SQL = f"""
SELECT store_id, CAST(timezone('UTC', "timestamp") AS DATE) AS sales_date, count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'failed') AS failed,
       coalesce(sum(amount) FILTER (status = 'completed' AND NOT isnan(amount)), 0) AS completed_amount
FROM ({_STATES_SQL}) GROUP BY ALL
"""


def sales_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which referrers bring revenue; every sale is stored with its source."""
    path = f"{run_dir(spark, 'sales_attribution_job')}/attributed_sales"
    append(attribute_sales(latest_states(read_table(spark, base_dir, SHOP_TRANSACTIONS)), read_table(spark, base_dir, ACTIVITY_LOG)), path)
    return sales_by_source(spark.read.parquet(path))


SALES_ATTRIBUTION_JOB_SQL = f"""
WITH visits AS (
  SELECT user_id, "timestamp" AS ts, min(regexp_extract(referrer_url, '^[^?#]*')) AS source
  FROM activity_log WHERE referrer_url IS NOT NULL GROUP BY ALL),
sales AS (SELECT * FROM ({_STATES_SQL}) WHERE status = 'completed')
SELECT coalesce(CASE WHEN v.ts >= s."timestamp" - INTERVAL 7 DAY THEN v.source END, 'direct') AS source,
       count(*) AS sales, count(DISTINCT s.user_id) AS buyers, coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS revenue
FROM sales s ASOF LEFT JOIN visits v ON s.user_id = v.user_id AND s."timestamp" >= v.ts
GROUP BY 1
"""
