"""Table scans.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files).  Scans stay lazy: callers select and filter afterwards, and Catalyst
pushes both into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import prepare

ACTIVITY_LOG = "activity_log"
SENSOR_READINGS = "sensor_readings"
SHOP_TRANSACTIONS = "shop_transactions"
TOPIC_RECORDS = "topic_records"
METRIC_SAMPLES = "metric_samples"
OPERATION_LOG = "operation_log"
PROBE_LOG = "probe_log"
ALERT_EPISODES = "alert_episodes"
CHECK_HISTORY = "check_history"
RUN_HISTORY = "run_history"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table; the session zone is pinned to UTC first."""
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))
