"""Reports over stored check results.

Stored results may hold repeated identical rows; a result is identified by
``(run_id, position)``.  Every report first keeps one row per result with a
grouping aggregate (not a window), so a run holding many rows is combined
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.quality.checks import summarize


def distinct_results(history: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (run_id, position); copies are identical, so ``max`` picks any."""
    cols = ["suite", "check_name", "passed", "check_timestamp", *extra]
    return history.groupBy("run_id", "position").agg(*[F.max(c).alias(c) for c in cols])


def check_summary(history: DataFrame) -> DataFrame:
    """Per run: checks, passed, failed, pass rate (0.0 for no checks), and its suite."""
    results = distinct_results(history)
    return summarize(results, ["run_id"], extra={"suite": F.max("suite")}).select(
        "run_id", "suite", "total_checks", "passed_checks", "failed_checks", "pass_rate")


def quality_report(history: DataFrame, frequency: str = "day") -> DataFrame:
    """Pass rate of stored results per hour, day or week (weeks start Monday, UTC)."""
    if frequency not in ("hour", "day", "week"):
        raise ValueError("frequency must be hour, day or week")
    results = distinct_results(history)
    return (results.groupBy(F.date_trunc(frequency, "check_timestamp").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("total_checks"),
                 F.count_if(F.col("passed")).alias("passed_checks"))
            .select("period_start", "total_checks", "passed_checks",
                    (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
                    (F.col("passed_checks") / F.col("total_checks")).alias("pass_rate")))


def checks_failing(history: DataFrame, size: str = "1 hour") -> DataFrame:
    """Failed and total results per suite and window of check time, as a gauge sample."""
    results = distinct_results(history)
    agg = (results.groupBy("suite", F.window("check_timestamp", size))
           .agg(F.count_if(~F.col("passed")).alias("failing"),
                F.count(F.lit(1)).alias("total")))
    return agg.select(F.lit("data_quality_checks_failing").alias("metric"), "suite",
                      F.col("window.end").alias("ts"), "failing", "total")


def latest_results(history: DataFrame) -> DataFrame:
    """The newest result per (suite, check_name); ties by greater run_id, then position."""
    cols = ["check_type", "passed", "message", "failure_count", "total_records"]
    newest = history.groupBy("suite", "check_name").agg(
        F.max(F.struct("check_timestamp", "run_id", "position", *cols)).alias("r"))
    return newest.select("suite", "check_name", "r.run_id", *[f"r.{c}" for c in cols],
                         "r.check_timestamp")
