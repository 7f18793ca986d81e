"""Settling transactions whose status may still change, and crediting sales to what brought the buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordering import with_prior_max

#: What decides which of several rows of one time is a transaction's state: the first by these.
STATE = ["status", "store_id", "user_id", "amount"]


def latest_states(transactions: DataFrame) -> DataFrame:
    """One row per transaction: its newest row's time and ``STATE``.

    A grouping that tasks combine before they exchange rows; it works on a stream as well.
    """
    newest_first = F.struct((-F.unix_micros("timestamp")).alias("before"), *STATE)
    states = transactions.groupBy("transaction_id").agg(F.min(newest_first).alias("state"))
    return states.select("transaction_id", F.timestamp_micros(-F.col("state.before")).alias("timestamp"), *(f"state.{c}" for c in STATE))


def total(amount: str) -> Column:
    """The sum of amounts, exact until the end; NaN counts as 0."""
    return F.coalesce(F.sum(F.when(~F.isnan(amount), F.col(amount)).cast("decimal(38,10)")), F.lit(0)).cast("double")


def settle_stores(states: DataFrame) -> DataFrame:
    """Per store and day: transactions by status, and the amount of the completed ones."""
    rows = states.withColumn("paid", F.when(F.col("status") == "completed", F.col("amount")))
    counts = (F.count_if(F.col("status") == status).alias(status) for status in ("completed", "pending", "failed"))
    return rows.groupBy("store_id", F.to_date("timestamp").alias("sales_date")).agg(*counts, total("paid").alias("completed_amount"))


def attribute_sales(states: DataFrame, activity: DataFrame, reach: str = "7 days") -> DataFrame:
    """Completed transactions with ``source``: the page that the buyer's last visit within ``reach`` came from.

    Addresses are cut at the first ``?`` or ``#``; without such a visit the source is
    ``direct``.  Visits and sales share one time order per user, in which each sale looks up
    the newest visit before it day by day, so a busy user's visits needn't fit in one task.
    """
    visits = activity.where("referrer_url is not null and user_id is not null").groupBy("user_id", "timestamp")
    visits = visits.agg(F.min(F.regexp_extract("referrer_url", r"^[^?#]*", 0)).alias("source"))
    sales = states.where("status = 'completed'").select("user_id", "timestamp", F.struct("transaction_id", "store_id", "amount").alias("sale"))
    nothing = F.lit(None).cast(sales.schema["sale"].dataType)
    visit = F.struct("timestamp", "source")
    line = visits.select("user_id", "timestamp", F.lit(0).alias("kind"), F.lit("").alias("id"), visit.alias("visit"), nothing.alias("sale"))
    line = line.union(sales.select("user_id", "timestamp", F.lit(1), F.col("sale.transaction_id"), F.lit(None).cast(line.schema["visit"].dataType), "sale"))
    line = with_prior_max(line, ["user_id"], ["timestamp", "kind", "id"], F.date_trunc("day", "timestamp"), "visit", "last_visit")
    near = F.col("last_visit.timestamp") >= F.col("timestamp") - F.expr(f"interval {reach}")
    return line.where("kind = 1").select(
        "sale.transaction_id", "user_id", "timestamp", "sale.store_id", "sale.amount", F.when(near, F.col("last_visit.source")).otherwise("direct").alias("source")
    )


def sales_by_source(attributed: DataFrame) -> DataFrame:
    """Sales, buyers and revenue of each source."""
    return attributed.groupBy("source").agg(F.count("*").alias("sales"), F.count_distinct("user_id").alias("buyers"), total("amount").alias("revenue"))
