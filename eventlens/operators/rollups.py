"""Windowed activity rollups and hourly KPIs.

The four windowed rollups (session, product, user, geo) are written once and
serve both batch DataFrames and streams: they group by ``F.window`` so that a
stream with a watermark can close and evict windows.  All measures are
``count``/``sum``-style aggregates, so Spark combines them map-side before the
shuffle and a hot key (one user holding a large share of rows) costs one
partial row per task, not one task holding the key.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import where_present
from eventlens.functions.time import seconds_between

PURCHASE = "purchase"


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _line_amount() -> Column:
    """quantity x unit price as an exact decimal; null if either is null or beyond 19 whole digits."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("product_price").try_cast("decimal(27,8)")


def _purchase_revenue() -> Column:
    """Sum of quantity x price over purchase rows, as an exact decimal; null if none."""
    return F.try_sum(F.when(_is(PURCHASE), _line_amount()))


def _flatten_window(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.select(*keys, F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *measures)


def session_activity(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per session, user and fixed (not gap-based) window: events, views, clicks, purchases."""
    agg = events.groupBy("session_id", "user_id", F.window("timestamp", size)).agg(
        F.count("event_id").alias("event_count"),
        F.count_if(_is("view")).alias("page_views"),
        F.count_if(_is("click")).alias("clicks"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
    )
    return _flatten_window(agg, ["session_id", "user_id"],
                           ["event_count", "page_views", "clicks", "purchases"])


def product_performance(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per product, category and window: events of any type (``view_count``),
    add-to-cart and purchase counts, purchase revenue (null without purchases)."""
    agg = (where_present(events, "product_id")
           .groupBy("product_id", "product_category", F.window("timestamp", size))
           .agg(F.count("event_id").alias("view_count"),
                F.count_if(_is("add_to_cart")).alias("add_to_cart_count"),
                F.count_if(_is(PURCHASE)).alias("purchase_count"),
                _purchase_revenue().cast("double").alias("total_revenue")))
    return _flatten_window(agg, ["product_id", "product_category"],
                           ["view_count", "add_to_cart_count", "purchase_count", "total_revenue"])


def user_behavior(events: DataFrame, size: str = "1 hour", device: str = "device_type") -> DataFrame:
    """Per user, device type and window: events, mean unit price of purchases
    (quantity ignored) and purchase count."""
    price = F.when(_is(PURCHASE), F.col("product_price"))
    agg = (events.withColumn("device_type", F.col(device))
           .groupBy("user_id", "device_type", F.window("timestamp", size))
           .agg(F.count("event_id").alias("total_events"),
                F.try_divide(F.sum(price).cast("double"), F.count(price)).alias("avg_purchase_value"),
                F.count_if(_is(PURCHASE)).alias("purchase_count")))
    return _flatten_window(agg, ["user_id", "device_type"],
                           ["total_events", "avg_purchase_value", "purchase_count"])


def geo_activity(events: DataFrame, size: str = "1 hour", country: str = "country",
                 city: str = "city") -> DataFrame:
    """Per country, city and window for rows with a country, grouped exactly as
    stored: events, purchases, purchase revenue (null without purchases)."""
    agg = (where_present(events.withColumns({"country": F.col(country), "city": F.col(city)}),
                         "country")
           .groupBy("country", "city", F.window("timestamp", size))
           .agg(F.count("event_id").alias("total_events"),
                F.count_if(_is(PURCHASE)).alias("purchase_count"),
                _purchase_revenue().cast("double").alias("total_revenue")))
    return _flatten_window(agg, ["country", "city"],
                           ["total_events", "purchase_count", "total_revenue"])


def previous_hour(as_of: datetime) -> tuple[datetime, datetime]:
    """The last complete clock hour before ``as_of``, half-open."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc)
    end = as_of.replace(minute=0, second=0, microsecond=0)
    return end - timedelta(hours=1), end


def hourly_metrics(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per clock hour: rows, exact distinct users, purchases and revenue (0 without purchases).

    With ``as_of`` only the previous complete hour is computed; the time bounds
    are literals compared with the bare timestamp column, so they reach the
    Parquet scan as pushed filters.
    """
    if as_of is not None:
        lo, hi = previous_hour(as_of)
        events = events.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("hour_timestamp"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_if(_is(PURCHASE)).alias("purchase_count"),
                 F.coalesce(_purchase_revenue(), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def approx_hourly_users(events: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per clock hour: exact rows and a theta-sketch estimate of distinct users.

    The sketch is a bounded partial aggregate, so it suits streams and long
    histories where an exact distinct count would shuffle every (hour, user)
    pair.  A theta sketch keeps every hash while the distinct count is below
    its nominal size (2^14 = 16,384 here), so small hours are counted exactly;
    above that its relative standard error is about 1 / sqrt(16,384) = 0.8 %.
    """
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("hour_timestamp"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_nom_entries))
                 .cast("bigint").alias("approx_unique_users")))


def hourly_sales(txns: DataFrame) -> DataFrame:
    """Sales totals and transaction counts by UTC hour of day, across all dates.

    Amounts are summed as decimals and cast to double last, so the total does
    not depend on the order partitions are combined in.
    """
    amount = F.col("amount").cast("decimal(38,10)")
    return (txns.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.sum(amount).cast("double").alias("total_sales"),
                 F.count(F.lit(1)).alias("transaction_count")))


def trailing(df: DataFrame, as_of: datetime, span: timedelta, ts: str = "timestamp") -> DataFrame:
    """Rows with ``ts >= as_of - span``; no upper bound, so later rows count."""
    return df.filter(F.col(ts) >= F.lit(as_of - span))


def run_metadata(events: DataFrame, as_of: datetime) -> DataFrame:
    """One run-metadata row over the trailing hour; no row on empty input."""
    recent = trailing(events, as_of, timedelta(hours=1)).select("timestamp")
    agg = recent.agg(F.max("timestamp").alias("last_processed_timestamp"),
                     F.min("timestamp").alias("first_ts"),
                     F.count(F.lit(1)).alias("total_records_processed"))
    return (agg.filter(F.col("total_records_processed") > 0)
            .select("last_processed_timestamp", "total_records_processed",
                    F.floor(seconds_between(F.col("first_ts"), F.col("last_processed_timestamp")))
                    .cast("bigint").alias("processing_duration_seconds"),
                    F.lit("SUCCESS").alias("status"),
                    F.lit(None).cast("string").alias("error_message")))
