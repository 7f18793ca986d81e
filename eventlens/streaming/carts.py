"""Carts that were filled but neither bought nor emptied, kept current by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import interval_seconds
from eventlens.sources.sinks import read_latest, write_batch
from eventlens.streaming.jobs import DRAIN, Trigger, _unique

GROUP = ["user_id", "product_id", "span"]


def cart_states(events: DataFrame, wait: str = "24 hours") -> DataFrame:
    """The open carts of each user, product and span of ``wait``, and the time of the newest event.

    A purchase or removal can only close carts of its own span and the one before, so it is
    counted in these two; a group then holds all that decides about its carts, whenever it
    arrives.  One further group, without a user, holds ``newest``.
    """
    micros = interval_seconds(wait) * 1_000_000
    at, kind = F.unix_micros("timestamp"), F.col("event_type")
    span = F.floor(at / micros)
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    spans = F.when(known & (kind == "add_to_cart"), F.array(span)).when(known & kind.isin("purchase", "remove_from_cart"), F.array(span - 1, span))
    rows = events.select(
        "user_id", "product_id", "timestamp", at.alias("at"), kind.alias("kind"), (F.col("quantity") * F.col("product_price")).cast("decimal(38,2)").alias("value"),
        F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce(spans, F.array().cast("array<long>")))).alias("span"),
    )
    group = [F.when(F.col("span").isNotNull(), F.col(c)).alias(c) for c in GROUP]
    inside, cart = F.col("span").isNotNull(), F.col("kind") == "add_to_cart"
    states = rows.groupBy(*group).agg(
        F.collect_set(F.when(inside & cart, F.struct("at", "value"))).alias("carts"),
        F.collect_set(F.when(inside & ~cart, F.col("at"))).alias("ends"),
        F.max(F.when(~inside, F.col("timestamp"))).alias("newest"),
    )
    closed = lambda c: F.exists("ends", lambda end: (end > c["at"]) & (end <= c["at"] + micros))
    return states.select(*GROUP, F.filter("carts", lambda c: ~closed(c)).alias("carts"), "newest")


def keep_carts(events: DataFrame, table: str, checkpoints: str, wait: str = "24 hours", trigger: Trigger = DRAIN) -> StreamingQuery:
    """Store the groups of ``cart_states`` that each batch changes; ``abandoned_carts`` reads the newest of each.

    A batch that is repeated after a failure replaces its own rows.  As an event may arrive
    at any time, state is never dropped; long-running jobs should keep it in RocksDB.
    """
    stream = cart_states(events, wait).writeStream.outputMode("update").queryName(_unique("keep_carts"))
    stream = stream.option("checkpointLocation", f"{checkpoints}/carts").foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
    return trigger.apply(stream).start()


def abandoned_carts(spark: SparkSession, table: str, wait: str = "24 hours") -> DataFrame:
    """Carts that nobody bought or emptied within ``wait``, as far as the events seen by now tell.

    ``cart_value`` is the greatest of equal carts' quantity times price; null if none is known.
    """
    groups = read_latest(spark, table, GROUP)
    newest = groups.agg(F.max("newest")).first()[0]
    carts = groups.select("user_id", "product_id", F.inline("carts"))
    carts = carts.withColumn("added_at", F.timestamp_micros("at")).where(F.col("added_at") + F.expr(f"interval {interval_seconds(wait)} seconds") <= F.lit(newest))
    return carts.groupBy("user_id", "product_id", "added_at").agg(F.max("value").alias("cart_value"))
