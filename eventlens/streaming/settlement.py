"""The latest state of every transaction, kept current by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.sales import latest_states, settle_stores
from eventlens.sources.sinks import read_latest, write_batch
from eventlens.streaming.jobs import DRAIN, Trigger, _unique


def keep_states(transactions: DataFrame, table: str, checkpoints: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Store the state of each transaction that a batch changes; ``settlement`` adds up the newest ones.

    A batch that is repeated after a failure replaces its own rows.
    """
    stream = latest_states(transactions).writeStream.outputMode("update").queryName(_unique("keep_states"))
    stream = stream.option("checkpointLocation", f"{checkpoints}/states").foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
    return trigger.apply(stream).start()


def settlement(spark: SparkSession, table: str) -> DataFrame:
    """Each store's days by all transactions seen so far."""
    return settle_stores(read_latest(spark, table, ["transaction_id"]))
