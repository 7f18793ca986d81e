"""The streaming pipeline: every landing job on one source, run until stopped.

``start_pipeline`` starts activity landing (with quarantine), the four activity
rollups over the landed lake (once landing has created it), sensor and
transaction landing, and raw-text landing, each with its own checkpoint under
``checkpoints``.  Restarting with
the same folders resumes every query where it stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.schemas import ACTIVITY_TOPIC, SENSOR_TOPIC, TRANSACTION_TOPIC
from eventlens.session import make_dir
from eventlens.streaming import jobs
from eventlens.streaming.sources import TopicSource, topic_stream


def _only(source: TopicSource, topic: str) -> TopicSource:
    return TopicSource(source.format, source.path, (topic,), dict(source.options),
                       source.max_files_per_trigger)


def start_pipeline(spark: SparkSession, source: TopicSource, out: str, checkpoints: str,
                   trigger: jobs.Trigger = jobs.Trigger(), rollups: bool = True) -> list[StreamingQuery]:
    """Start all landing queries and the rollups; returns the running queries."""
    queries = []
    activity = topic_stream(spark, _only(source, ACTIVITY_TOPIC))
    queries += jobs.land_activity(activity, f"{out}/activity", f"{out}/quarantine/activity",
                                  checkpoints, trigger)
    queries += jobs.land_sensors(topic_stream(spark, _only(source, SENSOR_TOPIC)),
                                 f"{out}/sensors", f"{out}/quarantine/sensors", checkpoints, trigger)
    queries += jobs.land_transactions(topic_stream(spark, _only(source, TRANSACTION_TOPIC)),
                                      f"{out}/transactions", f"{out}/quarantine/transactions",
                                      checkpoints, trigger)
    queries.append(jobs.land_raw_text(topic_stream(spark, source), f"{out}/raw", checkpoints,
                                      trigger))
    if rollups:
        if trigger.available_now:  # one pass: what it landed is there before the rollups start
            jobs.await_all(queries)
        else:
            make_dir(spark, f"{out}/activity")
        schema = jobs.landed_activity(activity).schema
        events = jobs.landed_activity_stream(spark, f"{out}/activity", schema)
        queries += jobs.start_rollups(events, f"{out}/rollups", checkpoints, trigger)
    return queries
