import json
from datetime import datetime, timezone

import pytest

from eventlens.operators import ingest


def _event_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int) or (isinstance(v, str) and v.isdigit()):
        return datetime.fromtimestamp(int(v) / 1000, timezone.utc).replace(tzinfo=None)
    if isinstance(v, str):
        try:
            t = datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    return None


def test_topic_validity_one_pass_equals_per_topic(spark, sf001):
    env = spark.read.parquet(f"{sf001}/topic_records.parquet")
    got = sorted(tuple(r) for r in ingest.topic_validity(env)
                 .groupBy("topic", "valid").count().collect())
    want = []
    for t in ("user-activity", "iot-sensors", "transactions"):
        want += [tuple(r) for r in ingest.tag_records(env, t).groupBy("topic", "valid").count().collect()]
    assert got == sorted(want)
