"""Published records and the accounts of landed ones, on stored tables and made-up losses."""

import json
import math
from collections import Counter
from datetime import timezone

from pyspark.sql import functions as F

from eventlens.operators import ingest
from eventlens.operators.reconcile import reconcile
from eventlens.plans import streams
from eventlens.sources.tables import read_table


def test_all_records_are_accounted_for(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        got = streams.landing_reconciliation_job(spark, folder).collect()
        records = read_table(spark, folder, "topic_records")
        assert len({(r.topic, r.hour) for r in got}) == len(got)
        assert all(r.lost == 0 and r.records == r.landed + r.repeated + r.quarantined for r in got)
        want = {r.topic: r["count"] for r in records.groupBy("topic").count().collect()}
        assert {t: sum(r.records for r in got if r.topic == t) for t in want} == want
        events = ingest.tag_records(records, "user-activity").where("valid").select("event_id").distinct().count()
        assert sum(r.landed for r in got if r.topic == "user-activity") == events


def test_losses_show_up(spark):
    event = {"transaction_id": "t1", "user_id": "u", "timestamp": 1741000000000, "product_id": "p", "amount": 1.5, "payment_method": "paypal"}
    values = [event, event | {"transaction_id": "t2"}, event, event | {"user_id": None}, event | {"transaction_id": "t3"}]
    rows = [(None, json.dumps(v).encode(), "transactions", 0, i, None) for i, v in enumerate(values)] + [(None, b"PING", "transactions", 0, 9, None)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    records = records.withColumn("timestamp", F.timestamp_seconds(F.lit(1741000000) + F.col("offset")))
    place = lambda *offsets: spark.createDataFrame([(0, o) for o in offsets], "partition int, offset long")
    counts = lambda *stored: tuple(reconcile(records, "transactions", *map(lambda o: place(*o), stored)).first())[2:]
    # records, landed, repeated, quarantined, lost
    assert counts([0, 1, 2, 4], [3, 9]) == (6, 3, 1, 2, 0)
    assert counts([0, 2, 4], [3, 9]) == (6, 2, 1, 2, 1)
    assert counts([0, 1, 2, 4, 3], [9, 9]) == (6, 3, 1, 1, 1)


def test_published_records(spark, sf0001, odd_dir):
    millis = lambda t: math.floor(t.replace(tzinfo=timezone.utc).timestamp() * 1000 + 1e-4)
    plain = lambda v: None if isinstance(v, float) and math.isnan(v) else v
    for folder in (sf0001, odd_dir):
        got = streams.topic_publish_job(spark, folder).collect()
        assert len({(r.topic, r.partition, r.offset) for r in got}) == len(got)
        homes = {(r.topic, r.key, r.partition) for r in got if r.key is not None}
        assert len(homes) == len({h[:2] for h in homes})
        assert {(r.topic, r.partition) for r in got} <= {(t, p) for t, n in (("user-activity", 3), ("iot-sensors", 5), ("transactions", 8)) for p in range(n)}

        def same(topic, want):
            have = Counter(json.dumps([r.key, json.loads(r.value)], sort_keys=True) for r in got if r.topic == topic)
            assert have == Counter(json.dumps(w, sort_keys=True) for w in want)

        rows = read_table(spark, folder, "shop_transactions").withColumn("timestamp", F.unix_millis("timestamp")).collect()
        same("transactions", [[r.user_id, {k: plain(v) for k, v in r.asDict().items()}] for r in rows])
        rows = read_table(spark, folder, "sensor_readings").withColumn("timestamp", F.unix_millis("timestamp")).collect()
        nest = lambda v: v and {k: plain(x) for k, x in v.asDict().items()}
        same("iot-sensors", [[r.sensor_id, {k: nest(v) if k == "readings" else v for k, v in r.asDict().items()}] for r in rows])


def test_published_activity_can_be_landed_again(spark, sf0001):
    path = f"{streams.run_dir(spark, 'published')}/topic_records.parquet"
    log = read_table(spark, sf0001, "activity_log")
    streams.append(streams.to_topic_records({"user-activity": log}), path)
    back = ingest.flatten_activity(ingest.decode_events(spark.read.parquet(path)))
    cut = lambda df: df.withColumn("timestamp", F.date_trunc("millisecond", "timestamp"))
    attributes = F.from_json("custom_attributes", "map<string,string>")
    flat = lambda df: cut(df).withColumn("custom_attributes", F.array_sort(F.map_entries(attributes)).cast("string"))
    columns = [c for c in log.columns if c != "created_at"]
    want, have = flat(log).select(columns), flat(back).select(columns)
    assert have.exceptAll(want).count() == 0 == want.exceptAll(have).count()
