"""Abandoned carts after every batch against a direct version, with late and repeated made-up events."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from eventlens.plans import streams
from eventlens.session import run_dir
from eventlens.streaming.carts import abandoned_carts, keep_carts
from eventlens.streaming.sources import table_stream
from tests.compare import check_against_sql

SCHEMA = "user_id string, product_id string, timestamp timestamp, event_type string, quantity int, product_price decimal(10,2)"
START = datetime(2025, 3, 3)


def plain(rows, wait):
    found, newest = {}, max(r[2] for r in rows)
    for user, product, at, kind, quantity, price in rows:
        closed = any(r[:2] == (user, product) and r[3] in ("purchase", "remove_from_cart") and at < r[2] <= at + wait for r in rows)
        if kind == "add_to_cart" and None not in (user, product) and not closed and newest >= at + wait:
            values = found.setdefault((user, product, at), [])
            values += [] if None in (quantity, price) else [quantity * price]
    return {(*k, max(v, default=None)) for k, v in found.items()}


def test_carts_after_every_batch_and_restart(spark):
    rng = random.Random(6)
    kinds = ["add_to_cart", "add_to_cart", "purchase", "remove_from_cart", "view", "PURCHASE"]
    out = run_dir(spark, "carts-test")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out}/events")
    events, rows = table_stream(spark, f"{out}/events", spark.createDataFrame([], SCHEMA).schema), []
    taken_back = 0
    for _ in range(4):
        new = [(rng.choice(["u", "v", None]), rng.choice(["a", "b", None]), START + timedelta(minutes=rng.choice([30 * rng.randint(0, 200), 60])), rng.choice(kinds),
                rng.choice([1, 2, None]), rng.choice([Decimal("1.50"), None])) for _ in range(60)]
        new += rng.sample(rows, min(10, len(rows)))
        before = plain(rows, timedelta(hours=5)) if rows else set()
        rows += new
        spark.createDataFrame(new, SCHEMA).write.mode("append").parquet(f"{out}/events")
        keep_carts(events, f"{out}/carts", f"{out}/checkpoints", "5 hours").awaitTermination()
        want = plain(rows, timedelta(hours=5))
        assert {tuple(r) for r in abandoned_carts(spark, f"{out}/carts", "5 hours").collect()} == want
        taken_back += len({c[:3] for c in before} - {c[:3] for c in want})
    assert taken_back > 0


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert check_against_sql(streams.abandoned_carts_job(spark, folder), folder, streams.ABANDONED_CARTS_JOB_SQL) > 0
