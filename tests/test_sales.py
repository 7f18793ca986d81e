"""Settlement after every batch and attribution against direct versions, on made-up sales."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from eventlens.operators.sales import attribute_sales, latest_states
from eventlens.plans import sales
from eventlens.session import run_dir
from eventlens.streaming.settlement import keep_states, settlement
from eventlens.streaming.sources import table_stream
from tests.compare import assert_same, check_against_sql, rows_of

SCHEMA = "transaction_id string, user_id string, timestamp timestamp, amount double, status string, store_id string"
START = datetime(2025, 3, 3, 20)


def made_up_sales(rng, count):
    return [(f"t{rng.randint(0, 80)}", rng.choice("uvw"), START + timedelta(hours=rng.randint(0, 30)), rng.choice([1.5, -2.0, math.nan, 10.25]),
             rng.choice(["completed", "completed", "pending", "failed", "other"]), rng.choice(["s1", "s2"])) for _ in range(count)]


def states(rows):
    best = {}
    for r in rows:
        rank = (-r[2].timestamp(), r[4], r[5], r[1], math.inf if math.isnan(r[3]) else r[3])
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    return [r for _, r in best.values()]


def test_settlement_after_every_batch(spark):
    rng, rows, out = random.Random(2), [], run_dir(spark, "settlement-test")
    for _ in range(3):
        new = made_up_sales(rng, 70)
        rows += new
        spark.createDataFrame(new + rng.sample(rows, 10), SCHEMA).write.mode("append").parquet(f"{out}/sales")
        stream = table_stream(spark, f"{out}/sales", spark.createDataFrame([], SCHEMA).schema)
        keep_states(stream, f"{out}/states", f"{out}/checkpoints").awaitTermination()
        want = defaultdict(lambda: [0, 0, 0, 0.0])
        for r in states(rows):
            day = want[r[5], r[2].date()]
            if r[4] in ("completed", "pending", "failed"):
                day[["completed", "pending", "failed"].index(r[4])] += 1
            day[3] += r[3] if r[4] == "completed" and not math.isnan(r[3]) else 0
        assert_same(rows_of(settlement(spark, f"{out}/states")), [(*k, *v) for k, v in want.items()])


def test_sources_of_sales(spark):
    rng = random.Random(3)
    rows = made_up_sales(rng, 120)
    visits = [(rng.choice(["u", "v", None]), START + timedelta(hours=rng.randint(-30, 30)), rng.choice(["http://a/?q=1", "http://b/#x", "http://B/", "", None])) for _ in range(40)]
    got = attribute_sales(latest_states(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame(visits * 2, "user_id string, timestamp timestamp, referrer_url string"), "1 day")
    want = {}
    for t, user, at, _, status, _ in states(rows):
        if status == "completed":
            near = [(-v[1].timestamp(), v[2].split("?")[0].split("#")[0]) for v in visits if v[0] == user and v[2] is not None and at - timedelta(days=1) <= v[1] <= at]
            want[t] = min(near)[1] if near else "direct"
    assert {r.transaction_id: r.source for r in got.collect()} == want and len(set(want.values())) > 3


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        for name in ("store_settlement_job", "sales_attribution_job"):
            assert check_against_sql(getattr(sales, name)(spark, folder), folder, getattr(sales, f"{name.upper()}_SQL")) > 0
