"""Edge cases with small frames built here and exact expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

from eventlens.operators import series
from eventlens.session import run_dir

T0 = datetime(2024, 1, 1)


def _event(i, ts, event_type="view", event_id=None, price="10.00", qty=1):
    return (event_id if event_id is not None else f"e{i}", "u1", "s1", ts, event_type, "/p", None,
            "mobile", "Chrome", "Linux", None, None, "US", "Paris", None, None, "p1", "Books",
            Decimal(price), qty, "{}", ts)


def test_counter_reset_rates(spark):
    pts = spark.createDataFrame(
        [("c", {"i": "a"}, T0 + timedelta(seconds=15 * k), float(v))
         for k, v in enumerate([0, 10, 3, 8])],
        "metric string, labels map<string,string>, ts timestamp, value double")
    tick = T0 + timedelta(minutes=1)
    rate = {r.ts: r.value for r in series.counter_rate(pts, "c").collect()}
    inst = {r.ts: r.value for r in series.instant_rate(pts, "c").collect()}
    assert rate[tick] == 18 / 45
    assert inst[tick] == 5 / 15
