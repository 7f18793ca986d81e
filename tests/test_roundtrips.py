"""Queries without a SQL statement, checked by direct evaluation or exact round trips."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from eventlens.plans import metrics, quality
from tests.test_ingest import _event_time


def test_processing_delay_matches_python(spark, sf001):
    raw = (spark.read.parquet(f"{sf001}/topic_records.parquet")
           .filter("topic = 'user-activity'").select("value", "timestamp").collect())
    per_minute = defaultdict(lambda: [0, []])
    for r in raw:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            obj = None
        t = _event_time(obj.get("timestamp")) if isinstance(obj, dict) else None
        bt = r.timestamp
        w = bt.replace(second=0, microsecond=0)
        per_minute[w][0] += 1
        if t is not None:
            per_minute[w][1].append((bt - t) / timedelta(microseconds=1) / 1000.0)
    got = {r.window_start: (r.records, r.mean_delay_ms)
           for r in metrics.processing_delay(spark, sf001).collect()}
    assert got.keys() == per_minute.keys()
    for w, (n, delays) in per_minute.items():
        assert got[w][0] == n
        want = sum(delays) / len(delays) if delays else None
        assert (got[w][1] is None and want is None) or math.isclose(got[w][1], want, rel_tol=1e-9)


def _millis(t):
    return int((t.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc))
               / timedelta(milliseconds=1))


def _dec(v, places):
    if v is None:
        return None
    return Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    vals = sorted(r[0] for r in spark.read.parquet(f"{sf001}/sensor_readings.parquet")
                  .selectExpr("readings.temperature").collect()
                  if r[0] is not None and not math.isnan(r[0]))
    n = len(vals)
    row = quality.approx_iqr_check(spark, sf001).first()
    assert row.n == n
    for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
        lo = sum(v < q for v in vals)
        hi = sum(v <= q for v in vals) - 1
        target = p * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    outside = sum(v < row.lower_fence or v > row.upper_fence for v in vals)
    assert row.outliers == outside
