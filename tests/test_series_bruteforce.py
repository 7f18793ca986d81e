"""Metric-series operators against direct Python evaluation on the stored samples."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from eventlens.operators import series

STEP = 60
SPAN = 300


def _series(spark, base_dir, metric, job=None):
    rows = (spark.read.parquet(f"{base_dir}/metric_samples.parquet").collect())
    lo = min(r.ts for r in rows)
    hi = max(r.ts for r in rows)
    out = defaultdict(set)
    for r in rows:
        if r.metric != metric or r.value is None or math.isnan(r.value):
            continue
        if job is not None and (r.labels or {}).get("job", "") != job:
            continue
        key = json.dumps(dict(sorted(r.labels.items())), separators=(",", ":"))
        out[key].add((r.ts, r.value))
    return out, lo, hi


def _epoch(t: datetime) -> float:
    return (t - datetime(1970, 1, 1)).total_seconds()


def _tick(k: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=k * STEP)


def test_select_series_latest_in_lookback(spark, sf001):
    got = {(r.labels_json, r.ts): r.value for r in
           series.select_series(spark.read.parquet(f"{sf001}/metric_samples.parquet"), "up",
                                [("job", "=", "kafka")]).collect()}
    data, lo, hi = _series(spark, sf001, "up", job="kafka")
    first = math.ceil(_epoch(lo) / STEP)
    last = math.floor(_epoch(hi) / STEP)
    want = {}
    for key, pts in data.items():
        pts = sorted(pts)
        for k in range(first, last + 1):
            t = k * STEP
            inside = [p for p in pts if t - SPAN < _epoch(p[0]) <= t]
            if inside:
                want[(key, _tick(k))] = max(inside)[1]
    assert got == want


def _pairs_in(pts, t):
    inside = sorted({p[0]: p for p in pts if t - SPAN < _epoch(p[0]) <= t}.values())
    return inside


@pytest.mark.parametrize("metric", ["stream_events_processed_total", "node_cpu_seconds_total"])
def test_rates_match_python(spark, sf001, metric):
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    rate = {(r.labels_json, r.ts): r.value for r in
            series.counter_rate(samples, metric).collect()}
    inst = {(r.labels_json, r.ts): r.value for r in
            series.instant_rate(samples, metric).collect()}
    data, _, _ = _series(spark, sf001, metric)
    want_rate, want_inst = {}, {}
    for key, pts in data.items():
        ks = {math.ceil(_epoch(p[0]) / STEP) + d for p in pts for d in range(0, SPAN // STEP + 1)}
        for k in ks:
            inside = _pairs_in(pts, k * STEP)
            if len(inside) < 2:
                continue
            inc = sum((b[1] - a[1]) if b[1] >= a[1] else b[1] for a, b in zip(inside, inside[1:]))
            want_rate[(key, _tick(k))] = inc / (inside[-1][0] - inside[0][0]).total_seconds()
            a, b = inside[-2], inside[-1]
            d = (b[1] - a[1]) if b[1] >= a[1] else b[1]
            want_inst[(key, _tick(k))] = d / (b[0] - a[0]).total_seconds()
    assert rate.keys() == want_rate.keys()
    bad = [(k, rate[k], want_rate[k]) for k in rate if not math.isclose(rate[k], want_rate[k], rel_tol=1e-9)]
    assert not bad, bad[:3]
    assert inst.keys() == want_inst.keys()
    bad = [(k, inst[k], want_inst[k]) for k in inst if not math.isclose(inst[k], want_inst[k], rel_tol=1e-9)]
    assert not bad, bad[:3]


def test_cpu_and_processing_time_from_rates(spark, sf001):
    from eventlens.plans import metrics

    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    idle = series.instant_rate(samples, "node_cpu_seconds_total", matchers=[("mode", "=", "idle")])
    by_inst = defaultdict(list)
    for r in idle.collect():
        by_inst[(json.loads(r.labels_json).get("instance", ""), r.ts)].append(r.value)
    want = {k: 100 - 100 * sum(v) / len(v) for k, v in by_inst.items()}
    got = {(r.instance, r.ts): r.value for r in metrics.cpu_usage_percent(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in got)

    a = {(r.labels_json, r.ts): r.value
         for r in series.counter_rate(samples, "stream_processing_seconds_sum").collect()}
    b = {(r.labels_json, r.ts): r.value
         for r in series.counter_rate(samples, "stream_processing_seconds_count").collect()}
    want = {k: (a[k] / b[k] if b[k] else None) for k in a.keys() & b.keys()}
    got = {(r.labels_json, r.ts): r.value for r in metrics.mean_processing_seconds(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all((got[k] is None and want[k] is None) or math.isclose(got[k], want[k], rel_tol=1e-12)
               for k in got)
