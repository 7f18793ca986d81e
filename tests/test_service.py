"""The sensor report against a direct version on made-up readings, and against SQL on stored tables."""

import math
import random
from datetime import datetime, timedelta

import pytest

from eventlens.operators.service import sensor_service_report
from eventlens.plans import sensors
from tests.compare import check_against_sql

START = datetime(2025, 3, 3, 22, 30)


def plain(rows):
    times = sorted({r[1] for r in rows})
    warm = {}
    for _, at, readings, _ in rows:
        if readings and readings[0] is not None and not math.isnan(readings[0]):
            warm.setdefault(at, set()).add(readings[0])
    spans, order = [0.0], sorted(warm)
    for i, first in enumerate(order):
        for last in order[i:]:
            if len(set().union(*(warm[t] for t in order if first <= t <= last))) == 1:
                spans.append((last - first).total_seconds())
    battery = [(r[1], -r[2][1]) for r in rows if r[2] and r[2][1] is not None and 0 <= r[2][1] <= 100]
    return (times[-1], max(((b - a).total_seconds() for a, b in zip(times, times[1:])), default=None), max(spans),
            -max(battery)[1] if battery else None, any(r[3] for r in rows if r[1] == times[-1]))


@pytest.mark.parametrize("seed", range(3))
def test_report(spark, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(40):
        for _ in range(rng.choice([1, 2, 30])):
            at = START + timedelta(minutes=rng.choice([rng.randint(0, 20), 10 * rng.randint(0, 60)]), milliseconds=rng.choice([0, 500]))
            warmth = rng.choice([21.5, 21.5, 21.5, 21.5, 3.0, None, math.nan]) if k % 3 else 21.5
            battery = rng.choice([None, math.nan, -1.0, 0.0, 50.0, 99.5, 100.0, 101.0])
            rows.append((f"s{k}", at, rng.choice([(warmth, battery)] * 9 + [None]), rng.random() < 0.3))
    rows += rows[:20]
    table = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, readings struct<temperature: double, battery_level: double>, maintenance_required boolean")
    got = {r.sensor_id: tuple(r)[1:] for r in sensor_service_report(table.repartition(4)).collect()}
    assert got == {s: plain([r for r in rows if r[0] == s]) for s in {r[0] for r in rows}}


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert check_against_sql(sensors.sensor_service_report(spark, folder), folder, sensors.SENSOR_SERVICE_REPORT_SQL) > 0
