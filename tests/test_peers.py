"""Outliers among peers against a direct version on made-up readings, and against SQL on stored tables."""

import math
import random
from datetime import datetime, timedelta
from statistics import median

from eventlens.operators.peers import MEASURES, peer_anomalies
from eventlens.plans import sensors
from tests.compare import check_against_sql


def plain(rows, threshold):
    groups = {}
    for sensor, at, location, readings in rows:
        for measure, value in zip(MEASURES, readings or ()):
            if location is not None and value is not None and math.isfinite(value):
                groups.setdefault((measure, location, at.date()), set()).add((sensor, at, value))
    for (measure, location, _), values in groups.items():
        typical = median(v for *_, v in values)
        spread = median(abs(v - typical) for *_, v in values)
        for sensor, at, value in values:
            if spread and abs(value - typical) / (1.4826 * spread) > threshold:
                yield sensor, at, location, measure, value, typical, abs(value - typical) / (1.4826 * spread)


def test_peer_anomalies(spark):
    rng = random.Random(6)
    value = lambda: rng.choice([float(rng.randint(10, 20)), 15.0, float(rng.randint(-50, 90)), None, math.nan, math.inf])
    rows = [(f"s{rng.randint(0, 9)}", datetime(2025, 3, 3, 12) + timedelta(hours=rng.randint(0, 40)), rng.choice(["a", "A", "b", None]),
             rng.choice([(value(), value(), 7.0)] * 9 + [None])) for _ in range(900)]
    rows += rows[:100]
    table = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, location string, readings struct<temperature: double, humidity: double, pressure: double>")
    for threshold in (3.0, 1.0):
        got = sorted(map(tuple, peer_anomalies(table.repartition(3), threshold).collect()))
        assert got and got == sorted(plain(rows, threshold))
    assert peer_anomalies(table.limit(0)).count() == 0


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert check_against_sql(sensors.sensor_peer_anomalies(spark, folder), folder, sensors.SENSOR_PEER_ANOMALIES_SQL) > 0
