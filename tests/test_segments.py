"""User features against SQL, and segments against what makes them right: centres are means, users are in the nearest."""

import math
from collections import defaultdict

import numpy as np

from eventlens.operators.segments import fit_segments, user_features
from eventlens.plans import behavior
from eventlens.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of

FEATURES_SQL = """
WITH sales AS (
  SELECT user_id, event_id, coalesce(max(quantity * product_price), 0) AS value
  FROM activity_log WHERE event_type = 'purchase' GROUP BY ALL),
bought AS (SELECT user_id, count(*) AS purchases, sum(value) AS spend FROM sales GROUP BY 1)
SELECT user_id, (epoch_us((SELECT max("timestamp") FROM activity_log)) - epoch_us(max("timestamp"))) / 86400e6 AS recency_days,
       coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(spend), 0) AS spend
FROM activity_log LEFT JOIN bought USING (user_id) WHERE user_id IS NOT NULL GROUP BY 1
"""


def check(rows):
    """Segments of ``(recency, purchases, spend, segment, centre)``."""
    points = np.array([[float(v) for v in r[:3]] for r in rows])
    spread = points.std(0)
    points = np.where(spread > 0, (points - points.mean(0)) / np.where(spread > 0, spread, 1), 0)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[r[3]].append(i)
    centres = {s: np.array(rows[members[0]][4]) for s, members in groups.items()}
    assert len(groups) == min(4, len({tuple(p) for p in points}))
    for s, members in groups.items():
        assert all(tuple(rows[i][4]) == tuple(centres[s]) for i in members)
        assert np.abs(points[members].mean(0) - centres[s]).max() <= 0.01
        for i in members:
            assert math.dist(points[i], centres[s]) <= min(math.dist(points[i], c) for c in centres.values()) + 0.01


def test_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(rows_of(user_features(read_table(spark, folder, "activity_log"))), duck(folder, FEATURES_SQL))
        check([tuple(r)[1:] for r in behavior.user_segments_job(spark, folder).collect()])


def test_few_different_users(spark):
    for values in ([1.0, 1.0, 1.0], [0.0] * 50 + [1.0], [0.0] * 50 + [1.0, 2.0, 50.0, 51.0], [3.0]):
        users = spark.createDataFrame([(str(i), v, 1, 2.0) for i, v in enumerate(values)], "user_id string, recency_days double, purchases long, spend double")
        check([tuple(r)[1:] for r in fit_segments(users).assign(users).collect()])
    assert fit_segments(users.limit(0)) is None
