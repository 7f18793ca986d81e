"""Funnels and recommendations against direct versions, on made-up clicks and on stored tables."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from eventlens.operators import behavior
from eventlens.plans import behavior as plans
from tests.compare import check_against_sql

START = datetime(2025, 3, 3, 23, 0)


def made_up_clicks(spark, seed):
    rng = random.Random(seed)
    kinds = ["view", "view", "add_to_cart", "purchase", "VIEW", None, "click"]
    rows = []
    for _ in range(600):
        at = START + timedelta(minutes=rng.choice([0, 1, 1, 30, 59, 60, 61, 150, 3000]))
        rows.append((rng.choice(["u1", "u2", "u3", "busy", "busy", "busy", None]), rng.choice(["a", "b", "", None]), at, rng.choice(kinds), f"p{rng.randint(0, 12)}"))
    rows += rows[:50]
    table = spark.createDataFrame(rows, "user_id string, product_category string, timestamp timestamp, event_type string, product_id string")
    return rows, table.repartition(5)


def funnel(rows):
    found = defaultdict(lambda: [0, 0, 0])
    for user, category in {(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None}:
        times = lambda kind, since=datetime.min: [r[2] for r in rows if r[:2] == (user, category) and r[3] == kind and r[2] > since]
        if viewed := times("view"):
            carted = times("add_to_cart", min(viewed))
            bought = carted and times("purchase", min(carted))
            for k, step in enumerate((viewed, carted, bought)):
                found[category, min(viewed).date()][k] += bool(step)
    return {(*k, *v) for k, v in found.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_funnel(spark, seed):
    rows, table = made_up_clicks(spark, seed)
    assert {tuple(r) for r in behavior.conversion_funnel(table).collect()} == funnel(rows)


def test_recommendations_in_small_baskets(spark):
    rows, table = made_up_clicks(spark, 4)
    users = defaultdict(set)
    for r in rows:
        if r[0] is not None:
            users[r[4]].add(r[0])
    want = set()
    for p in users:
        near = sorted((-len(users[p] & users[q]) / len(users[p] | users[q]), q) for q in users if q != p and users[p] & users[q])
        want |= {(p, k + 1, q, len(users[p] & users[q]), -s) for k, (s, q) in enumerate(near[:4])}
    assert {tuple(r) for r in behavior.product_recommendations(table, most=4, basket=3).collect()} == want


def test_no_rows(spark):
    _, table = made_up_clicks(spark, 5)
    assert behavior.conversion_funnel(table.limit(0)).count() == 0
    assert behavior.product_recommendations(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["conversion_funnel", "product_recommendations"])
def test_stored_tables(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert check_against_sql(getattr(plans, name)(spark, folder), folder, getattr(plans, f"{name.upper()}_SQL")) > 0
