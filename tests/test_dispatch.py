"""Notices against a direct version on made-up alerts, and rule ticks at other steps."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlens.operators import rules
from eventlens.operators.alerts import Rule, evaluate_rule
from eventlens.operators.dispatch import DESCRIPTIONS, dispatch_alerts
from eventlens.plans import alerts as plans
from eventlens.sources.tables import read_table

SCHEMA = "alertname string, labels map<string,string>, severity string, active_at timestamp, fired_at timestamp, resolved_at timestamp, value double"


def plain(rows, now):
    """Notices by receiver and group."""
    firing = {(r[0], tuple(sorted(r[1].items())), *r[2:]) for r in rows if r[4] and r[4] <= now and (r[5] is None or r[5] > now)}
    critical = {(dict(r[1]).get("alertname", ""), dict(r[1]).get("instance", "")) for r in firing if dict(r[1]).get("severity") == "critical"}
    groups = defaultdict(list)
    for name, items, _, _, _, _, value in firing:
        labels = dict(items)
        get = lambda k: labels.get(k, "")
        if get("severity") == "warning" and (get("alertname"), get("instance")) in critical:
            continue
        to = {"critical": ["pager"], "warning": ["slack-notifications"]}.get(get("severity"), [])
        team = {"kafka": "kafka-team", "zookeeper": "kafka-team", "spark": "spark-team", "data-quality": "data-quality-team"}.get(get("service"))
        to = to + [team] * bool(team) or ["team-emails"]
        detail = ", ".join(f"{k}: {v}" for k, v in items if v and k not in ("alertname", "severity"))
        text = re.sub(r"\{(\w+)\}", lambda m: str(value) if m[1] == "value" else get(m[1]), DESCRIPTIONS[name])
        for receiver in to:
            groups[receiver, get("alertname"), get("job"), get("severity")].append((detail, text))
    return {(*k, len(v), f"[FIRING:{len(v)}] {k[1]}", tuple(d for d, _ in sorted(v)), tuple(t for _, t in sorted(v))) for k, v in groups.items()}


def test_notices(spark):
    rng, start, rows = random.Random(3), datetime(2025, 3, 3), []
    for _ in range(150):
        name = rng.choice(list(DESCRIPTIONS)[:4])
        labels = {"alertname": name, "severity": rng.choice(["critical", "warning", "warning", "info"]), "instance": rng.choice(["a", "b", ""]),
                  "job": rng.choice(["x", "y"]), "service": rng.choice(["kafka", "spark", "kafka2"]), "team": ""}
        labels = {k: v for k, v in rng.sample(sorted(labels.items()), 6) if k in ("alertname", "severity") or rng.random() < 0.8}
        fired = start + timedelta(minutes=rng.randint(0, 100))
        rows.append((name, labels, labels["severity"], start, rng.choice([fired, fired, None]), rng.choice([None, fired + timedelta(minutes=30)]), float(rng.randint(0, 5)) + 0.5))
    rows += [(r[0], dict(reversed(r[1].items())), *r[2:]) for r in rows[:20]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for now in (start + timedelta(minutes=50), None):
        got = {(*tuple(r)[:6], tuple(r.details), tuple(r.descriptions)) for r in dispatch_alerts(table, now).collect()}
        assert got == plain(rows, now or max(r[4] for r in rows if r[4]))
    assert dispatch_alerts(table.limit(0)).count() == 0


def test_stored_alerts(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [tuple(r) for r in read_table(spark, folder, "alert_episodes").select(*(c.split()[0] for c in SCHEMA.split(", "))).collect()]
        got = {tuple(r)[:6] for r in plans.alert_dispatch_job(spark, folder).collect()}
        assert got and got == {r[:6] for r in plain(rows, max(r[4] for r in rows if r[4]))}


def test_every_shipped_rule_has_a_description():
    assert {r.name for r in rules.SHIPPED_RULES} == set(DESCRIPTIONS)


def test_ticks_of_another_step(spark):
    start = datetime(2025, 3, 3, 10, 2)
    times = [start + timedelta(minutes=m) for m in range(41)]
    samples = spark.createDataFrame([("q", {"instance": "a"}, t, 5.0 if 8 <= i < 28 else 0.0) for i, t in enumerate(times)], "metric string, labels map<string,string>, ts timestamp, value double")
    got = evaluate_rule(samples, Rule("High", "q", ">", 1, "10 minutes", "warning", step="5 minutes")).select("active_at", "fired_at", "resolved_at", F.col("value").cast("int")).collect()
    at = lambda m: start + timedelta(minutes=m)
    assert [tuple(r) for r in got] == [(at(10), at(20), at(30), 5)]
