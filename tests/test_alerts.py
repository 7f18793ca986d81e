from datetime import datetime, timedelta

import pytest

from eventlens.operators import alerts
from eventlens.plans import alerts as plans
from tests.compare import check_against_sql, rows_of

CASES = [
    (plans.pass_rate_alerts, plans.PASS_RATE_ALERTS_SQL),
    (plans.failure_digest, plans.FAILURE_DIGEST_SQL),
    (plans.route_alerts, plans.ROUTE_ALERTS_SQL),
    (plans.inhibit_alerts, plans.INHIBIT_ALERTS_SQL),
    (plans.group_alerts, plans.GROUP_ALERTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_alerts_match_sql(spark, sf001, query, sql):
    assert check_against_sql(query(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_inhibit_on_odd_rows(spark, request, base):
    d = request.getfixturevalue(base)
    check_against_sql(plans.inhibit_alerts(spark, d), d, plans.INHIBIT_ALERTS_SQL)
    check_against_sql(plans.route_alerts(spark, d), d, plans.ROUTE_ALERTS_SQL)
    check_against_sql(plans.group_alerts(spark, d), d, plans.GROUP_ALERTS_SQL)


def test_pass_rate_channels(spark):
    s = spark.createDataFrame([(1, 0.9), (2, 0.8), (3, 0.79)], "run_id bigint, pass_rate double")
    got = sorted((r.run_id, r.channel) for r in alerts.pass_rate_alerts(s).collect())
    assert got == [(2, "chat"), (3, "chat"), (3, "email")]


def test_rule_episodes_hold_and_gaps(spark):
    """A breach from minute 0 to 5 fires at minute 5; one false tick restarts the hold."""
    t0 = datetime(2025, 3, 3, 0, 0)
    vals = [2000] * 6 + [10] + [2000] * 3 + [10] * 2
    pts = spark.createDataFrame(
        [('{"i":"a"}', t0 + timedelta(minutes=i), float(v)) for i, v in enumerate(vals)],
        "labels_json string, ts timestamp, value double")
    last = t0 + timedelta(minutes=len(vals) - 1)
    from pyspark.sql import functions as F

    eps = sorted(rows_of(alerts.evaluate_points(pts, alerts.QUEUE_SIZE_HIGH, F.lit(last))),
                 key=lambda r: r[3])
    assert [(e[3], e[4], e[5]) for e in eps] == [
        (t0, t0 + timedelta(minutes=5), t0 + timedelta(minutes=6)),
        (t0 + timedelta(minutes=7), None, t0 + timedelta(minutes=10)),
    ]
    assert eps[0][6] == 2000.0


def test_evaluate_rules_runs(spark, sf001):
    rows = rows_of(plans.evaluate_rules(spark, sf001))
    assert all(r[4] is None or r[4] - r[3] >= timedelta(minutes=5) for r in rows)


def test_inhibition_found_at_larger_scale(spark, sf01):
    df = plans.inhibit_alerts(spark, sf01)
    check_against_sql(df, sf01, plans.INHIBIT_ALERTS_SQL)
    assert df.filter("inhibited").count() > 0


def test_shipped_rules_match_single_rule_evaluation(spark, sf001):
    """The preset run contains exactly the QueueSizeHigh episodes of the single-rule query."""
    from eventlens.operators import rules

    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    queue = [r for r in rules.SHIPPED_RULES if r.name == "QueueSizeHigh"]
    got = rows_of(rules.evaluate_rules(samples, queue))
    want = rows_of(plans.evaluate_rules(spark, sf001))
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(got) > 0
    cpu = [r for r in rules.SHIPPED_RULES if r.name == "HighCpuUsage"]
    eps = rows_of(rules.evaluate_rules(samples, cpu))
    assert all(e[4] is None or e[4] - e[3] >= timedelta(minutes=5) for e in eps)


def test_throttle_notifications_timeline(spark):
    """Made-up alerts of one group: A fires 0:00-0:20, B fires 0:07-5:00."""
    t0 = datetime(2025, 3, 3)
    lab = {"alertname": "X", "job": "j", "severity": "warning"}
    rows = [("X", {**lab, "instance": "a"}, "warning", t0, t0, t0 + timedelta(minutes=20), 1.0),
            ("X", {**lab, "instance": "b"}, "warning", t0 + timedelta(minutes=7),
             t0 + timedelta(minutes=7), t0 + timedelta(hours=5), 1.0)]
    df = spark.createDataFrame(rows, "alertname string, labels map<string,string>, severity string, "
                                     "active_at timestamp, fired_at timestamp, resolved_at timestamp, "
                                     "value double")
    got = [(r.notice_ts - t0, r.kind, r.firing_alerts) for r in
           alerts.throttle_notifications(df, t0 + timedelta(days=1)).orderBy("notice_ts").collect()]
    s = timedelta(seconds=30)
    assert got == [(s, "firing", 1), (timedelta(minutes=10) + s, "changed", 2),
                   (timedelta(minutes=20) + s, "changed", 1),
                   (timedelta(hours=4, minutes=20) + s, "repeat", 1),
                   (timedelta(hours=5) + s, "resolved", 0)]


def _simulate_notices(rows, as_of, wait=timedelta(seconds=30), step=timedelta(minutes=5),
                      repeat_ticks=48):
    """Direct evaluation: merge firing intervals per group, walk the ticks, compare sets."""
    far = datetime(9999, 12, 31)
    groups = {}
    seen = set()
    for r in rows:
        labels = dict(sorted((r.labels or {}).items()))
        ident = (r.alertname, tuple(labels.items()), r.severity, r.active_at, r.fired_at,
                 r.resolved_at, r.value)
        if r.fired_at is None or r.fired_at > as_of or ident in seen:
            continue
        seen.add(ident)
        key = tuple(labels.get(b, "") for b in ("alertname", "job", "severity"))
        groups.setdefault(key, []).append((r.fired_at, r.resolved_at or far, ident))
    out = []
    for key, items in groups.items():
        items.sort(key=lambda x: x[0])
        episodes, cur = [], None
        for f, u, ident in items:
            if cur is None or f > cur[1]:
                cur = [f, u, []]
                episodes.append(cur)
            cur[1] = max(cur[1], u)
            cur[2].append((f, u, ident))
        for start, end, members in episodes:
            t, k, prev, last_change = start + wait, 0, None, 0
            while t <= as_of:
                firing = frozenset(i for f, u, i in members if f <= t < u)
                changed = k == 0 or firing != prev
                if changed:
                    last_change = k
                kind = ("firing" if k == 0 else "resolved" if changed and not firing
                        else "changed" if changed
                        else "repeat" if firing and (k - last_change) % repeat_ticks == 0 else None)
                if kind:
                    out.append((*key, t, kind, len(firing)))
                if not firing:
                    break
                prev, t, k = firing, t + step, k + 1
    return out


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_throttle_matches_simulation(spark, request, base):
    from eventlens.plans.defaults import AS_OF

    d = request.getfixturevalue(base)
    as_of = AS_OF.replace(tzinfo=None)
    rows = spark.read.parquet(f"{d}/alert_episodes.parquet").collect()
    want = sorted(_simulate_notices(rows, as_of), key=repr)
    got = sorted(((r.alertname, r.job, r.severity, r.notice_ts, r.kind, r.firing_alerts)
                  for r in plans.throttle_notifications(spark, d).collect()), key=repr)
    assert got == want and len(got) > 0
