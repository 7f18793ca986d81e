"""Alert decisions as tables: channel alerts, digests, rule evaluation, routing,
inhibition and grouping.

Delivering notifications is out of scope; these operators decide *what* would
be sent, to whom and when, as DataFrames that can be stored and audited.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.labels import label_value, labels_json
from eventlens.functions.time import interval_seconds
from eventlens.operators.ordering import with_neighbour, with_prior_max
from eventlens.operators.quality.history import distinct_results
from eventlens.operators.series import US, select_series, span_minutes
from eventlens.session import materialize


# ------------------------------------------------------- check-run alerting

@dataclass(frozen=True)
class Channel:
    name: str
    enabled: bool = True
    threshold: float | None = None
    destination: str | None = None


# Shipped channels: email below an 80 % pass rate, chat below 90 %.
DEFAULT_CHANNELS = (
    Channel("email", True, 0.8, "data-team@example.com"),
    Channel("chat", True, 0.9, "#data-quality"),
)


def pass_rate_alerts(summaries: DataFrame, channels: Sequence[Channel] = DEFAULT_CHANNELS) -> DataFrame:
    """One row per run and channel that fires: enabled, has a destination, pass rate below threshold.

    The channel list is a literal array exploded per run, not a join.
    """
    chans = F.array(*[F.struct(F.lit(c.name).alias("channel"), F.lit(c.enabled).alias("enabled"),
                               F.lit(0.0 if c.threshold is None else float(c.threshold))
                               .alias("threshold"),
                               F.lit(c.destination).cast("string").alias("destination"))
                      for c in channels])
    rows = summaries.select("run_id", "pass_rate", F.explode(chans).alias("c"))
    return rows.filter(F.col("c.enabled") & F.col("c.destination").isNotNull()
                       & (F.length("c.destination") > 0)
                       & (F.col("pass_rate") < F.col("c.threshold"))).select(
        "run_id", F.col("c.channel").alias("channel"), "pass_rate",
        F.col("c.threshold").alias("threshold"))


def failure_digest(history: DataFrame, chat_limit: int = 5) -> DataFrame:
    """Per run: totals, pass rate as percentage text, failed check names (all, and the first few)."""
    results = distinct_results(history)
    agg = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.sort_array(F.collect_list(F.when(~F.col("passed"),
                                           F.struct("position", "check_name")))).alias("_failed"))
    failed = F.transform("_failed", lambda s: s.getField("check_name"))
    rate = F.col("passed_checks") / F.col("total_checks")
    return agg.select(
        "run_id", "total_checks", "passed_checks",
        (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
        F.format_string("%.2f%%", F.round(rate * 100, 2)).alias("pass_rate_text"),
        failed.alias("failed_names"),
        F.slice(failed, 1, chat_limit).alias("chat_names"),
        F.greatest(F.size(failed) - chat_limit, F.lit(0)).cast("bigint").alias("chat_more"))


# ----------------------------------------------------------- rule evaluation

@dataclass(frozen=True)
class Rule:
    """A threshold rule over one metric's selected series."""

    name: str
    metric: str
    op: str
    threshold: float
    hold: str = "5 minutes"
    severity: str = "warning"
    matchers: tuple[tuple[str, str, str], ...] = ()
    step: str = "1 minute"
    lookback: str = "5 minutes"
    # Optional figure to watch instead of the selected metric:
    # (samples, first tick, last tick) -> points (labels_json, ts, value).
    points: Callable[[DataFrame, datetime, datetime], DataFrame] | None = None


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_OPS = {">": lambda c, t: c > t, ">=": lambda c, t: c >= t, "<": lambda c, t: c < t,
        "<=": lambda c, t: c <= t, "==": lambda c, t: c == t, "!=": lambda c, t: c != t}

QUEUE_SIZE_HIGH = Rule("QueueSizeHigh", "stream_queue_size", ">", 1000, "5 minutes", "critical")


def evaluate_points(points: DataFrame, rule: Rule, last_tick: Column | datetime,
                    first_tick: datetime = EPOCH) -> DataFrame:
    """Alert episodes from points ``(labels_json, ts, value)`` on the ticks ``first_tick`` plus
    whole steps.

    An episode is a maximal run of consecutive true ticks.  Starts are true
    ticks whose previous tick is not true, ends are true ticks whose next tick
    is not true (both by anti-join on the neighbouring tick), and each start is
    paired with the first end at or after it.
    """
    step_us = interval_seconds(rule.step) * US
    hold_ticks = -(-interval_seconds(rule.hold) // interval_seconds(rule.step))
    origin = F.unix_micros(F.lit(first_tick).cast("timestamp"))
    pts = points.withColumn("k", F.floor((F.unix_micros("ts") - origin) / step_us).cast("bigint"))
    true = pts.filter(_OPS[rule.op](F.col("value"), F.lit(rule.threshold))).select(
        "labels_json", "k")
    def shifted(d: int) -> DataFrame:
        return true.select("labels_json", (F.col("k") + d).alias("k"))

    starts = true.join(shifted(1), ["labels_json", "k"], "left_anti").withColumn("kind", F.lit(0))
    ends = true.join(shifted(-1), ["labels_json", "k"], "left_anti").withColumn("kind", F.lit(1))
    bounds = starts.unionByName(ends)
    paired = with_neighbour(bounds, ["labels_json"], ["k", "kind"],
                            F.floor(F.col("k") / 1440), ["k", "kind"], direction="next", name="nx")
    episodes = paired.filter(F.col("kind") == 0).select(
        "labels_json", F.col("k").alias("k0"), F.col("nx.k").alias("k1"))
    last = last_tick if isinstance(last_tick, Column) else F.lit(last_tick).cast("timestamp")
    last_k = F.floor((F.unix_micros(last) - origin) / step_us).cast("bigint")
    fired_k = F.when(F.col("k0") + hold_ticks <= F.col("k1"), F.col("k0") + hold_ticks)
    ep = episodes.select(
        "labels_json", "k0", fired_k.alias("kf"),
        F.when(F.col("k1") + 1 <= last_k, F.col("k1") + 1).alias("kr"))
    value_at = pts.select("labels_json", F.col("k").alias("kv"), "value")
    ep = ep.withColumn("kv", F.coalesce("kf", "k0")).join(value_at, ["labels_json", "kv"], "left")
    def tick(c: str) -> Column:
        return F.timestamp_micros(origin + F.col(c) * step_us)

    return ep.select(F.lit(rule.name).alias("alertname"), "labels_json",
                     F.lit(rule.severity).alias("severity"), tick("k0").alias("active_at"),
                     tick("kf").alias("fired_at"), tick("kr").alias("resolved_at"), "value")


def evaluate_rule(samples: DataFrame, rule: Rule = QUEUE_SIZE_HIGH) -> DataFrame:
    """Episodes of a rule over the latest-sample points of its metric."""
    lo, hi = span_minutes(samples)
    points = select_series(samples, rule.metric, rule.matchers, rule.step, rule.lookback, lo, hi)
    return evaluate_points(materialize(points), rule, hi, lo)


# ------------------------------------------------------------------- routing

@dataclass(frozen=True)
class Route:
    receiver: str
    matchers: tuple[tuple[str, str, str], ...]
    cont: bool = False


# Shipped routing tree: severity routes that continue, then service routes.
DEFAULT_ROUTES = (
    Route("pager", (("severity", "=", "critical"),), cont=True),
    Route("slack-notifications", (("severity", "=", "warning"),), cont=True),
    Route("kafka-team", (("service", "=~", "^(kafka|zookeeper)$"),)),
    Route("spark-team", (("service", "=~", "^(spark)$"),)),
    Route("data-quality-team", (("service", "=~", "^(data-quality)$"),)),
)
DEFAULT_RECEIVER = "team-emails"


def _match(labels: Column, matchers) -> Column:
    cond = F.lit(True)
    for name, op, value in matchers:
        v = label_value(labels, name)
        if op == "=":
            c = v == F.lit(value)
        elif op == "!=":
            c = v != F.lit(value)
        elif op in ("=~", "!~"):
            pattern = f"^(?:{value})$"
            c = v.rlike(pattern) if op == "=~" else ~v.rlike(pattern)
        else:
            raise ValueError(f"unknown matcher op {op!r}")
        cond = cond & c
    return cond


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Identical alert rows once; the label map is keyed as sorted JSON text."""
    return (alerts.withColumn("labels_json", labels_json(F.col("labels")))
            .dropDuplicates(["alertname", "labels_json", "severity", "active_at", "fired_at",
                             "resolved_at", "value"]))


def receivers(routes: Sequence[Route] = DEFAULT_ROUTES, default: str = DEFAULT_RECEIVER) -> Column:
    """The receivers of an alert, from its ``labels`` by the ordered routing tree."""
    picks, stopped = [], F.lit(False)
    for r in routes:
        m = _match(F.col("labels"), r.matchers)
        picks.append(F.when(~stopped & m, F.lit(r.receiver)))
        if not r.cont:
            stopped = stopped | m
    chosen = F.array_compact(F.array(*picks))
    return F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.lit(default)))


def route_alerts(alerts: DataFrame, routes: Sequence[Route] = DEFAULT_ROUTES,
                 default: str = DEFAULT_RECEIVER) -> DataFrame:
    """Receivers per alert by the ordered routing tree; unmatched alerts go to ``default``."""
    return distinct_alerts(alerts).select(
        "alertname", "labels_json", "active_at",
        F.explode(receivers(routes, default)).alias("receiver")).distinct()


FAR_FUTURE = datetime(9999, 12, 31)


def inhibit_alerts(alerts: DataFrame) -> DataFrame:
    """Firing warnings, each marked inhibited when a firing critical alert with the same
    alertname and instance labels overlaps its firing interval ``[fired_at, resolved_at)``.

    Per key, warnings and criticals are put in one time order: a warning at its
    end time, a critical at its start.  A warning is inhibited exactly when the
    latest end among criticals that started before the warning ended lies after
    the warning started.
    """
    rows = distinct_alerts(alerts).filter(F.col("fired_at").isNotNull())
    sev = label_value(F.col("labels"), "severity")
    keyed = rows.select(
        "alertname", "labels_json", "active_at", "fired_at", sev.alias("sev"),
        label_value(F.col("labels"), "alertname").alias("k_name"),
        label_value(F.col("labels"), "instance").alias("k_instance"),
        F.coalesce("resolved_at", F.lit(FAR_FUTURE).cast("timestamp")).alias("until"))
    warns = keyed.filter(F.col("sev") == "warning").select(
        "k_name", "k_instance", F.col("until").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp").alias("crit_until"),
        "alertname", "labels_json", "active_at", "fired_at")
    crits = keyed.filter(F.col("sev") == "critical").select(
        "k_name", "k_instance", F.col("fired_at").alias("t"), F.lit(1).alias("kind"),
        F.col("until").alias("crit_until"),
        F.lit(None).cast("string").alias("alertname"), F.lit(None).cast("string").alias("labels_json"),
        F.lit(None).cast("timestamp").alias("active_at"), F.lit(None).cast("timestamp").alias("fired_at"))
    timeline = warns.unionByName(crits)
    scanned = with_prior_max(timeline, ["k_name", "k_instance"], ["t", "kind"],
                             F.date_trunc("day", "t"), "crit_until", "latest_crit_end")
    return scanned.filter(F.col("kind") == 0).select(
        "alertname", "labels_json", "active_at",
        F.coalesce(F.col("latest_crit_end") > F.col("fired_at"), F.lit(False)).alias("inhibited"))


def group_alerts(alerts: DataFrame, as_of: datetime,
                 by: Sequence[str] = ("alertname", "job", "severity")) -> DataFrame:
    """Alerts fired by ``as_of`` grouped by labels: counts, firing status, sorted instances."""
    rows = distinct_alerts(alerts).filter(F.col("fired_at") <= F.lit(as_of))
    firing = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.lit(as_of))
    instance = F.try_element_at(F.col("labels"), F.lit("instance"))
    agg = (rows.select(*[label_value(F.col("labels"), b).alias(b) for b in by],
                       firing.alias("firing"), instance.alias("instance"))
           .groupBy(*by).agg(F.count(F.lit(1)).alias("alerts"),
                             F.count_if("firing").alias("firing_count"),
                             F.array_sort(F.collect_set("instance")).alias("instances")))
    return agg.select(*by, "alerts", "firing_count",
                      F.when(F.col("firing_count") > 0, "firing").otherwise("resolved")
                      .alias("status"), "instances")


# ------------------------------------------------------------------ throttling

def throttle_notifications(alerts: DataFrame, as_of: datetime,
                           by: Sequence[str] = ("alertname", "job", "severity"),
                           wait: str = "30 seconds", interval: str = "5 minutes",
                           repeat: str = "4 hours") -> DataFrame:
    """Which group notifications are due up to ``as_of``.

    Alerts are grouped by the ``by`` labels.  A group episode runs while at
    least one of its alerts fires (firing intervals ``[fired_at, resolved_at)``
    merged).  Its first notice goes out ``wait`` after the episode starts; the
    group is then re-evaluated every ``interval``: a changed firing set sends a
    notice (``resolved`` when it is empty, which ends the episode), an
    unchanged one is repeated every ``repeat``.

    Episodes are found with a running maximum of end times (no pairs of
    alerts); the firing set at each tick is fingerprinted by count and
    ``bit_xor`` of alert hashes, so no set is ever collected.
    """
    wait_us, step_us = interval_seconds(wait) * US, interval_seconds(interval) * US
    repeat_ticks = max(1, interval_seconds(repeat) // interval_seconds(interval))
    horizon = F.lit(as_of).cast("timestamp")
    rows = distinct_alerts(alerts).filter(F.col("fired_at").isNotNull()
                                          & (F.col("fired_at") <= horizon))
    keyed = rows.select(
        *[label_value(F.col("labels"), b).alias(b) for b in by],
        F.xxhash64("alertname", "labels_json", "active_at", "fired_at").alias("aid"),
        "fired_at",
        F.coalesce("resolved_at", F.lit(FAR_FUTURE).cast("timestamp")).alias("until"))
    day = F.date_trunc("day", "fired_at")
    marked = with_prior_max(keyed, list(by), ["fired_at", "aid"], day, "until", "_prev_until")
    marked = marked.withColumn("_start", F.when(
        F.col("_prev_until").isNull() | (F.col("fired_at") > F.col("_prev_until")), F.col("fired_at")))
    marked = with_prior_max(marked, list(by), ["fired_at", "aid"], day, "_start", "_prev_start")
    alerts_ep = materialize(marked.select(
        *by, "aid", "fired_at", "until",
        F.greatest("_start", "_prev_start").alias("episode_start")))

    t0 = F.unix_micros("episode_start") + wait_us
    episodes = alerts_ep.groupBy(*by, "episode_start").agg(F.max("until").alias("episode_end"))
    # ticks up to the first one at or after the episode's end, and never past as_of
    last_k = F.least(F.ceil((F.unix_micros("episode_end") - t0) / step_us),
                     F.floor((F.unix_micros(horizon) - t0) / step_us)).cast("bigint")
    grid = episodes.withColumn("k", F.explode(F.when(
        last_k >= 0, F.sequence(F.lit(0).cast("bigint"), last_k))
        .otherwise(F.array().cast("array<bigint>"))))
    # each alert counts at the ticks t with fired_at <= t < until
    k_from = F.greatest(F.lit(0).cast("bigint"),
                        F.ceil((F.unix_micros("fired_at") - t0) / step_us).cast("bigint"))
    k_to = F.least(F.ceil((F.unix_micros("until") - t0) / step_us).cast("bigint") - 1,
                   F.floor((F.unix_micros(horizon) - t0) / step_us).cast("bigint"))
    firing = (alerts_ep.withColumn("k", F.explode(F.when(
        k_to >= k_from, F.sequence(k_from, k_to)).otherwise(F.array().cast("array<bigint>"))))
        .groupBy(*by, "episode_start", "k")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("aid").alias("fp")))
    state = grid.join(firing, [*by, "episode_start", "k"], "left").withColumns({
        "n": F.coalesce("n", F.lit(0)), "fp": F.coalesce("fp", F.lit(0).cast("bigint"))})
    w = Window.partitionBy(*by, "episode_start").orderBy("k")
    prev = F.lag(F.struct("n", "fp")).over(w)
    state = state.withColumn("changed", (F.col("k") == 0) | (prev != F.struct("n", "fp")))
    state = state.withColumn("last_change", F.max(F.when(F.col("changed"), F.col("k"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    kind = (F.when(F.col("k") == 0, "firing")
            .when(F.col("changed") & (F.col("n") == 0), "resolved")
            .when(F.col("changed"), "changed")
            .when((F.col("n") > 0) & ((F.col("k") - F.col("last_change")) % repeat_ticks == 0),
                  "repeat"))
    return (state.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select(*by, "episode_start",
                    F.timestamp_micros(t0 + F.col("k") * step_us).alias("notice_ts"),
                    "kind", F.col("n").alias("firing_alerts")))
