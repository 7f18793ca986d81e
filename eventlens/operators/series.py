"""Metric time series as DataFrames of samples ``(metric, labels, ts, value)``.

A series is a metric name plus its label set; labels are keyed as sorted
compact JSON (``labels_json``).  The operators mirror the usual monitoring
queries: latest sample at each evaluation tick within a look-back, per-second
counter growth with reset handling, aggregation across series, arithmetic
between series, range reductions and z-score anomalies.

Tick expansion is done by ``explode(sequence(...))`` of the few ticks each
sample or sample pair can affect (look-back / step of them), followed by a
grouping aggregate, so no operator needs a window over a whole series.
Consecutive samples are paired with ``with_neighbour``, which spreads a long
series over hourly buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.labels import labels_json
from eventlens.functions.time import interval_seconds, seconds_between
from eventlens.operators.ordering import with_neighbour

US = 1_000_000


def prepare_samples(samples: DataFrame, metric: str | Sequence[str] | None = None,
                    dedupe: bool = True) -> DataFrame:
    """Selected metric(s) with ``labels_json``; NaN samples dropped; repeats kept once."""
    df = samples
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        df = df.filter(F.col("metric").isin(*names))
    df = (df.filter(~F.isnan("value") & F.col("value").isNotNull())
          .select("metric", labels_json(F.col("labels")).alias("labels_json"), "ts", "value"))
    return df.dropDuplicates(["metric", "labels_json", "ts", "value"]) if dedupe else df


def one_per_ts(pts: DataFrame) -> DataFrame:
    """One sample per series and timestamp; for differing values at one time, the larger."""
    return pts.groupBy("metric", "labels_json", "ts").agg(F.max("value").alias("value"))


def label(name: str) -> Column:
    """A label's value from ``labels_json``; a missing label is ''."""
    return F.coalesce(F.get_json_object("labels_json", f"$['{name}']"), F.lit(""))


def matches(matchers: Sequence[tuple[str, str, str]]) -> Column:
    """Label matchers ``(label, op, value)`` with op ``=``, ``!=``, ``=~``, ``!~``.

    Regexes match the whole label value.
    """
    cond = F.lit(True)
    for name, op, value in matchers:
        v = label(name)
        if op == "=":
            c = v == F.lit(value)
        elif op == "!=":
            c = v != F.lit(value)
        elif op in ("=~", "!~"):
            c = v.rlike(f"^(?:{value})$")
            c = c if op == "=~" else ~c
        else:
            raise ValueError(f"unknown matcher op {op!r}")
        cond = cond & c
    return cond


def span_minutes(samples: DataFrame) -> tuple[datetime | None, datetime | None]:
    """First and last whole minute of the samples' time span.

    Computed once by a one-row aggregate and used as literals, so every branch
    of a plan that needs the tick range shares the same constants.
    """
    row = samples.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
        F.timestamp_micros(F.ceil(F.unix_micros("lo") / (60 * US)).cast("bigint") * (60 * US)),
        F.date_trunc("minute", "hi")).first()
    return row[0], row[1]


def select_series(samples: DataFrame, metric: str,
                  matchers: Sequence[tuple[str, str, str]] = (),
                  step: str = "1 minute", lookback: str = "5 minutes",
                  start: datetime | Column | None = None,
                  end: datetime | Column | None = None) -> DataFrame:
    """Latest sample in ``(t - lookback, t]`` at each tick ``t = start + k * step <= end``."""
    if start is None or end is None:
        lo, hi = span_minutes(samples)
        start = lo if start is None else start
        end = hi if end is None else end
    start_c = start if isinstance(start, Column) else F.lit(start)
    end_c = end if isinstance(end, Column) else F.lit(end)
    step_us, look_us = interval_seconds(step) * US, interval_seconds(lookback) * US
    pts = prepare_samples(samples, metric, dedupe=False)
    if matchers:
        pts = pts.filter(matches(matchers))
    d = F.unix_micros("ts") - F.unix_micros(start_c)
    kmin = F.greatest(F.lit(0), F.ceil(d / step_us).cast("bigint"))
    kmax = F.least(F.ceil((d + look_us) / step_us).cast("bigint") - 1,
                   F.floor((F.unix_micros(end_c) - F.unix_micros(start_c)) / step_us).cast("bigint"))
    ticks = (pts.withColumn("k", F.explode(int_range(kmin, kmax)))
             .withColumn("t", F.timestamp_micros(F.unix_micros(start_c) + F.col("k") * step_us)))
    return (ticks.groupBy("metric", "labels_json", "t")
            .agg(F.max(F.struct("ts", "value")).alias("s"))
            .select("metric", "labels_json", F.col("t").alias("ts"), F.col("s.value").alias("value")))


def sample_pairs(samples: DataFrame, metric: str | Sequence[str],
                 matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Each sample with the previous sample of its series: ``prev_ts``, ``prev_value``."""
    pts = prepare_samples(samples, metric, dedupe=False)
    if matchers:
        pts = pts.filter(matches(matchers))
    pts = one_per_ts(pts)
    paired = with_neighbour(pts, ["metric", "labels_json"], ["ts"],
                            F.date_trunc("hour", "ts"), ["ts", "value"], direction="prev",
                            name="prev")
    return (paired.filter(F.col("prev").isNotNull())
            .select("metric", "labels_json", F.col("prev.ts").alias("prev_ts"),
                    F.col("prev.value").alias("prev_value"), "ts", "value"))


def _increase() -> Column:
    """Growth between consecutive samples; a drop is a counter reset."""
    return F.when(F.col("value") >= F.col("prev_value"),
                  F.col("value") - F.col("prev_value")).otherwise(F.col("value"))


def int_range(first: Column, last: Column) -> Column:
    """``[first, ..., last]`` as an array of longs; empty when ``last < first``."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(
        F.array().cast("array<bigint>"))


def _tick_range(lo_us: Column, hi_us_exclusive: Column, step_us: int) -> Column:
    """Tick numbers k (tick = k * step) with lo <= tick < hi."""
    first = F.ceil(lo_us / step_us).cast("bigint")
    last = F.ceil(hi_us_exclusive / step_us).cast("bigint") - 1
    return int_range(first, last)


def counter_rate(samples: DataFrame, metric: str = "stream_events_processed_total",
                 span: str = "5 minutes", step: str = "1 minute",
                 matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Per-second growth over ``(t - span, t]`` at each epoch-aligned tick.

    A pair of consecutive samples counts at tick t when both lie in the window,
    i.e. ``ts <= t < prev_ts + span``; growth is summed over such pairs and
    divided by the time from the first to the last sample.  No extrapolation.
    """
    step_us, span_us = interval_seconds(step) * US, interval_seconds(span) * US
    pairs = sample_pairs(samples, metric, matchers).withColumn("inc", _increase())
    ticks = _tick_range(F.unix_micros("ts"), F.unix_micros("prev_ts") + span_us, step_us)
    per_tick = (pairs.withColumn("k", F.explode(ticks))
                .groupBy("metric", "labels_json", "k")
                .agg(F.sum("inc").alias("inc"), F.min("prev_ts").alias("first"),
                     F.max("ts").alias("last")))
    return per_tick.select(
        "metric", "labels_json", F.timestamp_micros(F.col("k") * step_us).alias("ts"),
        F.try_divide(F.col("inc"), seconds_between(F.col("first"), F.col("last"))).alias("value"))


def instant_rate(samples: DataFrame, metric: str = "node_cpu_seconds_total",
                 span: str = "5 minutes", step: str = "1 minute",
                 matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Per-second growth from the last two samples in ``(t - span, t]``."""
    step_us, span_us = interval_seconds(step) * US, interval_seconds(span) * US
    pairs = sample_pairs(samples, metric, matchers).withColumn("inc", _increase())
    ticks = _tick_range(F.unix_micros("ts"), F.unix_micros("prev_ts") + span_us, step_us)
    last = (pairs.withColumn("k", F.explode(ticks))
            .groupBy("metric", "labels_json", "k")
            .agg(F.max(F.struct("ts", "prev_ts", "inc")).alias("p")))
    return last.select(
        "metric", "labels_json", F.timestamp_micros(F.col("k") * step_us).alias("ts"),
        F.try_divide(F.col("p.inc"), seconds_between(F.col("p.prev_ts"), F.col("p.ts")))
        .alias("value"))


def group_json(by: Sequence[str]) -> Column:
    names = sorted(by)
    if not names:
        return F.lit("{}")
    return F.to_json(F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                       F.array(*[label(n) for n in names])))


AGGREGATES = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min, "count": F.count}


def aggregate_series(points: DataFrame, fn: str = "sum", by: Sequence[str] = ()) -> DataFrame:
    """Aggregate points across series per tick, grouped by the ``by`` labels."""
    if fn not in AGGREGATES:
        raise ValueError(f"unknown aggregate {fn!r}")
    agg = AGGREGATES[fn]("value").cast("double").alias("value")
    return (points.withColumn("group_json", group_json(by))
            .groupBy("metric", "group_json", "ts").agg(agg))


def combine_series(a: DataFrame, b: DataFrame, op) -> DataFrame:
    """Arithmetic between points with equal label sets and ticks; ``op(a, b)`` gives a Column.

    Unmatched points give no row.  Division should use ``try_divide`` so that a
    zero divisor gives null.
    """
    left = a.select("labels_json", "ts", F.col("value").alias("a"))
    right = b.select("labels_json", "ts", F.col("value").alias("b"))
    return left.join(right, ["labels_json", "ts"]).select(
        "labels_json", "ts", op(F.col("a"), F.col("b")).alias("value"))


def reduce_series(samples: DataFrame, metric: str, start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    """One row per series over ``[start, end)``: last, max, mean, sum and sample count."""
    pts = one_per_ts(prepare_samples(samples, metric, dedupe=False))
    if start is not None:
        pts = pts.filter(F.col("ts") >= F.lit(start))
    if end is not None:
        pts = pts.filter(F.col("ts") < F.lit(end))
    return (pts.groupBy("metric", "labels_json")
            .agg(F.max(F.struct("ts", "value")).getField("value").alias("last"),
                 F.max("value").alias("max"), F.avg("value").alias("mean"),
                 F.sum("value").alias("sum"), F.count(F.lit(1)).alias("samples")))


def gauge_series(samples: DataFrame, metric: str = "stream_queue_size",
                 step: str = "5 minutes") -> DataFrame:
    """Last value set in each tumbling step, per series (larger value on equal times)."""
    pts = prepare_samples(samples, metric, dedupe=False)
    return (pts.groupBy("metric", "labels_json", F.window("ts", step))
            .agg(F.max(F.struct("ts", "value")).getField("value").alias("value"))
            .select("metric", "labels_json", F.col("window.start").alias("window_start"), "value"))


def severity(z: Column, medium: float = 2.0, high: float = 3.0) -> Column:
    a = F.abs(z)
    return F.when(a > high, "HIGH").when(a > medium, "MEDIUM").otherwise("LOW")


def last_against_history(points: DataFrame, keys: Sequence[str], ts: str, value: str,
                         zero_std_scores_zero: bool) -> DataFrame:
    """Score each key's last point against all its earlier points (population std).

    The last time per key comes from a grouping aggregate and is joined back,
    so the history statistics are exact (a constant history has std exactly 0)
    and no key needs a window over its whole history.
    """
    last = points.groupBy(*keys).agg(F.max(F.struct(ts, value)).alias("_last"))
    joined = points.join(last, list(keys))
    hist = (joined.filter(F.col(ts) < F.col(f"_last.{ts}"))
            .groupBy(*keys).agg(F.first("_last").alias("_last"),
                                F.avg(value).alias("mean"), F.stddev_pop(value).alias("std")))
    x = F.col(f"_last.{value}")
    z = (x - F.col("mean")) / F.col("std")
    if zero_std_scores_zero:
        z = F.when(F.col("std") == 0, F.lit(0.0)).otherwise(z)
        scored = hist
    else:
        scored = hist.filter(F.col("std") != 0)
    return scored.select(*keys, F.col(f"_last.{ts}").alias("ts"), x.cast("double").alias("value"),
                         F.col("mean").alias("expected_value"), z.alias("z"))


def series_anomaly(samples: DataFrame, metric: str = "stream_queue_size",
                   threshold: float = 2.0) -> DataFrame:
    """Last sample of each series against its earlier samples; zero spread scores zero."""
    pts = one_per_ts(prepare_samples(samples, metric, dedupe=False))
    scored = last_against_history(pts, ["metric", "labels_json"], "ts", "value", True)
    return scored.select("metric", "labels_json", "ts", "value", "expected_value",
                         (F.abs("z") * 100).alias("deviation_percentage"),
                         severity(F.col("z"), threshold).alias("severity"))


def counter_series(events: DataFrame, label: str = "event_type", step: str = "1 hour",
                   metric: str = "events_total") -> DataFrame:
    """Cumulative count per label value at every tick, so idle values keep their count.

    Ticks run from the first step boundary after the earliest time through the
    first at or after the latest.  Each label gets the full tick grid by
    ``explode(sequence)``; counts per (label, tick) are summed cumulatively over
    that grid, whose size is the number of ticks, not of rows.
    """
    step_us = interval_seconds(step) * US
    rows = events.filter(F.col(label).isNotNull()).select(
        F.col(label).alias("lbl"), F.unix_micros("timestamp").alias("us"))
    first, last = events.agg(
        (F.floor(F.unix_micros(F.min("timestamp")) / step_us) + 1).cast("bigint"),
        F.ceil(F.unix_micros(F.max("timestamp")) / step_us).cast("bigint")).first()
    if first is None:
        first, last = 0, -1
    first, last = F.lit(first).cast("bigint"), F.lit(last).cast("bigint")
    # a row at time ts is counted from the first tick strictly after it
    per_tick = (rows.groupBy("lbl", (F.floor(F.col("us") / step_us) + 1).cast("bigint").alias("k"))
                .agg(F.count(F.lit(1)).alias("n")))
    grid = (rows.select("lbl").distinct()
            .withColumn("k", F.explode(int_range(first, last))))
    w = Window.partitionBy("lbl").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_tick, ["lbl", "k"], "left")
    # counts before the first tick cannot exist: every row's tick is >= first
    return filled.select(
        F.lit(metric).alias("metric"), F.col("lbl").alias(label),
        F.timestamp_micros(F.col("k") * step_us).alias("ts"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).cast("bigint").alias("value"))


# ----------------------------------------------------------- timed operations

def operation_durations(log: DataFrame) -> DataFrame:
    """Pair each start with the next row of its operation when that row is an end.

    Exact repeated rows count once.  Within an operation rows are ordered by
    time, a start before an end at equal time.  Starts followed by a start or by
    nothing are ``in_progress``; ends without an open start give no row.
    """
    rows = log.dropDuplicates().withColumn(
        "_rank", F.when(F.col("phase") == "start", 0).otherwise(1))
    paired = with_neighbour(rows, ["operation"], ["ts", "_rank", "status"],
                            F.date_trunc("hour", "ts"), ["phase", "ts", "status"],
                            direction="next", name="nx")
    starts = paired.filter(F.col("phase") == "start")
    ended = F.col("nx.phase") == "end"
    return starts.select(
        "operation", F.col("ts").alias("start_ts"),
        F.when(ended, F.col("nx.ts")).alias("end_ts"),
        F.when(ended, seconds_between(F.col("ts"), F.col("nx.ts"))).alias("duration_seconds"),
        F.when(ended, F.col("nx.status")).otherwise(F.lit("in_progress")).alias("status"))


DEFAULT_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf"))


def duration_histogram(runs: DataFrame, bounds: Sequence[float] = DEFAULT_BOUNDS) -> DataFrame:
    """Per operation: cumulative bucket counts, total duration and run count."""
    done = runs.filter(F.col("duration_seconds").isNotNull())
    d = F.col("duration_seconds")
    agg = done.groupBy("operation").agg(
        F.sum(d).alias("sum_seconds"), F.count(F.lit(1)).alias("run_count"),
        *[F.count_if(d <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)])
    buckets = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return agg.select("operation", F.inline(buckets), "sum_seconds", "run_count")


# ------------------------------------------------------------ derived figures

def cpu_usage_percent(samples: DataFrame, span: str = "5 minutes",
                      step: str = "1 minute") -> DataFrame:
    """CPU busy percentage per instance and tick: 100 - 100 x mean idle rate."""
    idle = instant_rate(samples, "node_cpu_seconds_total", span, step,
                        matchers=[("mode", "=", "idle")])
    return (idle.withColumn("instance", label("instance"))
            .groupBy("instance", "ts")
            .agg((F.lit(100.0) - F.lit(100.0) * F.avg("value")).alias("value")))


def memory_used_percent(samples: DataFrame, start: datetime | None = None,
                        end: datetime | None = None) -> DataFrame:
    """Memory used as a percentage of total, per label set and tick."""
    if start is None or end is None:
        start, end = span_minutes(samples)
    total = select_series(samples, "node_memory_MemTotal_bytes", start=start, end=end)
    avail = select_series(samples, "node_memory_MemAvailable_bytes", start=start, end=end)
    return combine_series(total, avail, lambda a, b: F.try_divide(F.lit(100.0) * (a - b), a))


def disk_used_percent(samples: DataFrame, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Filesystem used as a percentage of its size, per label set and tick."""
    if start is None or end is None:
        start, end = span_minutes(samples)
    avail = select_series(samples, "node_filesystem_avail_bytes", start=start, end=end)
    size = select_series(samples, "node_filesystem_size_bytes", start=start, end=end)
    return combine_series(avail, size,
                          lambda a, b: F.lit(100.0) - F.try_divide(F.lit(100.0) * a, b))


def mean_processing_seconds(samples: DataFrame, span: str = "5 minutes",
                            step: str = "1 minute") -> DataFrame:
    """Growth rate of the processing-time sum over that of the record count."""
    a = counter_rate(samples, "stream_processing_seconds_sum", span, step)
    b = counter_rate(samples, "stream_processing_seconds_count", span, step)
    return combine_series(a, b, lambda x, y: F.try_divide(x, y))
