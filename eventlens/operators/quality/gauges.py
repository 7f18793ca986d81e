"""Data-quality gauges over time: the series dashboards and alert rules read.

Each gauge is a windowed grouping aggregate; per-field figures are computed in
one pass per source and turned into rows with ``inline`` (an unpivot), so a
source is scanned once whatever the number of fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_between
from eventlens.operators.quality.checks import as_number, resolve


def null_rate(sources: Mapping[str, tuple[DataFrame, Sequence[str]]],
              size: str = "5 minutes", ts: str = "timestamp") -> DataFrame:
    """Null fraction per source, field and window, as ``data_quality_null_rate`` samples."""
    parts = []
    for source, (df, fields) in sources.items():
        agg = df.groupBy(F.window(ts, size)).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
        parts.append(agg.select(
            F.lit("data_quality_null_rate").alias("metric"), F.lit(source).alias("source"),
            F.inline(F.array(*[F.struct(F.lit(f).alias("field"),
                                        F.col("window.end").alias("ts"),
                                        (F.col(f"_n{i}") / F.col("_rows")).alias("value"))
                               for i, f in enumerate(fields)]))))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_violations(tagged: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Records and contract violations per topic and broker-time window.

    ``tagged`` holds ``topic``, ``processing_time`` (the broker time; event
    time may be unreadable) and ``valid``.
    """
    agg = tagged.groupBy("topic", F.window("processing_time", size)).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("violations"))
    return agg.select(F.lit("data_quality_schema_violations").alias("metric"), "topic",
                      F.col("window.end").alias("ts"), "records", "violations")


def duplicate_rate(events: DataFrame, key: str = "event_id", size: str = "1 hour",
                   source: str = "user_activity") -> DataFrame:
    """Rows minus distinct non-null keys per window, as a share of rows."""
    agg = events.groupBy(F.window("timestamp", size)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
    dups = (F.col("rows") - F.col("distinct_keys")).cast("bigint")
    return agg.select(F.lit("data_quality_duplicate_rate").alias("metric"),
                      F.lit(source).alias("source"), F.col("window.end").alias("ts"),
                      dups.alias("duplicates"), (dups / F.col("rows")).alias("value"))


def freshness_seconds(sources: Mapping[str, DataFrame], as_of: datetime,
                      ts: str = "timestamp") -> DataFrame:
    """Seconds from the newest event at or before ``as_of`` to ``as_of``, per source."""
    parts = []
    for source, df in sources.items():
        agg = df.filter(F.col(ts) <= F.lit(as_of)).agg(F.max(ts).alias("newest"))
        parts.append(agg.select(F.lit(source).alias("source"), "newest",
                                seconds_between(F.col("newest"), F.lit(as_of).cast("timestamp"))
                                .alias("value")))
    return _union(parts)


def range_violations(sources: Mapping[str, tuple[DataFrame, Sequence[tuple[str, float, float]]]],
                     size: str = "1 hour", ts: str = "timestamp") -> DataFrame:
    """Checked values and values outside inclusive ranges, per source, field and window."""
    parts = []
    for source, (df, ranges) in sources.items():
        aggs = []
        for i, (field, lo, hi) in enumerate(ranges):
            r = resolve(df, field)
            x = as_number(r)
            aggs += [F.count(x).alias(f"_c{i}"),
                     F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"_v{i}")]
        agg = df.groupBy(F.window(ts, size)).agg(*aggs)
        parts.append(agg.select(
            F.lit(source).alias("source"),
            F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col("window.end").alias("ts"),
                                        F.col(f"_c{i}").alias("checked"),
                                        F.col(f"_v{i}").alias("violations"))
                               for i, (f, _, _) in enumerate(ranges)]))))
    return _union(parts)


def anomaly_score(sources: Mapping[str, tuple[DataFrame, str]], size: str = "1 hour",
                  ts: str = "timestamp") -> DataFrame:
    """Per window, ``z / (z + 0.75)`` of the largest absolute z-score (0.8 means z > 3).

    Mean and sample deviation are taken over the whole table once (a one-row
    aggregate) and enter the windowed aggregate as constants.
    """
    parts = []
    for source, (df, field) in sources.items():
        x = as_number(resolve(df, field))
        vals = df.select(F.col(ts).alias("_ts"), x.alias("_x")).filter(F.col("_x").isNotNull())
        m, sd = vals.agg(F.avg("_x"), F.stddev_samp("_x")).first()
        z = (F.lit(0.0) if sd is None or sd == 0
             else F.abs(F.col("_x") - F.lit(m)) / F.lit(sd))
        agg = vals.groupBy(F.window("_ts", size)).agg(F.max(z).alias("max_z"))
        parts.append(agg.select(
            F.lit(source).alias("source"), F.lit(field).alias("field"),
            F.col("window.end").alias("ts"), "max_z",
            F.when(F.col("max_z") == 0, F.lit(0.0))
            .otherwise(F.col("max_z") / (F.col("max_z") + 0.75)).alias("value")))
    return _union(parts)


def tolerance_gate(df: DataFrame, columns: Sequence[tuple[str, float | None, float | None]],
                   missing: float = 0.05, out_of_range: float = 0.01, size: str = "1 hour",
                   ts: str = "timestamp") -> DataFrame:
    """Per window and column: missing and out-of-range fractions against tolerances."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for i, (name, lo, hi) in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if lo is not None or hi is not None:
            out = F.lit(False)
            if lo is not None:
                out = out | (c < F.lit(lo))
            if hi is not None:
                out = out | (c > F.lit(hi))
            aggs.append(F.count_if(c.isNotNull() & out).alias(f"_o{i}"))
            oor: Column = F.col(f"_o{i}") / F.col("rows")
        else:
            oor = F.lit(0.0)
        miss = F.col(f"_n{i}") / F.col("rows")
        structs.append(F.struct(F.lit(name).alias("column_name"), miss.alias("missing_fraction"),
                                oor.alias("out_of_range_fraction"),
                                ((miss <= missing) & (oor <= out_of_range)).alias("passed")))
    agg = df.groupBy(F.window(ts, size)).agg(*aggs)
    return agg.select(F.col("window.start").alias("window_start"), "rows",
                      F.inline(F.array(*structs))).select(
        "window_start", "column_name", "rows", "missing_fraction", "out_of_range_fraction",
        "passed")
