"""Time parsing, tumbling windows and calendar parts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {
    "second": 1, "seconds": 1, "sec": 1, "s": 1,
    "minute": 60, "minutes": 60, "min": 60, "m": 60,
    "hour": 3600, "hours": 3600, "h": 3600,
    "day": 86400, "days": 86400, "d": 86400,
    "week": 604800, "weeks": 604800, "w": 604800,
}


def interval_seconds(span: str | int | float) -> int:
    """Length of a span such as ``"5 minutes"`` or ``"1 hour"`` in whole seconds."""
    if isinstance(span, (int, float)):
        return int(span)
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", span)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"unsupported span: {span!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


# The last millisecond of the year 9999.
_LAST_MILLIS = 253_402_300_799_999
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s?(Z|[+-]\d{2}:?\d{2})?)?$"


def event_time(text: Column) -> Column:
    """Event time from wire text: a number means epoch milliseconds (up to
    the year 9999), a full ISO-8601 date or date and time is read in the session
    zone (UTC) unless it names its own.  Anything else gives null."""
    millis = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint")).when(
        text.rlike(r"^[0-9]+(\.[0-9]+)?([eE]\+?[0-9]+)?$"), text.try_cast("decimal(38,3)").try_cast("bigint"))
    return F.when(millis <= _LAST_MILLIS, F.timestamp_millis(F.when(millis <= _LAST_MILLIS, millis))).when(
        text.rlike(_ISO_TIME), F.try_to_timestamp(text))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def with_time_parts(df: DataFrame, ts: str = "timestamp", *, hour: bool = True) -> DataFrame:
    """Add ``event_year``, ``event_month``, ``event_day`` (and ``event_hour``)."""
    cols = {
        "event_year": F.year(ts),
        "event_month": F.month(ts),
        "event_day": F.dayofmonth(ts),
    }
    if hour:
        cols["event_hour"] = F.hour(ts)
    return df.withColumns(cols)
