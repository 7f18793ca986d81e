"""Check suites declared as configuration.

A suite is a list of entries ``{"name", "type", "description", ...parameters}``
with types ``null_check``, ``value_range_check`` (or ``range_check``),
``uniqueness_check``, ``schema_check`` and ``anomaly_check`` (method ``zscore``
or ``iqr``; also written ``zscore_check``, ``iqr_check``).  Ranges are a map
``ranges`` of ``[min, max]`` or a list ``column_ranges`` of ``{column, min, max}``;
a schema is ``expected`` or ``expected_schema``.  An unknown type or method is rejected when the suite is built, not skipped.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from eventlens.operators.alerts import Channel
from eventlens.operators.quality.checks import (
    Check,
    IqrCheck,
    NullCheck,
    RangeCheck,
    SchemaCheck,
    UniquenessCheck,
    ZScoreCheck,
)

# The shipped activity schema: eleven top-level scalar fields and their type families.
ACTIVITY_SCHEMA = {
    "event_id": "string", "user_id": "string", "session_id": "string", "timestamp": "datetime",
    "event_type": "string", "page_url": "string", "referrer_url": "string",
    "product_id": "string", "product_category": "string", "product_price": "float",
    "quantity": "int",
}

# The shipped suites, one per source.
ACTIVITY_SUITE: list[dict[str, Any]] = [
    {"name": "user_activity_nulls", "type": "null_check", "threshold": 0.0,
     "description": "Required activity fields are never null",
     "columns": ["event_id", "user_id", "session_id", "timestamp", "event_type", "page_url"]},
    {"name": "user_activity_optional_nulls", "type": "null_check", "threshold": 0.3,
     "description": "Optional activity fields are mostly filled",
     "columns": ["referrer_url", "product_id", "product_category", "product_price"]},
    {"name": "user_activity_unique_ids", "type": "uniqueness_check", "columns": ["event_id"],
     "description": "Event IDs are unique"},
    {"name": "user_activity_event_type_values", "type": "value_range_check",
     "description": "Prices and quantities are in range",
     "ranges": {"product_price": [0.01, 10000], "quantity": [1, 100]}},
    {"name": "user_activity_schema", "type": "schema_check", "expected": ACTIVITY_SCHEMA,
     "description": "Activity columns and types"},
    {"name": "user_activity_price_anomalies", "type": "anomaly_check", "method": "zscore",
     "column": "product_price", "threshold": 3.0, "description": "Price outliers by z-score"},
]

SENSOR_SUITE: list[dict[str, Any]] = [
    {"name": "iot_sensor_nulls", "type": "null_check", "threshold": 0.0,
     "description": "Required sensor fields are never null",
     "columns": ["sensor_id", "timestamp", "location", "readings"]},
    {"name": "iot_sensor_temperature_range", "type": "value_range_check",
     "description": "Readings are physically plausible",
     "ranges": {"readings.temperature": [-40, 100], "readings.humidity": [0, 100],
                "readings.pressure": [950, 1050], "readings.battery_level": [0, 100]}},
    {"name": "iot_sensor_temperature_anomalies", "type": "anomaly_check", "method": "iqr",
     "column": "readings.temperature", "threshold": 1.5,
     "description": "Temperature outliers by interquartile fences"},
]

TRANSACTION_SUITE: list[dict[str, Any]] = [
    {"name": "transaction_nulls", "type": "null_check", "threshold": 0.0,
     "description": "Required transaction fields are never null",
     "columns": ["transaction_id", "user_id", "timestamp", "product_id", "amount",
                 "payment_method"]},
    {"name": "transaction_unique_ids", "type": "uniqueness_check", "columns": ["transaction_id"],
     "description": "Transaction IDs are unique"},
    {"name": "transaction_amount_range", "type": "value_range_check",
     "description": "Amounts and quantities are in range",
     "ranges": {"amount": [0.01, 10000], "quantity": [1, 100]}},
    {"name": "transaction_amount_anomalies", "type": "anomaly_check", "method": "zscore",
     "column": "amount", "threshold": 3.0, "description": "Amount outliers by z-score"},
]


def build_check(entry: Mapping[str, Any]) -> Check:
    kind = entry.get("type")
    name = entry["name"]
    desc = entry.get("description", "")
    if kind == "null_check":
        return NullCheck(name, list(entry["columns"]), float(entry.get("threshold", 0.0)), desc)
    if kind == "zscore_check":
        return ZScoreCheck(name, entry["column"], float(entry.get("threshold", 3.0)), desc)
    if kind in ("iqr_check", "approx_iqr_check"):
        return IqrCheck(name, entry["column"], float(entry.get("threshold", 3.0)),
                        approx=kind == "approx_iqr_check", description=desc)
    if kind in ("value_range_check", "range_check"):
        if "column_ranges" in entry:
            ranges = [(r["column"], r.get("min"), r.get("max")) for r in entry["column_ranges"]]
        else:
            ranges = [(c, lo_hi[0], lo_hi[1]) for c, lo_hi in entry["ranges"].items()]
        return RangeCheck(name, ranges, desc)
    if kind == "uniqueness_check":
        return UniquenessCheck(name, list(entry["columns"]),
                               bool(entry.get("should_be_unique", True)), desc)
    if kind == "schema_check":
        expected = entry["expected_schema"] if "expected_schema" in entry else entry["expected"]
        return SchemaCheck(name, dict(expected), desc)
    if kind == "anomaly_check":
        method = entry.get("method", "zscore")
        t = float(entry.get("threshold", 3.0))
        if method == "zscore":
            return ZScoreCheck(name, entry["column"], t, desc)
        if method in ("iqr", "approx_iqr"):
            return IqrCheck(name, entry["column"], t, approx=method == "approx_iqr",
                            description=desc)
        raise ValueError(f"unknown anomaly method {method!r} in check {name!r}")
    raise ValueError(f"unknown check type {kind!r} in check {name!r}")


def build_suite(entries: Sequence[Mapping[str, Any]]) -> list[Check]:
    return [build_check(e) for e in entries]


def _read_config(path: str) -> Any:
    """A JSON (or, when PyYAML is installed, YAML) file."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if path.endswith((".yaml", ".yml")):
        import yaml  # optional dependency

        return yaml.safe_load(text)
    return json.loads(text)


def load_suite(path: str) -> list[Check]:
    """Build the suite that a configuration file lists, at its top or under ``checks``."""
    data = _read_config(path)
    return build_suite(data["checks"] if isinstance(data, dict) else data)


def load_channels(path: str) -> list[Channel]:
    """The alert channels of a configuration file."""
    return channels_of(_read_config(path))


def channels_of(config: Mapping[str, Any]) -> list[Channel]:
    """The alert channels under ``alerting`` in a configuration.

    Each has ``enabled``, ``threshold`` and where it sends to: ``recipients``, or a
    ``channel`` behind a ``webhook``.
    """
    found = []
    for name, entry in config.get("alerting", {}).items():
        to = ",".join(entry.get("recipients") or []) or entry.get("channel") or entry.get("webhook")
        found.append(Channel(name, bool(entry.get("enabled", False)), entry.get("threshold"), to))
    return found


SUITES = {
    "user_activity": ACTIVITY_SUITE,
    "iot_sensors": SENSOR_SUITE,
    "transactions": TRANSACTION_SUITE,
}

#: All shipped checks and alert channels, in the form of a configuration file.
SHIPPED_CONFIG = {
    "checks": [*ACTIVITY_SUITE, *SENSOR_SUITE, *TRANSACTION_SUITE],
    "alerting": {
        "email": {"enabled": True, "threshold": 0.8, "recipients": ["data-alerts@example.com"]},
        "slack": {"enabled": True, "threshold": 0.9, "channel": "#data-quality-alerts"},
    },
}
