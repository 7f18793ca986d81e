"""Column-level helpers built only from Spark's built-in expressions."""

from eventlens.functions.columns import project_nested, where_present
from eventlens.functions.labels import label_value, labels_json
from eventlens.functions.time import event_time, interval_seconds, seconds_between, with_time_parts

__all__ = [
    "event_time",
    "interval_seconds",
    "label_value",
    "labels_json",
    "project_nested",
    "seconds_between",
    "where_present",
    "with_time_parts",
]
