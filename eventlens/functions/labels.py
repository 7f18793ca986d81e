"""Label sets of metric series.

Maps cannot be compared or used as grouping keys, and the same series may store
its label entries in any order.  A series is therefore keyed by the metric name
and the labels as compact JSON text with keys sorted ascending.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_json(labels: Column) -> Column:
    """Labels as compact JSON text, keys sorted ascending."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


def label_value(labels: Column, name: str) -> Column:
    """A label's value, with a missing label read as the empty string."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))
