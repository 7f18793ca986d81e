"""Projection helpers for nested records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select nested fields under their leaf names; ``"s.*"`` expands a whole struct."""
    cols: list[Column | str] = []
    for p in paths:
        cols.append(p if p.endswith(".*") else F.col(p).alias(p.rsplit(".", 1)[-1]))
    return df.select(*cols)


def where_present(df: DataFrame, column: str) -> DataFrame:
    """Rows that carry a value in ``column`` (a product, a country, ...)."""
    return df.filter(F.col(column).isNotNull())
