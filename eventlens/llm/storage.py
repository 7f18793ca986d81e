"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it from there.

    Cuts lineage like a checkpoint, in a compressed and column-pruned form.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
