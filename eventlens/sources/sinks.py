"""Writing results: appends, idempotent batch writes and keyed upserts.

Plain Parquet has no transactions, so an upsert never overwrites files.  A keyed table is
dealt into ``PARTS`` by a hash of its keys.  An upsert writes the parts that its keys fall
into anew, each to a new folder, and then names these folders in ``_commits``; readers take
the newest folder of each part.  A failed write leaves folders that nobody reads.  One
writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ingest import dedupe_latest
from eventlens.session import make_dir, materialize


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (),
           fmt: str = "parquet") -> None:
    """Append rows to a (possibly partitioned) table."""
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` the table doesn't hold yet, so that a rerun adds nothing."""
    make_dir(df.sparkSession, path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*keys)
    append(df.join(stored, list(keys), "left_anti").select(df.columns), path)


def append_stamped(df: DataFrame, path: str, created_at: datetime, keys: Sequence[str] = ()) -> None:
    """Append result rows stamped with ``created_at``, unless the table has rows of that time and ``keys``."""
    append_new(df.withColumn("created_at", F.lit(created_at).cast("timestamp")), path, ["created_at", *keys])


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a previous attempt,
    so a retried batch never leaves duplicates."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows that ``write_batch`` stored, of each key only that of the newest batch."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id").cast("long")).alias("row"))
    return newest.select("row.*")


#: Parts of a keyed table.
PARTS = 32


def _folders(spark: SparkSession, path: str) -> list[Row]:
    """The newest ``version``, ``folder`` and ``schema`` of each part; ``folder`` is null for an empty one."""
    try:
        commits = spark.read.parquet(f"{path}/_commits")
    except AnalysisException:
        return []
    return commits.groupBy("part").agg(F.max_by(F.struct("version", "folder", "schema"), "version").alias("c")).select("part", "c.*").collect()


def _read(spark: SparkSession, parts: list[Row]) -> DataFrame | None:
    if not parts:
        return None
    schema = max(parts, key=lambda r: r.version).schema
    folders = [r.folder for r in parts if r.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """A keyed table as it is now, or None before the first write."""
    return _read(spark, _folders(spark, path))


def _write_parts(df: DataFrame, path: str, keys: Sequence[str], parts: Sequence[int], version: int) -> int:
    spark, schema = df.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    folder = f"{path}/{uuid.uuid4().hex}"
    df.withColumn("part", _part(keys)).write.partitionBy("part").parquet(folder)
    filled = {r.part for r in spark.read.schema("part int").parquet(folder).distinct().collect()}
    rows = [(version, p, f"{folder}/part={p}" if p in filled else None, schema) for p in parts]
    spark.createDataFrame(rows, "version int, part int, folder string, schema string").coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    return version


def _part(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


def write_version(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Replace a whole keyed table by ``df``; returns the number of the write."""
    version = max((r.version for r in _folders(spark, path)), default=0) + 1
    return _write_parts(df, path, keys, range(PARTS), version)


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           order: str | None = None) -> int:
    """Replace rows with matching keys and insert the rest; returns the number of the write.

    Within ``updates`` the row with the greatest ``order`` wins per key.  Only the parts of
    the table that hold such keys are read and written.  Re-applying the same updates yields
    the same table.
    """
    latest = materialize(dedupe_latest(updates, keys, order) if order else updates)
    touched = sorted(r.part for r in latest.select(_part(keys).alias("part")).distinct().collect())
    parts = _folders(spark, path)
    version = max((r.version for r in parts), default=0)
    if not touched and parts:
        return version
    merged, current = latest, _read(spark, [r for r in parts if r.part in touched])
    if current is not None:
        replaced = latest.select(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)))
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)))
        merged = current.join(replaced, same, "left_anti").unionByName(latest)
    return _write_parts(merged, path, keys, touched or range(PARTS), version + 1)
