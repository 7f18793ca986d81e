"""Stream sources: a broker topic, or stored tables replayed as a stream."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.schemas import ENVELOPE
from eventlens.session import is_single_file, prepare


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``format="kafka"`` subscribes to ``topics`` with the given options (for
    example ``kafka.bootstrap.servers``, ``startingOffsets``); any file format
    replays stored envelopes from ``path`` with the same columns.
    """

    format: str = "parquet"
    path: str | None = None
    topics: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table as a stream of its files.

    A table stored as a single file is read through its folder with a file-name
    filter, since a file source watches folders.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Envelope rows ``(key, value, topic, partition, offset, timestamp)`` of the source."""
    prepare(spark)
    if source.format == "kafka":
        reader = spark.readStream.format("kafka").options(**source.options)
        if source.topics:
            reader = reader.option("subscribe", ",".join(source.topics))
        df = reader.load().select(*ENVELOPE.fieldNames())
    else:
        df = table_stream(spark, source.path, ENVELOPE, source.max_files_per_trigger,
                          source.format)
    if source.topics and source.format != "kafka":
        df = df.filter(F.col("topic").isin(*source.topics))
    return df
