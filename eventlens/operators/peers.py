"""Sensor readings that stand out from those of the same place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.numbering import numbered
from eventlens.session import materialize

MEASURES = ("temperature", "humidity", "pressure")
PEERS = ["measure", "location", "day"]


def peer_medians(values: DataFrame, column: str, name: str) -> DataFrame:
    """The exact median of ``column`` in each group of ``PEERS``, the mean of the two middle values if their number is even.

    A group's values are sorted over as many tasks as they need.
    """
    places = numbered(values.select(*PEERS, column), PEERS, [column], "place", count="n")
    middle = F.col("place").isin(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    return places.where(middle).groupBy(*PEERS).agg(F.avg(column).alias(name))


def peer_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Values further from their group's median (``typical``) than ``threshold`` deviations.

    The deviation is 1.4826 times the median distance from ``typical``, which equals the
    standard deviation of normal data but hardly moves with outliers.  A group is a measure,
    location and UTC day.  Repeated rows count once; rows without a location, and null, NaN
    and infinite values, are left out.  Groups where most values are equal give no row.
    """
    measures = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"readings.{m}").alias("value")) for m in MEASURES)))
    values = readings.where("location is not null").select("sensor_id", "timestamp", "location", measures.alias("m"))
    values = values.select("sensor_id", "timestamp", "location", "m.*").where(F.abs("value") < float("inf")).distinct()
    values = materialize(values.withColumn("day", F.to_date("timestamp")))
    apart = values.join(peer_medians(values, "value", "typical"), PEERS).withColumn("distance", F.abs(F.col("value") - F.col("typical")))
    apart = apart.join(peer_medians(apart, "distance", "spread"), PEERS).where("spread > 0")
    scored = apart.withColumn("score", F.col("distance") / (1.4826 * F.col("spread")))
    return scored.where(F.col("score") > threshold).select("sensor_id", "timestamp", "location", "measure", "value", "typical", "score")
