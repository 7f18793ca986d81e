"""Segments of users who behave alike, by how recently, how often and how much they buy."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import seconds_between
from eventlens.session import materialize

FEATURES = ("recency_days", "purchases", "spend")


def user_features(activity: DataFrame) -> DataFrame:
    """Per user: days since the last event before the newest of all, distinct purchases, and their value.

    A purchase that was delivered repeatedly counts once, at its greatest quantity times price.
    """
    newest = F.lit(activity.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    rows = activity.where("user_id is not null")
    value = (F.col("quantity") * F.col("product_price")).cast("decimal(38,2)")
    sales = rows.where("event_type = 'purchase'").groupBy("user_id", "event_id").agg(F.coalesce(F.max(value), F.lit(0)).alias("value"))
    sales = sales.groupBy("user_id").agg(F.count("event_id").alias("purchases"), F.sum("value").alias("spend"))
    users = rows.groupBy("user_id").agg((seconds_between(F.max("timestamp"), newest) / 86_400).alias("recency_days"))
    return users.join(sales, "user_id", "left").select(
        "user_id", "recency_days", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend")
    )


@dataclass
class Segments:
    """Segment centres in scaled features, and the mean and deviation of each feature that scale it."""

    centres: list[list[float]]
    means: list[float]
    deviations: list[float]

    def scaled(self) -> Column:
        """A user's features as deviations from the mean; 0 for one that doesn't vary."""
        return F.array(*((F.col(f).cast("double") - m) / d if d else F.lit(0.0) for f, m, d in zip(FEATURES, self.means, self.deviations)))

    def distances(self, point: str) -> list[Column]:
        part = lambda i, x: (F.get(F.col(point), F.lit(i)) - x) * (F.get(F.col(point), F.lit(i)) - x)
        return [part(0, c[0]) + part(1, c[1]) + part(2, c[2]) for c in self.centres]

    def nearest(self, point: str) -> Column:
        """The segment with the nearest centre, the first of equally near ones."""
        ranked = [F.struct(d.alias("distance"), F.lit(i).alias("segment")) for i, d in enumerate(self.distances(point))]
        return (F.least(*ranked) if len(ranked) > 1 else ranked[0])["segment"]

    def assign(self, users: DataFrame) -> DataFrame:
        """``segment`` and its ``centre`` for users with all ``FEATURES``, new ones too."""
        rows = users.withColumn("point", self.scaled())
        rows = rows.withColumn("segment", self.nearest("point")).drop("point")
        centres = F.array(*(F.array(*map(F.lit, c)) for c in self.centres))
        return rows.withColumn("centre", F.get(centres, F.col("segment")))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, c, self.means, self.deviations) for i, c in enumerate(self.centres)]
        spark.createDataFrame(rows, "segment int, centre array<double>, means array<double>, deviations array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Segments:
        rows = spark.read.parquet(path).orderBy("segment").collect()
        return Segments([list(r.centre) for r in rows], list(rows[0].means), list(rows[0].deviations))


def fit_segments(users: DataFrame, count: int = 4, precision: float = 1e-3) -> Segments | None:
    """Centres of ``count`` segments, fewer only if there are fewer different users; None without users.

    Starts from Spark's k-means and moves each centre to the mean of its users until none
    moves by more than ``precision``.  A segment left without users begins anew at the user
    farthest from all centres.
    """
    stats = users.agg(*(f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in FEATURES)).first()
    if stats[0] is None:
        return None
    found = Segments([], list(stats[:3]), list(stats[3:]))
    points = materialize(users.select(found.scaled().alias("point")))
    start = KMeans(k=count, seed=7, featuresCol="features", solver="row").fit(points.select(array_to_vector("point").alias("features")))
    found.centres = [list(map(float, c)) for c in start.clusterCenters()]
    while True:
        means = [F.avg(F.get("point", F.lit(i))) for i in range(len(FEATURES))]
        means = {r[0]: list(r[1:]) for r in points.groupBy(found.nearest("point")).agg(*means).collect()}
        moved = max(math.dist(c, means.get(i, c)) for i, c in enumerate(found.centres))
        full = len(means) == count
        found.centres = [means[i] for i in sorted(means)]
        if not full:
            gap = F.least(*found.distances("point")) if len(means) > 1 else found.distances("point")[0]
            far = points.agg(F.max(F.struct(gap.alias("gap"), "point"))).first()[0]
            if far.gap <= 1e-18:  # no further different user
                return found
            found.centres.append(list(far.point))
        elif moved <= precision:
            return found
