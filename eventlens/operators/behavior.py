"""What users do after looking at a product: conversion funnels and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.numbering import numbered
from eventlens.session import materialize


def first_after(events: DataFrame, since: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key of ``since`` the earliest ``timestamp`` of ``events`` after its ``since``, if there is one.

    Events are first reduced to the earliest of each key and hour.  Only those in the hour
    of ``since`` itself are compared one by one, so a busy key's events never meet in one task.
    """
    hour = lambda c: F.date_trunc("hour", c)
    start = since.select(*keys, "since", hour("since").alias("hour"))
    hourly = events.groupBy(*keys, hour("timestamp").alias("at_hour")).agg(F.min("timestamp").alias("timestamp"))
    later = start.join(hourly, list(keys)).where("at_hour > hour").select(*keys, "timestamp")
    same = start.join(events.withColumn("hour", hour("timestamp")), [*keys, "hour"]).where("timestamp > since").select(*keys, "timestamp")
    return later.union(same).groupBy(*keys).agg(F.min("timestamp").alias("timestamp"))


def conversion_funnel(activity: DataFrame) -> DataFrame:
    """Users who view a category, later fill a cart in it, and then buy, by category and day of the first view.

    Each step must come after the one before, at any distance in time.  A user counts once
    per category.  Event types match exactly; rows without user or category don't count.
    """
    keys = ["user_id", "product_category"]
    rows = activity.where("user_id is not null and product_category is not null")
    of = lambda kind: rows.where(F.col("event_type") == kind).select(*keys, "timestamp")
    viewed = materialize(of("view").groupBy(*keys).agg(F.min("timestamp").alias("since")))
    carted = first_after(of("add_to_cart"), viewed, keys).withColumnRenamed("timestamp", "carted_at")
    bought = of("purchase").groupBy(*keys).agg(F.max("timestamp").alias("bought_at"))
    steps = viewed.join(carted, keys, "left").join(bought, keys, "left")
    return steps.groupBy("product_category", F.to_date("since").alias("view_date")).agg(
        F.count("*").alias("viewers"), F.count("carted_at").alias("carted"), F.count_if(F.col("bought_at") > F.col("carted_at")).alias("bought")
    )


def product_recommendations(activity: DataFrame, most: int = 10, basket: int = 200) -> DataFrame:
    """For each product the ``most`` others whose users overlap most with its own.

    ``similarity`` is the share of users of either product who belong to both.  A user's
    products are dealt into baskets of up to ``basket``, and each two baskets are compared on
    their own, so that a very active user's pairs spread over many tasks; equal pairs are
    counted before they are exchanged.
    """
    members = activity.where("user_id is not null and product_id is not null").select("user_id", "product_id").distinct()
    members = numbered(members, ["user_id"], ["product_id"], count="products")
    users = materialize(members.groupBy("product_id").agg(F.count("*").alias("users")))

    part = F.expr(f"cast(number div {basket} as int)")
    baskets = members.groupBy("user_id", part.alias("part")).agg(F.sort_array(F.collect_list("product_id")).alias("items"), F.max("products").alias("products"))
    baskets = materialize(baskets)
    last = F.expr(f"cast((products - 1) div {basket} as int)")
    meet = baskets.select("user_id", "items", F.col("part").alias("first"), F.explode(F.sequence("part", last)).alias("part"))
    meet = meet.join(baskets.select("user_id", "part", F.col("items").alias("others")), ["user_id", "part"])
    # baskets follow the order of products, so each pair comes up once, the smaller id first
    pairs = meet.select("others", F.explode("items").alias("a")).select("a", F.explode("others").alias("b")).where("a < b")
    common = pairs.groupBy("a", "b").agg(F.count("*").alias("common_users"))

    sized = common.join(users.select(F.col("product_id").alias("a"), F.col("users").alias("users_a")), "a")
    sized = sized.join(users.select(F.col("product_id").alias("b"), F.col("users").alias("users_b")), "b")
    share = F.col("common_users") / (F.col("users_a") + F.col("users_b") - F.col("common_users"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("recommended_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("recommended_id")))
    ways = sized.select("common_users", share.alias("similarity"), F.inline(both))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "recommended_id")
    ranked = ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("product_id", "rank", "recommended_id", "common_users", "similarity")
