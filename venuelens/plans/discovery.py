"""Jobs that suggest other restaurants: close by, liked by the same people, named alike, trending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import city_key, is_restaurant
from venuelens.operators import also_liked, analytics, matching, nearby
from venuelens.plans.inputs import Inputs
from venuelens.session import ensure_context_checkpoint_dir


def nearby_restaurants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` nearest other restaurants around each restaurant, whatever their city."""
    ensure_context_checkpoint_dir(spark)
    places = Inputs(spark, data_dir).raw("businesses").where(is_restaurant(F.col("categories")))
    names = places.select(F.col("business_id").alias("neighbor_id"), "name")
    return nearby.nearest_places(places, n).join(names, "neighbor_id").select(
        "business_id", "rank", "neighbor_id", "name", "distance_m")


def also_liked_restaurants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` restaurants most liked by the people who like a restaurant (three stars or more)."""
    inp = Inputs(spark, data_dir)
    likes = inp.restaurant_ratings.where(F.col("stars") >= 3).select("business_id", "user_id")
    names = inp.restaurants.select(F.col("business_id").alias("similar_id"), "name")
    return also_liked.also_liked(likes, n).join(names, "similar_id").select(
        "business_id", "rank", "similar_id", "name", "common", "similarity")


def restaurant_similar_names(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Chains and nearly equal names of each city, new openings included."""
    inp = Inputs(spark, data_dir)
    openings = inp.raw("openings", ["name", "city", "categories"]).where(is_restaurant(F.col("categories"))).select(
        "name", city_key(F.col("city")).alias("city_key"))
    return matching.similar_names(inp.restaurants.select("name", "city_key").unionByName(openings), max_distance)


def restaurant_trending(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each city's ``n`` restaurants whose check-ins or reviews grow fastest."""
    inp = Inputs(spark, data_dir)
    visits = inp.raw("visits").dropDuplicates(["visit_id"]).select(
        "business_id", F.lit("checkins").alias("measure"), F.trunc("checked_in_at", "month").alias("month"))
    reviews = inp.review_ratings.select("business_id", F.lit("reviews").alias("measure"), F.trunc("date", "month").alias("month"))
    monthly = visits.unionByName(reviews).groupBy("business_id", "measure", "month").agg(F.count(F.lit(1)).alias("rows"))
    return analytics.trending(monthly, inp.restaurants, n)
