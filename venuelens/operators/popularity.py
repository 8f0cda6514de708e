"""Restaurants, review sentiment, daily check-ins and leaderboards.

All joins here are equi-joins on ``business_id``. The optimizer and adaptive
execution pick the strategy at run time: the restaurant dimension is broadcast
only when its measured size is under the broadcast threshold, otherwise both
sides shuffle on the key. Jobs that count reviews aggregate them by business before
that join, so a business with a large share of the reviews meets it as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions import city_key, is_restaurant, slot_day, slot_hour
from venuelens.operators.indexing import global_row_number


def restaurant_filter(businesses: DataFrame, category: str = "Restaurants",
                      exact: bool = False) -> DataFrame:
    """Restaurants with their normalized city key."""
    return (businesses.where(is_restaurant(F.col("categories"), category, exact))
            .select("business_id", "name", "city", city_key(F.col("city")).alias("city_key"),
                    "categories"))


def restaurant_reviews(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Keyed reviews of restaurants; the restaurant side adds no columns (semi join)."""
    return (reviews.join(restaurants.select("business_id"), "business_id", "left_semi")
            .select("business_id", "user_id", "text", "stars"))


def distinct_cities(restaurants: DataFrame) -> DataFrame:
    return restaurants.groupBy("city_key").agg(F.count(F.lit(1)).alias("restaurants"))


def sentiment_counts(rest_reviews: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Good (stars >= threshold) and bad review counts in one aggregate."""
    good = F.col("stars") >= threshold
    return rest_reviews.groupBy("business_id").agg(
        F.count_if(good).alias("good_count"), F.count_if(~good).alias("bad_count"))


def good_bad_reviews(counts: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Restaurants with both kinds of reviews, unless ``keep_one_sided``."""
    if keep_one_sided:
        return counts
    return counts.where((F.col("good_count") > 0) & (F.col("bad_count") > 0))


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """One row per business, hour and weekday over valid slot keys, summed."""
    entries = checkins.select("business_id", F.explode("checkin_info").alias("slot", "n"))
    valid = entries.select("business_id", slot_hour(F.col("slot")).alias("hour"),
                           slot_day(F.col("slot")).alias("day"), "n")
    valid = valid.where(F.col("hour").isNotNull() & F.col("day").isNotNull())
    return valid.groupBy("business_id", "hour", "day").agg(F.sum("n").alias("count"))


def checkins_by_day(slots: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurant check-ins per weekday, tagged with the city key.

    The hour is summed away before the join, so at most seven rows per
    restaurant meet the dimension.
    """
    daily = slots.groupBy("business_id", "day").agg(F.sum("count").alias("count"))
    return (daily.join(restaurants.select("business_id", "city_key"), "business_id")
            .select("business_id", "city_key", "day", "count"))


def busiest_days(daily: DataFrame) -> DataFrame:
    """Every restaurant-day ranked by count desc, business_id, day.

    The rank comes from a distributed, range-partitioned sort with
    per-partition offsets, not from a window over one partition.
    """
    order = [F.col("count").desc(), F.col("business_id").asc(), F.col("day").asc()]
    return global_row_number(daily, order, "rank")


def leaderboard_candidates(daily: DataFrame, good_bad: DataFrame,
                           restaurants: DataFrame) -> DataFrame:
    """Restaurant-days with check-ins and a good/bad row, with the name."""
    return (daily.join(good_bad, "business_id")
            .join(restaurants.select("business_id", "name"), "business_id")
            .select("city_key", "day", "business_id", "name",
                    F.col("count").alias("checkins"), "good_count", "bad_count"))


def leaderboard_order() -> list:
    """Check-ins desc, good count desc, bad count asc, business_id asc."""
    return [F.desc("checkins"), F.desc("good_count"), F.asc("bad_count"), F.asc("business_id")]


def rank_within(df: DataFrame, partition_cols: list[str], n: int | None,
                order=None) -> DataFrame:
    """``rank`` from 1 within each partition, keeping the first ``n``.

    With a limit Spark plans a ``WindowGroupLimit`` that keeps only the top
    ``n`` rows per group before the shuffle, so a hot group never reaches
    the final window whole.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*(order or leaderboard_order()))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n) if n is not None else ranked


LEADERBOARD_COLUMNS = ["rank", "business_id", "name", "checkins", "good_count", "bad_count"]


def city_day_leaderboard(candidates: DataFrame, city: str, day: int, n: int = 20) -> DataFrame:
    """The first ``n`` restaurants of one city and weekday."""
    one = candidates.where((F.col("city_key") == city_key(F.lit(city))) & (F.col("day") == day))
    return rank_within(one, [], n).select(*LEADERBOARD_COLUMNS)


def leaderboards(candidates: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` restaurants of every (city_key, day)."""
    return rank_within(candidates, ["city_key", "day"], n)


def answer_requests(requests: DataFrame, boards: DataFrame) -> DataFrame:
    """Each request joined to its city-day leaderboard."""
    asks = (requests.where(F.col("day").between(0, 6))
            .select("request_id", city_key(F.col("city")).alias("city_key"), "day"))
    return (asks.join(boards, ["city_key", "day"])
            .select("request_id", *LEADERBOARD_COLUMNS))


def format_answer(board: DataFrame) -> DataFrame:
    """One labeled text line per leaderboard row."""
    line = F.concat(
        F.lit("name ="), F.col("name"),
        F.lit(", no of checkin ="), F.col("checkins").cast("string"),
        F.lit(",  no of good review ="), F.col("good_count").cast("string"),
        F.lit(", no of bad review ="), F.col("bad_count").cast("string"))
    return board.select("rank", line.alias("line"))
