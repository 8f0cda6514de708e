"""Lazily built, shared inputs of the jobs over one data folder.

``Inputs`` only composes DataFrames; nothing runs until a job acts on them.
Each derived frame is built once per ``Inputs`` so a job that needs the same
frame twice gets the same plan, which lets Spark reuse exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import loads, popularity
from venuelens.sources import read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def raw(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @cached_property
    def businesses(self) -> DataFrame:
        return loads.load_businesses(self.raw("businesses"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The keyed review table."""
        return loads.load_reviews(self.raw("reviews"))

    @cached_property
    def review_ratings(self) -> DataFrame:
        """The keyed reviews without text (business_id, user_id, stars, date)."""
        return loads.load_review_ratings(self.raw("reviews"))

    @cached_property
    def restaurant_ratings(self) -> DataFrame:
        """Keyed restaurant reviews without text, for jobs that only count stars."""
        return self.review_ratings.join(self.restaurants.select("business_id"), "business_id",
                                        "left_semi")

    @cached_property
    def accepted_reviews(self) -> DataFrame:
        return loads.accepted_reviews(self.raw("reviews"))

    @cached_property
    def tips(self) -> DataFrame:
        return loads.load_tips(self.raw("tips"))

    @cached_property
    def checkins(self) -> DataFrame:
        return loads.load_checkins(self.raw("checkins"))

    @cached_property
    def restaurants(self) -> DataFrame:
        return popularity.restaurant_filter(self.raw("businesses"))

    @cached_property
    def restaurant_reviews(self) -> DataFrame:
        return popularity.restaurant_reviews(self.reviews, self.restaurants)

    @cached_property
    def sentiment(self) -> DataFrame:
        return self.sentiment_at()

    def sentiment_at(self, threshold: float = 3.0) -> DataFrame:
        """Good and bad counts, taken before the join so that a hot business sends one row per task."""
        # An inner join, as the optimizer would move a semi join below the counting.
        return popularity.sentiment_counts(self.review_ratings, threshold).join(
            self.restaurants.select("business_id").distinct(), "business_id")

    def good_bad(self, keep_one_sided: bool = False) -> DataFrame:
        return popularity.good_bad_reviews(self.sentiment, keep_one_sided)

    @cached_property
    def slots(self) -> DataFrame:
        return popularity.explode_checkins(self.checkins)

    @cached_property
    def daily(self) -> DataFrame:
        return popularity.checkins_by_day(self.slots, self.restaurants)

    def candidates(self, keep_one_sided: bool = False) -> DataFrame:
        return popularity.leaderboard_candidates(self.daily, self.good_bad(keep_one_sided),
                                                 self.restaurants)
