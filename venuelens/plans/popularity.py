"""Jobs over the dump: keyed loads, restaurant tables, sentiment and check-ins.

Every public function takes ``(spark, data_dir, ...)``: ``data_dir`` holds the
input tables as ``<name>.parquet``. Jobs that store tables write them below
``out`` (by default a fresh folder under the session's shared checkpoint
folder) and return what they stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import city_key
from venuelens.operators import analytics, loads, popularity
from venuelens.plans.inputs import Inputs
from venuelens.session import new_run_dir
from venuelens.sources import KeyedTable, write_lines, write_parquet

_CITY_PART = "city_part"
_CITY_PREFIX = "c_"


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_dir(spark, job)


def _store_keyed(spark: SparkSession, df: DataFrame, out: str, name: str,
                 key: list[str]) -> DataFrame:
    table = KeyedTable(spark, out, name, key)
    table.upsert(df)
    return table.read()


# ---------------------------------------------------------------- keyed loads

def load_businesses(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Normalize businesses into the keyed business table."""
    df = Inputs(spark, data_dir).businesses
    return _store_keyed(spark, df, _out(spark, out, "load_businesses"), "business", ["business_id"])


def load_reviews(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate reviews, keep one per (business_id, user_id), store; rejects stored too."""
    root = _out(spark, out, "load_reviews")
    raw = Inputs(spark, data_dir).raw("reviews")
    write_parquet(loads.rejected("review", loads.reviews_checked(raw)), f"{root}/rejects")
    return _store_keyed(spark, loads.load_reviews(raw), root, "review", loads.REVIEW_KEY)


def load_tips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate tips, keep one per (business_id, user_id), store; rejects stored too."""
    root = _out(spark, out, "load_tips")
    raw = Inputs(spark, data_dir).raw("tips")
    write_parquet(loads.rejected("tip", loads.tips_checked(raw)), f"{root}/rejects")
    return _store_keyed(spark, loads.load_tips(raw), root, "tip", loads.TIP_KEY)


def load_checkins(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep one histogram per business, store; null histograms go to rejects."""
    root = _out(spark, out, "load_checkins")
    raw = Inputs(spark, data_dir).raw("checkins")
    write_parquet(loads.rejected("checkin", loads.checkins_checked(raw)), f"{root}/rejects")
    return _store_keyed(spark, loads.load_checkins(raw), root, "checkin", ["business_id"])


def ingest_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rejected dump rows per table and reason; every rejected row is stored in full."""
    inp = Inputs(spark, data_dir)
    path = f"{_out(spark, out, 'ingest_rejects')}/rejects"
    write_parquet(loads.rejected_rows(inp.raw("reviews"), inp.raw("tips"), inp.raw("checkins")), path)
    return loads.reject_counts(spark.read.parquet(path))


# ------------------------------------------------------------- restaurants

def restaurant_filter(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    return popularity.restaurant_filter(Inputs(spark, data_dir).raw("businesses"), exact=exact)


def restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).restaurant_reviews


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.distinct_cities(Inputs(spark, data_dir).restaurants)


def sentiment_counts(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return Inputs(spark, data_dir).sentiment_at(threshold)


def good_bad_reviews(spark: SparkSession, data_dir: str, keep_one_sided: bool = False,
                     out: str | None = None) -> DataFrame:
    """Good/bad counts of restaurants with both kinds; stored as a table."""
    path = f"{_out(spark, out, 'good_bad_reviews')}/good_bad_reviews"
    write_parquet(Inputs(spark, data_dir).good_bad(keep_one_sided), path)
    return spark.read.parquet(path)


def build_restaurant_tables(spark: SparkSession, data_dir: str, out: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """Write the restaurant directory and restaurant reviews; return the directory.

    Writing fails when a target exists unless ``overwrite`` is asked for.
    """
    root = _out(spark, out, "build_restaurant_tables")
    inp = Inputs(spark, data_dir)
    mode = "overwrite" if overwrite else "errorifexists"
    write_parquet(inp.restaurants.select("business_id", "name"), f"{root}/restaurant_data", mode)
    write_parquet(inp.restaurant_reviews, f"{root}/reviewer_data", mode)
    return spark.read.parquet(f"{root}/restaurant_data")


# ----------------------------------------------------------------- check-ins

def explode_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).slots


def checkins_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).daily


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.busiest_days(Inputs(spark, data_dir).daily).select(
        "business_id", "day", "city_key", "count", "rank")


def write_by_city(daily: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store daily check-ins with one folder per city key.

    The folder value is the key behind a fixed prefix, so an empty key gets a
    real folder and reads back unchanged; Spark escapes characters such as
    `/`. Rows are range-partitioned on (city, business) so a large city is
    written by several tasks and each task writes few folders.
    """
    tagged = daily.withColumn(_CITY_PART, F.concat(F.lit(_CITY_PREFIX), F.col("city_key")))
    n = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (tagged.repartitionByRange(n, _CITY_PART, "business_id")
     .write.mode(mode).partitionBy(_CITY_PART).parquet(path))
    return path


def read_city(spark: SparkSession, path: str, city: str) -> DataFrame:
    """One city's stored check-ins; the filter prunes every other folder."""
    key = city_key(F.lit(city))
    return (spark.read.parquet(path)
            .where(F.col(_CITY_PART) == F.concat(F.lit(_CITY_PREFIX), key))
            .drop(_CITY_PART))


def build_popularity_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write good/bad counts and per-city daily check-ins; return the check-ins."""
    root = _out(spark, out, "build_popularity_tables")
    inp = Inputs(spark, data_dir)
    write_parquet(inp.good_bad(), f"{root}/good_bad_reviews")
    write_by_city(inp.daily, f"{root}/city")
    return (spark.read.parquet(f"{root}/city").drop(_CITY_PART)
            .select("business_id", "city_key", "day", "count"))


def city_day_checkins(spark: SparkSession, data_dir: str, city: str = "waterloo", day: int = 0,
                      out: str | None = None) -> DataFrame:
    """Stored check-ins of one city and weekday, reading only that city's folder."""
    path = f"{_out(spark, out, 'city_day_checkins')}/city"
    write_by_city(Inputs(spark, data_dir).daily, path)
    return read_city(spark, path, city).where(F.col("day") == day).select("business_id", "count")


# --------------------------------------------------------------- leaderboards

def city_day_leaderboard(spark: SparkSession, data_dir: str, city: str = "waterloo", day: int = 0,
                         n: int = 20, keep_one_sided: bool = False) -> DataFrame:
    """Busiest restaurants of a city on a weekday, with their review counts."""
    cands = Inputs(spark, data_dir).candidates(keep_one_sided)
    return popularity.city_day_leaderboard(cands, city, day, n)


def format_answer(spark: SparkSession, data_dir: str, city: str = "waterloo", day: int = 0,
                  n: int = 20, keep_one_sided: bool = False, out: str | None = None) -> DataFrame:
    """Leaderboard rows as labeled text lines, saved in rank order."""
    lines = popularity.format_answer(
        city_day_leaderboard(spark, data_dir, city, day, n, keep_one_sided))
    path = f"{_out(spark, out, 'format_answer')}/final_answer"
    write_lines(lines, "line", path, order_by=["rank"], single_file=True)
    return lines


def answer_requests_by_popularity(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Every request answered with its city-day leaderboard (no model)."""
    inp = Inputs(spark, data_dir)
    boards = popularity.leaderboards(inp.candidates(), n)
    return popularity.answer_requests(inp.raw("requests"), boards)


# ------------------------------------------------------------------ summaries

def city_weekday_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.city_weekday_popularity(Inputs(spark, data_dir).daily)


def city_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.city_sentiment_summary(inp.restaurants, inp.review_ratings)


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.category_popularity(inp.businesses, inp.review_ratings)


def top_restaurants_per_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.top_restaurants_per_city(inp.daily, inp.restaurants, k)


def business_star_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.business_star_drift(inp.businesses, inp.review_ratings)


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.monthly_review_trend(inp.review_ratings, inp.restaurants)


def tip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.tip_activity(loads.accepted_tips(inp.raw("tips")), inp.restaurants)


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.reviewer_profiles(inp.raw("reviewers"), inp.review_ratings)


def duplicate_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_review_keys(Inputs(spark, data_dir).accepted_reviews)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.orphan_references(
        inp.raw("businesses", ["business_id"]), inp.raw("reviewers", ["user_id"]),
        inp.raw("reviews", ["business_id", "user_id"]), inp.raw("tips", ["business_id", "user_id"]),
        inp.raw("checkins", ["business_id"]), inp.raw("posts", ["user_id"]))


def restaurant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.restaurant_cards(inp.restaurants, inp.daily, inp.sentiment,
                                      inp.review_ratings, inp.tips)


def approx_distinct_reviewers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.approx_distinct_reviewers_by_city(inp.review_ratings, inp.restaurants)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return analytics.approx_review_length_quantiles(inp.restaurant_reviews, inp.restaurants)


def approx_checkin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_checkin_quantiles(Inputs(spark, data_dir).daily)
