"""Validation and keyed normalization of the four dump tables.

Each ``*_checked`` function adds a ``reason`` column naming the first failing
check (null when the row is accepted). The ``load_*`` functions keep one row
per key. Keys are settled with a grouped ``max`` over an ordering struct rather
than a window, so the work is a partial (map-side) aggregate followed by one
shuffle on the key; rows are only sorted within partitions by the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import categories_text, parse_ymd, strip_newlines, trim_space

REVIEW_KEY = ["business_id", "user_id"]
TIP_KEY = ["business_id", "user_id"]


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def _dated_checks(df: DataFrame, required: list[str]) -> list[tuple[str, Column]]:
    checks = [(f"missing_{c}", F.col(c).isNull()) for c in required]
    checks.append(("missing_date", F.col("date").isNull()))
    checks.append(("bad_date", parse_ymd(F.col("date")).isNull()))
    return checks


def reviews_checked(reviews: DataFrame) -> DataFrame:
    """Reviews with ``reason``: first of missing ids, stars, text, date, bad_date."""
    checks = _dated_checks(reviews, ["business_id", "user_id", "stars", "text"])
    return reviews.withColumn("reason", _first_failure(checks))


def tips_checked(tips: DataFrame) -> DataFrame:
    """Tips with ``reason``: first of missing ids, text, likes, date, bad_date."""
    checks = _dated_checks(tips, ["business_id", "user_id", "text", "likes"])
    return tips.withColumn("reason", _first_failure(checks))


def checkins_checked(checkins: DataFrame) -> DataFrame:
    checks = [("missing_checkin_info", F.col("checkin_info").isNull())]
    return checkins.withColumn("reason", _first_failure(checks))


def normalize_reviews(accepted: DataFrame) -> DataFrame:
    """Accepted review rows with line feeds deleted and the date parsed."""
    return accepted.select(
        "review_id", "business_id", "user_id", "stars",
        strip_newlines(F.col("text")).alias("text"),
        parse_ymd(F.col("date")).alias("date"))


def normalize_tips(accepted: DataFrame) -> DataFrame:
    """Accepted tip rows: text trimmed of Unicode space, then line feeds deleted."""
    return accepted.select(
        "business_id", "user_id",
        strip_newlines(trim_space(F.col("text"))).alias("text"),
        "likes", parse_ymd(F.col("date")).alias("date"))


def accepted_reviews(reviews: DataFrame) -> DataFrame:
    """Normalized reviews that pass validation, before one row per key is kept."""
    return normalize_reviews(reviews_checked(reviews).where(F.col("reason").isNull()))


def accepted_tips(tips: DataFrame) -> DataFrame:
    return normalize_tips(tips_checked(tips).where(F.col("reason").isNull()))


def keep_latest_review(normalized: DataFrame) -> DataFrame:
    """One review per (business_id, user_id): latest date, then stars, then text."""
    best = F.max(F.struct("date", "stars", "text")).alias("w")
    return (normalized.groupBy(*REVIEW_KEY).agg(best)
            .select(*REVIEW_KEY, "w.stars", "w.text", "w.date"))


def keep_latest_rating(normalized: DataFrame) -> DataFrame:
    """The kept review's stars and date per key, without carrying the text.

    The keyed load breaks ties on text only between rows with equal date and
    stars, so the greatest (date, stars) gives exactly the kept review's stars
    and date. Jobs that never read the text use this and shuffle no text.
    """
    best = F.max(F.struct("date", "stars")).alias("w")
    return (normalized.groupBy(*REVIEW_KEY).agg(best)
            .select(*REVIEW_KEY, "w.stars", "w.date"))


def keep_latest_tip(normalized: DataFrame) -> DataFrame:
    """One tip per (business_id, user_id): latest date, then likes, then text."""
    best = F.max(F.struct("date", "likes", "text")).alias("w")
    return (normalized.groupBy(*TIP_KEY).agg(best)
            .select(*TIP_KEY, "w.text", "w.likes", "w.date"))


def load_reviews(reviews: DataFrame) -> DataFrame:
    """The keyed review table: business_id, user_id, stars, text, date."""
    return keep_latest_review(accepted_reviews(reviews))


def load_review_ratings(reviews: DataFrame) -> DataFrame:
    """The keyed review table's business_id, user_id, stars and date only."""
    return keep_latest_rating(accepted_reviews(reviews).drop("review_id", "text"))


def load_tips(tips: DataFrame) -> DataFrame:
    """The keyed tip table: business_id, user_id, text, likes, date."""
    return keep_latest_tip(accepted_tips(tips))


def checkin_rank(info: Column) -> Column:
    """Ordering of competing histograms: total, then entries, then sorted entries."""
    total = F.aggregate(F.map_values(info), F.lit(0).cast("bigint"),
                        lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")))
    return F.struct(total.alias("total"), F.size(info).alias("entries"),
                    F.array_sort(F.map_entries(info)).alias("sorted"))


def load_checkins(checkins: DataFrame) -> DataFrame:
    """One histogram per business; null histograms are rejected, empty ones kept."""
    accepted = checkins_checked(checkins).where(F.col("reason").isNull())
    return (accepted.groupBy("business_id")
            .agg(F.max_by("checkin_info", checkin_rank(F.col("checkin_info"))).alias("checkin_info")))


BUSINESS_COLUMNS = ["business_id", "name", "city", "state", "full_address", "latitude",
                    "longitude", "stars", "review_count", "categories"]


def load_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id, values as given, plus ``categories_text``."""
    rest = [c for c in BUSINESS_COLUMNS if c != "business_id"]
    one = (businesses.groupBy("business_id").agg(F.max(F.struct(*rest)).alias("b"))
           .select("business_id", *[F.col(f"b.{c}").alias(c) for c in rest]))
    return one.withColumn("categories_text", categories_text(F.col("categories")))


def rejected(table_name: str, checked: DataFrame) -> DataFrame:
    """Rejected rows of one checked table, in full as JSON, with the reason."""
    bad = checked.where(F.col("reason").isNotNull())
    payload = F.to_json(F.struct(*[c for c in bad.columns if c != "reason"]))
    return bad.select(F.lit(table_name).alias("table_name"), "reason", payload.alias("row_json"))


def rejected_rows(reviews: DataFrame, tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """Every rejected dump row of the three validated tables."""
    return (rejected("review", reviews_checked(reviews))
            .unionByName(rejected("tip", tips_checked(tips)))
            .unionByName(rejected("checkin", checkins_checked(checkins))))


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
