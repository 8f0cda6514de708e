"""Summaries over the keyed tables: cities, categories, trends, profiles, quality.

Every summary pre-aggregates the large side (reviews, tips, check-ins) by its
own key before joining a dimension, so skewed keys shrink to one partial row
per input partition before any shuffle, and joins meet one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.operators.popularity import rank_within


def city_weekday_popularity(daily: DataFrame) -> DataFrame:
    return daily.groupBy("city_key", "day").agg(
        F.count(F.lit(1)).alias("restaurants"), F.sum("count").alias("checkins"))


def city_sentiment_summary(restaurants: DataFrame, rest_reviews: DataFrame,
                           threshold: float = 3.0) -> DataFrame:
    per_restaurant = rest_reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stars") >= threshold).alias("good"),
        F.sum("stars").alias("stars_sum"))
    joined = restaurants.select("business_id", "city_key").join(per_restaurant, "business_id", "left")
    reviews = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    good = F.coalesce(F.sum("good"), F.lit(0)).cast("bigint")
    return joined.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count("n").alias("reviewed"),
        reviews.alias("reviews"),
        good.alias("good_reviews"),
        (reviews - good).alias("bad_reviews"),
        (F.sum("stars_sum") / F.sum("n")).alias("mean_stars"))


def category_popularity(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses and kept reviews per exact category label."""
    per_business = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum"))
    labels = businesses.select(
        "business_id", F.explode(F.array_distinct("categories")).alias("category"))
    joined = labels.where(F.col("category").isNotNull()).join(per_business, "business_id", "left")
    reviews_n = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"), reviews_n.alias("reviews"),
        (F.sum("stars_sum") / F.sum("n")).alias("mean_stars"))


def top_restaurants_per_city(daily: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    weekly = daily.groupBy("business_id", "city_key").agg(F.sum("count").alias("weekly_checkins"))
    ranked = rank_within(weekly, ["city_key"], k,
                         order=[F.desc("weekly_checkins"), F.asc("business_id")])
    return (ranked.join(restaurants.select("business_id", "name"), "business_id")
            .select("city_key", "rank", "business_id", "name", "weekly_checkins"))


def business_star_drift(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    per_business = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("counted_reviews"), F.avg("stars").alias("mean_review_stars"))
    return (businesses.select("business_id", F.col("stars").alias("listed_stars"),
                              F.col("review_count").alias("listed_review_count"))
            .join(per_business, "business_id")
            .withColumn("drift", F.col("mean_review_stars") - F.col("listed_stars")))


def monthly_review_trend(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Reviews and mean stars per restaurant and month, with a running total.

    Reviews are summed up by month before they meet the restaurants, so a business with many
    reviews sends a few rows from each task. The running window sees monthly rows only.
    """
    monthly = (reviews.groupBy("business_id", F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
               .join(restaurants.select("business_id").distinct(), "business_id"))
    w = (Window.partitionBy("business_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_reviews", F.sum("reviews").over(w))


def tip_activity(accepted_tips: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Tips per restaurant over distinct accepted rows (repeats count once).

    Like reviews, tips are summed up before they meet the restaurants.
    """
    per_user = accepted_tips.distinct().groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("likes").alias("likes"), F.max("date").alias("last"))
    return per_user.groupBy("business_id").agg(
        F.sum("n").alias("tips"), F.count(F.lit(1)).alias("tippers"),
        F.sum("likes").cast("bigint").alias("likes"), F.max("last").alias("last_tip")).join(
        restaurants.select("business_id").distinct(), "business_id")


def reviewer_profiles(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    listed = (reviewers.groupBy("user_id")
              .agg(F.max(F.struct("review_count", "average_stars")).alias("p"))
              .select("user_id", F.col("p.review_count").alias("listed_review_count"),
                      F.col("p.average_stars").alias("listed_average_stars")))
    counted = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("counted_reviews"), F.avg("stars").alias("counted_mean_stars"))
    return (listed.join(counted, "user_id", "left")
            .withColumn("counted_reviews", F.coalesce("counted_reviews", F.lit(0)).cast("bigint")))


def duplicate_review_keys(accepted: DataFrame) -> DataFrame:
    """(business, user) pairs with two or more distinct review ids.

    ``kept_review_id`` follows the keyed load: latest date, then stars, then
    text, and the smallest id among rows tied on all three.
    """
    key = ["business_id", "user_id"]
    versions = accepted.groupBy(*key).agg(
        F.count_distinct("review_id").alias("versions"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max(F.struct("date", "stars", "text")).alias("best"))
    dup = versions.where(F.col("versions") >= 2)
    winners = (accepted.join(dup.select(*key, "best"), key)
               .where(F.struct("date", "stars", "text") == F.col("best"))
               .groupBy(*key).agg(F.min("review_id").alias("kept_review_id")))
    return (dup.join(winners, key)
            .select(*key, "versions", "first_date", "last_date", "kept_review_id"))


def orphan_references(businesses: DataFrame, reviewers: DataFrame, reviews: DataFrame,
                      tips: DataFrame, checkins: DataFrame, posts: DataFrame) -> DataFrame:
    """Rows whose business or user id points at nothing; always six rows.

    Each reference column is first reduced to (id, rows) so repeats of a hot
    id cost one partial row per partition; the anti-join then meets distinct
    ids only.
    """
    known_b = businesses.select("business_id").distinct()
    known_u = reviewers.select(F.col("user_id")).distinct()
    specs = [("reviews", "business_id", reviews, known_b), ("tips", "business_id", tips, known_b),
             ("checkins", "business_id", checkins, known_b), ("reviews", "user_id", reviews, known_u),
             ("tips", "user_id", tips, known_u), ("posts", "user_id", posts, known_u)]
    parts = []
    for table, column, df, known in specs:
        ids = (df.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("n")))
        missing = ids.join(known, column, "left_anti").agg(F.sum("n").alias("rows"))
        parts.append(missing.select(F.lit(table).alias("table_name"),
                                    F.lit(column).alias("column_name"),
                                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def restaurant_cards(restaurants: DataFrame, daily: DataFrame, counts: DataFrame,
                     rest_reviews: DataFrame, tips: DataFrame) -> DataFrame:
    week = daily.groupBy("business_id").agg(
        F.sum("count").alias("weekly_checkins"),
        F.max(F.struct(F.col("count"), (-F.col("day")).alias("neg_day"))).alias("top"))
    stars = rest_reviews.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    tip_n = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    zero = F.lit(0).cast("bigint")
    return (restaurants.select("business_id", "name", "city_key")
            .join(week, "business_id", "left").join(counts, "business_id", "left")
            .join(stars, "business_id", "left").join(tip_n, "business_id", "left")
            .select("business_id", "name", "city_key",
                    F.coalesce("weekly_checkins", zero).alias("weekly_checkins"),
                    (-F.col("top.neg_day")).cast("int").alias("busiest_day"),
                    F.coalesce("good_count", zero).alias("good_count"),
                    F.coalesce("bad_count", zero).alias("bad_count"),
                    "mean_stars",
                    F.coalesce("tips", zero).alias("tips")))


def restaurant_keywords(tokens: DataFrame, n: int) -> DataFrame:
    """Each restaurant's ``n`` words of greatest weight over all its reviews.

    The weight is uses * ln((N + 1) / (d + 1)), where d of the N restaurants with any
    word have this one. Ties go to the word used more, then to the smaller word.
    """
    uses = (tokens.select("business_id", F.explode("tokens").alias("word"))
            .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("uses")).checkpoint())
    restaurants = uses.select("business_id").distinct().count()
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    weight = F.round(F.col("uses") * F.ln(F.lit(restaurants + 1) / (F.col("d") + 1)), 6)
    return rank_within(uses.join(spread, "word").withColumn("weight", weight), ["business_id"], n,
                       [F.desc("weight"), F.desc("uses"), F.asc("word")]).select(
        "business_id", "rank", "word", "uses", "weight")


def tip_sentiment_by_city(restaurants: DataFrame, rated_tips: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Tips predicted at three stars or more, and the others, beside good and bad reviews."""
    good = F.col("prediction") >= 3
    tips = rated_tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.count_if(good).alias("good_tips"), F.count_if(~good).alias("bad_tips"))
    counts = sentiment.select("business_id", F.col("good_count").alias("good_reviews"),
                              F.col("bad_count").alias("bad_reviews"))
    return (restaurants.select("business_id", "city_key").join(tips, "business_id", "left")
            .join(counts, "business_id", "left").groupBy("city_key")
            .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c)
                   for c in ("tips", "good_tips", "bad_tips", "good_reviews", "bad_reviews")]))


def trending(monthly: DataFrame, restaurants: DataFrame, n: int) -> DataFrame:
    """Each city's ``n`` restaurants that grow fastest against their own earlier months.

    ``monthly`` has (business_id, measure, month, rows). A restaurant's months run from its
    first to the measure's last, and a month without rows counts 0. Growth is the median of
    the latest three months over the mean of those before, one being added to both; a single
    unusual month so decides nothing. Empty months are counted, never made.
    """
    monthly = monthly.join(restaurants.select("business_id", "name", "city_key"), "business_id").withColumn(
        "month", (F.year("month") * 12 + F.month("month")).cast("int"))
    last = monthly.groupBy("measure").agg(F.max("month").alias("last"))

    def latest(back: int):
        return F.coalesce(F.sum(F.when(F.col("month") == F.col("last") - back, F.col("rows"))), F.lit(0))

    grown = (monthly.join(last, "measure").groupBy("measure", "city_key", "business_id", "name", "last")
             .agg(F.min("month").alias("first"), F.sum("rows").alias("total"),
                  F.array_sort(F.array(*(latest(back) for back in range(3)))).alias("latest"))
             .withColumn("months", F.col("last") - 2 - F.col("first")).where(F.col("months") > 0)
             .withColumn("recent", F.col("latest")[1].cast("double"))
             .withColumn("earlier", (F.col("total") - F.aggregate("latest", F.lit(0).cast("bigint"), lambda a, b: a + b)) / F.col("months"))
             .withColumn("growth", F.round((F.col("recent") + 1) / (F.col("earlier") + 1), 9)).where(F.col("growth") > 1))
    return rank_within(grown, ["city_key", "measure"], n, [F.desc("growth"), F.desc("total"), F.asc("business_id")]).select(
        "city_key", "measure", "rank", "business_id", "name", "recent", "earlier", "growth")


# Sketch settings. An HLL sketch with 2^14 buckets stays in its exact coupon
# mode up to about 1,500 distinct values and then estimates with ~0.8%
# relative standard error; the quantile sketch's rank error is 1/1000.
HLL_LG_K = 14
QUANTILE_ACCURACY = 1000


def approx_distinct_reviewers_by_city(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct reviewers per city key from mergeable HLL sketches.

    Sketches are built per business before the join, then unioned per city: each
    shuffle carries one small sketch per group and task instead of user ids, however
    many reviews a business or city has.
    """
    per_business = reviews.groupBy("business_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("s"))
    return per_business.join(restaurants.select("business_id", "city_key"), "business_id").groupBy("city_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("reviewers"))


def approx_review_length_quantiles(rest_reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    lengths = rest_reviews.select("business_id", F.char_length("text").alias("n")).join(
        restaurants.select("business_id", "city_key"), "business_id")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lengths.groupBy("city_key").agg(q.alias("q"))
            .select("city_key", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_checkin_quantiles(daily: DataFrame) -> DataFrame:
    q = F.percentile_approx("count", [0.5, 0.9], QUANTILE_ACCURACY)
    return (daily.groupBy("day").agg(q.alias("q"))
            .select("day", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))
