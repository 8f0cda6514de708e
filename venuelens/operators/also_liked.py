"""Restaurants liked by the same people: an exact similarity join of sets of people.

Every two restaurants that a person likes are a pair, and pairs are counted. A person who
likes very many would make one task do the square of that, so their restaurants are dealt
into blocks and each two blocks meet in a task of their own. Pairs are summed up within
each task before they are shuffled, whatever restaurant they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.popularity import rank_within


def _common_people(likes: DataFrame, block: int) -> DataFrame:
    """(a, b, common) for each two restaurants, a < b, that somebody likes both of."""
    blocks = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = likes.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("business_id"), F.col("blocks")))

    def side(name: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
        return dealt.select("user_id", F.col("business_id").alias(name), F.col("block").alias(own), every.alias(other))

    return (side("a", "left", "right").join(side("b", "right", "left"), ["user_id", "left", "right"])
            .where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))


def also_liked(likes: DataFrame, n: int, block: int = 1000) -> DataFrame:
    """(business_id, rank, similar_id, common, similarity) for the ``n`` most similar restaurants.

    ``likes`` has one row per user_id and business_id. The similarity of two restaurants is
    the people who like both, divided by those who like either. Ties go to more people in
    common, then to the smaller id. ``block`` is how many restaurants of a person meet at
    once; it doesn't change the result.
    """
    fans = likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("fans"))
    pairs = (_common_people(likes, block)
             .join(fans.select(F.col("business_id").alias("a"), F.col("fans").alias("fans_a")), "a")
             .join(fans.select(F.col("business_id").alias("b"), F.col("fans").alias("fans_b")), "b")
             .withColumn("similarity", F.col("common") / (F.col("fans_a") + F.col("fans_b") - F.col("common"))))
    both = F.array(F.struct(F.col("a").alias("business_id"), F.col("b").alias("similar_id")),
                   F.struct(F.col("b").alias("business_id"), F.col("a").alias("similar_id")))
    return rank_within(pairs.select(F.inline(both), "common", "similarity"), ["business_id"], n,
                       [F.desc("similarity"), F.desc("common"), F.asc("similar_id")]).select(
        "business_id", "rank", "similar_id", "common", "similarity")
