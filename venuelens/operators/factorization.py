"""Rating matrix, splits, explicit ALS, error metrics and top-n candidates.

Factorization is ``pyspark.ml``'s block ALS: ratings are shuffled once into
user and item blocks and every iteration exchanges factor blocks, never the
ratings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import round_stars
from venuelens.operators.features import hash_split
from venuelens.operators.indexing import global_row_number
from venuelens.operators.popularity import rank_within

RANK, MAX_ITER, REG, SEED = 8, 10, 0.1, 42
SPLITS = ["train", "validation", "test"]
#: Users scored together, few enough for their scores to stay in a processor's cache.
_USERS_AT_ONCE = 16
#: Blocks of items that a block of users meets in one task; each further task sends lists of its own.
_BLOCKS_AT_ONCE = 256


def encode_ratings(rest_reviews: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """(user, item, rating) with whole-star ratings, halves rounding down."""
    return (rest_reviews.join(items.select("business_id", F.col("index").alias("item")), "business_id")
            .join(users.select("user_id", F.col("index").alias("user")), "user_id")
            .select("user", "item", round_stars(F.col("stars")).alias("rating")))


def rating_matrix(review_ratings: DataFrame, post_ratings: DataFrame) -> DataFrame:
    """Review ratings plus post ratings; duplicates are kept."""
    return (review_ratings.withColumn("source", F.lit("review"))
            .unionByName(post_ratings.select("user", "item", "rating")
                         .withColumn("source", F.lit("post"))))


def split_ratings(matrix: DataFrame, seed: int = SEED, weights=(0.6, 0.2, 0.2),
                  pin_posts: bool = True) -> DataFrame:
    """Add ``split``; review rows hash on (user, item), post rows stay in train."""
    hashed = hash_split(["user", "item", "source"], list(weights), SPLITS, seed)
    split = F.when(F.col("source") == "post", F.lit("train")).otherwise(hashed) if pin_posts \
        else hash_split(["user", "item", "rating", "source"], list(weights), SPLITS, seed)
    return matrix.withColumn("split", split)


def fit_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG,
            seed: int = SEED) -> ALSModel:
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user",
              itemCol="item", ratingCol="rating", coldStartStrategy="drop",
              implicitPrefs=False, nonnegative=False)
    return als.fit(train.select("user", "item", "rating"))


def factors(model: ALSModel) -> DataFrame:
    """kind, index, factors for every user and item with factors."""
    return (model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("index"),
                                     F.col("features").alias("factors"))
            .unionByName(model.itemFactors.select(F.lit("item").alias("kind"),
                                                  F.col("id").alias("index"),
                                                  F.col("features").alias("factors"))))


def rmse(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the root mean squared error."""
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                      F.sqrt(F.avg(F.pow(F.col("rating") - F.col(prediction), 2))).alias("rmse"))


def score_split(model: ALSModel, rows: DataFrame, mean_rating: float) -> DataFrame:
    """RMSE of the model and of the constant mean, over rows the model can score."""
    scored = model.transform(rows.select("user", "item", "rating"))
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean_rating), 2))).alias("baseline_rmse"))


class TopLists:
    """The ``n`` best items of some users, kept up while blocks of items pass by."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, n: int, barred: list[np.ndarray] | None = None):
        """``barred`` are the items that each user's list must not hold."""
        self.ids, self.factors, self.n, self.barred = ids, factors, n, barred
        self.lengths = np.linalg.norm(factors, axis=1)
        self.items = [np.empty(0, np.int32)] * len(ids)
        self.scores = [np.empty(0, np.float32)] * len(ids)
        self.last = np.full(len(ids), -np.inf, np.float32)  # what an item must reach to enter a full list

    def offer(self, items: np.ndarray, factors: np.ndarray) -> None:
        """Enter what belongs in the lists. Users whose list no item can enter are passed over."""
        longest = np.linalg.norm(factors, axis=1).max()
        open_ = np.flatnonzero(self.last <= self.lengths * longest * 1.0001 + 1e-6)  # with room for rounding
        by_factor = np.ascontiguousarray(factors.T)
        for at in range(0, len(open_), _USERS_AT_ONCE):
            users = open_[at:at + _USERS_AT_ONCE]
            score, product = np.zeros((2, len(users), len(items)), np.float32)
            for weight, factor in zip(self.factors[users].T, by_factor):
                score += np.multiply.outer(weight, factor, out=product)
            for user, row in zip(users, score):
                better = row >= self.last[user]
                if self.barred is not None and better.any():
                    better &= ~np.isin(items, self.barred[user])
                if better.any():
                    self._enter(user, items[better], row[better])

    def _enter(self, user: int, items: np.ndarray, scores: np.ndarray) -> None:
        """Add items to a user's list, in no order, and drop what is beyond the ``n`` best."""
        found, points = np.append(self.items[user], items), np.append(self.scores[user], scores)
        if len(found) >= self.n:
            least = np.partition(points, len(found) - self.n)[len(found) - self.n]
            keep, ties = points > least, np.flatnonzero(points == least)
            keep[ties[np.argsort(found[ties])[:self.n - keep.sum()]]] = True
            found, points, self.last[user] = found[keep], points[keep], least
        self.items[user], self.scores[user] = found, points

    def rows(self) -> pa.RecordBatch:
        """The lists one after another, each from its best item on."""
        order = [np.lexsort((items, -scores)) for items, scores in zip(self.items, self.scores)]
        users = np.repeat(self.ids, [len(items) for items in self.items])
        items, scores = (np.concatenate([of[o] for of, o in zip(lists, order)]) for lists in (self.items, self.scores))
        return pa.RecordBatch.from_arrays([pa.array(users), pa.array(items), pa.array(scores)], ["user", "item", "score"])


def _unpacked(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and factors of the users or items in one block."""
    members = column.slice(row, 1).flatten()
    return members.field("id").to_numpy(), members.field("features").flatten().to_numpy().reshape(len(members), -1)


def _ranked(lists: pa.Table, n: int) -> pa.Table:
    """user, rank, item, score of a block of users, from the lists that tasks have made for them."""
    user, item, score = (np.frombuffer(b"".join(lists.column(c).to_pylist()), kind)
                         for c, kind in (("user", np.int32), ("item", np.int32), ("score", np.float32)))
    if len(lists) > 1:
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
    first = np.flatnonzero(np.diff(user, prepend=-1))
    rank = np.arange(1, len(user) + 1) - np.repeat(first, np.diff(first, append=len(user)))
    return pa.table({"user": user, "rank": rank.astype(np.int32), "item": item, "score": score}).filter(pa.array(rank <= n))


def top_n(model: ALSModel, n: int, users: DataFrame | None = None, block: int = 4096, asked: DataFrame | None = None) -> DataFrame:
    """user, rank, item, score: each user's n best items, ties to the smaller item.

    ``asked`` has (user, item) and leaves only those rows of the lists, with their ranks.

    Blocks of users meet blocks of items, those with the longest factors first. A score is at
    most the product of both factors' lengths, so a user's list is soon closed to the rest.
    The lists of a block of users travel in one row, not item by item, and are ranked where
    they arrive.
    """
    wanted = model.userFactors if users is None else model.userFactors.join(
        users.select(F.col("user").alias("id")).distinct(), "id", "left_semi")
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    ordered = global_row_number(model.itemFactors.withColumn("length", length), [F.desc("length"), F.asc("id")], "at")
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def users_block(user: str) -> Column:
        return F.floor(F.col(user) / max(1, block // 8)).alias("users_block")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(f"{name}_block").agg(F.collect_list(F.struct("id", "features")).alias(name))

    def packed(number: int, lists: TopLists) -> pa.RecordBatch:
        columns = [pa.array([column.to_numpy().tobytes()], pa.binary()) for column in lists.rows().columns]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *columns], ["users_block", "user", "item", "score"])

    def best(batches):
        current, lists = None, None
        for batch in batches:
            for row, number in enumerate(batch.column("users_block").to_pylist()):
                if lists is None or number != current:
                    if lists is not None:
                        yield packed(current, lists)
                    current, lists = number, TopLists(*_unpacked(batch.column("users"), row), n)
                lists.offer(*_unpacked(batch.column("items"), row))
        if lists is not None:
            yield packed(current, lists)

    def those_asked(lists: pa.Table, pairs: pa.Table) -> pa.Table:
        def keys(table: pa.Table) -> np.ndarray:
            return table.column("user").to_numpy().astype(np.int64) << 32 | table.column("item").to_numpy()

        ranked = _ranked(lists, n)
        return ranked.filter(pa.array(np.isin(keys(ranked), keys(pairs))))

    items = blocks(ordered.withColumn("items_block", F.floor((F.col("at") - 1) / block)), "items")
    items = items.repartitionByRange(1 + model.itemFactors.count() // (block * _BLOCKS_AT_ONCE), "items_block").sortWithinPartitions("items_block")
    members = wanted.select(users_block("id"), "id", "features").repartition(tasks, "users_block")
    # Without the hint a small table of users is sent to the few tasks that hold items.
    lists = blocks(members, "users").crossJoin(items.hint("shuffle_replicate_nl")).mapInArrow(
        best, "users_block long, user binary, item binary, score binary").groupBy("users_block")
    schema = "user int, rank int, item int, score float"
    if asked is None:
        return lists.applyInArrow(lambda table: _ranked(table, n), schema)
    pairs = asked.select(users_block("user"), F.col("user").cast("int"), F.col("item").cast("int")).groupBy("users_block")
    return lists.cogroup(pairs).applyInArrow(those_asked, schema)


def top_n_within(model: ALSModel, wanted: DataFrame, offered: DataFrame, rated: DataFrame, group: list[str], n: int,
                 block: int = 4096) -> DataFrame:
    """(*group, user, rank, item, score): each user's n best items among those offered to the group.

    ``wanted`` has (*group, user), ``offered`` (*group, item) and ``rated`` the (user, item)
    to leave out. Users and items of a group meet in blocks, so a large group is shared out
    among tasks, and each passes on at most n items per user.
    """
    def blocks(side: DataFrame, key: str, factors: DataFrame, name: str, size: int, *more: str) -> DataFrame:
        known = side.join(factors.select(F.col("id").alias(key), "features"), key)
        return known.groupBy(*group, F.floor(F.col(key) / size).alias(f"{name}_block")).agg(
            F.collect_list(F.struct(F.col(key).alias("id"), "features", *more)).alias(name))

    wanted = wanted.distinct()
    barred = (wanted.join(rated.distinct(), "user").join(offered, [*group, "item"], "left_semi")
              .groupBy(*group, "user").agg(F.collect_list("item").alias("barred")))
    users = blocks(wanted.join(barred, [*group, "user"], "left").withColumn("barred", F.coalesce("barred", F.array().cast("array<int>"))),
                   "user", model.userFactors, "users", max(1, block // 8), "barred")
    pairs = users.join(blocks(offered.distinct(), "item", model.itemFactors, "items", block), group)

    def best(batches):
        for batch in batches:
            for row in range(len(batch)):
                barred = [np.array(items, np.int32) for items in batch.column("users").slice(row, 1).flatten().field("barred").to_pylist()]
                lists = TopLists(*_unpacked(batch.column("users"), row), n, barred)
                lists.offer(*_unpacked(batch.column("items"), row))
                found = lists.rows()
                same = [pa.concat_arrays([batch.column(c).slice(row, 1)]).take(pa.array(np.zeros(len(found), np.int64))) for c in group]
                yield pa.RecordBatch.from_arrays([*same, *found.columns], [*group, *found.schema.names])

    kinds = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in group)
    scored = pairs.select(*group, "users", "items").mapInArrow(best, f"{kinds}, user int, item int, score float")
    return rank_within(scored, [*group, "user"], n, [F.desc("score"), F.asc("item")])
