"""Posts to ratings, the rating matrix, ALS and recommendations per request.

``Recommender`` builds each stage once per run and stores the stages later
jobs reuse (post ratings, id tables, the split matrix, the model report and
the recommendation list) below its folder. The model is fitted once and
answers every request with joins; nothing is collected per request.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import city_key
from venuelens.operators import factorization as fz
from venuelens.operators import matching, popularity
from venuelens.operators.classifier import RatingModel
from venuelens.operators.indexing import dense_index, global_row_number
from venuelens.plans.inputs import Inputs
from venuelens.plans.training import FeatureArtifacts, featurize_text, trained_artifacts
from venuelens.session import ensure_context_checkpoint_dir, new_run_dir
from venuelens.sources import write_lines, write_parquet

CANDIDATES = 2000
SHOWN = 20


class Recommender:
    def __init__(self, spark: SparkSession, data_dir: str, out: str | None = None,
                 seed: int = fz.SEED, ranks=(fz.RANK,), regs=(fz.REG,), iterations=(fz.MAX_ITER,)):
        ensure_context_checkpoint_dir(spark)
        self.spark, self.data_dir = spark, data_dir
        self.root = out or new_run_dir(spark, "recommender")
        self.seed, self.grid = seed, (list(ranks), list(regs), list(iterations))
        self.inp = Inputs(spark, data_dir)
        self.scored: set[int] = set()

    # ------------------------------------------------------------ posts
    @cached_property
    def parsed_posts(self) -> DataFrame:
        return matching.parse_posts(self.inp.raw("posts"))

    @cached_property
    def artifacts(self) -> FeatureArtifacts:
        return trained_artifacts(self.spark, self.data_dir, f"{self.root}/model")

    @cached_property
    def post_ratings(self) -> DataFrame:
        """Rated posts, stored; posts without a mention are stored as rejects."""
        write_parquet(self.parsed_posts.where(F.col("status") != "ok"), f"{self.root}/post_rejects")
        matched = matching.match_posts(self.parsed_posts, self.inp.restaurants)
        model = RatingModel.load(self.spark, self.artifacts.model)
        rated = model.predict(featurize_text(self.spark, self.artifacts, matched, "review_text"))
        out = rated.select("post_id", "user_id", "mention", "business_id",
                           F.col("distance").alias("name_distance"),
                           F.col("prediction").alias("stars"))
        write_parquet(out, f"{self.root}/predicted_post_ratings")
        return self.spark.read.parquet(f"{self.root}/predicted_post_ratings")

    # -------------------------------------------------------------- ids
    @cached_property
    def items(self) -> DataFrame:
        idx = dense_index(self.inp.restaurants, "business_id")
        return idx

    @cached_property
    def users(self) -> DataFrame:
        posters = self.parsed_posts.where((F.col("status") == "ok") & F.col("user_id").isNotNull())
        ids = self.inp.restaurant_ratings.select("user_id").unionByName(posters.select("user_id"))
        return dense_index(ids, "user_id")

    def dense_ids(self) -> DataFrame:
        anonymous = self.spark.createDataFrame([("user", None, 0)], "kind string, source_id string, index int")
        return (self.items.select(F.lit("item").alias("kind"), F.col("business_id").alias("source_id"), "index")
                .unionByName(self.users.select(F.lit("user").alias("kind"),
                                               F.col("user_id").alias("source_id"), "index"))
                .unionByName(anonymous))

    def user_index(self, user_id_col: str = "user_id") -> DataFrame:
        """user_id -> index, with null standing for the anonymous poster (0)."""
        return self.users.select(F.col("user_id").alias(user_id_col), F.col("index").alias("user"))

    # ----------------------------------------------------------- ratings
    @cached_property
    def review_ratings(self) -> DataFrame:
        return fz.encode_ratings(self.inp.restaurant_ratings, self.items, self.users)

    @cached_property
    def matrix(self) -> DataFrame:
        posts = (self.post_ratings.join(self.users, "user_id", "left")
                 .join(self.items, "business_id")
                 .select(F.coalesce(self.users["index"], F.lit(0)).alias("user"),
                         self.items["index"].alias("item"), F.col("stars").alias("rating")))
        return fz.rating_matrix(self.review_ratings, posts)

    @cached_property
    def splits(self) -> DataFrame:
        path = f"{self.root}/rating_splits"
        write_parquet(fz.split_ratings(self.matrix, self.seed), path, partition_by=["split"])
        return self.spark.read.parquet(path).select("user", "item", "rating", "source", "split")

    def part(self, name: str) -> DataFrame:
        return self.splits.where(F.col("split") == name)

    @cached_property
    def mean_training_rating(self) -> float:
        return float(self.part("train").agg(F.avg("rating")).first()[0])

    # ------------------------------------------------------------- model
    @cached_property
    def tuning(self) -> tuple[list[dict], object]:
        train = self.part("train").select("user", "item", "rating").cache()
        validation = self.part("validation")
        rows, best, best_model = [], None, None
        for rank in self.grid[0]:
            for reg in self.grid[1]:
                for iters in self.grid[2]:
                    model = fz.fit_als(train, rank, iters, reg, self.seed)
                    val = fz.score_split(model, validation, self.mean_training_rating).first()
                    row = {"rank": rank, "reg_param": float(reg), "max_iter": iters,
                           "validation_rmse": val["rmse"]}
                    rows.append(row)
                    if best is None or (val["rmse"] is not None and val["rmse"] < best["validation_rmse"]):
                        best, best_model = row, model
        test = fz.score_split(best_model, self.part("test"), self.mean_training_rating).first()
        for row in rows:
            row["best"] = row is best
            row["test_rmse"] = test["rmse"] if row is best else None
        train.unpersist()
        return rows, best_model

    @property
    def model(self):
        return self.tuning[1]

    def tune_table(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.tuning[0], "rank int, reg_param double, max_iter int, validation_rmse double, "
                            "best boolean, test_rmse double")

    @cached_property
    def report(self) -> DataFrame:
        counts = {r["split"]: r["count"] for r in self.splits.groupBy("split").count().collect()}
        best = next(r for r in self.tuning[0] if r["best"])
        lines = [f"no of training Data = {counts.get('train', 0)}",
                 f"no of validation Data = {counts.get('validation', 0)}",
                 f"no of Test Data = {counts.get('test', 0)}",
                 "Best Model has following features:-\n"
                 f"lambda = {best['reg_param']:.6f},\nRank = {best['rank']},\n"
                 f"Iterations= {best['max_iter']},\nRMSE on Test={best['test_rmse']:.6f}"]
        row = (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0),
               best["rank"], best["reg_param"], best["max_iter"], best["test_rmse"], lines)
        df = self.spark.createDataFrame([row], "training_rows bigint, validation_rows bigint, "
                                        "test_rows bigint, rank int, reg_param double, max_iter int, "
                                        "test_rmse double, lines array<string>")
        text = df.select(F.posexplode("lines").alias("i", "line"))
        write_lines(text, "line", f"{self.root}/model_information", order_by=["i"], single_file=True)
        return df

    # --------------------------------------------------- recommendations
    def request_users(self) -> DataFrame:
        """Requests with the requesting user's index (null user -> 0)."""
        reqs = self.inp.raw("requests")
        return (reqs.join(self.user_index(), "user_id", "left")
                .withColumn("user", F.when(F.col("user_id").isNull(), F.lit(0))
                            .otherwise(F.col("user"))))

    def candidates(self, n: int = CANDIDATES) -> DataFrame:
        """Top-n items of each requesting user who has factors, scored once and stored."""
        path = f"{self.root}/candidates_{n}"
        if n not in self.scored:
            users = self.request_users().where(F.col("user").isNotNull()).select("user").distinct()
            write_parquet(fz.top_n(self.model, n, users), path)
            self.scored.add(n)
        return self.spark.read.parquet(path)

    @cached_property
    def recommendation_list(self) -> DataFrame:
        ids = (self.request_users().where(F.col("user").isNotNull())
               .select("user_id", "user").distinct())
        recs = (self.candidates().join(ids, "user")
                .join(self.items.withColumnRenamed("index", "item"), "item")
                .join(self.inp.restaurants.select("business_id", "name"), "business_id")
                .select("user_id", "rank", "business_id", "name", "score"))
        line = F.concat_ws("\t", F.coalesce("user_id", F.lit("")), F.col("rank").cast("string"),
                           "business_id", "name", F.col("score").cast("string"))
        # A user's list stands whole in one of the files, in rank order.
        lists = recs.withColumn("line", line).repartition("user_id").sortWithinPartitions("user_id", "rank")
        write_lines(lists, "line", f"{self.root}/recommendation_list")
        return recs

    def recommend_for_requests(self, shown: int = SHOWN) -> DataFrame:
        self.post_ratings
        self.report
        self.recommendation_list
        reqs = (self.request_users().where(F.col("user").isNotNull() & F.col("day").between(0, 6))
                .select("request_id", "user", city_key(F.col("city")).alias("city_key"), "day"))
        recs = self.candidates().join(self.items.withColumnRenamed("index", "item"), "item")
        cands = self.inp.candidates()
        joined = (reqs.join(recs, "user")
                  .join(cands, ["business_id", "city_key", "day"]))
        return popularity.rank_within(joined, ["request_id"], shown).select(
            "request_id", "rank", "business_id", "name", "checkins", "good_count", "bad_count")

    def request_coverage(self, n: int = CANDIDATES) -> DataFrame:
        """Each request's candidates left after each filter, and the first filter that leaves none."""
        reqs = self.request_users().select("request_id", "user", city_key(F.col("city")).alias("city_key"), "day")
        recs = (self.candidates(n).join(self.items.withColumnRenamed("index", "item"), "item")
                .join(self.inp.restaurants.select("business_id", "city_key"), "business_id")
                .select("user", "business_id", "city_key"))
        open_days = (recs.join(self.inp.daily.select("business_id", "day"), "business_id")
                     .join(self.inp.good_bad(), "business_id", "left")
                     .groupBy("user", "city_key", "day")
                     .agg(F.count(F.lit(1)).alias("with_checkins"), F.count("good_count").alias("answerable")))
        steps = ["candidates", "in_city", "with_checkins", "answerable"]
        counted = (reqs.join(recs.groupBy("user").agg(F.count(F.lit(1)).alias("candidates")), "user", "left")
                   .join(recs.groupBy("user", "city_key").agg(F.count(F.lit(1)).alias("in_city")), ["user", "city_key"], "left")
                   .join(open_days, ["user", "city_key", "day"], "left")
                   .select("request_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in steps)))
        return counted.withColumn("empty_at", F.coalesce(*(F.when(F.col(c) == 0, F.lit(c)) for c in steps)))

    def recommendation_quality(self, sizes=(SHOWN, CANDIDATES)) -> DataFrame:
        """Share of held-out likes within the first ``k`` of the user's list, and of the most rated items."""
        train = self.part("train")
        likes = (self.part("test").where(F.col("rating") >= 3).select("user", "item")
                 .join(train.select("user").distinct(), "user", "left_semi")
                 .join(train.select("item").distinct(), "item", "left_semi"))
        lists = fz.top_n(self.model, max(sizes), likes.select("user"), asked=likes).select("user", "item", "rank")
        popular = global_row_number(train.groupBy("item").count(), [F.desc("count"), F.asc("item")], "popular")
        found = likes.join(lists, ["user", "item"], "left").join(popular.select("item", "popular"), "item")

        def share(rank: str, k: int):
            return F.avg(F.when(F.col(rank) <= k, 1.0).otherwise(0.0))

        return found.agg(F.array(*(
            F.struct(F.lit(k).alias("k"), F.count(F.lit(1)).alias("likes"), share("rank", k).alias("recall"),
                     share("popular", k).alias("popular_recall")) for k in sizes)).alias("rows")).select(F.inline("rows"))

    def recommend_city_first(self, shown: int = SHOWN) -> DataFrame:
        """Score only the request city's eligible restaurants the user has not rated.

        Requests of one user for the same city and day are answered once.
        """
        reqs = (self.request_users().where(F.col("user").isNotNull() & F.col("day").between(0, 6))
                .select("request_id", "user", city_key(F.col("city")).alias("city_key"), "day"))
        eligible = (self.inp.daily.join(self.inp.good_bad(), "business_id").join(self.items, "business_id")
                    .select("city_key", "day", F.col("index").alias("item")))
        place = ["city_key", "day"]
        best = fz.top_n_within(self.model, reqs.select(*place, "user"), eligible, self.matrix.select("user", "item"), place, shown)
        return (reqs.join(best, [*place, "user"]).join(self.items.withColumnRenamed("index", "item"), "item")
                .select("request_id", "rank", "business_id", "score"))


# ------------------------------------------------------------------ queries

def parse_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Split posts into text and mention; posts without a mention are stored apart."""
    parsed = matching.parse_posts(Inputs(spark, data_dir).raw("posts"))
    write_parquet(parsed.where(F.col("status") != "ok"),
                  f"{out or new_run_dir(spark, 'parse_posts')}/post_rejects")
    return parsed


def match_post_mentions(spark: SparkSession, data_dir: str, fold_case: bool = False,
                        max_distance: int | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    ensure_context_checkpoint_dir(spark)
    matched = matching.match_posts(matching.parse_posts(inp.raw("posts")), inp.restaurants,
                                   fold_case, max_distance)
    return matched.select("post_id", "mention", "business_id", "name", "distance")


def rate_posts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return Recommender(spark, data_dir, out).post_ratings


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).dense_ids()


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).review_ratings


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).matrix


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Recommender(spark, data_dir).splits


def train_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = Recommender(spark, data_dir)
    return fz.factors(fz.fit_als(rec.part("train")))


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = Recommender(spark, data_dir)
    model = fz.fit_als(rec.part("train"))
    parts = [fz.score_split(model, rec.part(s), rec.mean_training_rating)
             .select(F.lit(s).alias("split"), "*") for s in ("validation", "test")]
    return parts[0].unionByName(parts[1])


def tune_als(spark: SparkSession, data_dir: str, ranks=(fz.RANK,), regs=(fz.REG,),
             iterations=(fz.MAX_ITER,)) -> DataFrame:
    return Recommender(spark, data_dir, ranks=ranks, regs=regs, iterations=iterations).tune_table()


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = CANDIDATES) -> DataFrame:
    return fz.top_n(Recommender(spark, data_dir).model, n)


def model_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return Recommender(spark, data_dir, out).report


def recommendation_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return Recommender(spark, data_dir, out).recommendation_list


def recommend_for_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return Recommender(spark, data_dir, out).recommend_for_requests()


def recommend_city_first(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return Recommender(spark, data_dir, out).recommend_city_first()


def request_coverage(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Explain empty answers: how many candidates of each request stay after each filter."""
    return Recommender(spark, data_dir, out).request_coverage()


def recommendation_quality(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How many restaurants that people liked, unseen in training, their lists hold."""
    return Recommender(spark, data_dir, out).recommendation_quality()
