"""Jobs that build the star predictor: tokens, features, model, predictions.

``prepare_features`` fits the hashing and IDF stages on all restaurant
reviews, stores the token table, the labeled vectors (one folder per split)
and the fitted feature pipeline. ``train_rating_model`` fits Naive Bayes on
the training vectors and saves it with its label set. Later jobs (post
rating, recommendations) load both and featurize posts exactly as training
text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import clean_text, round_stars, tokens
from venuelens.operators import analytics
from venuelens.operators import features as feat
from venuelens.operators.classifier import RatingModel, accuracy_report, fit_rating_model
from venuelens.operators.stemming import stem_tokens as stem_token_table
from venuelens.plans.inputs import Inputs
from venuelens.session import ensure_context_checkpoint_dir, new_run_dir
from venuelens.sources import feed as feedlib
from venuelens.sources import write_lines, write_parquet
from venuelens.sources.storage import list_dirs, path_exists

SPLIT_SEED = 42
TRAIN_SHARE = 0.8


@dataclass
class FeatureArtifacts:
    root: str

    @property
    def tokens(self) -> str:
        return f"{self.root}/tokenized_words"

    @property
    def labeled(self) -> str:
        return f"{self.root}/labeled"

    @property
    def pipeline(self) -> str:
        return f"{self.root}/feature_pipeline"

    @property
    def model(self) -> str:
        return f"{self.root}/rating_predictor"


def build_features(spark: SparkSession, data_dir: str, root: str, seed: int = SPLIT_SEED,
                   num_features: int = feat.NUM_FEATURES) -> FeatureArtifacts:
    """Store token table, labeled vectors partitioned by split, and the pipeline."""
    art = FeatureArtifacts(root)
    inp = Inputs(spark, data_dir)
    reviews = inp.restaurant_reviews
    write_parquet(reviews.select("business_id", "user_id", clean_text(F.col("text")).alias("clean_text"),
                                 tokens(F.col("text")).alias("tokens"), round_stars(F.col("stars")).alias("label")),
                  art.tokens)
    labeled = spark.read.parquet(art.tokens).drop("clean_text")
    model = feat.feature_pipeline(num_features).fit(labeled)
    model.write().overwrite().save(art.pipeline)
    vectors = (feat.featurize(model, labeled)
               .withColumn("split", feat.hash_split(["business_id", "user_id"],
                                                    [TRAIN_SHARE, 1 - TRAIN_SHARE],
                                                    ["train", "test"], seed)))
    write_parquet(vectors.drop("vec"), art.labeled, partition_by=["split"])
    return art


def read_labeled(spark: SparkSession, art: FeatureArtifacts) -> DataFrame:
    """Labeled vectors with the ``vec`` vector column restored."""
    from pyspark.ml.functions import array_to_vector

    return (spark.read.parquet(art.labeled)
            .withColumn("vec", array_to_vector("features")))


def train_and_save(spark: SparkSession, art: FeatureArtifacts) -> RatingModel:
    model = fit_rating_model(read_labeled(spark, art).where(F.col("split") == "train"))
    model.save(art.model)
    return model


def trained_artifacts(spark: SparkSession, data_dir: str, root: str | None = None) -> FeatureArtifacts:
    """Features and a saved rating model below ``root`` (a fresh folder by default).

    A finished model found there is used again. Each attempt has a folder of its own,
    and saving the labels completes it, so what a stopped run left behind is passed over.
    """
    root = root or new_run_dir(spark, "rating_model")
    for attempt in sorted(list_dirs(spark, root)):
        art = FeatureArtifacts(f"{root}/{attempt}")
        if path_exists(spark, f"{art.model}/labels/_SUCCESS"):
            return art
    art = build_features(spark, data_dir, f"{root}/{uuid.uuid4().hex[:12]}")
    train_and_save(spark, art)
    return art


def featurize_text(spark: SparkSession, art: FeatureArtifacts, df: DataFrame,
                   text_col: str) -> DataFrame:
    """Featurize any text column exactly like training review text."""
    pipeline = PipelineModel.load(art.pipeline)
    return feat.featurize(pipeline, df.withColumn("tokens", tokens(F.col(text_col))))


# --------------------------------------------------------------------- queries

def review_tokens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Letters-only words without stop words per restaurant review; stored."""
    path = f"{out or new_run_dir(spark, 'review_tokens')}/tokenized_words"
    write_parquet(feat.review_tokens(Inputs(spark, data_dir).restaurant_reviews), path)
    return spark.read.parquet(path)


def prepare_features(spark: SparkSession, data_dir: str, out: str | None = None,
                     seed: int = SPLIT_SEED) -> DataFrame:
    art = build_features(spark, data_dir, out or new_run_dir(spark, "prepare_features"), seed)
    return spark.read.parquet(art.labeled).select(
        "business_id", "user_id", "label", "tokens", "features", "split")


def train_rating_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit, save, reload and score: rows, accuracy and majority share per split."""
    art = build_features(spark, data_dir, out or new_run_dir(spark, "train_rating_model"))
    train_and_save(spark, art)
    model = RatingModel.load(spark, art.model)
    labeled = read_labeled(spark, art)
    majority = (labeled.where(F.col("split") == "train").groupBy("label").count()
                .orderBy(F.desc("count"), F.asc("label")).first())
    majority_label = majority["label"] if majority else float("nan")
    return accuracy_report(model.predict(labeled), majority_label)


def predict_review_stars(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predictions of the saved model for the held-out test reviews."""
    art = trained_artifacts(spark, data_dir, out)
    model = RatingModel.load(spark, art.model)
    test = read_labeled(spark, art).where(F.col("split") == "test")
    return model.predict(test).select("business_id", "user_id", "label", "prediction")


def export_libsvm(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labeled vectors as LibSVM lines, written to one folder per split."""
    root = out or new_run_dir(spark, "export_libsvm")
    art = build_features(spark, data_dir, root)
    lines = spark.read.parquet(art.labeled).select(
        "split", "business_id", "user_id",
        feat.libsvm_line(F.col("label"), F.col("features")).alias("line"))
    for split in ("train", "test"):
        write_lines(lines.where(F.col("split") == split), "line", f"{root}/libsvm_{split}")
    return lines


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stems of every review's tokens, in token order."""
    table = feat.review_tokens(Inputs(spark, data_dir).restaurant_reviews)
    return stem_token_table(table)


def restaurant_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words that set each restaurant's reviews apart from those of the others."""
    ensure_context_checkpoint_dir(spark)
    return analytics.restaurant_keywords(feat.review_tokens(Inputs(spark, data_dir).restaurant_reviews), n)


def rating_model_drift(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How well the saved star model fits the restaurant reviews of each later delivery."""
    art = trained_artifacts(spark, data_dir, out)
    inp = Inputs(spark, data_dir)
    later = (feedlib.normalized(feedlib.parse_feed(inp.raw("raw_feed")), "review")
             .join(inp.restaurants.select("business_id"), "business_id", "left_semi")
             .withColumn("label", round_stars(F.col("stars"))))
    rated = RatingModel.load(spark, art.model).predict(featurize_text(spark, art, later, "text"))
    per_label = rated.groupBy("batch", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("right"))
    return per_label.groupBy("batch").agg(
        F.sum("n").alias("reviews"), (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"))


def tip_sentiment_by_city(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Good and bad tips per city, judged by the star model, beside its reviews."""
    art = trained_artifacts(spark, data_dir, out)
    inp = Inputs(spark, data_dir)
    tips = inp.tips.join(inp.restaurants.select("business_id"), "business_id", "left_semi")
    rated = RatingModel.load(spark, art.model).predict(featurize_text(spark, art, tips, "text"))
    return analytics.tip_sentiment_by_city(inp.restaurants, rated, inp.sentiment)
