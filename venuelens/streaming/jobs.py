"""Structured Streaming forms of the incremental jobs.

Each job reads a table as a file stream and handles every micro-batch with
``foreachBatch``. A batch is merged into keyed state tables, writing its own keys only, with a
"winner by ordering" rule (latest date, newest feed batch, ...). That merge is
idempotent and independent of arrival order, so the end state does not depend
on micro-batch sizes, late rows are applied rather than dropped, and a batch
replayed after a restart from the checkpoint changes nothing. Derived results
are recomputed only for the keys a batch touched.

The query functions run the stream to the end of the available input
(``availableNow``) and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import loads, matching, popularity
from venuelens.operators.classifier import RatingModel
from venuelens.plans import ingest as ingest_plan
from venuelens.plans.inputs import Inputs
from venuelens.plans.training import FeatureArtifacts, featurize_text, trained_artifacts
from venuelens.session import ensure_context_checkpoint_dir, new_run_dir
from venuelens.sources import SCHEMAS, KeyedTable, table_path
from venuelens.sources import feed as feedlib
from venuelens.sources.storage import merge_max, replace_groups


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, with its declared schema.

    A micro-batch takes all files that wait, unless ``files_per_trigger`` sets fewer. Every
    batch reads the stored tables, so a backlog taken file by file would read them once per file.

    The path is written as a one-name glob (``[r]eviews.parquet``), which the
    file source accepts whether the table is one file or a folder of files.
    """
    path = table_path(data_dir, name)
    head, _, base = path.rpartition("/")
    pattern = f"{head}/[{base[0]}]{base[1:]}"
    stream = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(pattern)


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ reviews

def stream_review_sentiment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Good/bad counts per restaurant kept current while reviews stream in."""
    ensure_context_checkpoint_dir(spark)
    root = out or new_run_dir(spark, "stream_review_sentiment")
    restaurants = Inputs(spark, data_dir).restaurants.select("business_id")
    reviews = KeyedTable(spark, root, "review", loads.REVIEW_KEY)
    counts = KeyedTable(spark, root, "sentiment", ["business_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = loads.reviews_checked(batch)
        (loads.rejected("review", checked).write.mode("overwrite")
         .parquet(f"{root}/rejects/batch={batch_id}"))
        accepted = loads.normalize_reviews(checked.where(F.col("reason").isNull()))
        incoming = loads.keep_latest_rating(accepted).checkpoint(eager=True)
        if not incoming.take(1):
            return
        merge_max(reviews, incoming, F.struct("date", "stars"))
        touched = incoming.select("business_id").distinct().join(restaurants, "business_id", "left_semi")
        fresh = popularity.sentiment_counts(
            reviews.read().join(touched, "business_id", "left_semi"))
        replace_groups(counts, ["business_id"], touched, fresh)

    run_to_end(read_stream(spark, data_dir, "reviews"), handle, f"{root}/_checkpoint", "review_sentiment")
    final = counts.read()
    return final if final is not None else spark.createDataFrame(
        [], "business_id string, good_count bigint, bad_count bigint")


def stream_monthly_review_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct accepted reviews per month of their review date, late rows included."""
    ensure_context_checkpoint_dir(spark)
    root = out or new_run_dir(spark, "stream_monthly_review_counts")
    seen = KeyedTable(spark, root, "reviews_by_id", ["review_id"])
    months = KeyedTable(spark, root, "months", ["month"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = loads.accepted_reviews(batch).select(
            "review_id", F.trunc("date", "month").alias("month"), "stars")
        incoming = accepted.dropDuplicates(["review_id"]).checkpoint(eager=True)
        if not incoming.take(1):
            return
        merge_max(seen, incoming, F.struct("month", "stars"))
        touched = incoming.select("month").distinct()
        fresh = (seen.read().join(touched, "month", "left_semi").groupBy("month")
                 .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
        replace_groups(months, ["month"], touched, fresh)

    run_to_end(read_stream(spark, data_dir, "reviews"), handle, f"{root}/_checkpoint", "monthly_reviews")
    final = months.read()
    return final if final is not None else spark.createDataFrame(
        [], "month date, reviews bigint, mean_stars double")


# ----------------------------------------------------------------- check-ins

def stream_checkin_day_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Restaurant check-ins per weekday, each histogram replacing its previous one."""
    ensure_context_checkpoint_dir(spark)
    root = out or new_run_dir(spark, "stream_checkin_day_totals")
    restaurants = Inputs(spark, data_dir).restaurants
    histograms = KeyedTable(spark, root, "checkin", ["business_id"])
    daily = KeyedTable(spark, root, "daily", ["business_id", "day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = loads.load_checkins(batch).checkpoint(eager=True)
        if not incoming.take(1):
            return
        merge_max(histograms, incoming, loads.checkin_rank(F.col("checkin_info")))
        touched = incoming.select("business_id").distinct()
        current = histograms.read().join(touched, "business_id", "left_semi")
        fresh = popularity.checkins_by_day(popularity.explode_checkins(current), restaurants)
        replace_groups(daily, ["business_id"], touched, fresh)

    run_to_end(read_stream(spark, data_dir, "checkins"), handle, f"{root}/_checkpoint", "checkin_days")
    final = daily.read()
    return final if final is not None else spark.createDataFrame(
        [], "business_id string, city_key string, day int, count bigint")


# --------------------------------------------------------------------- posts

def stream_post_ratings(spark: SparkSession, data_dir: str, out: str | None = None,
                        artifacts: FeatureArtifacts | None = None) -> DataFrame:
    """Posts rated as they arrive, each post written once per micro-batch id."""
    ensure_context_checkpoint_dir(spark)
    root = out or new_run_dir(spark, "stream_post_ratings")
    art = artifacts or trained_artifacts(spark, data_dir, f"{root}/model")
    restaurants = Inputs(spark, data_dir).restaurants
    model = RatingModel.load(spark, art.model)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = matching.parse_posts(batch)
        (parsed.where(F.col("status") != "ok").write.mode("overwrite")
         .parquet(f"{root}/rejects/batch={batch_id}"))
        matched = matching.match_posts(parsed, restaurants)
        rated = model.predict(featurize_text(spark, art, matched, "review_text"))
        (rated.select("post_id", "user_id", "mention", "business_id",
                      F.col("distance").alias("name_distance"), F.col("prediction").alias("stars"))
         .write.mode("overwrite").parquet(f"{root}/ratings/batch={batch_id}"))

    run_to_end(read_stream(spark, data_dir, "posts"), handle, f"{root}/_checkpoint", "post_ratings")
    return spark.read.parquet(f"{root}/ratings").drop("batch")


# ---------------------------------------------------------------------- feed

def stream_feed_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The feed upsert as a stream; rows stored per table plus distinct rejects.

    Stored rows carry the feed batch that wrote them (the dump is batch 0),
    so a late line of an older batch never replaces a newer stored row.
    """
    ensure_context_checkpoint_dir(spark)
    root = out or new_run_dir(spark, "stream_feed_ingest")
    tables, rejects = ingest_plan.open_delivery_tables(spark, data_dir, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_plan.apply_delivery(tables, rejects, feedlib.parse_feed(batch).checkpoint(eager=True))

    run_to_end(read_stream(spark, data_dir, "raw_feed"), handle, f"{root}/_checkpoint", "feed_ingest")
    rows = [(name, tables[name].count()) for name in ingest_plan.TABLE_KEYS]
    rows.append(("rejects", rejects.count()))
    return spark.createDataFrame(rows, "table_name string, rows_stored bigint")
