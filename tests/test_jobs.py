"""Whole jobs over the test tables: streams equal batch, sketches stay in bounds."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from tests.conftest import sorted_rows
from venuelens.plans import popularity, training
from venuelens.streaming import jobs as streaming


def test_stream_review_sentiment_equals_batch_and_survives_rerun(spark, data_root):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="stream-sentiment-")
    first = sorted_rows(streaming.stream_review_sentiment(spark, folder, out).collect())
    want = sorted_rows(popularity.sentiment_counts(spark, folder).collect())
    assert first == want
    again = sorted_rows(streaming.stream_review_sentiment(spark, folder, out).collect())
    assert again == want


def test_stream_checkin_day_totals_equals_batch(spark, data_root):
    folder = f"{data_root}/odd"
    got = sorted_rows(streaming.stream_checkin_day_totals(spark, folder).collect())
    assert got == sorted_rows(popularity.checkins_by_day(spark, folder).collect())


def test_stream_monthly_counts_distinct_reviews(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["month"]: r["reviews"] for r in
           streaming.stream_monthly_review_counts(spark, folder).collect()}
    from venuelens.operators import loads
    from venuelens.sources import read_table
    accepted = loads.accepted_reviews(read_table(spark, folder, "reviews"))
    want = {r["month"]: r["n"] for r in accepted.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count_distinct("review_id").alias("n")).collect()}
    assert got == want


def test_distinct_reviewer_sketch_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["city_key"]: r["reviewers"] for r in
           popularity.approx_distinct_reviewers_by_city(spark, folder).collect()}
    from venuelens.plans.inputs import Inputs
    inp = Inputs(spark, folder)
    exact = {r["city_key"]: r["n"] for r in inp.restaurant_reviews.join(
        inp.restaurants, "business_id").groupBy("city_key")
        .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        tolerance = 2 if n < 1000 else 0.1 * n
        assert abs(got[city] - n) <= tolerance


def test_length_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from venuelens.plans.inputs import Inputs
    inp = Inputs(spark, folder)
    lengths = {}
    for r in inp.restaurant_reviews.join(inp.restaurants, "business_id").select(
            "city_key", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r["city_key"], []).append(r["n"])
    for row in popularity.approx_review_length_quantiles(spark, folder).collect():
        values = sorted(lengths[row["city_key"]])
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))


def test_prepare_features_split_is_complete_and_stable(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = training.prepare_features(spark, folder)
    rows = a.select("business_id", "user_id", "split").collect()
    assert {r["split"] for r in rows} == {"train", "test"}
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert abs(share - 0.8) < 0.02
    assert all(len(f) == 100 for f in a.select("features").limit(50).toPandas()["features"])


def test_stream_restart_after_failure_mid_batch(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="stream-restart-")
    real = streaming.replace_groups
    calls = {"n": 0}

    def failing_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("simulated executor loss after the state write")
        return real(*args, **kwargs)

    monkeypatch.setattr(streaming, "replace_groups", failing_once)
    try:
        streaming.stream_checkin_day_totals(spark, folder, out)
    except Exception:
        pass
    got = sorted_rows(streaming.stream_checkin_day_totals(spark, folder, out).collect())
    assert calls["n"] >= 2
    assert got == sorted_rows(popularity.checkins_by_day(spark, folder).collect())


def test_post_stream_continues_with_its_saved_model(spark, data_root, tmp_path):
    root = str(tmp_path / "posts")
    first = sorted_rows(streaming.stream_post_ratings(spark, f"{data_root}/odd", root).collect())
    assert first and sorted_rows(streaming.stream_post_ratings(spark, f"{data_root}/odd", root).collect()) == first


def test_sentiment_is_counted_before_the_shuffle_by_business(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = popularity.sentiment_counts(spark, f"{data_root}/odd")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("hashpartitioning(business_id") < plan.index("partial_count")


def test_saved_star_model_judges_tips_and_later_reviews(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path / "model")
    reviews = {r["city_key"]: r for r in popularity.city_sentiment_summary(spark, folder).collect()}
    cities = training.tip_sentiment_by_city(spark, folder, root).collect()
    assert {r["city_key"] for r in cities} == reviews.keys() and any(r["tips"] for r in cities)
    for r in cities:
        assert r["good_tips"] + r["bad_tips"] == r["tips"]
        assert (r["good_reviews"], r["bad_reviews"]) == (
            reviews[r["city_key"]]["good_reviews"], reviews[r["city_key"]]["bad_reviews"])
    deliveries = training.rating_model_drift(spark, folder, root).collect()
    assert len(list((tmp_path / "model").iterdir())) == 1  # trained once
    assert deliveries and all(0 <= r["accuracy"] <= 1 and 0 < r["majority_share"] <= 1 for r in deliveries)
