"""Features, the star model and the stored restaurant tables, recounted in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF

from tests.conftest import sorted_rows
from venuelens.plans import popularity, training


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def features(spark, folder):
    return training.prepare_features(spark, folder).collect()


def test_vectors_weigh_hashed_words_by_their_rarity(spark, folder, features):
    buckets = HashingTF(numFeatures=100, inputCol="tokens", outputCol="tf")
    number = {word: buckets.indexOf(word) for word in {w for r in features for w in r["tokens"]}}
    counts = {(r["business_id"], r["user_id"]): Counter(number[w] for w in r["tokens"]) for r in features}
    with_bucket = Counter(bucket for found in counts.values() for bucket in found)
    weight = {bucket: math.log((len(features) + 1) / (n + 1)) for bucket, n in with_bucket.items()}
    for r in features:
        found = counts[r["business_id"], r["user_id"]]
        assert r["features"] == pytest.approx([found[b] * weight.get(b, 0.0) for b in range(100)])
    reviews = {(r["business_id"], r["user_id"]): r for r in popularity.restaurant_reviews(spark, folder).collect()}
    assert counts.keys() == reviews.keys()
    for r in features:
        assert r["label"] == math.ceil(reviews[r["business_id"], r["user_id"]]["stars"] - 0.5)


def test_star_model_report_counts_its_own_predictions(spark, folder, features):
    report = {r["split"]: r for r in training.train_rating_model(spark, folder).collect()}
    common = min(Counter(r["label"] for r in features if r["split"] == "train").items(), key=lambda c: (-c[1], c[0]))[0]
    held_out = training.predict_review_stars(spark, folder).collect()
    test = [r for r in features if r["split"] == "test"]
    assert {(r["business_id"], r["user_id"], r["label"]) for r in held_out} == {(r["business_id"], r["user_id"], r["label"]) for r in test}
    right = sum(r["prediction"] == r["label"] for r in held_out)
    assert report["test"]["rows"] == len(test) and report["test"]["accuracy"] == pytest.approx(right / len(test))
    assert report["test"]["majority_share"] == pytest.approx(sum(r["label"] == common for r in test) / len(test))
    assert report["train"]["rows"] == len(features) - len(test)


def test_star_model_equals_naive_bayes_by_hand(spark, folder, features):
    sums, rows = defaultdict(lambda: [0.0] * 100), Counter()
    for r in features:
        if r["split"] == "train":
            rows[r["label"]] += 1
            sums[r["label"]] = [a + b for a, b in zip(sums[r["label"]], r["features"])]
    classes = sorted(rows)
    prior = {c: math.log(rows[c] + 100) for c in classes}
    word = {c: [math.log(x + 100) - math.log(sum(sums[c]) + 100 * 100) for x in sums[c]] for c in classes}
    points = {(r["business_id"], r["user_id"]): {c: prior[c] + sum(f * w for f, w in zip(r["features"], word[c]) if f) for c in classes}
              for r in features}
    for r in training.predict_review_stars(spark, folder).collect():
        found = points[r["business_id"], r["user_id"]]
        assert found[r["prediction"]] == pytest.approx(max(found.values()), abs=1e-6)


def test_stored_restaurant_tables(spark, folder, tmp_path):
    directory = sorted_rows(popularity.build_restaurant_tables(spark, folder, str(tmp_path / "a")).collect())
    restaurants = popularity.restaurant_filter(spark, folder).select("business_id", "name")
    assert directory == sorted_rows(restaurants.collect())
    assert sorted_rows(spark.read.parquet(str(tmp_path / "a/reviewer_data")).collect()) == sorted_rows(
        popularity.restaurant_reviews(spark, folder).collect())


def test_stored_cities_are_read_one_at_a_time(spark, folder, tmp_path):
    root = str(tmp_path / "b")
    daily = popularity.checkins_by_day(spark, folder).select("business_id", "city_key", "day", "count").collect()
    assert sorted_rows(popularity.build_popularity_tables(spark, folder, root).collect()) == sorted_rows(daily)
    assert sorted_rows(spark.read.parquet(f"{root}/good_bad_reviews").collect()) == sorted_rows(
        popularity.good_bad_reviews(spark, folder).collect())
    for city in sorted({r["city_key"] for r in daily})[:3]:
        found = popularity.read_city(spark, f"{root}/city", f" {city} ")
        assert sorted_rows(found.select("business_id", "day", "count").collect()) == sorted_rows(
            [(r["business_id"], r["day"], r["count"]) for r in daily if r["city_key"] == city])
