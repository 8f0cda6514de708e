"""Streams over tables of several files: how many micro-batches they take, and what they return."""

from __future__ import annotations

import json

import pytest

from tests.conftest import sorted_rows
from venuelens.plans import popularity
from venuelens.sources import SCHEMAS
from venuelens.streaming import jobs as streaming


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds a file to a table of the returned folder's ``data``."""
    def add(name: str, *rows: tuple) -> None:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet")

    # Made-up tables.
    add("businesses", *[(b, f"Place {b}", "Waterloo", "ON", None, 43.5, -80.5, 4.0, 3, ["Restaurants"]) for b in "ab"])
    return add


def batches(tmp_path) -> int:
    return len([p for p in (tmp_path / "out/_checkpoint/commits").iterdir() if p.name.isdigit()])


def test_post_stream_matches_waiting_files_at_once(spark, tmp_path, arrive):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for k in range(8):  # made-up reviews, enough to train on
        arrive("reviews", (f"r{k}", "ab"[k % 2], f"u{k}", 1.0 + 4 * (k % 2), "awful stale soup" if k % 2 == 0 else "lovely fresh bread", "2015-01-01"))
    for k in range(3):
        arrive("posts", (k, f"u{k}", None, f"lovely bread #Place {'ab'[k % 2]}#"))
    assert streaming.stream_post_ratings(spark, data, out).count() == 3
    assert batches(tmp_path) == 1
    arrive("posts", (3, "u", None, "awful soup #Place b"), (4, "u", None, "no mention"))
    got = streaming.stream_post_ratings(spark, data, out)
    assert sorted_rows(got.select("post_id", "business_id").collect()) == [(0, "a"), (1, "b"), (2, "a"), (3, "b")]
    assert batches(tmp_path) == 2


def test_sentiment_stream_counts_waiting_files_at_once(spark, tmp_path, arrive):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for k, stars in enumerate([5.0, 1.0, 4.0]):
        arrive("reviews", (f"r{k}", "a", f"u{k}", stars, "soup", "2015-01-02"), (f"s{k}", "a", "u", stars, "bread", f"2015-01-0{k + 1}"))
    assert sorted_rows(streaming.stream_review_sentiment(spark, data, out).collect()) == [("a", 3, 1)]
    assert batches(tmp_path) == 1
    arrive("reviews", ("t", "a", "u", 1.0, "late", "2014-01-01"), ("v", "b", "u", 2.0, "soup", "2015-01-01"))
    got = streaming.stream_review_sentiment(spark, data, out)
    assert sorted_rows(got.collect()) == sorted_rows(popularity.sentiment_counts(spark, data).collect()) == [("a", 3, 1), ("b", 0, 1)]
    assert batches(tmp_path) == 2


def test_checkin_stream_totals_waiting_files_at_once(spark, tmp_path, arrive):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for n in (1, 3, 2):
        arrive("checkins", ("a", {"1-1": n, "2-1": n}))
    assert sorted_rows(streaming.stream_checkin_day_totals(spark, data, out).collect()) == [("a", "waterloo", 1, 6)]
    assert batches(tmp_path) == 1
    arrive("checkins", ("a", {"1-2": 9}), ("b", {"1-1": 1}))
    got = streaming.stream_checkin_day_totals(spark, data, out)
    assert sorted_rows(got.collect()) == sorted_rows(popularity.checkins_by_day(spark, data).collect())
    assert batches(tmp_path) == 2


def test_monthly_stream_counts_waiting_files_at_once(spark, tmp_path, arrive):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for k in range(3):
        arrive("reviews", (f"r{k}", "a", "u", 1.0 + k, "soup", f"2015-01-0{k + 1}"), ("same", "a", "v", 2.0, "soup", "2015-02-01"))
    assert sorted_rows(streaming.stream_monthly_review_counts(spark, data, out).collect()) == [("2015-01-01", 3, 2.0), ("2015-02-01", 1, 2.0)]
    assert batches(tmp_path) == 1
    arrive("reviews", ("late", "b", "w", 4.0, "bread", "2015-02-09"))
    got = streaming.stream_monthly_review_counts(spark, data, out)
    assert sorted_rows(got.collect()) == [("2015-01-01", 3, 2.0), ("2015-02-01", 2, 3.0)]
    assert batches(tmp_path) == 2
