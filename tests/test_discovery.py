"""Jobs that suggest restaurants, on small tables made up for the tests, against comparing every pair."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from venuelens.operators import also_liked, analytics, matching, nearby


def _distance(a, b) -> int:
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))


def _places() -> dict[str, tuple[float, float]]:
    """A dense city, lone places, both sides of the 180th meridian, the poles, many on one spot."""
    rng = random.Random(8)
    city = [(48 + rng.gauss(0, 0.01), 2 + rng.gauss(0, 0.01)) for _ in range(150)]
    alone = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    edge = [(10 + rng.gauss(0, 0.001), side * (180 - rng.random() / 100)) for side in (1, -1) for _ in range(20)]
    poles = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (89.99, 77.0), (89.99, -103.0)]
    spots = [(48.0, 2.0)] * 40 + [(10.0, 180.0), (10.0, -180.0), (0.0, 0.0), (-0.0, 0.0)]
    places = city + alone + edge + poles + spots
    return {f"{k * 7919 % 1000:03d}": p for k, p in enumerate(places)}


@pytest.mark.parametrize("n", [1, 10, 400])
def test_nearest_places_equal_measuring_every_pair(spark, n):
    places = _places()
    rows = [(k, *p, "extra") for k, p in places.items()] + [
        ("x1", None, 2.0, ""), ("x2", float("nan"), 2.0, ""), ("x3", 91.0, 2.0, ""), ("x4", 48.0, 181.0, "")]
    found = nearby.nearest_places(spark.createDataFrame(rows, "business_id string, latitude double, longitude double, ids string"), n)
    expected = {(a, rank, b, d) for a in places for rank, (d, b) in enumerate(
        sorted((_distance(places[a], places[b]), b) for b in places if b != a)[:n], 1)}
    assert {tuple(r) for r in found.select("business_id", "rank", "neighbor_id", "distance_m").collect()} == expected


def test_nearest_places_without_others(spark):
    schema = "business_id string, latitude double, longitude double"
    assert nearby.nearest_places(spark.createDataFrame([("a", 1.0, 1.0)], schema), 3).count() == 0
    assert nearby.nearest_places(spark.createDataFrame([], schema), 3).count() == 0


@pytest.mark.parametrize("block", [3, 1000])
def test_also_liked_equals_comparing_every_two(spark, block):
    rng = random.Random(9)
    likes = {(f"p{p}", f"r{r}") for p in range(40) for r in rng.sample(range(30), rng.randrange(5))}
    likes |= {("busy", f"r{r}") for r in range(28)} | {(f"p{p}", "r1") for p in range(40)} | {("lone", "r99")}
    fans = {r: {p for p, liked in likes if liked == r} for _, r in likes}
    expected = set()
    for a in fans:
        scored = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b)
                        for b in fans if b != a and fans[a] & fans[b])
        expected |= {(a, rank, b, -common, -similarity) for rank, (similarity, common, b) in enumerate(scored[:5], 1)}
    found = also_liked.also_liked(spark.createDataFrame(sorted(likes), "user_id string, business_id string"), 5, block)
    assert {tuple(r) for r in found.collect()} == expected


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 4])
def test_similar_names_equal_comparing_every_two(spark, most):
    rng = random.Random(10)
    names = ["".join(rng.choice("abé ") for _ in range(rng.randrange(9))) for _ in range(90)]
    rows = [(city, name) for name in names for city in ("x", "y")[:rng.randrange(3)]] + [("x", "Café 😀 Roma"), ("x", "Cafe 😀 Roma")]
    counts = Counter(rows)
    expected = {(city, a, b, _edits(a, b), counts[city, a], counts[city, b]) for city, a in counts for other, b in counts
                if city == other and (a.encode() < b.encode() and _edits(a, b) <= most or a == b and counts[city, a] > 1)}
    found = matching.similar_names(spark.createDataFrame(rows, "city_key string, name string"), most)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_trending_equals_recount(spark):
    rng = random.Random(12)
    months = [f"{2015 + m // 12}-{m % 12 + 1:02d}-01" for m in range(20)]
    rows = [(f"b{b}", measure, m, rng.randrange(1, 9)) for b in range(25) for measure in ("checkins", "reviews")
            for m in months[rng.randrange(19):] if rng.random() < 0.6]
    rows += [("spike", "reviews", months[0], 2), ("spike", "reviews", months[18], 900)]
    last = {measure: max(m for _, kind, m, _ in rows if kind == measure) for measure in ("checkins", "reviews")}
    expected = []
    for business, measure in {r[:2] for r in rows}:
        counts = {m: n for b, kind, m, n in rows if (b, kind) == (business, measure)}
        series = [counts.get(m, 0) for m in months if min(counts) <= m <= last[measure]]
        if len(series) > 3:
            recent, earlier = float(statistics.median(series[-3:])), statistics.fmean(series[:-3])
            growth = round((recent + 1) / (earlier + 1), 9)
            if growth > 1:
                expected.append((measure, -growth, -sum(series), business, recent, round(earlier, 9)))
    ranked = {(m, rank, e[3], *e[4:], -e[1]) for m in last for rank, e in enumerate(sorted(e for e in expected if e[0] == m)[:6], 1)}
    monthly = spark.createDataFrame(rows, "business_id string, measure string, month string, rows long").withColumn("month", F.to_date("month"))
    restaurants = spark.createDataFrame([(b, "name", "city") for b in {r[0] for r in rows}], "business_id string, name string, city_key string")
    found = analytics.trending(monthly, restaurants, 6).collect()
    assert {(r["measure"], r["rank"], r["business_id"], r["recent"], round(r["earlier"], 9), r["growth"]) for r in found} == ranked
    assert "spike" not in {r["business_id"] for r in found}


def test_letters_rule_out_far_names_only(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choice("aeionrtslcudhmpxyz É") for _ in range(rng.randrange(5, 30))) for _ in range(120)]
    mentions, names = texts[:40], texts[40:]
    found = matching._of_like_letters(spark.createDataFrame([(m, len(m)) for m in mentions], "m string, ml int"),
                                      spark.createDataFrame([(n, len(n), n) for n in names], "n string, nl int, business_id string"), 8)
    pairs = {(r["m"], r["n"]) for r in found.collect()}
    assert {(m, n) for m in mentions for n in names if _edits(m, n) <= 8} <= pairs
    assert 1.5 * len(pairs) < sum(abs(len(m) - len(n)) <= 8 for m in mentions for n in names)


def test_few_far_mentions_are_compared_by_several_tasks(spark, monkeypatch):
    rng = random.Random(17)
    texts = ["".join(rng.choice("aeionrt É") for _ in range(rng.randrange(4, 12))) for _ in range(120)]
    mentions = spark.createDataFrame([(m, len(m)) for m in set(texts[:40])], "m string, ml int")
    names = spark.createDataFrame([(n, len(n), n) for n in set(texts[40:])], "n string, nl int, business_id string")
    expected = {(m, n) for m in texts[:40] for n in texts[40:] if _edits(m, n) <= 6}
    for at_once in (20_000, 15):  # all mentions sent to every task, then met in blocks
        monkeypatch.setattr(matching, "_MENTIONS_AT_ONCE", at_once, raising=False)
        found = matching._of_like_letters(mentions, names, 6).where(F.levenshtein("m", "n") <= 6)
        rows = found.select("m", "n", F.spark_partition_id().alias("task")).collect()
        assert {(r["m"], r["n"]) for r in rows} == expected
        assert len({r["task"] for r in rows}) > 1


def test_nearest_places_are_chosen_before_any_pair_is_sorted(spark, monkeypatch):
    monkeypatch.setattr(nearby, "_CROWD", 4)  # so that small cubes are dealt out to several lists
    places = _places()
    found = nearby.nearest_places(spark.createDataFrame(
        [(k, *p) for k, p in places.items()], "business_id string, latitude double, longitude double"), 5)
    expected = {(a, rank, b, d) for a in places for rank, (d, b) in enumerate(
        sorted((_distance(places[a], places[b]), b) for b in places if b != a)[:5], 1)}
    assert {tuple(r) for r in found.select("business_id", "rank", "neighbor_id", "distance_m").collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Sort [" in line and "distance_m" in line]
