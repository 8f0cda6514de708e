"""Edge cases and properties of the operators, on small rows built here.

Business names, ids and texts below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.functions import (city_key, clean_text, parse_ymd, post_mention, post_review_text,
                                 round_stars, slot_day, slot_hour, strip_newlines, tokens,
                                 trim_space)
from venuelens.operators import analytics, factorization, features, loads, matching, popularity
from venuelens.operators.classifier import RatingModel, fit_rating_model
from venuelens.operators.indexing import dense_index, global_row_number
from venuelens.operators.stemming import porter_stem, stem_tokens
from venuelens.session import ensure_context_checkpoint_dir
from venuelens.sources import KeyedTable
from venuelens.sources.storage import merge_max


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_scalar_helpers(spark):
    assert str(one(spark, parse_ymd(F.col("v")), "2016-2-3")) == "2016-02-03"
    for bad in ["2015-02-30", "2014-13-01", "2016/05/04", "n/a", "", "2016-02-003", None]:
        assert one(spark, parse_ymd(F.col("v")), bad) is None
    stars = [one(spark, round_stars(F.col("v")), x, "v double") for x in [2.5, 3.5, 3.51, 3.96, 4.0]]
    assert stars == [2.0, 3.0, 4.0, 4.0, 4.0]
    assert one(spark, strip_newlines(F.col("v")), "good\nfood") == "goodfood"
    assert one(spark, trim_space(F.col("v")), " \t tip text\n ") == "tip text"
    assert one(spark, city_key(F.col("v")), " Water loo ") == "waterloo"
    assert one(spark, city_key(F.col("v")), "Montréal") == "montréal"


def test_post_parts(spark):
    assert one(spark, post_review_text(F.col("v")), "Nice#Soup Hut #lunch") == "Nice"
    assert one(spark, post_mention(F.col("v")), "Nice#Soup Hut #lunch") == "Soup Hut"
    assert one(spark, post_mention(F.col("v")), "No tag here") is None
    assert one(spark, post_mention(F.col("v")), "text ##weekend") == ""


def test_slot_keys(spark):
    keys = ["9-5", "07-1", "24-3", "7-", "noon-2", "9-7", "12-0-1", "-1"]
    rows = spark.createDataFrame([(k,) for k in keys], "v string").select(
        "v", slot_hour(F.col("v")).alias("h"), slot_day(F.col("v")).alias("d")).collect()
    valid = {r["v"]: (r["h"], r["d"]) for r in rows if r["h"] is not None and r["d"] is not None}
    assert valid == {"9-5": (9, 5), "07-1": (7, 1)}


def test_tokens_and_clean_text(spark):
    text = "The soup, really good!"
    assert one(spark, tokens(F.col("v")), text) == ["soup", "really", "good"]
    assert one(spark, clean_text(F.col("v")), "café  ok") == "caf   ok"


def _businesses(spark):
    # Made-up businesses: (id, name, city, categories)
    rows = [("b1", "Noodle Barn", "Waterloo", ["Noodles", "Restaurants"]),
            ("b2", "Taco Stand", "Water loo", ["Restaurants"]),
            ("b3", "Noodle Bars", "Las Vegas", ["Pop-Up Restaurants"]),
            ("b4", "Key Cutters", "Waterloo", ["Shopping"]),
            ("b5", "Soup Hut", "Waterloo", ["Restaurants"]),
            ("b6", "Odd Cafe", "waterloo", ["restaurants"]),
            ("b7", "No Categories", "Waterloo", None)]
    return spark.createDataFrame(rows, "business_id string, name string, city string, "
                                       "categories array<string>")


def test_restaurant_filter_rules(spark):
    biz = _businesses(spark)
    ids = {r[0] for r in popularity.restaurant_filter(biz).select("business_id").collect()}
    assert ids == {"b1", "b2", "b3", "b5"}
    exact = {r[0] for r in popularity.restaurant_filter(biz, exact=True).select("business_id").collect()}
    assert exact == {"b1", "b2", "b5"}


def test_leaderboard_on_hand_made_rows(spark):
    biz = _businesses(spark)
    reviews = spark.createDataFrame(
        [("r1", "b1", "u1", 2.0, "meh", "2015-01-01"), ("r2", "b1", "u1", 5.0, "great", "2016-01-01"),
         ("r3", "b1", "u2", 3.0, "ok", "2016-01-01"), ("r4", "b1", "u3", 1.0, "bad", "2016-01-01"),
         ("r5", "b2", "u1", 4.0, "good", "2016-01-01"), ("r6", "b2", "u2", 2.0, "poor", "2016-01-01"),
         ("r7", "b3", "u2", 4.0, "good", "2016-01-01"), ("r8", "b3", "u3", 2.0, "poor", "2016-01-01"),
         ("r9", "b4", "u1", 5.0, "keys", "2016-01-01"), ("r10", "b5", "u3", 5.0, "soup", "2016-01-01")],
        "review_id string, business_id string, user_id string, stars double, text string, date string")
    checkins = spark.createDataFrame(
        [("b1", {"9-0": 2, "18-0": 3, "12-5": 1}), ("b2", {"20-0": 5}), ("b3", {"1-0": 9}),
         ("b4", {"10-0": 7}), ("b5", {"12-0": 8})], "business_id string, checkin_info map<string,bigint>")
    restaurants = popularity.restaurant_filter(biz)
    counts = popularity.sentiment_counts(
        popularity.restaurant_reviews(loads.load_reviews(reviews), restaurants))
    daily = popularity.checkins_by_day(popularity.explode_checkins(loads.load_checkins(checkins)),
                                       restaurants)
    for keep, want in [(False, [("Noodle Barn", 5, 2, 1), ("Taco Stand", 5, 1, 1)]),
                       (True, [("Soup Hut", 8, 1, 0), ("Noodle Barn", 5, 2, 1),
                               ("Taco Stand", 5, 1, 1)])]:
        cands = popularity.leaderboard_candidates(
            daily, popularity.good_bad_reviews(counts, keep), restaurants)
        rows = popularity.city_day_leaderboard(cands, "WATERLOO", 0).orderBy("rank").collect()
        assert [(r["name"], r["checkins"], r["good_count"], r["bad_count"]) for r in rows] == want
    assert popularity.city_day_leaderboard(
        popularity.leaderboard_candidates(daily, popularity.good_bad_reviews(counts), restaurants),
        "Atlantis", 0).count() == 0


def test_keyed_review_load_picks_latest_then_stars_then_text(spark):
    rows = [("a", "b", "u", 3.0, "x", "2015-1-1"), ("b", "b", "u", 2.0, "y", "2016-01-01"),
            ("c", "b", "u", 4.0, "a", "2016-01-01"), ("d", "b", "u", 4.0, "b", "2016-01-01"),
            ("d", "b", "u", 4.0, "b", "2016-01-01"), ("e", "b", "u", None, "z", "2017-01-01")]
    df = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, "
                                     "stars double, text string, date string")
    kept = loads.load_reviews(df).collect()
    assert len(kept) == 1 and kept[0]["text"] == "b" and kept[0]["stars"] == 4.0


def brute_force(mentions, names):
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]
    return {m: min((lev(m, n), bid) for bid, n in names) for m in mentions}


def test_nearest_names_equals_brute_force(spark):
    # Made-up names and mentions, including ties, junk and non-ASCII text.
    names = [("b1", "Noodle Barn"), ("b3", "Noodle Bars"), ("b2", "Taco Stand"),
             ("b4", "Soup Hut"), ("b5", "Café Crème"), ("b0", "Soup Hut"), ("b6", "X")]
    mentions = ["Noodle Bar", "TacoStand", "Soup Hut", "cafe creme", "zzzzzzzzzzzzzzzzzzzzzzzz",
                "", "Q", "Taco Stand and more words here"]
    got = matching.nearest_names(
        spark.createDataFrame([(m,) for m in mentions], "mention string"),
        spark.createDataFrame(names, "business_id string, name string")).collect()
    want = brute_force(mentions, names)
    assert {r["mention"]: (r["distance"], r["business_id"]) for r in got} == want


def test_names_several_edits_away_equal_brute_force(spark):
    # Made-up names; each mention is a name with up to six random edits.
    rng = random.Random(5)
    names = [(f"b{k:02d}", "".join(rng.choice("abé ") for _ in range(rng.randint(1, 14)))) for k in range(60)]
    mentions = set()
    for k in range(120):
        word = list(rng.choice(names)[1])
        for _ in range(k % 7):
            at = rng.randint(0, len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b", "é"])
        mentions.add("".join(word))
    got = matching.nearest_names(
        spark.createDataFrame([(m,) for m in mentions], "mention string"),
        spark.createDataFrame(names, "business_id string, name string")).collect()
    assert {r["mention"]: (r["distance"], r["business_id"]) for r in got} == brute_force(mentions, names)


def test_dense_index_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(f"k{i % 37:03d}",) for i in range(200)] + [(None,)], "k string")
    rows = dense_index(keys, "k").orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(1, 38))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)
    ranked = global_row_number(spark.range(1000).repartition(7), [F.col("id").desc()], "rn")
    assert all(r["rn"] == 1000 - r["id"] for r in ranked.collect())


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    split = features.hash_split(["k"], [0.8, 0.2], ["train", "test"], 7)
    a = {r["k"]: r["s"] for r in df.repartition(3).select("k", split.alias("s")).collect()}
    b = {r["k"]: r["s"] for r in df.repartition(11).select("k", split.alias("s")).collect()}
    assert a == b
    assert abs(sum(v == "train" for v in a.values()) / len(a) - 0.8) < 0.01


def test_naive_bayes_matches_formulas_and_returns_labels(spark, tmp_path):
    from pyspark.ml.linalg import Vectors

    rows = [(1.0, Vectors.dense([3.0, 0.0, 1.0])), (1.0, Vectors.dense([2.0, 1.0, 0.0])),
            (5.0, Vectors.dense([0.0, 4.0, 1.0])), (5.0, Vectors.dense([0.0, 3.0, 2.0])),
            (5.0, Vectors.dense([1.0, 2.0, 2.0]))]
    train = spark.createDataFrame(rows, ["label", "vec"])
    model = fit_rating_model(train, smoothing=1.0)
    assert model.labels == [1.0, 5.0]
    n_c, total, a = {1.0: 2, 5.0: 3}, 5, 1.0
    sums = {1.0: [5.0, 1.0, 1.0], 5.0: [1.0, 9.0, 5.0]}
    prior = {c: math.log((n_c[c] + a) / (total + 2 * a)) for c in n_c}
    theta = {c: [math.log((s + a) / (sum(sums[c]) + 3 * a)) for s in sums[c]] for c in sums}
    assert model.nb.pi.toArray().tolist() == pytest.approx([prior[1.0], prior[5.0]])
    assert model.nb.theta.toArray()[1].tolist() == pytest.approx(theta[5.0])
    test = spark.createDataFrame([(0.0, Vectors.dense([0.0, 5.0, 0.0])),
                                  (0.0, Vectors.dense([5.0, 0.0, 0.0]))], ["label", "vec"])
    preds = [r["prediction"] for r in model.predict(test).collect()]
    assert preds == [5.0, 1.0]
    model.save(str(tmp_path / "m"))
    again = RatingModel.load(spark, str(tmp_path / "m"))
    assert [r["prediction"] for r in again.predict(test).collect()] == preds


def test_libsvm_line_round_trip(spark):
    df = spark.createDataFrame([(4.0, [0.0, 1.5, 0.0, 1e-12]), (2.0, [0.0, 0.0])],
                               "label double, f array<double>")
    lines = [r[0] for r in df.select(features.libsvm_line(F.col("label"), F.col("f"))).collect()]
    assert lines == ["4.0 2:1.5 4:1.0E-12", "2.0"]


def test_porter_stemmer_examples():
    pairs = {"running": "run", "ponies": "poni", "caresses": "caress", "agreed": "agre",
             "generalizations": "gener", "oscillators": "oscil", "sky": "sky", "is": "i", "us": "u", "y" * 1500: "y" * 1499 + "i"}
    assert {w: porter_stem(w) for w in pairs} == pairs


def test_keywords_prefer_words_other_restaurants_lack(spark):
    ensure_context_checkpoint_dir(spark)
    table = spark.createDataFrame([("a", ["pie", "good"]), ("a", ["pie", "ale"]), ("b", ["good", "tea"]), ("c", [])],
                                  "business_id string, tokens array<string>")
    rare = round(math.log(3 / 2), 6)
    assert sorted(map(tuple, analytics.restaurant_keywords(table, 2).collect())) == [
        ("a", 1, "pie", 2, round(2 * math.log(3 / 2), 6)), ("a", 2, "ale", 1, rare),
        ("b", 1, "tea", 1, rare), ("b", 2, "good", 1, 0.0)]


def test_stem_tokens_keeps_length_and_order(spark):
    table = spark.createDataFrame([("b", "u", ["running", "ponies", "running"]), ("b", "v", [])],
                                  "business_id string, user_id string, tokens array<string>")
    got = {r["user_id"]: r["stems"] for r in stem_tokens(table).collect()}
    assert got == {"u": ["run", "poni", "run"], "v": []}


def test_keyed_table_survives_stopped_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "t", ["k"])
    pair = "k string, v int"
    # The first load stopped after some of its rows.
    spark.createDataFrame([("a", 0, False)], f"{pair}, _deleted boolean").write.parquet(str(tmp_path / "t" / "delivery=1"))
    (tmp_path / "t" / "delivery=1" / "_SUCCESS").unlink()
    assert table.read() is None
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], pair))
    (tmp_path / "t" / "delivery=3").mkdir()  # stopped before its first row
    for _ in range(2):
        table.upsert(spark.createDataFrame([("b", 3), ("c", 4)], pair))
        assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_keyed_table_writes_only_changes_until_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "t", ["k"])
    table.upsert(spark.range(1000).select(F.col("id").alias("k"), F.lit(0).alias("v")))
    pair = "k bigint, v int"
    table.upsert(spark.createDataFrame([(1, 5), (2000, 5)], pair), spark.createDataFrame([(2,)], "k bigint"))
    table.upsert(spark.createDataFrame([(1, 6), (2, 7)], pair), spark.createDataFrame([(3,)], "k bigint"))
    assert [spark.read.parquet(str(tmp_path / "t" / f"delivery={n}")).count() for n in (2, 3)] == [3, 3]
    want = sorted([(k, 0) for k in range(1000) if k not in (1, 2, 3)] + [(1, 6), (2, 7), (2000, 5)])
    assert sorted(map(tuple, table.read().collect())) == want
    (tmp_path / "t" / "delivery=4").mkdir()  # left behind by a compaction that was stopped
    assert [p.rsplit("/", 1)[1] for p in table.compact()] == ["delivery=4"]
    assert sorted(map(tuple, table.read().collect())) == want
    assert sorted(p.name for p in (tmp_path / "t").iterdir()) == ["delivery=4", "delivery=5"]


def test_compaction_keeps_deleted_rows_deleted_beside_folders_of_other_runs(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "t", ["k"])
    spark.createDataFrame([("a", 1, False), ("b", 1, False)], "k string, v int, _deleted boolean").write.parquet(
        str(tmp_path / "t" / "delivery=1"))  # written by another process
    table.upsert(spark.createDataFrame([], "k string, v int"), spark.createDataFrame([("a",)], "k string"))
    assert [p.rsplit("/", 1)[1] for p in table.compact()] == ["delivery=1"]
    assert list(map(tuple, table.read().collect())) == [("b", 1)]


def test_merge_writes_only_rows_that_beat_the_stored_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "t", ["k"])
    pair = "k string, v int"
    merge_max(table, spark.createDataFrame([("a", 1), ("a", 4), ("b", 2)], pair), F.col("v"))
    merge_max(table, spark.createDataFrame([("a", 4), ("b", 3), ("c", 1)], pair), F.col("v"))
    written = spark.read.parquet(str(tmp_path / "t" / "delivery=2"))
    assert sorted(map(tuple, written.select("k", "v").collect())) == [("b", 3), ("c", 1)]
    assert sorted(map(tuple, table.read().collect())) == [("a", 4), ("b", 3), ("c", 1)]


@pytest.mark.parametrize("block", [4096, 3])
def test_top_n_settles_ties_at_the_cut_by_item(spark, block):
    factors = [(k, [1.0, 2.0]) for k in range(1, 9)]
    schema = "id int, features array<float>"
    model = SimpleNamespace(userFactors=spark.createDataFrame([(5, [1.0, 1.0]), (6, [0.0, 1.0])], schema),
                            itemFactors=spark.createDataFrame([*factors[::-1], (9, [2.0, 2.0])], schema))
    wanted = spark.createDataFrame([(5,), (77,)], "user int")
    got = [tuple(r) for r in factorization.top_n(model, 3, wanted, block).orderBy("rank").collect()]
    assert got == [(5, 1, 9, 4.0), (5, 2, 1, 3.0), (5, 3, 2, 3.0)]
    assert factorization.top_n(model, 3, None, block).count() == 6


def _random_model(spark, users=40, items=90):
    rng = np.random.default_rng(3)
    sides = [spark.createDataFrame([(k, rng.normal(size=3).astype("float32").tolist()) for k in range(n)], "id int, features array<float>")
             for n in (users, items)]
    return SimpleNamespace(userFactors=sides[0], itemFactors=sides[1])


def test_top_n_deals_users_out_and_lists_travel_whole(spark):
    """Few bytes of factors make long lists, so users are not left to one task, nor lists sorted row by row."""
    best = factorization.top_n(_random_model(spark), 5, None, 16)
    assert len(best.collect()) == 200
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "row_number" not in plan


def test_top_n_of_items_asked_for_keeps_their_ranks(spark, monkeypatch):
    model = _random_model(spark)
    pairs = spark.range(40).crossJoin(spark.range(0, 90, 7).toDF("item")).select(F.col("id").cast("int").alias("user"), F.col("item").cast("int"))
    whole = {tuple(r) for r in factorization.top_n(model, 30, None, 16).collect()}
    expected = {r for r in whole if r[2] % 7 == 0}
    assert expected and {tuple(r) for r in factorization.top_n(model, 30, None, 16, pairs.union(pairs)).collect()} == expected
    monkeypatch.setattr(factorization, "_BLOCKS_AT_ONCE", 2)  # lists from several tasks are brought together
    assert {tuple(r) for r in factorization.top_n(model, 30, None, 16).collect()} == whole


def test_top_n_equals_scoring_every_item(spark):
    rng = np.random.default_rng(5)
    model = SimpleNamespace(**{side: spark.createDataFrame(
        [(int(i), [float(x) for x in f]) for i, f in enumerate(rng.integers(-3, 4, (many, 3)) * scale)], "id int, features array<float>")
        for side, many, scale in (("userFactors", 30, 1), ("itemFactors", 200, 1))})
    items, users = (np.array([r["features"] for r in side.orderBy("id").collect()]) for side in (model.itemFactors, model.userFactors))
    expected = {(u, rank, i) for u, scores in enumerate(users @ items.T)
                for rank, i in enumerate(sorted(range(200), key=lambda i: (-scores[i], i))[:7], 1)}
    assert {tuple(r)[:3] for r in factorization.top_n(model, 7, None, 16).collect()} == expected


def test_lists_close_to_items_with_short_factors():
    lists = factorization.TopLists(np.array([4], np.int32), np.array([[1.0, 0.0]], np.float32), 2)
    lists.offer(np.array([1, 2, 3], np.int32), np.array([[5, 0], [4, 0], [3, 0]], np.float32))
    lists.offer(np.array([9, 0], np.int32), np.array([[4, 0], [4, 0]], np.float32))
    assert lists.rows().to_pydict() == {"user": [4, 4], "item": [1, 0], "score": [5.0, 4.0]}
    before = lists.items
    lists.offer(np.array([8], np.int32), np.array([[3, 0]], np.float32))
    assert lists.items is before and len(lists.rows()) == 2
