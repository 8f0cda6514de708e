"""The recommender's stages over one small set of tables, each recounted in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from venuelens.plans.recommend import Recommender


@pytest.fixture(scope="module")
def recommender(spark, data_root, tmp_path_factory):
    return Recommender(spark, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("recommender") / "out"))


@pytest.fixture(scope="module")
def splits(recommender):
    return recommender.splits.collect()


def test_split_keeps_every_rating_once_and_posts_in_training(recommender, splits):
    def ratings(rows):
        return Counter((r["user"], r["item"], r["rating"], r["source"]) for r in rows)

    assert ratings(splits) == ratings(recommender.matrix.collect())
    assert {r["split"] for r in splits if r["source"] == "post"} == {"train"}
    part = defaultdict(set)
    for r in splits:
        part[r["user"], r["item"], r["source"]].add(r["split"])
    assert all(len(names) == 1 for names in part.values())


def test_candidates_are_the_best_scores_in_order(recommender):
    items = {r["id"]: r["features"] for r in recommender.model.itemFactors.collect()}
    users = {r["id"]: r["features"] for r in recommender.model.userFactors.collect()}
    lists = defaultdict(list)
    for r in recommender.candidates(5).orderBy("user", "rank").collect():
        lists[r["user"]].append(r)
    assert lists
    for user, rows in lists.items():
        best = sorted((sum(a * b for a, b in zip(users[user], f)) for f in items.values()), reverse=True)[:5]
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert [r["score"] for r in rows] == pytest.approx(best, abs=1e-4)


def test_report_has_its_figures_as_text(spark, recommender, splits):
    row = recommender.report.first()
    parts = Counter(r["split"] for r in splits)
    assert (row["training_rows"], row["validation_rows"], row["test_rows"]) == (parts["train"], parts["validation"], parts["test"])
    *counts, model = row["lines"]
    assert counts == [f"no of training Data = {parts['train']}", f"no of validation Data = {parts['validation']}",
                      f"no of Test Data = {parts['test']}"]
    assert model.split("\n") == ["Best Model has following features:-", "lambda = 0.100000,", "Rank = 8,", "Iterations= 10,",
                                 f"RMSE on Test={row['test_rmse']:.6f}"]
    saved = [r["value"] for r in spark.read.text(f"{recommender.root}/model_information").collect()]
    assert saved == [*counts, *model.split("\n")]


def test_coverage_explains_the_number_of_answers(recommender):
    answers = Counter(r["request_id"] for r in recommender.recommend_for_requests().collect())
    rows = recommender.request_coverage().collect()
    assert len(rows) == recommender.inp.raw("requests").count()
    steps = ["candidates", "in_city", "with_checkins", "answerable"]
    for r in rows:
        counts = [r[s] for s in steps]
        assert counts == sorted(counts, reverse=True)
        assert answers[r["request_id"]] == min(20, r["answerable"])
        assert r["empty_at"] == next((s for s in steps if r[s] == 0), None)


def test_quality_counts_held_out_likes_in_the_lists(recommender, splits):
    train = [r for r in splits if r["split"] == "train"]
    users, seen = {r["user"] for r in train}, Counter(r["item"] for r in train)
    likes = [(r["user"], r["item"]) for r in splits
             if r["split"] == "test" and r["rating"] >= 3 and r["user"] in users and r["item"] in seen]
    popular = sorted(seen, key=lambda i: (-seen[i], i))
    sizes = (3, len(seen))
    got = {r["k"]: r for r in recommender.recommendation_quality(sizes).collect()}
    assert set(got) == set(sizes)
    for k, r in got.items():
        assert r["likes"] == len(likes)
        if likes:
            assert r["popular_recall"] == pytest.approx(sum(i in popular[:k] for _, i in likes) / len(likes))
    if likes:
        assert got[3]["recall"] <= got[len(seen)]["recall"] == 1.0


def test_city_first_scores_every_eligible_restaurant(recommender):
    """Each request's list against scoring all unrated restaurants of its city and day."""
    users = {r["id"]: r["features"] for r in recommender.model.userFactors.collect()}
    items = {r["id"]: r["features"] for r in recommender.model.itemFactors.collect()}
    number = {r["business_id"]: r["index"] for r in recommender.items.collect()}
    rated = {(r["user"], r["item"]) for r in recommender.matrix.select("user", "item").collect()}
    both = {r["business_id"] for r in recommender.inp.good_bad().collect()}
    open_ = defaultdict(list)
    for r in recommender.inp.daily.collect():
        if r["business_id"] in both and number[r["business_id"]] in items:
            open_[r["city_key"], r["day"]].append(r["business_id"])
    found = defaultdict(list)
    for r in recommender.recommend_city_first(3).orderBy("request_id", "rank").collect():
        found[r["request_id"]].append(r)
    answered = 0
    for r in recommender.request_users().collect():
        offered = open_[r["city"].replace(" ", "").lower(), r["day"]] if r["user"] in users else []
        scores = sorted((sum(a * b for a, b in zip(users[r["user"]], items[number[b_]])) for b_ in offered
                         if (r["user"], number[b_]) not in rated), reverse=True)[:3]
        got = found[r["request_id"]]
        assert [g["rank"] for g in got] == list(range(1, len(scores) + 1))
        assert [g["score"] for g in got] == pytest.approx(scores, abs=1e-4)
        answered += bool(got)
    assert answered


def test_ids_ratings_and_post_ratings_form_the_matrix(recommender):
    """Reviews and rated posts under dense ids, user 0 being the anonymous poster."""
    ids = recommender.dense_ids().collect()
    users, items = ({r["source_id"]: r["index"] for r in ids if r["kind"] == kind} for kind in ("user", "item"))
    reviews = recommender.inp.restaurant_ratings.collect()
    posts = {r["post_id"]: r for r in recommender.parsed_posts.collect() if r["status"] == "ok"}
    assert set(items) == {r["business_id"] for r in recommender.inp.restaurants.collect()}
    assert set(users) == {None, *(r["user_id"] for r in reviews), *(r["user_id"] for r in posts.values())}
    assert users[None] == 0 and sorted(users.values()) == list(range(len(users)))
    assert [items[i] for i in sorted(items)] == list(range(1, len(items) + 1))
    rated = recommender.post_ratings.collect()
    assert {r["post_id"] for r in rated} == set(posts) and {r["stars"] for r in rated} <= {1.0, 2.0, 3.0, 4.0, 5.0}
    want = Counter((users[r["user_id"]], items[r["business_id"]], math.ceil(r["stars"] - 0.5), "review") for r in reviews)
    want += Counter((users[r["user_id"]], items[r["business_id"]], r["stars"], "post") for r in rated)
    assert Counter((r["user"], r["item"], r["rating"], r["source"]) for r in recommender.matrix.collect()) == want


def test_tuning_reports_the_errors_of_its_model(recommender, splits):
    users, items = ({r["id"]: r["features"] for r in side.collect()}
                    for side in (recommender.model.userFactors, recommender.model.itemFactors))

    def rmse(part: str) -> float:
        errors = [(r["rating"] - sum(a * b for a, b in zip(users[r["user"]], items[r["item"]]))) ** 2
                  for r in splits if r["split"] == part and r["user"] in users and r["item"] in items]
        return math.sqrt(sum(errors) / len(errors)) if errors else None

    (row,) = recommender.tune_table().collect()
    assert row["best"] and (row["rank"], row["reg_param"], row["max_iter"]) == (8, 0.1, 10)
    assert row["validation_rmse"] == pytest.approx(rmse("validation"), abs=1e-4)
    assert row["test_rmse"] == pytest.approx(rmse("test"), abs=1e-4)


def test_factors_minimize_the_regularized_error(recommender, splits):
    """Given the users' factors, each restaurant's are the solution of its own least squares."""
    users, items = ({r["id"]: np.array(r["features"]) for r in side.collect()}
                    for side in (recommender.model.userFactors, recommender.model.itemFactors))
    rated = defaultdict(list)
    for r in splits:
        if r["split"] == "train":
            rated[r["user"]].append((items[r["item"]], r["rating"]))
    for user, found in rated.items():
        known, ratings = np.array([f for f, _ in found]), np.array([rating for _, rating in found])
        exact = np.linalg.solve(known.T @ known + 0.1 * len(found) * np.eye(known.shape[1]), known.T @ ratings)
        assert users[user] == pytest.approx(exact, abs=2e-2)


def test_lists_name_the_candidates(recommender):
    number = {r["business_id"]: r["index"] for r in recommender.items.collect()}
    names = {r["business_id"]: r["name"] for r in recommender.inp.restaurants.collect()}
    users = {r["user_id"]: r["user"] for r in recommender.request_users().collect() if r["user"] is not None}
    candidates = defaultdict(set)
    for r in recommender.candidates(2000).collect():
        candidates[r["user"]].add((r["rank"], r["item"], r["score"]))
    found = defaultdict(set)
    for r in recommender.recommendation_list.collect():
        assert r["name"] == names[r["business_id"]]
        found[r["user_id"]].add((r["rank"], number[r["business_id"]], r["score"]))
    assert found == {user: candidates[index] for user, index in users.items() if index in candidates}
