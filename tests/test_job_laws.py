"""Laws of the jobs whose values are learned or approximate (no exact SQL)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import recommend_jobs, stream_jobs


def check_recommendation_laws(rows, users_col="user", item_col="item", k=10):
    by_user: dict = {}
    for r in rows:
        by_user.setdefault(r[users_col], []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1))
        assert len(recs) <= k
        assert len({r[item_col] for r in recs}) == len(recs)
        assert all(a.rating >= b.rating for a, b in zip(recs, recs[1:]))
        assert all(math.isfinite(r.rating) for r in recs)
    return by_user


@pytest.fixture(scope="module")
def ratings(spark, sf_tiny):
    return recommend_jobs.current_ratings(spark, sf_tiny).persist()


def test_als_fit_has_one_factor_row_per_user_and_item(spark, sf_tiny, ratings):
    factors = recommend_jobs.als_fit(spark, sf_tiny).collect()
    users = {r.user for r in ratings.select("user").distinct().collect()}
    items = {r.item for r in ratings.select("item").distinct().collect()}
    assert {r.id for r in factors if r.kind == "user"} == users
    assert {r.id for r in factors if r.kind == "item"} == items
    assert len(factors) == len(users) + len(items)
    assert all(len(r.factors) == 10 and all(math.isfinite(x) for x in r.factors) for r in factors)


def test_holdout_rmse_is_consistent_with_its_predictions(spark, sf_tiny):
    preds = recommend_jobs.als_holdout_predictions(spark, sf_tiny).collect()
    err = recommend_jobs.als_holdout_rmse(spark, sf_tiny).first()
    assert err.n_scored == len(preds) > 0
    want = math.sqrt(sum((p.prediction - p.rating) ** 2 for p in preds) / len(preds))
    assert err.rmse == pytest.approx(want, rel=1e-6)
    assert all(math.isfinite(p.prediction) for p in preds)


def test_sweep_has_one_row_per_iteration_count_and_one_choice(spark, sf_tiny):
    curve = recommend_jobs.tune_als_iterations(spark, sf_tiny).orderBy("max_iter").collect()
    assert [r.max_iter for r in curve] == list(range(10, 31))
    assert len({r.n_scored for r in curve}) == 1
    chosen = [r for r in curve if r.chosen]
    assert len(chosen) == 1
    best = min(curve, key=lambda r: (r.rmse, r.max_iter))
    assert chosen[0].max_iter == best.max_iter


def test_recommendations_for_every_user_follow_the_laws(spark, sf_tiny, ratings):
    rows = recommend_jobs.recommend_all_users(spark, sf_tiny).collect()
    by_user = check_recommendation_laws(rows)
    users = {r.user for r in ratings.select("user").distinct().collect()}
    items = {r.item for r in ratings.select("item").distinct().collect()}
    assert set(by_user) == users
    assert {r.item for r in rows} <= items
    assert all(len(v) == min(10, len(items)) for v in by_user.values())


def test_csv_export_has_one_line_per_recommendation(spark, sf_tiny, ratings):
    rows = recommend_jobs.write_recommendations_csv(spark, sf_tiny).collect()
    n_users = ratings.select("user").distinct().count()
    n_items = ratings.select("item").distinct().count()
    assert len(rows) == n_users * min(10, n_items)
    assert {r.reviewerID for r in rows} == {r.user for r in ratings.select("user").distinct().collect()}


def test_recommend_for_user_serves_one_known_user(spark, sf_tiny, ratings):
    rows = recommend_jobs.recommend_for_user(spark, sf_tiny).collect()
    smallest = ratings.agg(F.min("user")).first()[0]
    assert {r.reviewerID for r in rows} == {smallest}
    check_recommendation_laws(rows, users_col="reviewerID", item_col="asin")


def test_train_and_publish_uses_the_chosen_iteration_count(spark, sf_tiny):
    rows = recommend_jobs.train_and_publish_recommendations(spark, sf_tiny).collect()
    assert len({r.max_iter for r in rows}) == 1 and 10 <= rows[0].max_iter <= 30
    check_recommendation_laws(rows)


def test_request_statuses_match_between_batch_and_stream(spark, sf_tiny):
    batch = recommend_jobs.recommend_for_requests(spark, sf_tiny)
    stream = stream_jobs.stream_recommend_requests(spark, sf_tiny)
    status = lambda df: sorted({(r.request_id, r.status) for r in df.collect()})
    assert status(batch) == status(stream)
    counts = lambda df: sorted((r.request_id, r["count"]) for r in df.groupBy("request_id").count().collect())
    assert counts(batch) == counts(stream)
    for r in stream.where("status <> 'ok'").collect():
        assert r["rank"] is None and r.item is None


def test_a_saved_model_predicts_as_before(spark, sf_tiny):
    rows = recommend_jobs.save_and_reload_als_model(spark, sf_tiny).collect()
    assert rows and all(r.prediction_saved == r.prediction_loaded for r in rows)
