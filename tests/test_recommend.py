"""Recommender: id indexing, ALS invariants, serving, persistence and the 5-core."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import recommend as rc


def test_index_ids_orders_by_count_then_id(spark):
    ratings = spark.createDataFrame(
        [(u, "I" + u) for u in ["z", "z", "c", "b", "10", "9"]], "user string, item string"
    )
    ids = rc.index_ids(ratings, partitions=3).where("kind = 'user'").orderBy("idx").collect()
    assert [r.id for r in ids] == ["z", "10", "9", "b", "c"]
    assert [r.idx for r in ids] == [0, 1, 2, 3, 4]
    assert ids[0].n == 2


def test_index_ids_are_dense_for_many_partitions(spark, sf_small):
    from reviewlens.plans.recommend_jobs import current_ratings

    ids = rc.index_ids(current_ratings(spark, sf_small), partitions=13)
    for kind in ("user", "item"):
        part = ids.where(F.col("kind") == kind)
        n = part.count()
        stats = part.agg(F.min("idx"), F.max("idx"), F.countDistinct("idx")).first()
        assert (stats[0], stats[1], stats[2]) == (0, n - 1, n)
        ordered = part.orderBy("idx").collect()
        keys = [(-r.n, r.id) for r in ordered]
        assert keys == sorted(keys)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings from a seeded rank-2 matrix: 60 users x 40 items, half observed."""
    rng = np.random.default_rng(3)
    u = rng.normal(size=(60, 2))
    v = rng.normal(size=(40, 2))
    full = 3.0 + u @ v.T
    rows = [
        (f"I{j}", f"U{i}", float(full[i, j]))
        for i in range(60)
        for j in range(40)
        if rng.random() < 0.5
    ]
    return spark.createDataFrame(rows, "item string, user string, rating double")


def test_als_beats_the_global_mean_on_planted_data(spark, planted):
    from reviewlens.operators.sampling import split_by_pair

    sided = split_by_pair(planted)
    train = sided.where("side = 'train'")
    test = sided.where("side = 'test'")
    # Rank 3: the two planted factors plus the constant offset of the ratings.
    rec = rc.fit(train, rc.index_ids(planted), rank=3, reg=0.05)
    err = rc.rmse(rc.predict(rec, test)).first()
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert err["n_scored"] > 0
    assert err["rmse"] < 0.5 * base


def test_training_rmse_is_below_rating_spread(spark, sf_small):
    from reviewlens.plans.recommend_jobs import current_ratings

    ratings = current_ratings(spark, sf_small)
    rec = rc.fit(ratings)
    err = rc.rmse(rc.predict(rec, ratings)).first()["rmse"]
    spread = ratings.agg(F.stddev_pop("rating")).first()[0]
    assert err < spread


def test_predictions_are_factor_dot_products_and_cold_rows_drop(spark, planted):
    ids = rc.index_ids(planted)
    train = planted.where(F.col("user") != "U0")
    rec = rc.fit(train, ids, rank=3)
    preds = rc.predict(rec, planted).collect()
    assert all(p.user != "U0" for p in preds)
    f = {(r.kind, r.id): np.array(r.factors, dtype=np.float64) for r in rc.factors(rec).collect()}
    for p in preds[:50]:
        want = float(f[("user", p.user)] @ f[("item", p.item)])
        assert p.prediction == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_recommend_all_is_the_brute_force_top_k(spark, planted):
    rec = rc.fit(planted, rank=3)
    f = {(r.kind, r.id): np.array(r.factors, dtype=np.float64) for r in rc.factors(rec).collect()}
    items = sorted(k for kind, k in f if kind == "item")
    recs = rc.recommend_all(rec, k=5).collect()
    by_user: dict = {}
    for r in recs:
        by_user.setdefault(r.user, []).append(r)
    assert len(by_user) == 60
    for user, rows in list(by_user.items())[:20]:
        rows.sort(key=lambda r: r["rank"])
        scores = sorted((float(f[("user", user)] @ f[("item", i)]) for i in items), reverse=True)
        assert [r.rating for r in rows] == pytest.approx(scores[:5], rel=1e-4, abs=1e-4)
        assert len({r.item for r in rows}) == 5
        assert all(a.rating >= b.rating for a, b in zip(rows, rows[1:]))


def test_saved_model_predicts_identically(spark, planted, scratch):
    rec = rc.fit(planted, rank=3)
    rc.save(rec, f"{scratch}/model")
    loaded = rc.load(spark, f"{scratch}/model")
    a = {(r.user, r.item): r.prediction for r in rc.predict(rec, planted).collect()}
    b = {(r.user, r.item): r.prediction for r in rc.predict(loaded, planted).collect()}
    assert a == b


def test_serve_requests_flags_missing_and_unknown_users(spark, planted):
    rec = rc.fit(planted, rank=2)
    # Made-up request ids, with padded, lower-cased, empty and null reviewer ids.
    requests = spark.createDataFrame(
        [(1, "U1"), (2, "  U1 "), (3, "u1"), (4, ""), (5, None), (6, "nobody"), (7, "U1")],
        "request_id long, reviewerID string",
    )
    served = rc.serve_requests(rec, requests, k=3).collect()
    status = {}
    for r in served:
        status.setdefault(r.request_id, set()).add(r.status)
    assert status == {1: {"ok"}, 2: {"ok"}, 3: {"unknown_user"}, 4: {"missing_user"},
                      5: {"missing_user"}, 6: {"unknown_user"}, 7: {"ok"}}
    same = lambda rid: sorted((r["rank"], r.item, r.rating) for r in served if r.request_id == rid)
    assert same(1) == same(2) == same(7) and len(same(1)) == 3
    assert [r["rank"] for r in served if r.request_id == 6] == [None]


def brute_force_core(pairs, k):
    pairs = set(pairs)
    while True:
        users: dict = {}
        items: dict = {}
        for u, i in pairs:
            users[u] = users.get(u, 0) + 1
            items[i] = items.get(i, 0) + 1
        keep = {(u, i) for u, i in pairs if users[u] >= k and items[i] >= k}
        if keep == pairs:
            return pairs
        pairs = keep


def test_five_core_equals_brute_force(spark, sf_small):
    from reviewlens.plans.recommend_jobs import current_ratings

    ratings = current_ratings(spark, sf_small).select("user", "item", "rating")
    core, rounds = rc.five_core(ratings, 5)
    want = brute_force_core([(r.user, r.item) for r in ratings.collect()], 5)
    assert {(r.user, r.item) for r in core.collect()} == want
    assert rounds >= 1


def test_five_core_of_a_chain_is_empty(spark):
    ratings = spark.createDataFrame([(f"U{i}", f"I{i}", 1.0) for i in range(10)], "user string, item string, rating double")
    core, rounds = rc.five_core(ratings, 2)
    assert core.count() == 0 and rounds == 1


def test_five_core_runs_as_many_rounds_as_the_ratings_need(spark):
    # A path loses one rating at each end in every round.
    path = [(f"U{(i + 1) // 2}", f"I{i // 2}", 1.0) for i in range(210)]
    core, rounds = rc.five_core(spark.createDataFrame(path, "user string, item string, rating double").coalesce(1), 2)
    assert core.count() == 0 and rounds == 105
