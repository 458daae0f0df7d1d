"""Similar products, hold-out lists, scored review texts and converted reviews."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import recommend as rc
from reviewlens.operators import search, tfidf
from reviewlens.operators.prepare import PREPARED_COLUMNS, prepare_reviews
from reviewlens.plans import ingest_jobs, review_jobs
from reviewlens.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark):
    # Made-up ratings of 12 products by 40 reviewers, one of whom rated nearly all.
    rng = np.random.default_rng(1)
    rows = [(f"I{i:02}", f"U{u}", float(rng.integers(1, 6))) for u in range(40) for i in range(12)
            if rng.random() < (0.95 if u == 0 else 0.3)]
    ratings = spark.createDataFrame(rows, "item string, user string, rating double")
    return ratings, rc.fit(ratings, max_iter=5, blocks=2)


@pytest.mark.parametrize("block", [4096, 5])
def test_similar_items_equal_brute_force(fitted, monkeypatch, block):
    monkeypatch.setattr(rc, "SIMILARITY_BLOCK", block)
    _, rec = fitted
    factors = {r.id: np.array(r.factors) for r in rc.factors(rec).where("kind = 'item'").collect()}
    unit = {i: v / np.linalg.norm(v) for i, v in factors.items() if v.any()}
    want = {}
    for item in unit:
        others = sorted((-float(unit[item] @ unit[o]), o) for o in unit if o != item)[:3]
        want |= {(item, rank + 1): (o, -c) for rank, (c, o) in enumerate(others)}
    got = {(r.item, r["rank"]): (r.similar_item, r.similarity) for r in rc.similar_items(rec, 3).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=1e-5) for k in want)


@pytest.mark.parametrize("tile", [3, 512])
def test_highest_products_equal_a_full_sort(monkeypatch, tile):
    monkeypatch.setattr(rc, "PRODUCT_TILE", tile)
    rng = np.random.default_rng(3)
    # Small whole numbers give many equal products.
    x, y = rng.integers(-2, 3, (8, 3)).astype(float), rng.integers(-2, 3, (40, 3)).astype(float)
    places, products = rc.highest_products(x, y, 5)
    want = np.argsort(-(x @ y.T), axis=1, kind="stable")[:, :5]
    assert (places == want).all() and (products == np.take_along_axis(x @ y.T, want, axis=1)).all()
    assert (rc.highest_products(x, y[:2], 5)[1][:, 2:] == -np.inf).all()


def test_unseen_recommendations_equal_filtered_predictions(fitted):
    ratings, rec = fitted
    users = ratings.select("user").distinct().where("user <> 'U1'")
    seen = {(r.user, r.item) for r in ratings.collect()}
    want = defaultdict(list)
    for r in rc.recommend_all(rec, 12).orderBy("user", "rank").collect():
        if (r.user, r.item) not in seen and r.user != "U1" and len(want[r.user]) < 4:
            want[r.user].append(r.item)
    got = defaultdict(list)
    for r in rc.recommend_unseen(rec, ratings, users, 4).orderBy("user", "rank").collect():
        got[r.user].append(r.item)
        assert r["rank"] == len(got[r.user])
    assert got == {u: items for u, items in want.items() if items}


def test_distinct_hits_score_every_text(spark):
    words = ["guitar", "album", "piano", "tune"]
    rows = [(f"P{i % 3}", 5.0, f"U{i % 7}", "Great", f"{words[i % 4]} {words[i * 3 % 4]} sound") for i in range(40)]
    rows += [rows[0], ("P9", 1.0, "U9", "the", "and"), ("P9", 1.0, "U9", None, "guitar")]
    reviews = spark.createDataFrame(rows, "asin string, overall double, reviewerID string, summary string, reviewText string")
    index = tfidf.fit_index(reviews.dropDuplicates(["reviewerID", "asin"]))
    prepared = prepare_reviews(reviews)
    got = search.distinct_hits(prepared, index, "GUITAR album").collect()
    assert Counter((r.asin, r.overall, r.reviewerID, r.reviewText) for r in got) == Counter(
        {(r.asin, r.overall, r.reviewerID, r.text): 1 for r in prepared.collect()})
    idf = {r.term: r.idf for r in index.vocabulary.collect()}
    for r in got:
        terms = Counter(t for t in r.reviewText.lower().split() if t in idf)
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        q_norm = math.hypot(idf["guitar"], idf["album"])
        dot = sum(terms[t] * idf[t] ** 2 for t in ("guitar", "album"))
        assert r.cosine_similarity == (pytest.approx(dot / norm / q_norm, abs=2e-6) if norm else None)
    assert {r.cosine_similarity for r in search.distinct_hits(prepared, index, None).collect()} == {None}


def test_converted_reviews_equal_the_good_lines(spark, sf_tiny):
    lines = prepare_reviews(ingest_jobs.load_review_json_lines(spark, sf_tiny))
    back = ingest_jobs.load_converted_reviews(spark, sf_tiny)
    assert back.columns == PREPARED_COLUMNS
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, lines.collect()))


def test_holdout_lists_hold_new_products(spark, sf_tiny):
    from reviewlens.plans import recommend_jobs

    lists = recommend_jobs.holdout_recommendations(spark, sf_tiny)
    sides = recommend_jobs.split_train_test(spark, sf_tiny)
    pairs = lists.join(sides, ["user", "item"], "left")
    assert pairs.where("side = 'train'").count() == 0
    assert pairs.where(F.col("hit") != F.coalesce(F.col("side") == "test", F.lit(False))).count() == 0
    users = sides.groupBy("user").agg(F.count_distinct("side").alias("n")).where("n = 2")
    assert lists.select("user").distinct().count() == users.count()
