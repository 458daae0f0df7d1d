"""Sampling, sketches, dense-vector search, word vectors and sentence vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import dense, sketches
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.sampling import bernoulli_sample, split_by_pair
from reviewlens.sources.tables import read_table


def test_sample_size_and_partition_independence(spark, sf_small):
    prepared = prepare_reviews(read_table(spark, sf_small, "product_reviews"))
    n = prepared.count()
    a = bernoulli_sample(prepared, 0.02, 3)
    b = bernoulli_sample(prepared.repartition(11), 0.02, 3)
    got = sorted(tuple(r) for r in a.collect())
    assert got == sorted(tuple(r) for r in b.collect())
    bound = 4 * math.sqrt(n * 0.02 * 0.98)
    assert abs(len(got) - n * 0.02) <= bound
    other = sorted(tuple(r) for r in bernoulli_sample(prepared, 0.02, 4).collect())
    assert other != got


def test_sample_draws_each_copy_of_a_repeated_row(spark):
    rows = spark.createDataFrame([("same",)] * 2000, "v string")
    kept = bernoulli_sample(rows, 0.5, 1).count()
    assert 800 < kept < 1200


def test_split_is_per_pair_and_partition_independent(spark, sf_small):
    from reviewlens.plans.recommend_jobs import current_ratings

    ratings = current_ratings(spark, sf_small)
    a = {(r.user, r.item): r.side for r in split_by_pair(ratings).collect()}
    b = {(r.user, r.item): r.side for r in split_by_pair(ratings.repartition(5)).collect()}
    assert a == b
    n = len(a)
    tests = sum(1 for s in a.values() if s == "test")
    assert abs(tests - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_distinct_estimates_within_two_percent(spark, sf_small):
    reviews = read_table(spark, sf_small, "product_reviews")
    est = sketches.approx_distinct_ids(reviews).first()
    exact_r = reviews.select("reviewerID").distinct().count()
    exact_p = reviews.select("asin").distinct().count()
    assert abs(est.est_reviewers - exact_r) <= 0.02 * exact_r
    assert abs(est.est_products - exact_p) <= 0.02 * exact_p


def _vectors(spark, data_dir):
    return read_table(spark, data_dir, "embeddings")


def test_exact_dense_top_k_matches_numpy(spark, sf_small):
    vecs = _vectors(spark, sf_small)
    rows = {r.vec_id: np.array(r.embedding, dtype=np.float64) for r in vecs.collect()}
    q = min(rows)
    got = dense.exact_top_k(vecs, q).collect()
    sims = sorted(
        ((round(float(v @ rows[q] / (np.linalg.norm(v) * np.linalg.norm(rows[q]))), 6), -i) for i, v in rows.items() if i != q),
        reverse=True,
    )[:10]
    assert [(r.cosine_similarity, -r.vec_id) for r in got] == [(s, i) for s, i in sims]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_exact_dense_top_k_skips_unusable_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [1.0, 0.0, 0.0]), (7, [0.5, 0.5]),
    ]
    vecs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [r.vec_id for r in dense.exact_top_k(vecs, 1).collect()]
    assert got == [2, 7]
    assert dense.exact_top_k(vecs, 3).count() == 0
    assert dense.exact_top_k(vecs, 99).count() == 0


def test_approximate_top_k_recall_over_fifty_queries(spark, sf_small, scratch):
    vecs = _vectors(spark, sf_small).persist()
    codes = dense.build_code_index(vecs, scratch + "/codes").persist()
    ids = sorted(r.vec_id for r in vecs.select("vec_id").collect())[:50]
    hits = total = 0
    for q in ids:
        exact = {r.vec_id: r.cosine_similarity for r in dense.exact_top_k(vecs, q).collect()}
        approx = dense.approx_top_k(vecs, q, codes).collect()
        # Ids tied with the k-th exact similarity count as matches.
        hits += sum(r.vec_id in exact or r.cosine_similarity >= min(exact.values()) for r in approx)
        total += len(exact)
        assert all(r.cosine_similarity == pytest.approx(exact.get(r.vec_id, r.cosine_similarity)) for r in approx)
    assert hits / total >= 0.9
    query = np.array(vecs.where(F.col("vec_id") == ids[0]).first().embedding)
    assert dense.short_list(codes, query, 10).count() <= 0.25 * vecs.count()


def test_approximate_top_k_serves_every_vector_length(spark, scratch):
    rows = [(i, [1.0, i / 10.0]) for i in range(20)] + [(100, [1.0, 0.0, 0.0]), (101, [1.0, 0.2, 0.0]), (102, None)]
    vecs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes = dense.build_code_index(vecs, scratch + "/codes")
    assert [r.vec_id for r in dense.approx_top_k(vecs, 100, codes).collect()] == [101]
    assert dense.approx_top_k(vecs, 102, codes).count() == 0


def test_heavily_repeated_rows_are_sampled_chunk_by_chunk(spark, monkeypatch):
    from reviewlens.operators import sampling

    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 100)
    rows = spark.createDataFrame([("same",)] * 2000 + [("other",)] * 30, "v string")
    a = sampling.bernoulli_sample(rows, 0.5, 1)
    counts = {r.v: r["count"] for r in a.groupBy("v").count().collect()}
    assert 800 < counts["same"] < 1200
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 100_000)
    b = sampling.bernoulli_sample(rows, 0.5, 1)
    # The chunking changes where copies are drawn, never which copies are kept.
    assert sorted(a.collect()) == sorted(b.collect())


def test_copies_of_a_row_are_sampled_one_by_one(spark):
    from reviewlens.operators.sampling import sample_by_content

    rows = spark.createDataFrame([("same", None)] * 3000 + [("other", 1)], "v string, n int")
    assert 1350 < sample_by_content(rows, 0.5, 1).where("v = 'same'").count() < 1650
