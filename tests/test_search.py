"""TF-IDF index and both rankings on a six-review fixture, plus MLlib cross-checks."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from reviewlens.operators import search, tfidf
from reviewlens.operators.prepare import review_words
from reviewlens.plans import review_jobs


@pytest.fixture(scope="module")
def six_reviews(spark):
    rows = [
        ("U1", "P1", 5.0, "Great guitar", "guitar solo is superb"),
        ("U1", "P2", 2.0, "Dull", "piano album"),
        ("U2", "P1", 5.0, "Lovely piano", "calm piano album"),
        ("U3", "P3", 4.0, "Guitar", "loud guitar album"),
        ("U4", "P2", 5.0, None, "guitar"),
        ("U5", "P3", 3.0, "ok", "it is"),
    ]
    return spark.createDataFrame(rows, "reviewerID string, asin string, overall double, summary string, reviewText string")


def test_idf_follows_smoothed_formula(six_reviews):
    index = tfidf.fit_index(six_reviews)
    idf = {r.term: r.idf for r in index.vocabulary.collect()}
    assert idf["album"] == pytest.approx(math.log(6 / 4))
    assert idf["guitar"] == pytest.approx(math.log(6 / 3))
    assert idf["piano"] == pytest.approx(math.log(6 / 3))
    assert idf["superb"] == pytest.approx(math.log(6 / 2))
    assert index.num_docs.first()["m"] == 5


def test_relevance_ranking(spark, six_reviews):
    index = tfidf.fit_index(six_reviews)
    hits = search.search_one(spark, index, "guitar solo").collect()
    assert [(h.reviewerID, h.asin) for h in hits] == [("U1", "P1"), ("U3", "P3")]
    assert hits[0].cosine_similarity == pytest.approx(0.708862, abs=1e-6)
    assert hits[1].cosine_similarity == pytest.approx(0.407629, abs=1e-6)
    assert hits[0].cosine_distance == pytest.approx(1 - 0.708862, abs=1e-6)
    assert hits[0].productURL == "https://www.amazon.com/dp/P1"
    assert [h["rank"] for h in hits] == [1, 2]


def test_reference_search_weighs_only_candidates(spark, six_reviews, scratch, monkeypatch):
    six_reviews.selectExpr("*", "timestamp'2020-01-01' received_at", "1L unixReviewTime").write.parquet(
        f"{scratch}/product_reviews.parquet")
    used = []
    monkeypatch.setattr(search, "search_one", lambda spark, index, *args, **kwargs: used.append(index))
    review_jobs.search_reviews_tfidf_reference(spark, scratch)
    fields = ["reviewerID", "asin", "review_norm"]
    found = {tuple(r) for r in used[0].documents.select(*fields).collect()}
    assert {r[:2] for r in found} == {("U1", "P2"), ("U2", "P1"), ("U3", "P3"), ("U5", "P3")}
    whole = tfidf.fit_index(six_reviews, keep_empty_tokens=True).documents.select(*fields)
    norms = {(r.reviewerID, r.asin): r.review_norm for r in whole.collect()}
    assert all(norm == pytest.approx(norms[user, item]) for user, item, norm in found)


def test_reference_ranking_prefers_rating_then_distance(spark, six_reviews):
    index = tfidf.fit_index(six_reviews, keep_empty_tokens=True)
    hits = search.search_one(spark, index, "guitar solo", ranking="reference").collect()
    # U1's best match is lost: the legacy ranking keeps each reviewer's lowest-rated review.
    assert [(h.reviewerID, h.asin) for h in hits] == [("U2", "P1"), ("U3", "P3"), ("U5", "P3"), ("U1", "P2")]
    assert hits[0].cosine_distance == 1.0


@pytest.mark.parametrize("question", [None, "", "   ", "the and of", "zzzunknownword"])
def test_questions_without_vocabulary_terms_give_no_hits(spark, six_reviews, question):
    index = tfidf.fit_index(six_reviews)
    assert search.search_one(spark, index, question).count() == 0


def test_question_case_does_not_matter(spark, six_reviews):
    index = tfidf.fit_index(six_reviews)
    a = search.search_one(spark, index, "GUITAR Solo").collect()
    b = search.search_one(spark, index, "guitar solo").collect()
    assert a == b


def test_vocabulary_and_idf_match_mllib_without_ties(spark, sf_tiny):
    from reviewlens.operators import current as cur
    from reviewlens.sources.tables import read_table

    current = cur.latest_reviews(read_table(spark, sf_tiny, "product_reviews"))
    words = review_words(current)
    n = 200
    index = tfidf.fit_index(current, vocabulary_size=n)
    vocab = index.vocabulary.orderBy("rank").collect()
    # Choose a cut where counts differ so the vocabulary is unambiguous.
    cut = max(i for i in range(1, n) if vocab[i - 1].total_count > vocab[i].total_count)
    index = tfidf.fit_index(current, vocabulary_size=cut)
    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="filtered", outputCol="raw", vocabSize=cut),
            IDF(inputCol="raw", outputCol="features"),
        ]
    ).fit(words)
    cv, idf_model = model.stages
    theirs = dict(zip(cv.vocabulary, idf_model.idf.toArray()))
    mine = {r.term: r.idf for r in index.vocabulary.collect()}
    assert set(mine) == set(theirs)
    for term, value in mine.items():
        assert value == pytest.approx(theirs[term], rel=1e-9)


def test_search_plan_stays_in_the_jvm_and_broadcasts_the_question(spark, sf_tiny):
    from reviewlens.plans import review_jobs

    plan = review_jobs.search_reviews_tfidf(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_review_self_match_scores_one(spark, six_reviews):
    index = tfidf.fit_index(six_reviews)
    hits = search.search_one(spark, index, "Lovely piano calm piano album", k=1).collect()
    assert hits[0].reviewerID == "U2" and hits[0].cosine_similarity == pytest.approx(1.0)


def test_batch_search_equals_single_searches(spark, six_reviews):
    index = tfidf.fit_index(six_reviews)
    questions = spark.createDataFrame(
        [(1, "guitar solo"), (2, "piano"), (3, "guitar solo")], "question_key int, question string"
    )
    batch = search.search_relevance(index, questions).drop("question_key")
    for q, key in [("guitar solo", 1), ("piano", 2)]:
        single = search.search_one(spark, index, q).collect()
        keyed = (
            search.search_relevance(index, questions.where(F.col("question_key") == key))
            .drop("question_key").orderBy("rank").collect()
        )
        assert keyed == single
    assert batch.count() == 2 + 2 + 2
