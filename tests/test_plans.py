"""Physical plans: pruned scans, pushed filters, no Python in SQL-only paths."""

from __future__ import annotations

from reviewlens.operators import current as cur
from reviewlens.operators import tfidf
from reviewlens.operators.prepare import prepare_reviews, review_words
from reviewlens.plans import product_jobs, recommend_jobs, review_jobs
from reviewlens.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepared_reviews_read_five_columns_and_push_the_null_filter(spark, sf_tiny):
    p = plan(prepare_reviews(read_table(spark, sf_tiny, "product_reviews")))
    assert "PushedFilters: [IsNotNull(summary), IsNotNull(reviewText)]" in p
    assert "ReadSchema: struct<reviewerID:string,asin:string,overall:double,summary:string,reviewText:string>" in p


def test_ratings_read_only_what_the_latest_version_needs(spark, sf_tiny):
    ratings = recommend_jobs.current_ratings(spark, sf_tiny)
    p = plan(ratings)
    schema = "reviewerID:string,asin:string,overall:double,unixReviewTime:bigint,received_at:timestamp"
    assert f"ReadSchema: struct<{schema}>" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_current_reviews_aggregate_partially_before_the_shuffle(spark, sf_tiny):
    p = plan(cur.latest_reviews(read_table(spark, sf_tiny, "product_reviews")))
    assert p.count("partial_max") == 1 and p.count("Exchange") == 1


def test_tfidf_postings_stay_in_the_jvm_and_broadcast_the_vocabulary(spark, sf_tiny):
    index = review_jobs.fit_current_index(spark, sf_tiny)
    p = plan(index.postings)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastHashJoin" in p


def test_product_profiles_find_the_current_reviews_once(spark, sf_tiny):
    """All steps read the stored current reviews, none the deliveries."""
    files = product_jobs.product_profiles(spark, sf_tiny).inputFiles()
    assert files and not any("product_reviews.parquet" in name for name in files)


def test_terms_of_a_review_are_counted_without_grouping_rows(spark, sf_tiny):
    words = review_words(read_table(spark, sf_tiny, "product_reviews"))
    p = plan(tfidf.review_terms(words))
    assert "Aggregate" not in p and "Exchange" not in p


def test_stored_index_lookups_push_filters_into_the_scan(spark, sf_tiny):
    from pyspark.sql import functions as F

    from reviewlens.operators import search

    index = review_jobs.stored_current_index(spark, sf_tiny)
    q = search._question_terms(spark, index, search.DEFAULT_QUESTION, clean=True)
    p = plan(search._term_postings(index, q))
    assert "PushedFilters: [In(term," in p or "PushedFilters: [IsNotNull(term), In(term," in p
    docs = index.documents.where(F.col("reviewerID").isin(["R1", "R2"])).select("reviewerID", "text")
    d = plan(docs)
    assert "In(reviewerID" in d
    assert "ReadSchema: struct<reviewerID:string,text:string>" in d
