"""Searching by impact blocks gives the hits of scoring every review, from few postings."""

from pyspark.sql import functions as F
from reviewlens.operators import impact, search, tfidf


def rows(df):
    return sorted(map(tuple, df.select("question_key", "rank", "reviewerID", "asin", "overall", "cosine_similarity").collect()))


def test_most_postings_of_common_terms_are_skipped(spark):
    """A rare and a very common word: the common word's postings cannot make a hit alone."""
    rare = [(f"r{i:05}", "p", 5.0, "rare", "common words") for i in range(40)]
    common = [(f"c{i:05}", "p", 4.0, "common", f"text w{i % 50} w{i % 31}x w{i % 17}y") for i in range(4000)]
    other = [(f"o{i:05}", "p", 4.0, "other", "words") for i in range(200)]
    reviews = spark.createDataFrame(rare + common + other, "reviewerID string, asin string, overall double, summary string, reviewText string")
    index = tfidf.fit_index(reviews)
    question = spark.createDataFrame([(1, "rare common")], "question_key int, question string")
    terms = search.with_norms(tfidf.embed_questions(question, index))
    asked = impact.asked_blocks(index.term_blocks(), terms, "question_key").persist()
    least = search.search_relevance(index, question).agg(F.min("cosine_similarity").alias("least"))
    needed = impact.needed_blocks(asked, least.select(F.lit(1).alias("question_key"), "least"), "question_key")
    sizes = {r.term: r.n for r in asked.groupBy("term").agg(F.sum("n_postings").alias("n")).collect()}
    read = {r.term: r.n for r in needed.groupBy("term").agg(F.sum("n_postings").alias("n")).collect()}
    assert sizes == {"rare": 40, "common": 4040}
    assert read["rare"] == 40 and read.get("common", 0) < 100
