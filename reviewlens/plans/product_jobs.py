"""Product jobs: search for products and build the table behind product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import products
from reviewlens.operators.current import latest_ratings, latest_reviews
from reviewlens.operators.questions import check_questions
from reviewlens.operators.tfidf import fit_index
from reviewlens.plans.review_jobs import stored_current_index
from reviewlens.plans.search_jobs import keyed_questions
from reviewlens.sources.tables import read_table
from reviewlens.storage import job_folder


def search_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten products whose reviews together best match each accepted TFIDF question.

    Each distinct question text is searched once; repeated texts share the hits.
    """
    index = stored_current_index(spark, data_dir)
    path = f"{job_folder(spark, 'product_search')}/terms"
    products.product_terms(index).write.parquet(path)
    asked = keyed_questions(check_questions(read_table(spark, data_dir, "search_questions")), "TFIDF")
    hits = products.search_products(
        index, spark.read.parquet(path), asked.select("question_key", "question").distinct(), k)
    ratings = latest_ratings(read_table(spark, data_dir, "product_reviews")).selectExpr(
        "item AS asin", "rating AS overall")
    return asked.join(hits, "question_key").join(products.product_ratings(ratings), "asin").select(
        "question_id", "rank", "asin", "cosine_similarity", "n_matching", "n_reviews", "avg_overall")


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, characteristic words and the most helpful review of every product.

    The current reviews are read several times, so they are found once and stored.
    """
    path = f"{job_folder(spark, 'product_profiles')}/current"
    latest_reviews(read_table(spark, data_dir, "product_reviews")).select(
        "reviewerID", "asin", "overall", "unixReviewTime", "summary", "reviewText", "vote").write.parquet(path)
    current = spark.read.parquet(path)
    terms = products.product_terms(fit_index(current))
    return products.product_profiles(current, terms).select(
        "asin", "n_reviews", "avg_overall", "top_terms", "top_reviewerID", "top_votes", "top_review")
