"""Streaming jobs: each reads its input table as a stream, runs to the end of
the available input (``availableNow``) and returns the sink's final contents.

Outputs and stream checkpoints live under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import current as cur
from reviewlens.operators.recommend import DEFAULT_BLOCKS
from reviewlens.plans import recommend_jobs
from reviewlens.plans.review_jobs import stored_current_index
from reviewlens.plans.search_jobs import BATCH_HIT_COLUMNS
from reviewlens.sources import ratings_csv
from reviewlens.sources.tables import PRODUCT_REVIEWS, read_table, read_table_stream
from reviewlens.storage import job_folder
from reviewlens.streaming import pipelines
from reviewlens.streaming.sinks import EpochTable, VersionedTable


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-review table after streaming in all review deliveries."""
    folder = job_folder(spark, "stream_reviews")
    stream = read_table_stream(spark, data_dir, "product_reviews")
    _run(pipelines.ingest_reviews(spark, stream, f"{folder}/current", f"{folder}/_checkpoint"))
    latest = pipelines.current_review_table(f"{folder}/current").read(spark, schema=PRODUCT_REVIEWS)
    return latest if latest is not None else spark.createDataFrame([], PRODUCT_REVIEWS)


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings table after streaming in all rating lines (bad lines quarantined)."""
    folder = job_folder(spark, "stream_ratings")
    stream = read_table_stream(spark, data_dir, "rating_lines")
    _run(pipelines.ingest_ratings(spark, stream, folder, f"{folder}/_checkpoint"))
    out = EpochTable(f"{folder}/ratings").read(spark)
    if out is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, item string, user string, rating double, timestamp bigint")
    return out.select(*ratings_csv.RATING_COLUMNS)


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day review counts over current reviews, maintained while reviews stream in."""
    folder = job_folder(spark, "stream_daily")
    stream = read_table_stream(spark, data_dir, "product_reviews")
    _run(pipelines.daily_review_counts(spark, stream, folder, f"{folder}/_checkpoint"))
    latest = VersionedTable(f"{folder}/daily").read_latest(spark)
    if latest is None:
        return spark.createDataFrame([], "review_day date, n_reviews bigint, avg_overall double, n_late bigint")
    return latest.select("review_day", "n_reviews", "avg_overall", "n_late")


def stream_tfidf_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the TF-IDF index kept up to date while reviews stream in."""
    folder = job_folder(spark, "stream_index")
    stream = read_table_stream(spark, data_dir, "product_reviews")
    _run(pipelines.refresh_tfidf_index(spark, stream, folder, f"{folder}/_checkpoint"))
    index = pipelines.latest_index(spark, folder)
    if index is None:
        return spark.createDataFrame(
            [], "reviewerID string, asin string, term string, count bigint, weight double, review_norm double"
        )
    return index.postings.select("reviewerID", "asin", "term", "count", "weight", "review_norm")


def stream_search_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of streamed questions against a stored index of all current reviews."""
    folder = job_folder(spark, "stream_questions")
    index = stored_current_index(spark, data_dir)
    stream = read_table_stream(spark, data_dir, "search_questions")
    _run(pipelines.answer_questions(spark, stream, index, folder, f"{folder}/_checkpoint"))
    out = EpochTable(f"{folder}/hits").read(spark)
    if out is None:
        return spark.createDataFrame(
            [], "question_id bigint, rank int, asin string, productURL string, overall double, reviewerID string, "
            "reviewText string, cosine_similarity double, cosine_distance double"
        )
    return out.select(*BATCH_HIT_COLUMNS)


def stream_recommend_requests(spark: SparkSession, data_dir: str, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Answers to streamed recommendation requests from one stored model."""
    folder = job_folder(spark, "stream_requests")
    recommend_jobs.fit_and_store(read_table(spark, data_dir, "product_reviews"), folder, blocks=blocks)
    stream = read_table_stream(spark, data_dir, "recommend_requests")
    _run(pipelines.serve_recommendations(spark, stream, f"{folder}/model", folder, f"{folder}/_checkpoint"))
    out = EpochTable(f"{folder}/served").read(spark)
    if out is None:
        return spark.createDataFrame([], "request_id bigint, status string, rank int, item string, rating float")
    return out.select("request_id", "status", "rank", "item", "rating")


# Reference SQL over a view named product_reviews: the final per-day counts.
DAILY_REVIEW_COUNTS_SQL = f"""
WITH c AS ({cur.LATEST_REVIEWS_SQL}),
d AS (SELECT CAST(to_timestamp(unixReviewTime - unixReviewTime % 86400) AT TIME ZONE 'UTC' AS DATE) AS review_day,
             overall,
             received_at >= to_timestamp(unixReviewTime - unixReviewTime % 86400) + INTERVAL 30 DAYS AS late
      FROM c)
SELECT review_day, count(*) FILTER (WHERE NOT late) AS n_reviews,
       avg(overall) FILTER (WHERE NOT late) AS avg_overall,
       count(*) FILTER (WHERE late) AS n_late
FROM d GROUP BY review_day
"""
