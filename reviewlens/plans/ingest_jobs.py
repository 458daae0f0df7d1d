"""Jobs that load raw source lines: review JSON Lines and rating CSV lines.

Each job parses the whole raw table once, writes the good rows and the
quarantine side by side under the session's checkpoint folder, and returns
one of the two tables read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.current import latest_ratings
from reviewlens.operators.prepare import prepare_reviews
from reviewlens.operators.rating_sources import combine_ratings
from reviewlens.sources import ratings_csv, review_json, writers
from reviewlens.sources.tables import read_table, spread
from reviewlens.storage import job_folder


def _load_review_lines(spark: SparkSession, data_dir: str) -> str:
    folder = job_folder(spark, "review_lines")
    parsed = review_json.parse_review_lines(spread(read_table(spark, data_dir, "review_json_lines")))
    review_json.write_parsed(parsed, folder)
    return folder


def load_review_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows of the good raw JSON lines (bad lines quarantined)."""
    folder = _load_review_lines(spark, data_dir)
    return spark.read.parquet(f"{folder}/reviews")


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines that cannot become review rows, with the reason."""
    folder = _load_review_lines(spark, data_dir)
    return spark.read.parquet(f"{folder}/quarantine")


def _load_rating_lines(spark: SparkSession, data_dir: str) -> str:
    folder = job_folder(spark, "rating_lines")
    parsed = ratings_csv.parse_rating_lines(spread(read_table(spark, data_dir, "rating_lines")))
    ratings_csv.write_parsed(parsed, folder)
    return folder


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the well-formed CSV lines (the rest quarantined)."""
    folder = _load_rating_lines(spark, data_dir)
    return spark.read.parquet(f"{folder}/ratings")


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that load_ratings drops, with the first rule each breaks."""
    folder = _load_rating_lines(spark, data_dir)
    return spark.read.parquet(f"{folder}/quarantine")


def convert_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each raw review file as one JSON array file of its good records."""
    out_root = job_folder(spark, "converted_reviews")
    return writers.convert_review_files(spark, read_table(spark, data_dir, "review_json_lines"), out_root)


def load_converted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews read from the JSON array files that ``convert_review_files`` writes."""
    out_root = job_folder(spark, "converted_reviews")
    writers.convert_review_files(spark, read_table(spark, data_dir, "review_json_lines"), out_root)
    return prepare_reviews(review_json.read_search_fields(spark, out_root))


def combine_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating for each reviewer and product out of current reviews, raw review
    lines and rating lines, written as a table for the recommender."""
    records = review_json.good_review_rows(
        review_json.parse_review_lines(spread(read_table(spark, data_dir, "review_json_lines"))))
    path = f"{job_folder(spark, 'combined_ratings')}/ratings"
    combine_ratings({
        "reviews": latest_ratings(read_table(spark, data_dir, "product_reviews")),
        "json": records.selectExpr(
            "asin AS item", "reviewerID AS user", "overall AS rating", "unixReviewTime AS timestamp",
            "file_name", "line_no"),
        "lines": ratings_csv.valid_ratings(
            ratings_csv.parse_rating_lines(spread(read_table(spark, data_dir, "rating_lines")))),
    }).write.parquet(path)
    return spark.read.parquet(path)
