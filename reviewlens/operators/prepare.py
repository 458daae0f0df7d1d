"""Prepared review text: the columns search works on.

``review`` is the title and body joined by one space (null if either is null);
``text`` is ``review`` with isolated one- and two-character word runs deleted.
Rows without text are dropped; blank text stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx

PREPARED_COLUMNS = ["asin", "overall", "reviewerID", "summary", "reviewText", "review", "text"]


def with_prepared_text(reviews: DataFrame) -> DataFrame:
    """Add ``review`` and ``text`` columns (no rows dropped)."""
    return reviews.withColumn(
        "review", tx.combine_text("summary", "reviewText")
    ).withColumn("text", tx.strip_short_words("review"))


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """The five review fields plus ``review`` and ``text``, rows with text only.

    Repeated rows are kept. The null filter is on the two input columns, so it
    is pushed into the Parquet scan.
    """
    kept = reviews.select("asin", "overall", "reviewerID", "summary", "reviewText").where(
        F.col("summary").isNotNull() & F.col("reviewText").isNotNull()
    )
    return with_prepared_text(kept).select(*PREPARED_COLUMNS)


def review_words(current: DataFrame, keep_empty_tokens: bool = False) -> DataFrame:
    """Per current review with text: reviewerID, asin, overall, text, words, filtered."""
    prepared = with_prepared_text(
        current.select("reviewerID", "asin", "overall", "summary", "reviewText")
    ).where(F.col("text").isNotNull())
    tokens = tx.tokenize_keep_empty("text") if keep_empty_tokens else tx.tokenize("text")
    return prepared.select(
        "reviewerID", "asin", "overall", "text",
        tokens.alias("words"),
    ).withColumn("filtered", tx.remove_stop_words("words"))


def one_review_per_reviewer(prepared: DataFrame) -> DataFrame:
    """Each reviewer's lowest-rated review; ties by asin, then text.

    A grouped ``min`` over a struct (partially aggregated before the shuffle)
    instead of a window, so a reviewer with very many reviews costs one small
    partial row per task rather than one sorted partition.
    """
    best = prepared.groupBy("reviewerID").agg(
        F.min(F.struct("overall", "asin", "text")).alias("b")
    )
    return best.select("reviewerID", "b.asin", "b.overall", "b.text")


def lowest_rated_reviews(current: DataFrame) -> DataFrame:
    """Each reviewer's lowest-rated current review with text (ties by asin), with title and body."""
    written = current.where(F.col("summary").isNotNull() & F.col("reviewText").isNotNull())
    best = written.groupBy("reviewerID").agg(F.min(F.struct("overall", "asin", "summary", "reviewText")).alias("b"))
    return best.select("reviewerID", "b.*")


# Reference SQL over a view named product_reviews. DuckDB's \b and \w are
# ASCII-only, which is the word-character rule used above.
PREPARE_REVIEWS_SQL = r"""
SELECT asin, overall, reviewerID, summary, reviewText,
       summary || ' ' || reviewText AS review,
       regexp_replace(summary || ' ' || reviewText, '\b\w{1,2}\b', '', 'g') AS text
FROM product_reviews
WHERE summary IS NOT NULL AND reviewText IS NOT NULL
"""

ONE_REVIEW_PER_REVIEWER_SQL = f"""
SELECT reviewerID, asin, overall, text FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY overall, asin, text) AS rn
  FROM ({PREPARE_REVIEWS_SQL}))
WHERE rn = 1
"""
