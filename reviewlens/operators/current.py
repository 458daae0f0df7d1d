"""Current reviews: collapse repeated and re-delivered review records.

Review records arrive more than once: exact repeats of one delivery, and later
versions of a review (same reviewer and product) with changed votes, rating or
text. These operators turn the delivery log into the tables search and the
recommender need.

All of them are one hash-partitioned aggregation keyed by a high-cardinality
key, with partial aggregation before the shuffle, so a hot product or a prolific
reviewer does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = [
    "reviewerID", "asin", "overall", "verified", "reviewTime", "unixReviewTime",
    "reviewerName", "summary", "reviewText", "vote", "style", "image",
    "received_at", "source_file",
]

# When two versions of a review share the latest received_at, the greater of
# these (in this order, nulls lowest) wins.
VERSION_ORDER = [
    "received_at", "unixReviewTime", "overall", "reviewText", "summary", "vote",
    "source_file",
]

FIVE_REVIEW_FIELDS = ["asin", "overall", "reviewerID", "summary", "reviewText"]


def latest_reviews(deliveries: DataFrame) -> DataFrame:
    """One row per (reviewerID, asin): the latest received version.

    ``max`` over a struct whose leading fields are the version order picks the
    winner; struct ordering puts nulls lowest. The remaining columns follow in
    the struct, so even full ties resolve the same way on every run and the
    result does not depend on arrival order, batching or repeats.
    """
    rest = [c for c in REVIEW_COLUMNS if c not in VERSION_ORDER and c not in ("reviewerID", "asin")]
    packed = F.struct(*[F.col(c) for c in VERSION_ORDER + rest]).alias("v")
    best = deliveries.groupBy("reviewerID", "asin").agg(F.max(packed).alias("v"))
    return best.select(
        *[F.col(c) if c in ("reviewerID", "asin") else F.col(f"v.{c}").alias(c) for c in REVIEW_COLUMNS]
    )


def latest_texts(deliveries: DataFrame) -> DataFrame:
    """reviewerID, asin, overall, summary and reviewText of each current review.

    The same versions win as in ``latest_reviews``: these fields lead its version
    order, so later fields can only decide between rows that agree in all of them.
    Only what search needs is read and shuffled.
    """
    packed = F.struct(*VERSION_ORDER[:5]).alias("v")
    best = deliveries.groupBy("reviewerID", "asin").agg(F.max(packed).alias("v"))
    return best.select("reviewerID", "asin", "v.overall", "v.summary", "v.reviewText")


def latest_titles(deliveries: DataFrame) -> DataFrame:
    """reviewerID, asin, unixReviewTime and summary of each current review, as in ``latest_texts``."""
    best = deliveries.groupBy("reviewerID", "asin").agg(F.max(F.struct(*VERSION_ORDER[:5])).alias("v"))
    return best.select("reviewerID", "asin", "v.unixReviewTime", "v.summary")


def latest_ratings(deliveries: DataFrame) -> DataFrame:
    """item, user, rating and timestamp of each current review, reading no text.

    As in ``latest_texts``, the fields that are returned lead the version order.
    """
    packed = F.struct(*VERSION_ORDER[:3]).alias("v")
    best = deliveries.groupBy("reviewerID", "asin").agg(F.max(packed).alias("v"))
    return best.select(
        F.col("asin").alias("item"), F.col("reviewerID").alias("user"),
        F.col("v.overall").alias("rating"), F.col("v.unixReviewTime").alias("timestamp"),
    )


def latest_days(deliveries: DataFrame) -> DataFrame:
    """reviewerID, asin, received_at, unixReviewTime and overall of each current review.

    All that daily counts need; applying it to its own result changes nothing.
    """
    best = deliveries.groupBy("reviewerID", "asin").agg(F.max(F.struct(*VERSION_ORDER[:3])).alias("v"))
    return best.select("reviewerID", "asin", "v.*")


def merge_latest(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert ``arriving`` deliveries into a current-review table.

    Applying it again with the same rows, or in any order or split, gives the
    same table, because the winner of each key is a maximum.
    """
    return latest_reviews(current.select(REVIEW_COLUMNS).unionByName(arriving.select(REVIEW_COLUMNS)))


def dedupe_rows(deliveries: DataFrame) -> DataFrame:
    """One row per distinct delivery (all columns compared), with its copy count."""
    return deliveries.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_reviews(deliveries: DataFrame) -> DataFrame:
    """One row per distinct (asin, overall, reviewerID, summary, reviewText)."""
    return deliveries.select(*FIVE_REVIEW_FIELDS).distinct()


# Reference SQL for the operators above, over a view named product_reviews.
LATEST_REVIEWS_SQL = """
SELECT reviewerID, asin, overall, verified, reviewTime, unixReviewTime, reviewerName,
       summary, reviewText, vote, style, image, received_at, source_file
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY reviewerID, asin
      ORDER BY received_at DESC, unixReviewTime DESC, overall DESC,
               reviewText DESC NULLS LAST, summary DESC NULLS LAST,
               vote DESC NULLS LAST, source_file DESC NULLS LAST,
               verified DESC NULLS LAST, reviewTime DESC NULLS LAST,
               reviewerName DESC NULLS LAST, style DESC NULLS LAST,
               image DESC NULLS LAST) AS rn
  FROM product_reviews)
WHERE rn = 1
"""

DEDUPE_ROWS_SQL = """
SELECT reviewerID, asin, overall, verified, reviewTime, unixReviewTime, reviewerName,
       summary, reviewText, vote, style, image, received_at, source_file,
       count(*) AS copies
FROM product_reviews
GROUP BY ALL
"""

DISTINCT_REVIEWS_SQL = """
SELECT DISTINCT asin, overall, reviewerID, summary, reviewText FROM product_reviews
"""

RATINGS_FROM_REVIEWS_SQL = f"""
SELECT asin AS item, reviewerID AS user, overall AS rating, unixReviewTime AS timestamp
FROM ({LATEST_REVIEWS_SQL})
"""
