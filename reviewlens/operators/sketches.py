"""Bounded-memory estimates: distinct ids and frequent terms.

Both are single-pass aggregations with mergeable sketches, partially
aggregated in every task, so memory per task is fixed by the sketch size
whatever the data size, and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 0.005 keeps a 2% error at 4 sigma.
DISTINCT_RSD = 0.005

# Terms are dealt to this many frequent-items sketches by hash, each of which tracks
# so many of them. While a corpus has fewer distinct terms than all sketches track,
# counts are exact.
TERM_SKETCHES = 16
TOP_TERMS_TRACKED = 50_000


def approx_distinct_ids(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """est_reviewers, est_products: HyperLogLog++ estimates of distinct ids."""
    return reviews.agg(
        F.approx_count_distinct("reviewerID", rsd).alias("est_reviewers"),
        F.approx_count_distinct("asin", rsd).alias("est_products"),
    )


def approx_top_terms(
    terms: DataFrame, n: int = 5000, tracked: int = TOP_TERMS_TRACKED, term_col: str = "term",
    sketches: int = TERM_SKETCHES,
) -> DataFrame:
    """term, est_count, rank: the n most frequent terms from frequent-items sketches.

    ``terms`` has one row per token occurrence. All occurrences of a term go to the
    same of the ``sketches``, which are merged apart from each other, so no task
    merges more than its share.
    """
    parts = terms.groupBy(F.pmod(F.hash(term_col), F.lit(sketches)).alias("part"))
    top = parts.agg(F.expr(f"approx_top_k({term_col}, {n}, {tracked})").alias("top"))
    flat = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("est_count")
    )
    order = [F.desc("est_count"), F.asc("term")]
    return flat.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
