"""One training table of ratings out of several sources.

The same reviewer and product can be rated in current reviews, in raw review records
and in rating files. The latest rating wins, and the table says how many sources know
the pair and whether they disagree. All of it is one partially aggregated grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.current import RATINGS_FROM_REVIEWS_SQL
from reviewlens.sources.ratings_csv import LOAD_RATINGS_SQL
from reviewlens.sources.review_json import LOAD_REVIEW_JSON_LINES_SQL


def combine_ratings(sources: dict[str, DataFrame]) -> DataFrame:
    """One row for each item and user of any source, with the latest rating.

    ``sources`` maps names to tables with item, user, rating and timestamp, and with
    file_name and line_no if they come from files. Ties in time go to the source named
    first, then to the greatest file name and line. Returns item, user, rating,
    timestamp, source, n_sources and conflict (true if the pair has several ratings).
    """
    names = list(sources)
    parts = []
    for place, (name, ratings) in enumerate(sources.items()):
        line = [F.col(c) if c in ratings.columns else F.lit(None) for c in ("file_name", "line_no")]
        parts.append(ratings.select(
            "item", "user", F.lit(1 << place).cast("bigint").alias("bit"),
            F.struct("timestamp", F.lit(-place).alias("place"), line[0].cast("string").alias("file_name"),
                     line[1].cast("bigint").alias("line_no"), "rating").alias("version")))
    pairs = reduce(DataFrame.unionByName, parts).groupBy("item", "user").agg(
        F.max("version").alias("last"), F.bit_or("bit").alias("bits"),
        F.min("version.rating").alias("low"), F.max("version.rating").alias("high"))
    return pairs.select(
        "item", "user", "last.rating", "last.timestamp",
        F.element_at(F.array(*map(F.lit, names)), 1 - F.col("last.place")).alias("source"),
        F.bit_count("bits").alias("n_sources"), (F.col("low") != F.col("high")).alias("conflict"))


# Reference SQL over views product_reviews, review_json_lines and rating_lines.
COMBINE_RATING_SOURCES_SQL = f"""
WITH found AS (
  SELECT a.item, a."user", a.rating, a.timestamp, 'reviews' AS source, 3 AS place, '' AS file_name, 0 AS line_no
  FROM ({RATINGS_FROM_REVIEWS_SQL}) AS a(item, "user", rating, timestamp)
  UNION ALL
  SELECT asin, reviewerID, overall, unixReviewTime, 'json', 2, file_name, line_no FROM ({LOAD_REVIEW_JSON_LINES_SQL})
  UNION ALL
  SELECT item, b."user", rating, timestamp, 'lines', 1, file_name, line_no FROM ({LOAD_RATINGS_SQL}) b),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item, "user"
                               ORDER BY timestamp DESC, place DESC, file_name DESC, line_no DESC) AS rn
  FROM found)
SELECT r.item, r."user", r.rating, r.timestamp, r.source, CAST(n.n_sources AS INTEGER) AS n_sources, n.conflict
FROM ranked r JOIN (SELECT item, "user", count(DISTINCT source) AS n_sources, count(DISTINCT rating) > 1 AS conflict
                    FROM found GROUP BY item, "user") n ON r.item = n.item AND r."user" = n."user"
WHERE r.rn = 1
"""
