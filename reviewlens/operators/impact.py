"""Reviews that can be among the best hits of many questions, without reading every posting.

A posting's impact is what its term adds to the cosine of its review: the term's
weight over the review's norm. The postings of a term fall into blocks of similar
impact, and a small table keeps each block's greatest impact and its size.

For each question the strongest blocks of its terms are read first. What they alone
add to the scores of k reviewers is a score that any other hit must reach. A review can only reach
it if it stands in a block whose greatest impact, with the most that the terms
before it can add, is enough. Terms are taken from the most to the least frequent,
so the blocks left out are those of common words. The test is exact: no hit is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.sizing import bounded_broadcast

# Postings whose impacts differ by less than a fifth or so share a block.
BLOCKS_PER_HALVING = 4
# Postings of each question term that are read to find the score to reach.
FIRST_POSTINGS = 30
MAX_BROADCAST_BLOCKS = 1_000_000
# Scores are ranked after rounding to six decimals.
ROUNDING = 1.5e-6


def _impact() -> Column:
    return F.try_divide("weight", "review_norm")


def impact_block() -> Column:
    """Block of a posting (weight, review_norm): 0 has the greatest impacts; null adds nothing."""
    return F.floor(-BLOCKS_PER_HALVING * F.log2(_impact())).cast("int")


def term_blocks(postings: DataFrame) -> DataFrame:
    """term, block, best (greatest impact) and n_postings of each block."""
    parts = postings.select("term", impact_block().alias("block"), _impact().alias("impact"))
    return parts.where(F.col("block").isNotNull()).groupBy("term", "block").agg(
        F.max("impact").alias("best"), F.count(F.lit(1)).alias("n_postings"))


def asked_blocks(blocks: DataFrame, question_terms: DataFrame, key: str) -> DataFrame:
    """The blocks of each question's terms with ``gain``, the most that each adds to a score.

    ``question_terms`` has key, term, q_weight and q_norm.
    """
    asked = bounded_broadcast(question_terms, MAX_BROADCAST_BLOCKS)
    share = F.col("q_weight") / F.col("q_norm")
    return blocks.join(asked, "term").select(
        key, "term", "block", "n_postings", share.alias("share"), (F.col("best") * share).alias("gain")
    ).where("gain > 0")


def strongest_blocks(asked: DataFrame, key: str, postings: int = FIRST_POSTINGS) -> DataFrame:
    """The first blocks of each question term that hold ``postings`` postings together."""
    before = Window.partitionBy(key, "term").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("n_postings").over(before), F.lit(0))
    return asked.withColumn("ahead", ahead).where(F.col("ahead") < postings).drop("ahead")


def needed_blocks(asked: DataFrame, least: DataFrame, key: str) -> DataFrame:
    """The blocks that hold every review which may score ``least`` (key, least) or more.

    Questions without a row in ``least`` need all their blocks.
    """
    terms = asked.groupBy(key, "term").agg(F.max("gain").alias("most"), F.sum("n_postings").alias("size"))
    before = Window.partitionBy(key).orderBy(F.desc("size"), "term").rowsBetween(Window.unboundedPreceding, -1)
    others = terms.select(key, "term", F.coalesce(F.sum("most").over(before), F.lit(0.0)).alias("others"))
    reach = F.col("others") + F.col("gain") >= F.coalesce(F.col("least") - ROUNDING, F.lit(0.0))
    return asked.join(others, [key, "term"]).join(least, key, "left").where(reach).select(*asked.columns)


def _postings_of(postings: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    wanted = bounded_broadcast(blocks.select(key, "term", "block", "share"), MAX_BROADCAST_BLOCKS)
    placed = postings.select("reviewerID", "asin", "term", impact_block().alias("block"), _impact().alias("impact"))
    return placed.join(wanted, ["term", "block"])


def score_to_reach(postings: DataFrame, strongest: DataFrame, key: str, k: int) -> DataFrame:
    """key and least: what ``strongest`` blocks alone give the k-th best reviewer of a question.

    Questions with fewer reviewers in these blocks have no row.
    """
    parts = _postings_of(postings, strongest, key).groupBy(key, "reviewerID", "asin").agg(
        F.sum(F.col("impact") * F.col("share")).alias("score"))
    reviewers = parts.groupBy(key, "reviewerID").agg(F.max("score").alias("least"))
    ranked = reviewers.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("least"))))
    return ranked.where(F.col("place") <= k).where(F.col("place") == k).select(key, "least")


def reviews_in(postings: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """key, reviewerID and asin of the reviews with a posting in ``blocks``, each once."""
    return _postings_of(postings, blocks, key).select(key, "reviewerID", "asin").distinct()
