"""Known words for misspelt ones, by edit distance.

Two words within d edits become equal if at most d characters are taken out of the
first few of each. All such remainders of the vocabulary form an index; a word meets
only the terms that share a remainder with it, and the distance is then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Characters from which remainders are made, so that long words have no more than short ones.
PREFIX = 8


def remainders(word: str, edits: int = MAX_EDITS) -> Column:
    """The distinct texts left of a word's first characters when up to ``edits`` are taken out."""

    def shorter(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(PREFIX))))

    start = F.array(F.substring(word, 1, PREFIX))
    for _ in range(edits):
        start = F.array_union(start, F.flatten(F.transform(start, shorter)))
    return start


def nearest_terms(words: DataFrame, vocabulary: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """word, correction and distance for each of ``words`` (word) with a term near enough.

    ``vocabulary`` has term and total_count. The nearest term counts; ties go to
    the more frequent one, then to the first in code-point order.
    """
    index = vocabulary.select("term", "total_count", F.explode(remainders("term", edits)).alias("remainder"))
    asked = words.select("word", F.explode(remainders("word", edits)).alias("remainder"))
    near = asked.join(index, "remainder").select("word", "term", "total_count").distinct()
    measured = near.withColumn("distance", F.levenshtein("word", "term")).where(F.col("distance") <= edits)
    best = F.min(F.struct("distance", (-F.col("total_count")).alias("order"), "term")).alias("best")
    return measured.groupBy("word").agg(best).select(
        "word", F.col("best.term").alias("correction"), F.col("best.distance").alias("distance"))
