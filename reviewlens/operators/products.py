"""Products as search results and as pages: all reviews of a product taken together.

A product's vector is the sum of its reviews' TF-IDF vectors. As a term has one idf,
the sum is its total count over the product's reviews times that idf, so products
are built from whole counts and a popular product only ever meets partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.current import LATEST_REVIEWS_SQL
from reviewlens.operators.questions import CHECKED_QUESTIONS_SQL
from reviewlens.operators.search import MAX_BROADCAST_QUESTION_TERMS, top_k_per_key, with_norms
from reviewlens.operators.sizing import bounded_broadcast
from reviewlens.operators.tfidf import (
    FILTERED_TOKENS_SQL,
    TfidfIndex,
    _index_ctes,
    _sql_tokens,
    embed_questions,
    vocabulary_hint,
)

BLANK_TEXT = r"^[ \t\n\x0B\f\r]*\z"


def product_terms(index: TfidfIndex) -> DataFrame:
    """asin, term and weight of each product's vector; terms of no weight are left out."""
    counts = index.postings.groupBy("asin", "term").agg(F.sum("count").alias("count"))
    idf = vocabulary_hint(index.vocabulary.where("idf > 0").select("term", "idf"), index.vocabulary_size)
    return counts.join(idf, "term").select("asin", "term", (F.col("count") * F.col("idf")).alias("weight"))


def product_ratings(current: DataFrame) -> DataFrame:
    """asin, n_reviews and avg_overall over all current reviews, those without text included."""
    return current.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_overall"))


def search_products(index: TfidfIndex, terms: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The k products whose reviews together are most similar to each question.

    ``terms`` are the index's ``product_terms`` and ``questions`` has question_key and
    question. Returns question_key, rank, asin, cosine_similarity and n_matching, the
    product's reviews with a word of the question. Reviews are counted for the hits only.
    """
    asked = embed_questions(questions, index).where("weight > 0")
    q = bounded_broadcast(with_norms(asked), MAX_BROADCAST_QUESTION_TERMS)
    norms = terms.groupBy("asin").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    dots = terms.join(q, "term").groupBy("question_key", "asin", "q_norm").agg(
        F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    similarity = F.round(F.col("dot") / (F.col("norm") * F.col("q_norm")), 6)
    scored = dots.join(norms, "asin").select("question_key", "asin", similarity.alias("cosine_similarity"))
    hits = top_k_per_key(scored.where("cosine_similarity > 0"), "question_key",
                         [F.desc("cosine_similarity"), F.asc("asin")], k).checkpoint()
    wanted = bounded_broadcast(
        hits.select("question_key", "asin").join(asked.select("question_key", "term"), "question_key"),
        MAX_BROADCAST_QUESTION_TERMS)
    matching = (
        index.postings.select("reviewerID", "asin", "term").join(wanted, ["asin", "term"])
        .select("question_key", "asin", "reviewerID").distinct()
        .groupBy("question_key", "asin").agg(F.count(F.lit(1)).alias("n_matching"))
    )
    return hits.join(matching, ["question_key", "asin"])


def characteristic_terms(terms: DataFrame, k: int = 10) -> DataFrame:
    """asin and top_terms, the k terms of greatest weight in each product's vector."""
    rounded = terms.withColumn("weight", F.round("weight", 6)).where("weight > 0")
    top = top_k_per_key(rounded, "asin", [F.desc("weight"), F.asc("term")], k)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return top.groupBy("asin").agg(F.transform(ordered, lambda t: t["term"]).alias("top_terms"))


def most_helpful_reviews(current: DataFrame) -> DataFrame:
    """asin, top_reviewerID, top_votes and top_review: the review with the most votes.

    Reviews without text take no part; ties go to the latest review, then to the
    lowest reviewer id. Votes that are not a whole number count as none.
    """
    plain = F.replace(F.col("vote"), F.lit(","), F.lit(""))
    votes = F.coalesce(F.when(plain.rlike(r"^[0-9]+\z"), plain.try_cast("bigint")), F.lit(0))
    first = F.struct((-votes).alias("votes"), (-F.col("unixReviewTime")).alias("time"), "reviewerID", "reviewText")
    return current.where(~F.col("reviewText").rlike(BLANK_TEXT)).groupBy("asin").agg(F.min(first).alias("b")).select(
        "asin", F.col("b.reviewerID").alias("top_reviewerID"), (-F.col("b.votes")).alias("top_votes"),
        F.col("b.reviewText").alias("top_review"))


def product_profiles(current: DataFrame, terms: DataFrame) -> DataFrame:
    """One row for each product: its ratings, characteristic terms and most helpful review.

    ``terms`` are the ``product_terms`` of an index over ``current``. A product without
    such terms has an empty list, and one without review text no helpful review.
    """
    return (
        product_ratings(current)
        .join(characteristic_terms(terms), "asin", "left")
        .join(most_helpful_reviews(current), "asin", "left")
        .withColumn("top_terms", F.coalesce("top_terms", F.array().cast("array<string>")))
    )


# Reference SQL over views product_reviews and search_questions, N = 5000, k = 10.
SEARCH_PRODUCTS_SQL = f"""
WITH {_index_ctes(FILTERED_TOKENS_SQL)},
checked AS ({CHECKED_QUESTIONS_SQL}),
qs AS (SELECT question_id, question FROM checked WHERE accepted AND method_norm = 'TFIDF'),
qtok AS (SELECT question, unnest({_sql_tokens('question', True, False)}) AS term
         FROM (SELECT DISTINCT question FROM qs)),
qv AS (SELECT question, term, count(*) * any_value(v.idf) AS weight
       FROM qtok JOIN vocab v USING (term) GROUP BY question, term),
qn AS (SELECT question, sqrt(sum(weight * weight)) AS q_norm FROM qv GROUP BY question),
pv AS (SELECT asin, term, sum(weight) AS weight FROM post GROUP BY asin, term),
pn AS (SELECT asin, sqrt(sum(weight * weight)) AS norm FROM pv GROUP BY asin),
dots AS (SELECT question, asin, sum(pv.weight * qv.weight) AS dot FROM pv JOIN qv USING (term) GROUP BY question, asin),
scored AS (SELECT question, asin, round(dot / (norm * q_norm), 6) AS sim
           FROM dots JOIN pn USING (asin) JOIN qn USING (question) WHERE norm * q_norm > 0),
top AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY sim DESC, asin) AS rank
        FROM scored WHERE sim > 0),
matching AS (SELECT question, asin, count(DISTINCT reviewerID) AS n_matching
             FROM post JOIN qv USING (term) WHERE qv.weight > 0 GROUP BY question, asin),
products AS (SELECT asin, count(*) AS n_reviews, avg(overall) AS avg_overall FROM ({LATEST_REVIEWS_SQL}) GROUP BY asin)
SELECT question_id, CAST(rank AS INTEGER) AS rank, asin, sim AS cosine_similarity, n_matching, n_reviews, avg_overall
FROM top JOIN qs USING (question) JOIN matching USING (question, asin) JOIN products USING (asin)
WHERE rank <= 10
"""

PRODUCT_PROFILES_SQL = rf"""
WITH {_index_ctes(FILTERED_TOKENS_SQL)},
latest AS ({LATEST_REVIEWS_SQL}),
pv AS (SELECT asin, term, round(sum(weight), 6) AS weight FROM post GROUP BY asin, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY weight DESC, term) AS rank FROM pv WHERE weight > 0),
words AS (SELECT asin, list(term ORDER BY rank) AS top_terms FROM ranked WHERE rank <= 10 GROUP BY asin),
voted AS (SELECT *, CASE WHEN regexp_full_match(replace(vote, ',', ''), '[0-9]+')
                         THEN coalesce(TRY_CAST(replace(vote, ',', '') AS BIGINT), 0) ELSE 0 END AS votes
          FROM latest WHERE NOT regexp_full_match(reviewText, '[ \t\n\x0B\f\r]*')),
helpful AS (SELECT asin, reviewerID, votes, reviewText FROM (
              SELECT *, row_number() OVER (PARTITION BY asin ORDER BY votes DESC, unixReviewTime DESC, reviewerID) AS rn
              FROM voted) WHERE rn = 1)
SELECT p.asin, p.n_reviews, p.avg_overall, coalesce(w.top_terms, []) AS top_terms,
       h.reviewerID AS top_reviewerID, h.votes AS top_votes, h.reviewText AS top_review
FROM (SELECT asin, count(*) AS n_reviews, avg(overall) AS avg_overall FROM latest GROUP BY asin) p
LEFT JOIN words w USING (asin) LEFT JOIN helpful h USING (asin)
"""
