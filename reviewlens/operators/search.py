"""Ranking reviews against questions.

Two rankings over the same TF-IDF index:

``relevance`` (the default) ranks by cosine similarity: candidates are reviews
sharing a weighted term with the question; each reviewer keeps its best
candidate (similarity, then rating, then lowest asin); hits are ordered by
similarity desc, rating desc, reviewerID.

``reference`` reproduces the legacy ranking of earlier outputs: every review is a
candidate, each reviewer keeps its lowest-rated review (then lowest asin)
whatever its score, and hits are ordered by rating desc, then cosine *distance*
desc (nulls last), then reviewerID. Its index keeps empty tokens and the
question is not cleaned of short words.

Scores are rounded to six decimals before ranking so ties are exact. Question
term tables are broadcast (their size is bounded by the questions); per-reviewer
selection is a partially aggregated ``min``; per-question top-k is a
``row_number`` window that Spark limits on both sides of its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import impact
from reviewlens.operators.sizing import at_most_rows, bounded_broadcast
from reviewlens.operators.tfidf import (
    FILTERED_TOKENS_KEEP_EMPTY_SQL,
    FILTERED_TOKENS_SQL,
    TfidfIndex,
    _index_ctes,
    _question_ctes,
    embed_question,
    embed_questions,
    vocabulary_hint,
)
from reviewlens.storage import checkpoint_root

HIT_COLUMNS = [
    "rank", "asin", "productURL", "overall", "reviewerID", "reviewText",
    "cosine_similarity", "cosine_distance",
]

# Largest question-term table that is broadcast; larger ones are shuffled.
MAX_BROADCAST_QUESTION_TERMS = 1_000_000


def with_norms(qterms: DataFrame, key: str = "question_key") -> DataFrame:
    """key, term, q_weight and q_norm of question terms (key, term, count, weight)."""
    norms = qterms.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("q_norm"))
    return qterms.select(key, "term", F.col("weight").alias("q_weight")).join(norms, key)


def score_relevance(
    index: TfidfIndex, qterms: DataFrame, key: str = "question_key", reviews: DataFrame | None = None
) -> DataFrame:
    """Cosine similarity of each review sharing a term with a question.

    With ``reviews`` (key, reviewerID, asin), only of these: the postings of all
    others are dropped before anything is shuffled.
    Returns key, reviewerID, asin, overall, cosine_similarity (rounded, > 0).
    """
    q = bounded_broadcast(with_norms(qterms, key), MAX_BROADCAST_QUESTION_TERMS)
    shared = index.postings.join(q, "term")
    if reviews is not None:
        shared = shared.join(bounded_broadcast(reviews, MAX_BROADCAST_HITS), [key, "reviewerID", "asin"], "left_semi")
    dots = shared.groupBy(key, "reviewerID", "asin", "overall", "review_norm", "q_norm").agg(
        F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    sim = F.round(F.try_divide(F.col("dot"), F.col("review_norm") * F.col("q_norm")), 6)
    return dots.select(key, "reviewerID", "asin", "overall", sim.alias("cosine_similarity")).where(
        F.col("cosine_similarity") > 0
    )


def best_per_reviewer(scored: DataFrame, key: str = "question_key") -> DataFrame:
    """Each reviewer's best candidate per question: similarity, rating, lowest asin."""
    best = scored.groupBy(key, "reviewerID").agg(
        F.min(
            F.struct(
                (-F.col("cosine_similarity")).alias("neg_sim"),
                (-F.col("overall")).alias("neg_overall"),
                F.col("asin"),
            )
        ).alias("b")
    )
    return best.select(
        key, "reviewerID", F.col("b.asin").alias("asin"),
        (-F.col("b.neg_overall")).alias("overall"),
        (-F.col("b.neg_sim")).alias("cosine_similarity"),
    )


def top_k_per_key(df: DataFrame, key: str | list[str], order: list, k: int) -> DataFrame:
    """First k rows of each key in ``order``, numbered 1..k in column ``rank``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def candidate_scores(index: TfidfIndex, questions: DataFrame, k: int, key: str = "question_key") -> DataFrame:
    """``score_relevance`` of every review that can be among the hits of a question's k best reviewers.

    ``questions`` has key and question; see ``impact`` for how these reviews are found.
    """
    checkpoint_root(questions.sparkSession)
    qterms = embed_questions(questions, index, key=key, clean=True).checkpoint()
    asked = impact.asked_blocks(index.term_blocks(), with_norms(qterms, key), key).checkpoint()
    least = impact.score_to_reach(index.postings, impact.strongest_blocks(asked, key), key, k)
    reviews = impact.reviews_in(index.postings, impact.needed_blocks(asked, least, key), key).checkpoint()
    return score_relevance(index, qterms, key, reviews)


def search_relevance(
    index: TfidfIndex,
    questions: DataFrame,
    k: int = 10,
    key: str = "question_key",
    prefix: str = tx.PRODUCT_URL_PREFIX,
) -> DataFrame:
    """Top-k hits per question by cosine similarity; ``questions`` has key, question.

    Only reviews that can be hits are scored.
    """
    top = top_k_per_key(
        best_per_reviewer(candidate_scores(index, questions, k, key), key), key,
        [F.desc("cosine_similarity"), F.desc("overall"), F.asc("reviewerID")], k,
    )
    # At most k hits per question: the bound comes from the (small) question
    # table, so the hits are not computed twice to size them.
    few = at_most_rows(questions.select(key).distinct(), MAX_BROADCAST_HITS // max(k, 1))
    return describe_hits(index, F.broadcast(top) if few else top, key, prefix)


# Largest hit table (k rows per question) broadcast to the text lookup.
MAX_BROADCAST_HITS = 1_000_000


def describe_hits(
    index: TfidfIndex, top: DataFrame, key: str = "question_key", prefix: str = tx.PRODUCT_URL_PREFIX
) -> DataFrame:
    """``key`` and HIT_COLUMNS of ranked reviews (key, rank, reviewerID, asin, overall, cosine_similarity)."""
    docs = index.documents.select("reviewerID", "asin", F.col("text").alias("reviewText"))
    return docs.join(top, ["reviewerID", "asin"]).select(
        key, "rank", "asin", tx.product_url("asin", prefix).alias("productURL"), "overall", "reviewerID",
        "reviewText", "cosine_similarity", (F.lit(1.0) - F.col("cosine_similarity")).alias("cosine_distance"),
    )


_HIT_SCHEMA = (
    "rank int, asin string, productURL string, overall double, reviewerID string, "
    "reviewText string, cosine_similarity double, cosine_distance double"
)
_TOP_SCHEMA = "reviewerID string, asin string, overall double, score double, rank int"


def _question_terms(spark: SparkSession, index: TfidfIndex, question: str | None, clean: bool) -> DataFrame:
    """term, q_weight, q_norm of one question, as a small local table.

    A question has at most as many terms as words, so its terms are collected
    and handed back as a literal table: their values become a pushed-down
    ``term IN (...)`` filter on the term-sorted postings.
    """
    one = spark.createDataFrame([(0, question)], "question_key int, question string")
    rows = embed_questions(one, index, clean=clean).select("term", "weight").collect()
    q = spark.createDataFrame([(r.term, r.weight) for r in rows], "term string, q_weight double")
    return q.withColumn("q_norm", F.sqrt(F.sum(F.col("q_weight") * F.col("q_weight")).over(Window.partitionBy())))


def _term_postings(index: TfidfIndex, q: DataFrame) -> DataFrame:
    terms = [r.term for r in q.select("term").collect()]
    return index.postings.where(F.col("term").isin(terms)).join(F.broadcast(q), "term")


def _fetch_hits(spark: SparkSession, index: TfidfIndex, top: list, prefix: str, reference: bool) -> DataFrame:
    """Join the (at most k) collected hits to their text, read with a pushed-down filter."""
    if not top:
        return spark.createDataFrame([], _HIT_SCHEMA)
    top_df = spark.createDataFrame([tuple(r) for r in top], _TOP_SCHEMA)
    ids = sorted({r[0] for r in top})
    docs = index.documents.where(F.col("reviewerID").isin(ids)).select(
        "reviewerID", "asin", F.col("text").alias("reviewText")
    )
    hits = docs.join(F.broadcast(top_df), ["reviewerID", "asin"])
    if reference:
        sim = F.lit(1.0) - F.col("score")
        dist = F.col("score")
    else:
        sim = F.col("score")
        dist = F.lit(1.0) - F.col("score")
    return hits.select(
        "rank", "asin", tx.product_url("asin", prefix).alias("productURL"), "overall", "reviewerID",
        "reviewText", sim.alias("cosine_similarity"), dist.alias("cosine_distance"),
    )


def search_relevance_one(
    spark: SparkSession, index: TfidfIndex, question: str | None, k: int = 10, prefix: str = tx.PRODUCT_URL_PREFIX
) -> DataFrame:
    """Top-k hits of one question by cosine similarity (see module doc)."""
    q = _question_terms(spark, index, question, clean=True)
    dots = (
        _term_postings(index, q)
        .groupBy("reviewerID", "asin", "overall", "review_norm", "q_norm")
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    )
    sim = F.round(F.try_divide(F.col("dot"), F.col("review_norm") * F.col("q_norm")), 6)
    scored = dots.select(
        F.lit(0).alias("question_key"), "reviewerID", "asin", "overall", sim.alias("cosine_similarity")
    ).where(F.col("cosine_similarity") > 0)
    order = [F.desc("cosine_similarity"), F.desc("overall"), F.asc("reviewerID")]
    top = best_per_reviewer(scored).orderBy(*order).limit(k).collect()
    ranked = [(r.reviewerID, r.asin, r.overall, r.cosine_similarity, i + 1) for i, r in enumerate(top)]
    return _fetch_hits(spark, index, ranked, prefix, reference=False)


def search_reference(
    spark: SparkSession,
    index: TfidfIndex,
    question: str | None,
    k: int = 10,
    prefix: str = tx.PRODUCT_URL_PREFIX,
) -> DataFrame:
    """Top-k hits for one question in the legacy order (see module doc).

    Every reviewer is a candidate: each keeps its lowest-rated review, which
    is scored against the question (reviews sharing no term score distance 1,
    zero vectors null), and the top k are taken in one bounded top-k.
    """
    q = _question_terms(spark, index, question, clean=False)
    q_norm = F.coalesce(q.agg(F.max("q_norm")).scalar(), F.lit(0.0))
    kept = index.reviewer_picks()
    dots = (
        _term_postings(index, q)
        .groupBy("reviewerID", "asin")
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
    )
    scored = kept.join(dots, ["reviewerID", "asin"], "left").select(
        "reviewerID", "asin", "overall",
        F.round(
            F.lit(1.0) - F.try_divide(F.coalesce("dot", F.lit(0.0)), F.col("review_norm") * q_norm),
            6,
        ).alias("cosine_distance"),
    )
    order = [F.desc("overall"), F.desc_nulls_last("cosine_distance"), F.asc("reviewerID")]
    top = scored.orderBy(*order).limit(k).collect()
    ranked = [(r.reviewerID, r.asin, r.overall, r.cosine_distance, i + 1) for i, r in enumerate(top)]
    return _fetch_hits(spark, index, ranked, prefix, reference=True)


def search_reference_batch(
    index: TfidfIndex, questions: DataFrame, k: int = 10, key: str = "question_key",
    prefix: str = tx.PRODUCT_URL_PREFIX,
) -> DataFrame:
    """Top-k hits in the legacy order for each of ``questions`` (key, question).

    The rating ranks first, so only picks rated no lower than the k-th best pick
    can be hits. Those are scored against every question: their dot products are
    gathered in one small map a review, and each task ranks the questions' rows
    before any of them is shuffled.
    """
    qterms = embed_questions(questions, index, key=key, clean=False)
    norms = qterms.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("q_norm"))
    asked = questions.select(key).join(norms, key, "left")
    picks = index.reviewer_picks()
    lowest = picks.orderBy(F.desc("overall")).limit(k).agg(F.min("overall")).scalar()
    terms = bounded_broadcast(
        qterms.select(key, "term", F.col("weight").alias("q_weight")), MAX_BROADCAST_QUESTION_TERMS)
    dots = (
        index.postings.where(F.col("overall") >= lowest).join(terms, "term")
        .groupBy("reviewerID", "asin", key)
        .agg(F.sum(F.col("weight") * F.col("q_weight")).alias("dot"))
        .groupBy("reviewerID", "asin")
        .agg(F.map_from_entries(F.collect_list(F.struct(key, "dot"))).alias("dots"))
    )
    best = picks.where(F.col("overall") >= lowest).join(dots, ["reviewerID", "asin"], "left")
    scored = best.crossJoin(bounded_broadcast(asked, MAX_BROADCAST_QUESTION_TERMS))
    dot = F.coalesce(F.try_element_at("dots", F.col(key)), F.lit(0.0))
    distance = F.round(F.lit(1.0) - F.try_divide(dot, F.col("review_norm") * F.col("q_norm")), 6)
    top = top_k_per_key(
        scored.select(key, "reviewerID", "asin", "overall", distance.alias("cosine_distance")), key,
        [F.desc("overall"), F.desc_nulls_last("cosine_distance"), F.asc("reviewerID")], k,
    )
    similar = top.withColumn("cosine_similarity", F.lit(1.0) - F.col("cosine_distance")).drop("cosine_distance")
    return describe_hits(index, similar, key, prefix)


def search_one(
    spark: SparkSession,
    index: TfidfIndex,
    question: str | None,
    k: int = 10,
    ranking: str = "relevance",
    prefix: str = tx.PRODUCT_URL_PREFIX,
) -> DataFrame:
    """Hits for one question string, ordered by rank, with the HIT_COLUMNS."""
    if ranking == "relevance":
        hits = search_relevance_one(spark, index, question, k=k, prefix=prefix)
    elif ranking == "reference":
        hits = search_reference(spark, index, question, k=k, prefix=prefix)
    else:
        raise ValueError(f"unknown ranking {ranking!r}; use 'relevance' or 'reference'")
    return hits.select(*HIT_COLUMNS).orderBy("rank")


def distinct_hits(prepared: DataFrame, index: TfidfIndex, question: str | None) -> DataFrame:
    """Every distinct review text of ``prepared`` with its similarity to a question.

    One row per distinct asin, overall, reviewerID and text. The similarity is 0
    without a shared term and null if the question or the review has no weighted
    term. Term weights are summed under a hash of the row, so texts do not travel
    with their terms.
    """
    q = embed_question(prepared.sparkSession, question, index).select("term", F.col("weight").alias("q_weight"))
    q_norm = q.agg(F.sqrt(F.sum(F.col("q_weight") * F.col("q_weight")))).scalar()
    fields = ["asin", "overall", "reviewerID", "text"]
    reviews = prepared.select(*fields).distinct().withColumn("row_key", F.xxhash64(*fields))
    terms = reviews.select("row_key", F.explode(tx.remove_stop_words(tx.tokenize("text"))).alias("term"))
    vocabulary = vocabulary_hint(index.vocabulary.select("term", "idf"), index.vocabulary_size)
    weights = terms.groupBy("row_key", "term").count().join(vocabulary, "term").join(F.broadcast(q), "term", "left")
    weight = F.col("count") * F.col("idf")
    sums = weights.groupBy("row_key").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"), F.coalesce(F.sum(weight * F.col("q_weight")), F.lit(0.0)).alias("dot"))
    return reviews.join(sums, "row_key", "left").select(
        "asin", "overall", "reviewerID", F.col("text").alias("reviewText"),
        F.round(F.try_divide("dot", F.col("norm") * q_norm), 6).alias("cosine_similarity"),
    )


def seed_reviewer(hits: DataFrame) -> DataFrame:
    """The author of the first hit, as a one-row DataFrame with column ``user``.

    It stays a DataFrame so it can be joined to a recommender's users without
    passing through the driver.
    """
    return hits.where(F.col("rank") == 1).select(F.col("reviewerID").alias("user"))


# A question made of words that occur in the review corpus; the default of the
# search jobs.
DEFAULT_QUESTION = "gabairist trafohix vythajair skothaiji"

# Reference SQL over a view named product_reviews: the two rankings of
# DEFAULT_QUESTION with N = 5000 and k = 10.
SEARCH_REVIEWS_TFIDF_SQL = f"""
WITH {_index_ctes(FILTERED_TOKENS_SQL)},
{_question_ctes(DEFAULT_QUESTION, True, False)},
dots AS (SELECT p.reviewerID, p.asin, p.overall, sum(p.weight * qv.weight) AS dot
         FROM post p JOIN qv USING (term) GROUP BY ALL),
scored AS (SELECT d.reviewerID, d.asin, d.overall,
                  round(CASE WHEN n.review_norm * (SELECT q_norm FROM qn) = 0 THEN NULL
                             ELSE d.dot / (n.review_norm * (SELECT q_norm FROM qn)) END, 6) AS sim
           FROM dots d JOIN norms n USING (reviewerID, asin)),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY sim DESC, overall DESC, asin) AS rn
           FROM scored WHERE sim > 0) WHERE rn = 1),
top AS (SELECT *, row_number() OVER (ORDER BY sim DESC, overall DESC, reviewerID) AS rank FROM best)
SELECT CAST(rank AS INTEGER) AS rank, t.asin, '{tx.PRODUCT_URL_PREFIX}' || t.asin AS productURL, t.overall, t.reviewerID,
       d.text AS reviewText, sim AS cosine_similarity, 1 - sim AS cosine_distance
FROM top t JOIN docs d USING (reviewerID, asin)
WHERE rank <= 10
"""

SEARCH_REVIEWS_TFIDF_REFERENCE_SQL = f"""
WITH {_index_ctes(FILTERED_TOKENS_KEEP_EMPTY_SQL)},
{_question_ctes(DEFAULT_QUESTION, False, True)},
kept AS (SELECT * FROM (
           SELECT d.reviewerID, d.asin, d.overall, d.text, coalesce(n.review_norm, 0.0) AS review_norm,
                  row_number() OVER (PARTITION BY d.reviewerID ORDER BY d.overall, d.asin) AS rn
           FROM docs d LEFT JOIN norms n USING (reviewerID, asin)) WHERE rn = 1),
dots AS (SELECT p.reviewerID, p.asin, sum(p.weight * qv.weight) AS dot
         FROM post p JOIN qv USING (term) GROUP BY ALL),
scored AS (SELECT k.*, round(1 - CASE WHEN k.review_norm * (SELECT q_norm FROM qn) = 0 THEN NULL
                                  ELSE coalesce(d.dot, 0.0) / (k.review_norm * (SELECT q_norm FROM qn)) END, 6)
                       AS dist
           FROM kept k LEFT JOIN dots d USING (reviewerID, asin)),
top AS (SELECT *, row_number() OVER (ORDER BY overall DESC, dist DESC NULLS LAST, reviewerID) AS rank
        FROM scored)
SELECT CAST(rank AS INTEGER) AS rank, asin, '{tx.PRODUCT_URL_PREFIX}' || asin AS productURL, overall, reviewerID,
       text AS reviewText, 1 - dist AS cosine_similarity, dist AS cosine_distance
FROM top WHERE rank <= 10
"""
