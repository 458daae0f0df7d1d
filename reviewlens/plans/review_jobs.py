"""Jobs over the review table: current reviews, prepared text, TF-IDF index.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame. Jobs that must write (indexes, hits) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import current as cur
from reviewlens.operators import prepare as prep
from reviewlens.operators import search, tfidf
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root, job_folder
from reviewlens.streaming.sinks import MergeOnReadTable


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.latest_texts(_reviews(spark, data_dir))


def upsert_latest_reviews(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the review deliveries into the current-review table stored at ``table``.

    The table holds the latest received version per (reviewerID, asin); it is
    created if it does not exist, by default in a job folder. A run writes its own
    rows only, and merging the same deliveries again changes nothing.
    """
    current = MergeOnReadTable(table or f"{job_folder(spark, 'current_reviews')}/current", cur.latest_reviews)
    current.upsert(spark, _reviews(spark, data_dir), current.next_batch(spark))
    return current.read(spark)


def dedupe_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivered row, with the number of copies."""
    return cur.dedupe_rows(_reviews(spark, data_dir))


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (asin, overall, reviewerID, summary, reviewText)."""
    return cur.distinct_reviews(_reviews(spark, data_dir))


def ratings_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """item, user, rating, timestamp: one row per current review."""
    return cur.latest_ratings(_reviews(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All review rows with title and body, joined and cleaned for search."""
    return prep.prepare_reviews(_reviews(spark, data_dir))


def combine_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title + ' ' + body of each current review (null if either is null)."""
    return _current(spark, data_dir).select(
        "reviewerID", "asin", tx.combine_text("summary", "reviewText").alias("review")
    )


def strip_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined text of each current review with short word runs deleted."""
    return _current(spark, data_dir).select(
        "reviewerID", "asin",
        tx.strip_short_words(tx.combine_text("summary", "reviewText")).alias("text"),
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case whitespace tokens of each current review's cleaned text."""
    return prep.review_words(_current(spark, data_dir)).select("reviewerID", "asin", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each current review without English stop words."""
    return prep.review_words(_current(spark, data_dir)).select("reviewerID", "asin", "filtered")


def one_review_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's lowest-rated prepared review (ties by asin, then text)."""
    return prep.one_review_per_reviewer(prep.prepare_reviews(_reviews(spark, data_dir)))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of each current review's cleaned text."""
    prepared = prep.with_prepared_text(_current(spark, data_dir)).where(F.col("text").isNotNull())
    return prepared.select(
        "reviewerID", "asin", F.posexplode(tx.split_sentences("text")).alias("sentence_pos", "sentence")
    )


def fit_current_index(
    spark: SparkSession, data_dir: str, keep_empty_tokens: bool = False
) -> tfidf.TfidfIndex:
    """An index over the current reviews, defined lazily (nothing stored)."""
    return tfidf.fit_index(_current(spark, data_dir), keep_empty_tokens=keep_empty_tokens)


def stored_current_index(
    spark: SparkSession, data_dir: str, keep_empty_tokens: bool = False
) -> tfidf.TfidfIndex:
    """Build the index over the current reviews, store it in a job folder and load it."""
    folder = job_folder(spark, "tfidf_index")
    return tfidf.build_index(_current(spark, data_dir), folder, keep_empty_tokens=keep_empty_tokens)


def question_index(current: DataFrame, keep_empty_tokens: bool = False) -> tfidf.TfidfIndex:
    """An index for a single question: only the vocabulary is written, the reviews
    are scored as they are read."""
    checkpoint_root(current.sparkSession)
    index = tfidf.fit_index(current, keep_empty_tokens=keep_empty_tokens)
    return replace(index, vocabulary=index.vocabulary.checkpoint())


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent non-stop-word terms of current reviews."""
    return fit_current_index(spark, data_dir).vocabulary.select("term", "total_count", "rank")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each vocabulary term in each current review."""
    return fit_current_index(spark, data_dir).postings.select("reviewerID", "asin", "term", "count")


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf of each vocabulary term."""
    return fit_current_index(spark, data_dir).vocabulary.select("term", "doc_freq", "idf")


def build_tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the postings of the TF-IDF index."""
    return stored_current_index(spark, data_dir).postings.select(
        "reviewerID", "asin", "term", "count", "weight", "review_norm"
    )


DEFAULT_QUESTION = search.DEFAULT_QUESTION


def embed_question_tfidf(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION) -> DataFrame:
    """TF-IDF weights of a question under the current reviews' vocabulary."""
    return tfidf.embed_question(spark, question, fit_current_index(spark, data_dir))


def search_reviews_tfidf(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION) -> DataFrame:
    """Ten reviews most similar to a question by TF-IDF cosine, one per reviewer."""
    return search.search_one(spark, question_index(_current(spark, data_dir)), question)


def distinct_hits(spark: SparkSession, data_dir: str, question: str = "great guitar album") -> DataFrame:
    """All delivered review texts scored against a question, identical rows once."""
    index = fit_current_index(spark, data_dir)
    return search.distinct_hits(load_reviews(spark, data_dir), index, question)


def search_reviews_tfidf_reference(
    spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION
) -> DataFrame:
    """The legacy TF-IDF ranking: rating first, then cosine distance descending.

    Only each reviewer's lowest-rated review is a candidate, so only these are stored
    and weighed; vocabulary and idf come from all current reviews.
    """
    current = _current(spark, data_dir)
    index = question_index(current, keep_empty_tokens=True)
    candidates = prep.lowest_rated_reviews(current).checkpoint()
    return search.search_one(spark, tfidf.only_reviews(index, candidates), question, ranking="reference")


# Reference SQL over a view named product_reviews.
COMBINE_REVIEW_TEXT_SQL = f"""
SELECT reviewerID, asin, summary || ' ' || reviewText AS review FROM ({cur.LATEST_REVIEWS_SQL})
"""

STRIP_SHORT_WORDS_SQL = rf"""
SELECT reviewerID, asin, regexp_replace(summary || ' ' || reviewText, '\b\w{{1,2}}\b', '', 'g') AS text
FROM ({cur.LATEST_REVIEWS_SQL})
"""

# Sentence breaks are marked with a control character after each run of
# '.', '!' or '?' that whitespace follows, then split on the mark.
SPLIT_SENTENCES_SQL = rf"""
WITH t AS (
  SELECT reviewerID, asin,
         regexp_replace(summary || ' ' || reviewText, '\b\w{{1,2}}\b', '', 'g') AS text
  FROM ({cur.LATEST_REVIEWS_SQL})),
s AS (
  SELECT reviewerID, asin,
         list_filter(
           list_transform(
             string_split(regexp_replace(text, '([.!?]+)([ \t\n\x0B\f\r])', '\1' || chr(1) || '\2', 'g'), chr(1)),
             lambda p: regexp_replace(p, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')),
           lambda p: p <> '') AS parts
  FROM t WHERE text IS NOT NULL)
SELECT reviewerID, asin, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS sentence_pos,
       unnest(parts) AS sentence
FROM s
"""

EMBED_QUESTION_TFIDF_SQL = f"""
WITH {tfidf._index_ctes(tfidf.FILTERED_TOKENS_SQL)},
{tfidf._question_ctes(DEFAULT_QUESTION, True, False)}
SELECT term, count, weight FROM qv
"""
