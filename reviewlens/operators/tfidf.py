"""TF-IDF search index over current reviews.

Pipeline, all DataFrame operations:

1. tokens per review (``prepare.review_words``), stop words removed;
2. ``review_terms``: one row per (review, term) with its count;
3. vocabulary: the N terms of highest total count, ties by term (an exact,
   partitioning-independent cut), with document frequency and
   ``idf = ln((m + 1) / (df + 1))`` over the m reviews with text;
4. postings: ``weight = count * idf`` for vocabulary terms, and each review's
   vector norm.

Current reviews come out of an aggregation keyed by (reviewerID, asin), so the
per-review steps (explode, per-review counts, norms) reuse that hash
partitioning and add no shuffle. The vocabulary is the only shuffle by term,
after partial aggregation; it has at most N rows and is broadcast to the
postings join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.current import LATEST_REVIEWS_SQL
from reviewlens.operators.impact import term_blocks
from reviewlens.operators.prepare import review_words

DEFAULT_VOCABULARY_SIZE = 5000

# Largest vocabulary shipped to every task as a broadcast; a larger one is
# joined by shuffle instead.
MAX_BROADCAST_VOCABULARY = 2_000_000


@dataclass
class TfidfIndex:
    """A fitted TF-IDF index.

    postings:   reviewerID, asin, overall, term, count, weight, review_norm
    documents:  reviewerID, asin, overall, text, review_norm (every review with text)
    vocabulary: term, total_count, rank, doc_freq, idf
    num_docs:   one row, column m
    picks:      reviewerID, overall, asin, review_norm: each reviewer's
                lowest-rated review (then lowest asin), for the legacy ranking
    blocks:     term, block, best, n_postings: the postings of each term by impact
                (see ``impact``)
    """

    postings: DataFrame
    documents: DataFrame
    vocabulary: DataFrame
    num_docs: DataFrame
    vocabulary_size: int
    keep_empty_tokens: bool
    picks: DataFrame | None = None
    blocks: DataFrame | None = None

    def reviewer_picks(self) -> DataFrame:
        """Stored picks when the index has them, else computed from the documents."""
        return self.picks if self.picks is not None else lowest_rated_per_reviewer(self.documents)

    def term_blocks(self) -> DataFrame:
        """Stored impact blocks when the index has them, else computed from the postings."""
        return self.blocks if self.blocks is not None else term_blocks(self.postings)


def lowest_rated_per_reviewer(documents: DataFrame) -> DataFrame:
    """reviewerID, overall, asin, review_norm of each reviewer's lowest-rated
    review, ties by asin (a partially aggregated grouped min)."""
    return documents.groupBy("reviewerID").agg(
        F.min(F.struct("overall", "asin", "review_norm")).alias("b")
    ).select("reviewerID", "b.overall", "b.asin", "b.review_norm")


def vocabulary_hint(vocabulary: DataFrame, vocabulary_size: int) -> DataFrame:
    """Broadcast the vocabulary when its row bound (N) is small enough."""
    return F.broadcast(vocabulary) if vocabulary_size <= MAX_BROADCAST_VOCABULARY else vocabulary


def review_terms(words: DataFrame) -> DataFrame:
    """Count of each filtered token in each review; ``words`` has one row for each review.

    Equal tokens stand side by side in a sorted list, so a review is counted on its own
    and no task holds the terms of many reviews at once.
    """
    counted = words.select("reviewerID", "asin", "overall", F.inline(tx.token_counts("filtered")))
    return counted.select("reviewerID", "asin", "overall", "term", "count")


def term_statistics(terms: DataFrame) -> DataFrame:
    """term, total_count (occurrences) and doc_freq (reviews containing it)."""
    return terms.groupBy("term").agg(
        F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")
    )


def top_terms(stats: DataFrame, vocabulary_size: int) -> DataFrame:
    """The N terms of highest total count, ties by term; rank 1 is the most frequent.

    ``orderBy().limit(N)`` plans as a per-task top-N followed by a merge of at
    most N rows per task; the numbering window then sees at most N rows.
    """
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(vocabulary_size)
    order = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.withColumn("rank", F.row_number().over(order))


def fit_index(
    current: DataFrame,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    keep_empty_tokens: bool = False,
) -> TfidfIndex:
    """Fit vocabulary and idf over ``current`` reviews and build the postings."""
    words = review_words(current, keep_empty_tokens=keep_empty_tokens)
    terms = review_terms(words)
    texts = words.select("reviewerID", "asin", "overall", "text")
    num_docs = words.agg(F.count(F.lit(1)).alias("m"))
    return weigh_index(texts, terms, term_statistics(terms), num_docs, vocabulary_size, keep_empty_tokens)


def weigh_index(
    texts: DataFrame, terms: DataFrame, statistics: DataFrame, num_docs: DataFrame,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE, keep_empty_tokens: bool = False,
) -> TfidfIndex:
    """The index of counted reviews: vocabulary, idf, weights and norms.

    ``texts`` has reviewerID, asin, overall and text of each review, ``terms`` its
    term counts, ``statistics`` the sums of ``term_statistics`` and ``num_docs`` the
    number of reviews m.
    """
    m = num_docs.scalar()
    vocabulary = top_terms(statistics, vocabulary_size).withColumn(
        "idf", F.log((m + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0)))
    ).select("term", "total_count", "rank", "doc_freq", "idf")
    postings, documents = weigh_reviews(texts, terms, vocabulary, vocabulary_size)
    return TfidfIndex(postings, documents, vocabulary, num_docs, vocabulary_size, keep_empty_tokens)


def weigh_reviews(
    texts: DataFrame, terms: DataFrame, vocabulary: DataFrame, vocabulary_size: int
) -> tuple[DataFrame, DataFrame]:
    """``postings`` and ``documents`` of an index (see ``TfidfIndex``) for counted reviews."""
    postings = (
        terms.join(vocabulary_hint(vocabulary.select("term", "idf"), vocabulary_size), "term")
        .withColumn("weight", F.col("count") * F.col("idf"))
        .withColumn(
            "review_norm",
            F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("reviewerID", "asin"))),
        )
        .select("reviewerID", "asin", "overall", "term", "count", "weight", "review_norm")
    )
    norms = postings.groupBy("reviewerID", "asin").agg(F.first("review_norm").alias("review_norm"))
    documents = (
        texts.join(norms, ["reviewerID", "asin"], "left")
        .select(
            "reviewerID", "asin", "overall", "text",
            F.coalesce(F.col("review_norm"), F.lit(0.0)).alias("review_norm"),
        )
    )
    return postings, documents


def only_reviews(index: TfidfIndex, reviews: DataFrame) -> TfidfIndex:
    """``index`` with the postings and documents of ``reviews`` alone.

    Vocabulary and idf stay those of all reviews that the index was fitted on.
    """
    words = review_words(reviews, keep_empty_tokens=index.keep_empty_tokens)
    postings, documents = weigh_reviews(
        words.select("reviewerID", "asin", "overall", "text"), review_terms(words), index.vocabulary, index.vocabulary_size)
    return replace(index, postings=postings, documents=documents, picks=None, blocks=None)


def build_index(
    current: DataFrame,
    folder: str,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
    keep_empty_tokens: bool = False,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> TfidfIndex:
    """Fit an index over ``current`` reviews, store it under ``folder`` and load it.

    The tokenised reviews and their term counts are persisted while the index
    is written, so the corpus is read, tokenised and counted once. The stored layout serves lookups:

    - postings are range-partitioned and sorted by (term, reviewerID), so a
      question's terms select a few row groups through Parquet statistics, and
      a very common term still spreads over several files;
    - documents are range-partitioned and sorted by (reviewerID, asin), so the
      text of the k hits is read from a few row groups.
    """
    spark = current.sparkSession

    def by_range(df: DataFrame, *cols: str) -> DataFrame:
        # Without an explicit count, AQE sizes the range partitions at run time.
        return df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)

    words = review_words(current, keep_empty_tokens=keep_empty_tokens).drop("words").persist(StorageLevel.MEMORY_AND_DISK)
    terms = review_terms(words).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = words.count()
        top_terms(term_statistics(terms), vocabulary_size).withColumn(
            "idf", F.log(F.lit(m + 1.0) / (F.col("doc_freq") + F.lit(1.0)))
        ).select("term", "total_count", "rank", "doc_freq", "idf").write.mode(mode).parquet(f"{folder}/vocabulary")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        weighted = terms.join(vocabulary_hint(vocabulary.select("term", "idf"), vocabulary_size), "term").withColumn(
            "weight", F.col("count") * F.col("idf")
        )
        # Both come from the per-review term counts, which keep the (reviewerID,
        # asin) partitioning of the corpus: norms and their join need no shuffle.
        norms = weighted.groupBy("reviewerID", "asin").agg(
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("review_norm")
        )
        postings = weighted.join(norms, ["reviewerID", "asin"]).select(
            "reviewerID", "asin", "overall", "term", "count", "weight", "review_norm"
        )
        by_range(postings, "term", "reviewerID").sortWithinPartitions(
            "term", "reviewerID", "asin"
        ).write.mode(mode).parquet(f"{folder}/postings")
        documents = words.select("reviewerID", "asin", "overall", "text").join(
            norms, ["reviewerID", "asin"], "left"
        ).select(
            "reviewerID", "asin", "overall", "text",
            F.coalesce(F.col("review_norm"), F.lit(0.0)).alias("review_norm"),
        )
        by_range(documents, "reviewerID", "asin").sortWithinPartitions(
            "reviewerID", "asin"
        ).write.mode(mode).parquet(f"{folder}/documents")
        # One row per reviewer, kept so every legacy-ranked search reads it
        # instead of grouping all documents again.
        lowest_rated_per_reviewer(
            spark.read.parquet(f"{folder}/documents").select("reviewerID", "overall", "asin", "review_norm")
        ).write.mode(mode).parquet(f"{folder}/picks")
        # At most a few dozen blocks a term.
        term_blocks(spark.read.parquet(f"{folder}/postings")).write.mode(mode).parquet(f"{folder}/blocks")
        spark.createDataFrame(
            [(m, vocabulary_size, keep_empty_tokens)], "m bigint, vocabulary_size int, keep_empty_tokens boolean"
        ).coalesce(1).write.mode(mode).parquet(f"{folder}/meta")
    finally:
        terms.unpersist()
        words.unpersist()
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> TfidfIndex:
    """Load an index stored by ``build_index``."""
    meta_df = spark.read.parquet(f"{folder}/meta")
    meta = meta_df.first()
    return TfidfIndex(
        postings=spark.read.parquet(f"{folder}/postings"),
        documents=spark.read.parquet(f"{folder}/documents"),
        vocabulary=spark.read.parquet(f"{folder}/vocabulary"),
        num_docs=meta_df.select("m"),
        vocabulary_size=int(meta["vocabulary_size"]),
        keep_empty_tokens=bool(meta["keep_empty_tokens"]),
        picks=spark.read.parquet(f"{folder}/picks"),
        blocks=spark.read.parquet(f"{folder}/blocks"),
    )


def question_tokens(question, clean: bool, keep_empty_tokens: bool):
    """Filtered tokens of a question column, prepared like review text."""
    text = tx.strip_short_words(question) if clean else question
    tokens = tx.tokenize_keep_empty(text) if keep_empty_tokens else tx.tokenize(text)
    return tx.remove_stop_words(tokens)


def embed_questions(
    questions: DataFrame, index: TfidfIndex, key: str = "question_key", clean: bool = True
) -> DataFrame:
    """TF-IDF weights of questions: key, term, count, weight (vocabulary terms only).

    ``questions`` has columns ``key`` and ``question``. Null, blank and
    stop-word-only questions give no rows.
    """
    exploded = questions.select(
        key,
        F.explode(question_tokens(F.col("question"), clean, index.keep_empty_tokens)).alias("term"),
    )
    counts = exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))
    vocab = vocabulary_hint(index.vocabulary.select("term", "idf"), index.vocabulary_size)
    return counts.join(vocab, "term").select(
        key, "term", "count", (F.col("count") * F.col("idf")).alias("weight")
    )


def embed_question(
    spark: SparkSession, question: str | None, index: TfidfIndex, clean: bool = True
) -> DataFrame:
    """TF-IDF weights of one question: term, count, weight."""
    one = spark.createDataFrame([(0, question)], "question_key int, question string")
    return embed_questions(one, index, clean=clean).drop("question_key")


# Reference SQL over a view named product_reviews, for N = 5000. The stop-word
# list is written out because DuckDB has none built in. DuckDB lower-cases one
# code point at a time, so the oracle spells out the two full Unicode mappings
# Spark applies: dotted capital I becomes i + combining dot, and a capital sigma
# ending a word becomes a final sigma.
_STOP_WORDS_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in tx.ENGLISH_STOP_WORDS)

CURRENT_REVIEW_TOKENS_SQL = rf"""
SELECT reviewerID, asin, overall, text,
       list_filter(string_split_regex(lower(regexp_replace(replace(text, 'İ', 'i̇'),
           '([\p{{Lu}}\p{{Ll}}\p{{Lt}}])Σ([^\p{{Lu}}\p{{Ll}}\p{{Lt}}]|$)', '\1ς\2', 'g')),
           '[ \t\n\x0B\f\r]'), lambda t: t <> '') AS words
FROM (
  SELECT reviewerID, asin, overall,
         regexp_replace(summary || ' ' || reviewText, '\b\w{{1,2}}\b', '', 'g') AS text
  FROM ({LATEST_REVIEWS_SQL}))
WHERE text IS NOT NULL
"""

FILTERED_TOKENS_SQL = f"""
SELECT reviewerID, asin, overall, text, words,
       list_filter(words, lambda t: t NOT IN ({_STOP_WORDS_SQL})) AS filtered
FROM ({CURRENT_REVIEW_TOKENS_SQL})
"""

VOCABULARY_SQL = f"""
WITH toks AS (SELECT reviewerID, asin, unnest(filtered) AS term FROM ({FILTERED_TOKENS_SQL})),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT (reviewerID, asin)) AS doc_freq
          FROM toks GROUP BY term)
SELECT term, total_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT term, total_count, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM stats)
WHERE rank <= 5000
"""

IDF_SQL = f"""
WITH docs AS ({FILTERED_TOKENS_SQL}),
toks AS (SELECT reviewerID, asin, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT (reviewerID, asin)) AS doc_freq
          FROM toks GROUP BY term),
vocab AS (SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM stats) WHERE rank <= 5000)
SELECT term, doc_freq, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab
"""

TERM_COUNTS_SQL = f"""
WITH docs AS ({FILTERED_TOKENS_SQL}),
toks AS (SELECT reviewerID, asin, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(*) AS total_count FROM toks GROUP BY term),
vocab AS (SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM stats) WHERE rank <= 5000)
SELECT reviewerID, asin, term, count(*) AS count
FROM toks WHERE term IN (SELECT term FROM vocab)
GROUP BY reviewerID, asin, term
"""

TFIDF_INDEX_SQL = f"""
WITH docs AS ({FILTERED_TOKENS_SQL}),
toks AS (SELECT reviewerID, asin, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT (reviewerID, asin)) AS doc_freq
          FROM toks GROUP BY term),
vocab AS (SELECT *, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM (
  SELECT *, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM stats) WHERE rank <= 5000),
counts AS (SELECT reviewerID, asin, term, count(*) AS count FROM toks GROUP BY ALL),
weighted AS (SELECT c.reviewerID, c.asin, c.term, c.count, c.count * v.idf AS weight
             FROM counts c JOIN vocab v USING (term))
SELECT reviewerID, asin, term, count, weight,
       sqrt(sum(weight * weight) OVER (PARTITION BY reviewerID, asin)) AS review_norm
FROM weighted
"""


def _sql_tokens(expr: str, clean: bool, keep_empty: bool) -> str:
    """DuckDB expression for the filtered tokens of a text expression."""
    if clean:
        expr = f"regexp_replace({expr}, '\\b\\w{{1,2}}\\b', '', 'g')"
    lowered = (
        f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
        "'([\\p{Lu}\\p{Ll}\\p{Lt}])Σ([^\\p{Lu}\\p{Ll}\\p{Lt}]|$)', '\\1ς\\2', 'g'))"
    )
    if keep_empty:
        split = (
            f"CASE WHEN regexp_full_match({expr}, '[ \\t\\n\\x0B\\f\\r]+') THEN [] ELSE "
            f"string_split_regex(regexp_replace({lowered}, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END"
        )
    else:
        split = f"list_filter(string_split_regex({lowered}, '[ \\t\\n\\x0B\\f\\r]'), lambda t: t <> '')"
    return f"list_filter({split}, lambda t: t NOT IN ({_STOP_WORDS_SQL}))"


# Current reviews with filtered tokens, for the reference ranking (empty tokens kept).
FILTERED_TOKENS_KEEP_EMPTY_SQL = rf"""
SELECT reviewerID, asin, overall, text, {_sql_tokens('text', False, True)} AS filtered
FROM (
  SELECT reviewerID, asin, overall,
         regexp_replace(summary || ' ' || reviewText, '\b\w{{1,2}}\b', '', 'g') AS text
  FROM ({LATEST_REVIEWS_SQL}))
WHERE text IS NOT NULL
"""


def _index_ctes(filtered_sql: str) -> str:
    return f"""docs AS ({filtered_sql}),
toks AS (SELECT reviewerID, asin, overall, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(*) AS total_count, count(DISTINCT (reviewerID, asin)) AS doc_freq
          FROM toks GROUP BY term),
vocab AS (SELECT *, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM (
  SELECT *, row_number() OVER (ORDER BY total_count DESC, term) AS rank FROM stats) WHERE rank <= 5000),
counts AS (SELECT reviewerID, asin, overall, term, count(*) AS count FROM toks GROUP BY ALL),
post AS (SELECT c.*, c.count * v.idf AS weight FROM counts c JOIN vocab v USING (term)),
norms AS (SELECT reviewerID, asin, sqrt(sum(weight * weight)) AS review_norm FROM post GROUP BY ALL)"""


def _question_ctes(question: str, clean: bool, keep_empty: bool) -> str:
    quoted = "NULL" if question is None else "'" + question.replace("'", "''") + "'"
    return f"""qtok AS (SELECT unnest({_sql_tokens('q', clean, keep_empty)}) AS term FROM (SELECT {quoted} AS q)),
qv AS (SELECT term, count(*) AS count, count(*) * any_value(v.idf) AS weight
       FROM qtok JOIN vocab v USING (term) GROUP BY term),
qn AS (SELECT coalesce(sqrt(sum(weight * weight)), 0.0) AS q_norm FROM qv)"""

TOKENIZE_REVIEWS_SQL = f"SELECT reviewerID, asin, words FROM ({CURRENT_REVIEW_TOKENS_SQL})"

REMOVE_STOP_WORDS_SQL = f"SELECT reviewerID, asin, filtered FROM ({FILTERED_TOKENS_SQL})"
