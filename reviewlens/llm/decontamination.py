"""Benchmark items contained in training documents, by MinHash containment search.

An item is a short set of word shingles, a document a long one, so what counts
is containment: the share of the item's shingles that the document has. Items
are partitioned by size. An item's signature is its smallest shingle hashes, as
many as its size partition may lack at the threshold and one more, so a document
that holds enough of the item has at least one signature hash. The few documents
found that way are then verified on all shingles.

Everything is DataFrame work on the executors' JVMs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.row_keys import row_key, rows_in, rows_not_in
from reviewlens.operators.sizing import bounded_broadcast
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MAX_BROADCAST_SHINGLES = 500_000


def words_of(text: str) -> Column:
    """The lower-cased runs of letters and digits of a text column."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingled(table: DataFrame, keys: list, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and the hash of each word shingle of ``text``, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text
    without a word has a null one.
    """
    hashed = table.select(*keys, F.transform(words_of("text"), lambda w: F.xxhash64(w)).alias("word_hashes"))
    last = F.greatest(F.size("word_hashes") - shingle_words, F.lit(0))
    # An outer explode keeps the planner from adding a filter that splits every text twice.
    at = hashed.select("*", F.explode_outer(F.sequence(F.lit(0), last)).alias("at"))
    parts = [F.get("word_hashes", F.col("at") + i) for i in range(shingle_words)]
    shingle = F.when(parts[0].isNotNull(), F.xxhash64(*parts))
    return at.select(*[c for c in hashed.columns if c != "word_hashes"], shingle.alias("shingle"))


def find_contained_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Each (document, item) pair in which the document has at least ``containment`` of
    the item's distinct shingles.

    Takes doc_id and text, and item_id and text; other columns are ignored.
    Returns doc_id, text_key (a hash of the document's text), item_id and
    containment. Null, empty and wordless texts are in no pair. An item with fewer
    words than a shingle is found where a document has exactly these words in a
    row. Items are told apart by id and text, so null and repeated ids do no harm;
    repeated items and repeated documents give one pair. Either table may be empty.
    """
    checkpoint_root(docs.sparkSession)
    sized = items.select(
        "item_id", "text", F.xxhash64("text").alias("item_key"),
        F.least(F.size(words_of("text")), F.lit(shingle_words)).alias("words")).filter("words > 0")
    # Items of one size below the shingle length take one more pass over the documents.
    sizes = [row["words"] for row in sized.select("words").distinct().collect()] or [shingle_words]
    found = [_contained(docs, sized.filter(F.col("words") == size), containment, size) for size in sorted(sizes)]
    return reduce(DataFrame.union, found)


def _contained(docs: DataFrame, items: DataFrame, containment: float, shingle_words: int) -> DataFrame:
    parts = shingled(items, ["item_id", "item_key"], shingle_words).distinct()
    sizes = Window.partitionBy("item_id", "item_key")
    parts = parts.select(
        "item_id", "item_key", "shingle", F.count("*").over(sizes).alias("item_size"),
        F.row_number().over(sizes.orderBy("shingle")).alias("place"),
    ).checkpoint()

    largest = F.pow(F.lit(2), F.ceil(F.log2("item_size")))
    signature_size = F.floor(largest * (1 - containment) + 1e-9) + 1
    signatures = parts.filter(F.col("place") <= signature_size).select("shingle").distinct()
    doc_shingles = shingled(docs, row_key(), shingle_words)
    found = (
        doc_shingles.join(bounded_broadcast(signatures, MAX_BROADCAST_SHINGLES), "shingle")
        .select("doc_id", "text_key")
        .distinct()
        .checkpoint()
    )

    full = parts.select("item_id", "item_key", "item_size", "shingle")
    held = (
        shingled(rows_in(docs, found), row_key(), shingle_words)
        .join(bounded_broadcast(full, MAX_BROADCAST_SHINGLES), "shingle")
        .groupBy("doc_id", "text_key", "item_id", "item_key", "item_size", "shingle").agg(F.lit(1).alias("one"))
        .groupBy("doc_id", "text_key", "item_id", "item_key", "item_size").count()
    )
    share = F.col("count") / F.col("item_size")
    return held.select("doc_id", "text_key", "item_id", share.alias("containment")).filter(
        F.col("containment") >= containment)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item.

    Documents without a word stay. Rows that repeat a doc_id and text go or stay
    together; null doc_ids are told apart by their text. Without items all stay.
    """
    found = find_contained_items(docs, items, **options).select("doc_id", "text_key").distinct()
    return rows_not_in(docs, found)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, containment."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contained_items(docs, items).select("doc_id", "item_id", "containment")
