"""A TF-IDF index in immutable segments, for reviews that keep arriving.

A segment holds the term counts of one micro-batch's reviews and by how much the batch
changed each term's frequencies. Vocabulary, idf, weights and norms depend on the
whole corpus, so they are not stored: reading adds up the frequencies of all segments
and weighs the counts. A new version of a review goes into the newest segment, which
names it as replaced; its older counts are passed over from then on.

A segment counts once its ``size`` table is complete, which is written last, so readers
always see whole segments and a repeated micro-batch changes nothing. Every few
segments, all so far are merged into one base.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import tfidf
from reviewlens.operators.current import VERSION_ORDER
from reviewlens.operators.prepare import review_words
from reviewlens.operators.sizing import bounded_broadcast
from reviewlens.storage import checkpoint_root
from reviewlens.streaming.sinks import VersionedTable

KEY = ["reviewerID", "asin"]
MAX_BROADCAST_KEYS = 1_000_000


class IndexSegments:
    """The segments under ``root``.

    Tables of a segment, and of a base:

    - reviews: reviewerID, asin and version, the fields that decide which version is current
    - texts: reviewerID, asin, overall, text of the reviews that have a text
    - terms: reviewerID, asin, overall, term, count
    - frequencies: term, total_count, doc_freq, as changes (sums in a base)
    - replaced: reviewerID, asin of reviews with an older version in earlier segments
    - size: m, the change in the number of texts
    """

    def __init__(self, root: str, compact_every: int = 8):
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    def _stored(self, kind: str, name: str) -> VersionedTable:
        return VersionedTable(f"{self.root}/{kind}/{name}")

    def parts(self, spark: SparkSession, as_of: int | None = None) -> list[tuple[str, int]]:
        """Kind and number of the newest base and the segments after it, up to ``as_of``."""
        bases, segments = (
            [v for v in self._stored(kind, "size").complete_versions(spark) if as_of is None or v <= as_of]
            for kind in ("base", "segment"))
        return [("base", v) for v in bases[-1:]] + [("segment", v) for v in segments if not bases or v > bases[-1]]

    def _table(self, spark: SparkSession, name: str, parts: list[tuple[str, int]]) -> DataFrame:
        tables = [self._stored(kind, name).read_version(spark, v).withColumn("segment", F.lit(v)) for kind, v in parts]
        return reduce(DataFrame.unionByName, tables)

    def _live(self, spark: SparkSession, name: str, parts: list[tuple[str, int]]) -> DataFrame:
        """Rows of a keyed table that no later segment replaces."""
        replaced = self._table(spark, "replaced", parts).groupBy(KEY).agg(F.max("segment").alias("replaced_in"))
        rows = self._table(spark, name, parts).join(bounded_broadcast(replaced, MAX_BROADCAST_KEYS), KEY, "left")
        return rows.where("replaced_in is null or segment >= replaced_in").drop("replaced_in", "segment")

    def add(self, spark: SparkSession, deliveries: DataFrame, number: int) -> None:
        """Add the reviews of micro-batch ``number`` that are newer than what the index has."""
        if not self._stored("segment", "size").is_complete(spark, number):
            self._write_segment(spark, deliveries, number)
        parts = self.parts(spark, number)
        if len(parts) > self.compact_every:
            self._write_base(spark, parts, number)

    def _write_segment(self, spark: SparkSession, deliveries: DataFrame, number: int) -> None:
        checkpoint_root(spark)
        # The fields of VERSION_ORDER after these can only decide between equal texts.
        version = F.struct(*VERSION_ORDER[:5])
        arrived = deliveries.groupBy(KEY).agg(F.max(version).alias("version"))
        earlier = self.parts(spark, number - 1)
        if earlier:
            known = self._live(spark, "reviews", earlier).withColumnRenamed("version", "old")
            arrived = arrived.join(known, KEY, "left").where("old is null or version > old")
            arrived = arrived.select(*KEY, "version", F.col("old").isNotNull().alias("replaces")).checkpoint()
        else:
            arrived = arrived.withColumn("replaces", F.lit(False)).checkpoint()
        replaced = arrived.where("replaces").select(KEY)
        words = review_words(arrived.select(*KEY, "version.*"))

        def write(name: str, table: DataFrame) -> DataFrame:
            self._stored("segment", name).write_version(table, number)
            return self._stored("segment", name).read_version(spark, number)

        write("reviews", arrived.select(*KEY, "version"))
        write("replaced", replaced)
        texts = write("texts", words.select(*KEY, "overall", "text"))
        terms = write("terms", tfidf.review_terms(words))
        changes, size = tfidf.term_statistics(terms), texts.agg(F.count("*").alias("m"))
        if earlier:
            gone = bounded_broadcast(replaced, MAX_BROADCAST_KEYS)
            old_terms, old_texts = (
                self._live(spark, name, earlier).join(gone, KEY, "left_semi") for name in ("terms", "texts"))
            less = tfidf.term_statistics(old_terms)
            changes = _added_up(changes.union(less.select("term", -F.col("total_count"), -F.col("doc_freq"))))
            size = size.union(old_texts.agg(-F.count("*"))).agg(F.sum("m").alias("m"))
        write("frequencies", changes)
        write("size", size)

    def _write_base(self, spark: SparkSession, parts: list[tuple[str, int]], number: int) -> None:
        tables = {name: self._live(spark, name, parts) for name in ("reviews", "texts", "terms")}
        tables["replaced"] = self._table(spark, "replaced", parts).select(KEY).limit(0)
        tables["frequencies"] = _added_up(self._table(spark, "frequencies", parts))
        tables["size"] = self._table(spark, "size", parts).agg(F.sum("m").alias("m"))
        for name, table in tables.items():
            self._stored("base", name).write_version(table, number)

    def read(
        self, spark: SparkSession, vocabulary_size: int = tfidf.DEFAULT_VOCABULARY_SIZE, as_of: int | None = None
    ) -> tfidf.TfidfIndex | None:
        """The index after segment ``as_of`` (default: all so far); None without a segment."""
        parts = self.parts(spark, as_of)
        if not parts:
            return None
        return tfidf.weigh_index(
            self._live(spark, "texts", parts), self._live(spark, "terms", parts),
            _added_up(self._table(spark, "frequencies", parts)),
            self._table(spark, "size", parts).agg(F.sum("m").alias("m")), vocabulary_size)


def _added_up(frequencies: DataFrame) -> DataFrame:
    sums = frequencies.groupBy("term").agg(
        F.sum("total_count").alias("total_count"), F.sum("doc_freq").alias("doc_freq"))
    return sums.where("total_count <> 0 or doc_freq <> 0")
