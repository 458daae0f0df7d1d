"""An index in segments equals one built over all current reviews, and grows by its batches only."""

from pyspark.sql import functions as F

from reviewlens.operators import current as cur
from reviewlens.operators import tfidf
from reviewlens.sources.tables import read_table
from reviewlens.streaming.index_segments import IndexSegments


def contents(index):
    postings = index.postings.select(
        "reviewerID", "asin", "term", "count", F.round("weight", 9), F.round("review_norm", 9))
    tables = (postings, index.vocabulary.select("term", "total_count", "rank", "doc_freq"), index.num_docs,
              index.documents.select("reviewerID", "asin", "overall", "text"))
    return [sorted(map(tuple, table.collect())) for table in tables]


def test_segments_equal_a_whole_index_over_updates_and_compaction(spark, sf_tiny, scratch):
    reviews = read_table(spark, sf_tiny, "product_reviews").limit(600).persist()
    later = reviews.limit(60).withColumns({
        "received_at": F.col("received_at") + F.expr("interval 9000 days"),
        "summary": F.when(F.rand(1) < 0.8, F.lit("changed words")), "overall": F.lit(1.0)}).persist()
    older = reviews.limit(90).withColumns({
        "received_at": F.col("received_at") - F.expr("interval 9000 days"), "summary": F.lit("outdated")})
    half = reviews.where(F.hash("reviewerID") % 2 == 0)
    batches = [half, reviews.exceptAll(half), later, older, reviews.limit(50), reviews.limit(0)]
    segments, seen = IndexSegments(f"{scratch}/index", compact_every=3), None
    for number, batch in enumerate(batches):
        segments.add(spark, batch, number)
        segments.add(spark, later, number)  # a repeated batch id changes nothing
        seen = batch if seen is None else seen.union(batch)
        if number in (2, 5):
            want = tfidf.fit_index(cur.latest_texts(seen), vocabulary_size=300)
            assert contents(segments.read(spark, 300)) == contents(want)
    assert [kind for kind, _ in segments.parts(spark)].count("base") == 1
    # The first states can still be read, and later batches wrote their own reviews only.
    first = tfidf.fit_index(cur.latest_texts(half), vocabulary_size=300)
    assert contents(segments.read(spark, 300, as_of=0)) == contents(first)
    sizes = [spark.read.parquet(f"{scratch}/index/segment/reviews/version={n:012d}").count() for n in range(6)]
    assert sizes[2] == later.select("reviewerID", "asin").distinct().count()
    assert sizes[3:] == [0, 0, 0]
