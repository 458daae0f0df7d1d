"""Streams end with the batch result, whatever the batch boundaries, stops and replays."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from reviewlens.operators import current as cur
from reviewlens.operators import recommend as rc
from reviewlens.operators import tfidf
from reviewlens.sources import ratings_csv
from reviewlens.sources.tables import PRODUCT_REVIEWS, RAW_LINES, read_table
from reviewlens.streaming import pipelines
from reviewlens.streaming.sinks import EpochTable, VersionedTable


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files (shuffled rows) and list them."""
    staged = os.path.join(folder, "_staged")
    df.orderBy(F.rand(11)).repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def forget_last_commit(ckpt: str) -> None:
    """Delete the newest commit record (and its checksum) so a restart replays that batch."""
    last = max(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_review_stream_survives_a_stop_and_a_replayed_batch(spark, sf_small, scratch):
    reviews = read_table(spark, sf_small, "product_reviews")
    files = split_into_files(reviews, scratch, 4)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table_root, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")

    def start():
        stream = spark.readStream.schema(PRODUCT_REVIEWS).option("maxFilesPerTrigger", 1).parquet(src)
        return pipelines.ingest_reviews(spark, stream, table_root, ckpt, compact_every=3)

    for f in files[:2]:
        shutil.copy(f, src)
    run(start())
    for f in files[2:]:
        shutil.copy(f, src)
    run(start())
    want = rows(cur.latest_reviews(reviews))
    table = pipelines.current_review_table(table_root)
    assert table.complete_deltas(spark) == [0, 1, 2, 3]
    assert table.base.complete_versions(spark) == [2]  # compacted after three batches
    assert rows(table.read(spark)) == want
    # Any earlier state is the latest version among the files seen by then.
    assert rows(table.read(spark, as_of=1)) == rows(
        cur.latest_reviews(spark.read.schema(PRODUCT_REVIEWS).parquet(*files[:2]))
    )

    # Forget that the last batch was committed: the restart replays it.
    forget_last_commit(ckpt)
    run(start())
    assert rows(table.read(spark)) == want


def test_rating_stream_has_each_line_once_after_replay(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "rating_lines")
    files = split_into_files(lines, scratch, 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for f in files:
        shutil.copy(f, src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def start():
        stream = spark.readStream.schema(RAW_LINES).option("maxFilesPerTrigger", 1).parquet(src)
        return pipelines.ingest_ratings(spark, stream, out, ckpt)

    run(start())
    forget_last_commit(ckpt)
    run(start())
    parsed = ratings_csv.parse_rating_lines(lines)
    got = EpochTable(os.path.join(out, "ratings")).read(spark).select(*ratings_csv.RATING_COLUMNS)
    assert rows(got) == rows(ratings_csv.valid_ratings(parsed))
    bad = EpochTable(os.path.join(out, "quarantine")).read(spark).select(*ratings_csv.QUARANTINE_COLUMNS)
    assert rows(bad) == rows(ratings_csv.quarantined_ratings(parsed))


def stop_and_replay(spark, table, scratch, start, parts=3):
    """Stream ``table`` in files: all but one, a stop, the last one, and that batch once more.

    ``start(stream, out, checkpoint)`` starts the query; returns its output folder.
    """
    files = split_into_files(table, scratch, parts)
    src, out, ckpt = (os.path.join(scratch, name) for name in ("src", "out", "ckpt"))
    os.makedirs(src)

    def resume():
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(src)
        run(start(stream, out, ckpt))

    for f in files[:-1]:
        shutil.copy(f, src)
    resume()
    shutil.copy(files[-1], src)
    resume()
    forget_last_commit(ckpt)
    resume()
    return out


def test_daily_counts_stream_equals_the_batch_count(spark, sf_small, scratch):
    reviews = read_table(spark, sf_small, "product_reviews")
    out = stop_and_replay(
        spark, reviews, scratch, lambda stream, *paths: pipelines.daily_review_counts(spark, stream, *paths))
    got = VersionedTable(os.path.join(out, "daily")).read_latest(spark)
    want = pipelines.daily_counts(cur.latest_reviews(reviews))
    assert rows(got.select("review_day", "n_reviews", "avg_overall", "n_late")) == rows(want)
    late = EpochTable(os.path.join(out, "late")).read(spark)
    assert late.count() == reviews.where(pipelines.is_late(F.col("unixReviewTime"), F.col("received_at"))).count()


def test_index_refresh_stream_equals_the_batch_index(spark, sf_tiny, scratch):
    reviews = read_table(spark, sf_tiny, "product_reviews")
    out = stop_and_replay(
        spark, reviews, scratch, lambda stream, *paths: pipelines.refresh_tfidf_index(spark, stream, *paths), parts=2)
    want = tfidf.fit_index(cur.latest_texts(reviews))
    columns = ["reviewerID", "asin", "term", "count"]
    assert rows(pipelines.latest_index(spark, out).postings.select(columns)) == rows(want.postings.select(columns))


def test_request_stream_serves_each_request_once(spark, sf_tiny, scratch):
    ratings = cur.latest_ratings(read_table(spark, sf_tiny, "product_reviews"))
    model = os.path.join(scratch, "model")
    rc.save(rc.fit(ratings, max_iter=2), model)
    requests = read_table(spark, sf_tiny, "recommend_requests")
    out = stop_and_replay(
        spark, requests, scratch, lambda stream, *paths: pipelines.serve_recommendations(spark, stream, model, *paths))
    columns = ["request_id", "status", "rank", "item", "rating"]
    got = EpochTable(os.path.join(out, "served")).read(spark).select(columns)
    want = rc.serve_requests(rc.load(spark, model), requests).select(columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
