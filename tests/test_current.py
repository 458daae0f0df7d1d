"""Current reviews, repeated deliveries and the ratings table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.operators import current as cur
from reviewlens.plans.review_jobs import upsert_latest_reviews
from reviewlens.sources.tables import PRODUCT_REVIEWS, read_table

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def review(rid, asin, overall, received, text="t", vote=None, unix=1577836800, source="f"):
    return (rid, asin, overall, True, "01 01, 2020", unix, "n", "s", text, vote, None, None, received, source)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_version_wins_and_repeats_count_once(spark):
    data = [
        review("U1", "P1", 3.0, T0, vote="1"),
        review("U1", "P1", 3.0, T0, vote="1"),  # the same delivery twice
        review("U1", "P1", 4.0, T0 + dt.timedelta(days=2), text="t UPDATE: more", vote="2"),
        review("U2", "P1", 5.0, T0),
    ]
    got = cur.latest_reviews(spark.createDataFrame(data, PRODUCT_REVIEWS))
    by_key = {(r.reviewerID, r.asin): r for r in got.collect()}
    assert set(by_key) == {("U1", "P1"), ("U2", "P1")}
    assert by_key[("U1", "P1")].overall == 4.0
    assert by_key[("U1", "P1")].vote == "2"


def test_ties_on_received_at_follow_the_version_order(spark):
    data = [
        review("U1", "P1", 3.0, T0, unix=100, text="b"),
        review("U1", "P1", 3.0, T0, unix=200, text="a"),
        review("U1", "P2", 3.0, T0, text=None),
        review("U1", "P2", 3.0, T0, text="x"),
        review("U1", "P3", 2.0, T0, vote=None, source="a"),
        review("U1", "P3", 2.0, T0, vote=None, source="b"),
    ]
    got = {r.asin: r for r in cur.latest_reviews(spark.createDataFrame(data, PRODUCT_REVIEWS)).collect()}
    assert got["P1"].unixReviewTime == 200
    assert got["P2"].reviewText == "x"  # nulls are lowest
    assert got["P3"].source_file == "b"


def test_result_does_not_depend_on_order_batches_or_repeats(spark, sf_tiny):
    reviews = spark.read.schema(PRODUCT_REVIEWS).parquet(f"{sf_tiny}/product_reviews.parquet")
    once = rows(cur.latest_reviews(reviews))
    shuffled = reviews.repartition(7).orderBy(F.rand(5))
    twice = cur.latest_reviews(shuffled.unionByName(reviews))
    assert rows(twice) == once
    half_a = reviews.where(F.col("asin") < "X00M")
    half_b = reviews.where(~(F.col("asin") < "X00M"))
    merged = cur.merge_latest(cur.latest_reviews(half_a), half_b)
    assert rows(merged) == once
    assert rows(cur.merge_latest(merged, reviews)) == once


def test_upsert_merges_into_the_stored_table(spark, sf_tiny, odd_dir, scratch):
    table = f"{scratch}/current"
    first = rows(upsert_latest_reviews(spark, sf_tiny, table))
    both = rows(upsert_latest_reviews(spark, odd_dir, table))
    assert rows(upsert_latest_reviews(spark, sf_tiny, table)) == both  # the same deliveries again
    small, odd = (read_table(spark, folder, "product_reviews") for folder in (sf_tiny, odd_dir))
    assert first == rows(cur.latest_reviews(small))
    assert both == rows(cur.latest_reviews(small.unionByName(odd)))


def test_dedupe_counts_copies_and_keeps_versions(spark):
    data = [
        review("U1", "P1", 3.0, T0),
        review("U1", "P1", 3.0, T0),
        review("U1", "P1", 3.0, T0 + dt.timedelta(hours=1)),
    ]
    got = cur.dedupe_rows(spark.createDataFrame(data, PRODUCT_REVIEWS))
    assert sorted(r.copies for r in got.collect()) == [1, 2]


def test_distinct_reviews_ignores_delivery_details(spark):
    data = [
        review("U1", "P1", 3.0, T0, vote="1"),
        review("U1", "P1", 3.0, T0 + dt.timedelta(days=1), vote="5"),
        review("U1", "P1", 3.0, T0, text="T"),
    ]
    assert cur.distinct_reviews(spark.createDataFrame(data, PRODUCT_REVIEWS)).count() == 2


def test_ratings_are_unique_per_user_and_item(spark, sf_small):
    reviews = spark.read.schema(PRODUCT_REVIEWS).parquet(f"{sf_small}/product_reviews.parquet")
    ratings = cur.latest_ratings(reviews)
    assert ratings.columns == ["item", "user", "rating", "timestamp"]
    assert ratings.count() == ratings.select("user", "item").distinct().count()
    assert ratings.count() == reviews.select("reviewerID", "asin").distinct().count()


def test_narrow_current_tables_agree_with_the_full_one(spark, odd_dir):
    reviews = spark.read.schema(PRODUCT_REVIEWS).parquet(f"{odd_dir}/product_reviews.parquet")
    full = cur.latest_reviews(reviews)
    texts = cur.latest_texts(reviews)
    assert texts.exceptAll(full.select(texts.columns)).count() == 0 and texts.count() == full.count()
    days = cur.latest_days(reviews)
    assert days.exceptAll(full.select(days.columns)).count() == 0
    ratings = full.select("asin", "reviewerID", "overall", "unixReviewTime")
    assert cur.latest_ratings(reviews).exceptAll(ratings).count() == 0
