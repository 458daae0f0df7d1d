"""Raw-line sources and sinks: review JSON Lines, rating CSV lines, writers."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.sources import ratings_csv, review_json, writers
from reviewlens.sources.tables import RAW_LINES


def lines_df(spark, values, file_name="f.jsonl.gz"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], RAW_LINES)


# Made-up review records for the test, with the usual dirt of crawled files.
GOOD = '{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1400000000, "summary": "Nice", "reviewText": "caf\\u00e9 great", "style": {"Format:": " Vinyl"}, "image": ["u1", "u2"], "extra": {"a": [1, 2]}}'
CASES = [
    (GOOD, None),
    (GOOD + "\r", None),
    ("   ", "blank"),
    ("", "blank"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 14000', "not_json"),
    ("<html><body>503 Service Unavailable</body></html>", "not_json"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1} trailing', "not_json"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1}]', "not_json"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1}] trailing garbage', "not_json"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1}],[1', "not_json"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 5.0, "unixReviewTime": 1}, {}', "not_json"),
    ("\u2028", "not_json"),
    ("[1, 2]", "not_json"),
    ('{"reviewerID": "R1", "overall": 5.0, "unixReviewTime": 1}', "missing_field"),
    ('{"reviewerID": "R1", "asin": null, "overall": 5.0, "unixReviewTime": 1}', "missing_field"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": "4.0", "unixReviewTime": 1}', "wrong_type"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 4, "unixReviewTime": "1"}', "wrong_type"),
    ('{"reviewerID": "R1", "asin": "P1", "overall": 4, "unixReviewTime": 1.5}', "wrong_type"),
    ('{"reviewerID": 7, "asin": "P1", "overall": 4, "unixReviewTime": 1}', "wrong_type"),
    ('{"reviewerID": "R2", "asin": "P2", "overall": 4, "unixReviewTime": 2, "verified": "yes", "vote": 3, "image": [1]}', None),
]


def test_review_lines_are_classified(spark):
    parsed = review_json.parse_review_lines(lines_df(spark, [c[0] for c in CASES])).orderBy("line_no").collect()
    for (value, want), row in zip(CASES, parsed):
        got = "blank" if row.blank else row.reason
        assert got == want, value


def test_good_review_lines_keep_typed_values(spark):
    good = review_json.good_review_rows(
        review_json.parse_review_lines(lines_df(spark, [c[0] for c in CASES]))
    ).orderBy("line_no").collect()
    first, second, odd = good
    assert first.reviewText == "café great" and first.style_format == " Vinyl"
    assert first.image == ["u1", "u2"] and first.overall == 5.0 and first.unixReviewTime == 1400000000
    assert second.line_no == 2
    # Optional fields of another JSON type become null.
    assert odd.verified is None and odd.vote is None and odd.image is None and odd.overall == 4.0


def test_review_lines_account_for_every_row(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/review_json_lines.parquet")
    parsed = review_json.parse_review_lines(lines)
    good = review_json.good_review_rows(parsed).count()
    bad = review_json.quarantined_lines(parsed).count()
    blank = parsed.where("blank").count()
    assert good + bad + blank == lines.count()


def test_read_text_lines_numbers_lines_per_file(spark, scratch):
    for name, n in [("a.jsonl.gz", 5), ("b.jsonl.gz", 3)]:
        with gzip.open(os.path.join(scratch, name), "wt") as f:
            for i in range(n):
                f.write(json.dumps({"i": i, "name": name}) + "\n")
    got = review_json.read_text_lines(spark, scratch).collect()
    for r in got:
        record = json.loads(r.value)
        assert r.file_name.endswith(record["name"]) and r.line_no == record["i"] + 1
    assert len(got) == 8


RATING_CASES = [
    ("P1,U1,5.0,1400000000", None),
    ("item,user,rating,timestamp", "bad_rating"),
    ("P1,U1,5.0", "field_count"),
    ("P1,U1,5.0,1400000000,x", "field_count"),
    ("P1, ,5.0,1400000000", "blank_field"),
    ("P1,U1,five,1400000000", "bad_rating"),
    ("P1,U1,NaN,1400000000", "bad_rating"),
    ("P1,U1,5.0,1.5", "bad_timestamp"),
    ("P1,U1,5.0,1593734400.0", "bad_timestamp"),
    ("P1,U1,5.0,", "blank_field"),
    ("", "field_count"),
    ("P1,U1,5.0,1400000000\r", None),
    (' "P1" ,U1, -3 ,1400000000', None),
    ("p1,U1,4,+1400000000", None),
    ("P1,U1,1e999,1400000000", "bad_rating"),
]


def test_rating_lines_follow_the_rules(spark):
    df = spark.createDataFrame([("r.csv", i + 1, v) for i, (v, _) in enumerate(RATING_CASES)], RAW_LINES)
    parsed = ratings_csv.parse_rating_lines(df).orderBy("line_no").collect()
    assert [r.reason for r in parsed] == [want for _, want in RATING_CASES]
    quoted = parsed[12]
    assert quoted.item == ' "P1" ' and quoted.rating == -3.0 and quoted.timestamp == 1400000000


def test_kept_and_quarantined_ratings_cover_the_input(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/rating_lines.parquet")
    parsed = ratings_csv.parse_rating_lines(lines)
    kept = ratings_csv.valid_ratings(parsed)
    bad = ratings_csv.quarantined_ratings(parsed)
    assert kept.count() + bad.count() == lines.count()
    assert kept.join(bad, ["file_name", "line_no"]).count() == 0


def test_hits_writer_refuses_an_existing_location(spark, scratch):
    hits = spark.createDataFrame(
        [(1, "P1", "https://www.amazon.com/dp/P1", 5.0, "U1", "text", 0.5, 0.5)], writers.HIT_SCHEMA
    )
    path = os.path.join(scratch, "hits")
    writers.write_hits_json(hits, path)
    back = writers.read_hits_json(spark, path).collect()
    assert back == hits.collect()
    with pytest.raises(Exception):
        writers.write_hits_json(hits, path)


def test_convert_review_files_writes_arrays_in_line_order(spark, scratch):
    values_a = [CASES[0][0], "", CASES[4][0], CASES[-1][0]]
    values_b = ["<html></html>"]
    df = lines_df(spark, values_a, "raw/a.jsonl.gz").unionByName(lines_df(spark, values_b, "raw/b.json"))
    out = os.path.join(scratch, "out")
    result = {r.file_name: r for r in writers.convert_review_files(spark, df, out).collect()}
    assert result["raw/a.jsonl.gz"].target_name == "raw/a_c.json"
    assert (result["raw/a.jsonl.gz"].n_records, result["raw/a.jsonl.gz"].n_rejected) == (2, 1)
    assert result["raw/b.json"].target_name == "raw/b.json_c.json"
    with open(os.path.join(out, "raw/a_c.json")) as f:
        records = json.load(f)
    assert records == [json.loads(CASES[0][0]), json.loads(CASES[-1][0])]
    assert records[0]["extra"] == {"a": [1, 2]}
    with open(os.path.join(out, "raw/b.json_c.json")) as f:
        assert json.load(f) == []
    with pytest.raises(FileExistsError):
        writers.convert_review_files(spark, df, out)


def test_recommendations_csv_round_trip(spark, scratch):
    recs = spark.createDataFrame([(4.5, "U1", "P1"), (3.25, "U,2", "P2")], "rating float, reviewerID string, asin string")
    path = os.path.join(scratch, "recs")
    writers.write_recommendations_csv(recs, path)
    assert sorted(writers.read_recommendations_csv(spark, path).collect()) == sorted(recs.collect())
    lines = spark.read.text(path).where(F.col("value") != "").count()
    assert lines == 2


def test_converted_arrays_read_back_as_review_records(spark, scratch):
    from reviewlens.sources.review_json import read_review_arrays

    df = lines_df(spark, [CASES[0][0], CASES[-1][0], CASES[4][0]], "raw/a.jsonl.gz")
    out = os.path.join(scratch, "out")
    writers.convert_review_files(spark, df, out)
    back = read_review_arrays(spark, os.path.join(out, "raw")).orderBy("reviewerID").collect()
    assert [(r.reviewerID, r.asin, r.overall) for r in back] == [("R1", "P1", 5.0), ("R2", "P2", 4.0)]
    assert back[0].style["Format:"] == " Vinyl" and back[0].image == ["u1", "u2"]


def test_review_and_rating_files_parse_from_gzip(spark, scratch):
    from reviewlens.sources.ratings_csv import read_rating_files
    from reviewlens.sources.review_json import good_review_rows, read_review_files

    with gzip.open(os.path.join(scratch, "r.jsonl.gz"), "wt") as f:
        f.write(CASES[0][0] + "\n\n" + CASES[5][0] + "\n")
    parsed = read_review_files(spark, os.path.join(scratch, "r.jsonl.gz"))
    assert [r.line_no for r in good_review_rows(parsed).collect()] == [1]
    assert parsed.where("reason = 'not_json'").count() == 1
    csv_dir = os.path.join(scratch, "ratings")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w") as f:
        f.write("item,user,rating,timestamp\nP1,U1,4.0,1400000000\nP2,U2,five,1\n")
    got = read_rating_files(spark, csv_dir).orderBy("line_no").collect()
    assert [r.reason for r in got] == ["bad_rating", None, "bad_rating"]
    assert got[1].rating == 4.0 and got[1].line_no == 2


def test_recommendations_csv_keeps_every_id(spark, scratch):
    # Ids made up for the test.
    ids = [" U1 ", "", 'a"b', "x,y", "back\\", "two\nlines", "\"", "null"]
    recs = spark.createDataFrame([(float(i), u, f" {u}") for i, u in enumerate(ids)], writers.RECOMMENDATION_CSV_SCHEMA)
    writers.write_recommendations_csv(recs, scratch + "/csv")
    back = writers.read_recommendations_csv(spark, scratch + "/csv").orderBy("rating").collect()
    assert [(r.reviewerID, r.asin) for r in back] == [(u, f" {u}") for u in ids]


def test_conversion_refuses_two_files_with_one_target(spark, scratch):
    lines = lines_df(spark, [GOOD], "x.json.gz").union(lines_df(spark, [GOOD], "x.jsonl.gz"))
    with pytest.raises(ValueError, match="x_c.json"):
        writers.convert_review_files(spark, lines, scratch + "/out")
    assert not os.path.exists(scratch + "/out")
