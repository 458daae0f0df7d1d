"""Source mixing, shard placement and site lines on small tables."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import boilerplate, mixing, sharding

DOCS = "doc_id long, text string, source string, size string, draw int"


def test_targets_are_reshared_until_none_is_above_its_bound():
    got = mixing.source_targets([100, 10, 0, 50], [3, 1, 2, 3], 240)
    assert got == [pytest.approx(120), 20, 0, 100]
    assert mixing.source_targets([], [], 0) == []
    assert mixing.cycled_weights(["b", None, "a", "B"]) == [2, 3, 1, 3]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.choice([0, 1, 5, 40]), rng.choice(["a", "a", "a", "a", "b", "c", None]), "x", 1)
            for i in range(3000)]
    rows += [(None, None, "a", "x", 1), (5000, "only", "empty-ish", "x", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    total = sum(r.size for r in got)
    assert total == sum(len((r[1] or "").split()) for r in rows)
    by_target = defaultdict(int)
    for r in got:
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
        by_target[r.target, r.source_size] += r.taken
    assert sum(t for t, _ in by_target) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 120 and target <= 2 * size for (target, size), taken in by_target.items())
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix(docs.repartition(7)).collect()))

    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in taken.collect()) == sum(r.taken for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.take_mix(docs.limit(0)).count() == 0


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.claim_slots(names, 2003), sharding.claim_slots(names[:-1], 2003)
    assert set(Counter(before).values()) <= {100, 101}
    kept = [a == b for a, b in zip(before, after) if b != 19]
    assert sum(kept) > 0.7 * len(kept)
    assert sharding.claim_slots(["only"], 7) == [0] * 7
    for bad in ([], ["a"] * 8):
        with pytest.raises(ValueError):
            sharding.claim_slots(bad, 7)
    with pytest.raises(ValueError):
        sharding.claim_slots(["a"], 8)


def test_every_row_gets_one_shard(spark):
    rows = [(i, "t", "old", 1) for i in range(500)] + [(7, "other", "old", 1), (None, "a", None, 1), (None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, table_slot int")
    got = sharding.assign_shards(docs, 4, 101)
    assert got.columns == ["doc_id", "text", "table_slot", "shard"]
    got = got.collect()
    assert len(got) == len(rows) and {r.shard for r in got} == {0, 1, 2, 3}
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_a_licence_line_on_one_page_in_a_hundred_goes(spark):
    rows = [("a", f"body {i}" + "\nAll rights reserved." * (i % 100 == 0)) for i in range(1000)]
    rows += [("a", "quoted twice\nbody")] * 2
    got = boilerplate.drop_site_lines(spark.createDataFrame(rows, "host string, text string"))
    assert Counter(r.dropped_lines for r in got.collect()) == {0: 992, 1: 10}


def test_copied_pages_keep_their_text(spark):
    """Three copies in a source of 500 pages, one of them changed, are content; the notice is not."""
    article = [f"sentence {i} of the copied article" + " and more" * i for i in range(9)]
    rows = [("a", "\n".join(article), "x", 1, 2)] * 2 + [("a", "\n".join(article[2:] + ["another end"]), "x", 1, 2)]
    rows += [("a", f"page {i} has this text alone" + "\nAll rights reserved." * (i < 9), "x", 1, 2) for i in range(500)]
    pages = spark.createDataFrame(rows, "host string, text string, site_host string, site_lines int, kept_lines int")
    got = boilerplate.drop_site_lines(pages)
    assert got.columns == ["host", "site_host", "site_lines", "kept_lines", "text", "dropped_lines"]
    assert Counter(r.dropped_lines for r in got.collect()) == {0: 494, 1: 9}


def test_no_document_is_emptied_for_being_copied(spark, sf_small):
    found = boilerplate.documents_without_site_lines(spark, sf_small)
    before = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", F.col("text").alias("old"))
    assert found.join(before, "doc_id").filter("trim(old) <> '' and trim(text) = ''").count() == 0


@pytest.mark.parametrize("broadcast_lines", [500_000, 0])
def test_lines_frequent_on_their_own_site_go(spark, monkeypatch, broadcast_lines):
    monkeypatch.setattr(boilerplate, "MAX_BROADCAST_LINES", broadcast_lines)
    rows = [("a", f"menu\nbody {i}\n\n menu ", i) for i in range(8)]
    rows += [("b", f"menu\nbody {i}", i) for i in range(2)] + [("b", f"text {i}", i) for i in range(30)]
    rows += [(None, "menu\nx", 1), (None, "menu\nx", 1), (None, "menu\nx", 1), ("a", None, 2), ("c", "", 3)]
    pages = spark.createDataFrame(rows, "host string, text string, line int")
    got = boilerplate.drop_site_lines(pages, max_ratio=0.5)
    assert got.columns == ["host", "line", "text", "dropped_lines"]
    counts = Counter((r.host, r.text, r.dropped_lines) for r in got.collect())
    assert counts["a", "body 3\n", 2] == 1 and counts["b", "menu\nbody 1", 0] == 1
    assert counts[None, "menu\nx", 0] == 3 and counts["c", "", 0] == 1 and counts["a", None, None] == 1
    assert boilerplate.drop_site_lines(pages.limit(0)).count() == 0
