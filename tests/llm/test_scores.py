"""Learned scores of texts, vector search and token counts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language, quality, token_counts, toxicity, vector_search
from reviewlens.llm.arrow_text import NOT_LETTERS, word_spans
from reviewlens.sources.tables import read_table

DOCS = "doc_id long, text string, score string, lang string"
# Words made up for these tests, in three invented languages of two scripts.
SYLLABLES = {"aa": ["ba", "do", "ki"], "bb": ["zu", "xe", "wy"], "cc": ["жа", "ло", "ми"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_and_spans(spark):
    rng = random.Random(1)
    known = [(i, sentence(rng, lang, 20), "", lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    model = language.train_languages(spark.createDataFrame(known, DOCS))
    texts = [sentence(rng, "aa", 30) + ". " + sentence(rng, "bb", 12), sentence(rng, "cc", 5), None, "", "12 !? —",
             sentence(rng, "bb", 30000)]
    docs = spark.createDataFrame([(i, t, "", None) for i, t in enumerate(texts)], DOCS)
    got = [r.found for r in docs.select("doc_id", language.detect_language(F.col("text"), model).alias("found"))
           .orderBy("doc_id").collect()]
    assert [r.lang for r in got] == ["aa", "cc", "und", "und", "und", "bb"]
    assert [tuple(s) for s in got[0].spans] == [("aa", 30), ("bb", 12)]
    assert got[2].score == 0 and got[1].score == 1
    empty = language.train_languages(docs)
    assert {r[0] for r in docs.select(language.detect_language(F.col("text"), empty).lang).collect()} == {"und"}


def test_best_paths_equal_plain_viterbi():
    rng = np.random.default_rng(2)
    row = np.repeat([0, 2, 3], [9, 1, 6])
    scores = rng.normal(0, 2, (16, 3)).astype(np.float32)

    def value(part, path):
        return sum(part[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    found = language.best_paths(scores, row, 1.5)
    for r in (2, 3):
        part = scores[row == r]
        best = max(value(part, p) for p in np.ndindex(*[3] * len(part)))
        assert value(part, found[row == r]) == pytest.approx(best, abs=1e-4)


def test_words_end_at_rows_and_separators():
    data = np.frombuffer("ab, cdé".encode(), np.uint8)
    starts, ends, row = word_spans(data, np.array([0, 0, 5, 8, 8]), NOT_LETTERS)
    assert list(zip(starts, ends, row)) == [(0, 2, 1), (4, 5, 1), (5, 8, 2)]


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(0)
    x, machine = rng.normal(size=(3, 6)), quality.FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 2)))
    pairs = sum(x[:, i] * x[:, j] * (machine.vectors[i] @ machine.vectors[j]) for i in range(6) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + x @ machine.weights + pairs)))
    assert np.allclose(machine.score(x), want)


def labelled(spark, rng, bad):
    """Made-up texts; those with an odd id are passed through ``bad`` and labelled."""
    rows = [(i, sentence(rng, "aa", rng.choice([5, 60]))) for i in range(400)]
    docs = [(i, bad(t) if i % 2 else t, "clash", None) for i, t in rows] + [(400, None, "", None), (401, "", "", None)]
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2, "clash") for i in range(0, 300)] + [(1000, 1, 1, ""), (None, 1, 1, ""), (2000, None, None, "")],
                                   "doc_id long, toxic int, quality int, text string")
    return spark.createDataFrame(docs, DOCS), labels


def accuracy(docs, score, want):
    rows = docs.filter("doc_id >= 300").select("doc_id", score.alias("found")).collect()
    assert len(rows) == 102 and all(0 <= r.found <= 1 for r in rows)
    return np.mean([(r.found >= 0.5) == want(r.doc_id) for r in rows if r.doc_id < 400])


def test_quality_is_learned_from_labels(spark):
    docs, labels = labelled(spark, random.Random(5), lambda t: t.upper().replace(" ", "!! "))
    machine = quality.train_quality(docs, labels)
    assert accuracy(docs, quality.quality_score(F.col("text"), machine), lambda i: i % 2 == 0) > 0.95
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 150 < kept.count() < 260
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_toxic_stems_are_learned_from_labels(spark):
    rng = random.Random(6)
    docs, labels = labelled(spark, rng, lambda t: t + " grumf" + rng.choice(["ik", "olo", "anda", "ut"]) + " ba")
    grammar = toxicity.train_toxicity(docs, labels)
    assert accuracy(docs, toxicity.toxicity_score(F.col("text"), grammar), lambda i: i % 2 == 1) > 0.95
    none = toxicity.train_toxicity(docs.limit(0), labels)
    assert docs.select(toxicity.toxicity_score(F.col("text"), none)).distinct().count() == 1


def test_insults_of_a_rare_language_are_learned(spark):
    rng = random.Random(8)
    # Made-up insults: "grumf" in 400 toxic texts, "zolk" in 10 that are in another language.
    rows = [(sentence(rng, "aa", 30) + " grumf" * (i % 10 == 0), i % 10 == 0) for i in range(4000)]
    rows += [(sentence(rng, "bb", 30) + " zolk" * (i % 10 == 0), i % 10 == 0) for i in range(100)]
    # Near copies of one toxic text teach no insult.
    copied = sentence(rng, "aa", 60)
    rows += [(f"{copied} harmless grumf {'x' * i}", True) for i in range(1, 21)]
    sample = spark.createDataFrame([(text, int(toxic)) for text, toxic in rows], "text string, label int")
    words = toxicity.learn_insults(sample)[0]
    assert toxicity._in(toxicity._words("grumf"), words).all() and toxicity._in(toxicity._words("zolk"), words).all()
    assert not toxicity._in(toxicity._words("harmless"), words).any()


def test_direct_insults_score_above_negated_and_reported_ones(spark):
    rng = random.Random(9)
    # Made-up insult that the labelled texts only deny.
    rows = [(i, sentence(rng, "aa", 20) + ". you are not " + ("grumf" if i % 2 else "ba"), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    texts = [("you are one grumf",), ("you are not grumf",), ("dear you are grumf",), ("said you are grumf",)]
    scores = spark.createDataFrame(texts, "text string").select("text", toxicity.toxicity_score(F.col("text"), grammar))
    direct, negated, plain, reported = (dict(scores.collect())[text] for text, in texts)
    assert direct > negated and plain > reported


@pytest.mark.parametrize("text, patterns", [
    # Made-up insult. A pattern adds 1 for a threat, 2 if negated, 4 if reported, 8 with a target.
    ("You are a grumf. He said grumf; not a grumf, kill them grumf", [8, 12, 10, 9, 8]),
    ("you were killed", [9]),
    ("he killed you", [9]),
    ("he won't, you grumf", [8]),
    ("don juan grumf you", [8]),
    ("you aren't a grumf", [10]),
    ("you aren’t a grumf", [10]),
    ("grumf you, he said", [12]),
    ("he said: you grumf", [12]),
    ("grumf, and all of us went home and nothing was said", [0]),
    ("no grumf", [2]),
    ("nothing here", []),
])
def test_clause_patterns(text, patterns):
    data = np.frombuffer(text.lower().encode(), np.uint8)
    found = toxicity.clause_patterns(data, np.array([0, 0, len(data)]), {0: toxicity._words("grumf")})
    assert not found[0].any()
    assert {i: int(n) for i, n in enumerate(found[1]) if n} == Counter(patterns)


def test_composed_machines_equal_plain_rules():
    rng = random.Random(12)
    for _ in range(3000):
        symbols = rng.choices([toxicity.OTHER, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT, toxicity.PAUSE,
                               toxicity.HIT, toxicity.HIT + 1], k=rng.randint(1, 12))
        want = []
        for i, symbol in enumerate(symbols):
            if symbol < toxicity.HIT:
                continue
            near = symbols[max(i - 3, 0) : i]
            while toxicity.PAUSE in near:
                near = near[near.index(toxicity.PAUSE) + 1 :]
            # A pause, at most two words, then a reporting verb, all after the word.
            after = any(symbols[p] == toxicity.PAUSE and any(
                symbols[v] == toxicity.REPORT and toxicity.PAUSE not in symbols[p + 1 : v]
                for v in range(p + 1, min(p + 4, len(symbols)))) for p in range(i + 1, len(symbols)))
            want.append(symbol - toxicity.HIT + 2 * (toxicity.NEGATION in near)
                        + 4 * (after or toxicity.REPORT in symbols[:i]) + 8 * (toxicity.TARGET in symbols))
        assert list(toxicity.sentence_patterns(bytes(symbols))) == want


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(0, 0.2, (600, 8)).round(1)  # coarse values give many ties
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)]
    odd = [(600, None, ""), (601, [1.0, None], ""), (602, [float("nan")], ""), (603, [float("inf")] * 8, ""), (None, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    vectors = table.select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    got = {tuple(r) for r in vector_search.top_k_inner_product(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    whole = np.floor(points.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 600, 50):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(600) if i != q)[:5]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)}
    assert got == want
    few = vectors.filter("vec_id < 3")
    assert vector_search.top_k_inner_product(few, few).count() == 6
    assert vector_search.top_k_inner_product(few.limit(0), few.limit(0)).count() == 0


def test_edited_counts_equal_counts_of_the_edited_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        encode = token_counts._encoding(file.read()).encode_ordinary
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "word", "é", "12", "'s", "!?", " a", "½", "　", "x y"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.choice([0, 3, 80])))
        tree = token_counts.TokenTree(text, lambda t: len(encode(t)), piece_chars=4)
        assert tree.tokens == len(encode(text))
        for _ in range(3):
            cuts = sorted(rng.sample(range(len(text) + 1), min(4, len(text) + 1) // 2 * 2))
            edits = [(a, b, rng.choice(["", *parts])) for a, b in zip(cuts[::2], cuts[1::2])]
            for a, b, new in reversed(edits):
                text = text[:a] + new + text[b:]
            tree.edit(edits)
            assert tree.text == text and tree.tokens == len(encode(text))


def test_personal_data_is_replaced(spark, scratch):
    # An address and a mailbox made up for this test.
    texts = ["mail me.x@example.org or 10.0.0.1 now", None, "", "nothing 1.2.3", "word " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tree string")
    got = token_counts.count_with_edits(docs, scratch + "/trees").orderBy("doc_id").collect()
    assert [r.edits for r in got] == [2, 0, 0, 0, 0]
    assert got[1].tokens == got[2].tokens == 0 and got[4].tokens_before == got[4].tokens > 99_999
    assert token_counts.count_with_edits(docs.limit(0), scratch + "/none").count() == 0


def test_stored_trees_take_later_edits(spark, scratch):
    texts = ["", "one", *("word " * n + "end" for n in (300, 5000, 40_000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    text, tree = F.col("text"), F.col("tree")
    docs.withColumn("tree", token_counts.token_trees(text)).write.parquet(scratch + "/0")
    for day, (place, new) in enumerate([("0", "new start "), ("length(text)", " new end"), ("length(text) div 2", "café")]):
        kept = spark.read.parquet(f"{scratch}/{day}")
        edits = F.expr(f"array(named_struct('start', int({place}), 'end', int({place}), 'replacement', '{new}'))")
        kept.select("doc_id", text.alias("old"), token_counts.edit_texts(text, tree, edits).alias("new")).select(
            "doc_id", "old", "new.*").write.parquet(f"{scratch}/{day + 1}")
        rows = spark.read.parquet(f"{scratch}/{day + 1}").withColumn("fresh", token_counts.token_trees(text)).collect()
        for row in rows:
            at = {0: 0, 1: len(row.old), 2: len(row.old) // 2}[day]
            assert row.text == row.old[:at] + new + row.old[at:]
            assert row.tree.sums[1] == row.fresh.sums[1]
            assert row.encoded_again < 3 * token_counts.PIECE_CHARS


def test_registered_count_equals_plain_encoding(spark, sf_tiny):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        encode = token_counts._encoding(file.read()).encode_ordinary
    got = {r.doc_id: r for r in token_counts.redacted_token_counts(spark, sf_tiny).collect()}
    for doc_id, text in read_table(spark, sf_tiny, "documents").select("doc_id", "text").collect():
        redacted = text or ""
        for start, end, new in sorted(token_counts.personal_data(redacted), reverse=True):
            redacted = redacted[:start] + new + redacted[end:]
        assert (got[doc_id].tokens_before, got[doc_id].tokens) == (len(encode(text or "")), len(encode(redacted)))
