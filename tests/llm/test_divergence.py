"""Source distances and favoured terms against a plain recount."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewlens.llm import divergence

DOCS = "text string, lang string, source string, place int, term string, tile int"


def plain_divergence(docs, min_docs, top):
    """The rows of source_divergence from (text, lang, source) tuples, by definition."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        share = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(share[s][t] - whole[t], t) for t in kept if groups[s][t] and share[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                rows |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return rows


def made_up_documents():
    rng = random.Random(5)
    words = ["Éa", "éa", "The", "the", "x1y", "don't", "日本", "a-b"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    docs = [(None, None, None), ("", "en", "empty"), ("12 !", "xx", "a"), (None, "xx", "b"), ("alone", "zz", None)]
    for i in range(400):
        source = rng.randrange(40)
        some = rng.choices(words[: 10 + 2 * source], k=rng.choice([1, 5, 40]))
        docs.append((" ".join(some), rng.choice(["en", "en", "de", None]), f"s{source}é"))
    return docs + docs[:60]


def test_equals_plain_recount(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1, "clash", 2) for d in docs], DOCS).repartition(3)
    found = divergence.source_divergence(table, min_docs=4, top_terms=6)
    assert {tuple(r) for r in found.collect()} == plain_divergence(docs, 4, 6)
    tiled = divergence.source_divergence(table, min_docs=4, top_terms=6, tile_terms=20, tile_groups=7)
    assert sorted(map(tuple, tiled.collect())) == sorted(map(tuple, found.collect()))
    assert dict(found.dtypes) == {
        "lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}


def test_tiles_add_up():
    """Distances over a sparse random matrix equal the dense ones."""
    rng = np.random.default_rng(2)
    for groups, terms in ((1, 5), (3, 700), (70, 33)):
        zeros = rng.integers(1, 50, groups)
        dense = np.repeat(zeros[:, None], terms, axis=1)
        rows, cols = np.nonzero(rng.random((groups, terms)) < 0.05)
        dense[rows, cols] = values = rng.integers(50, 10**9, len(rows))
        size = 1024
        tree = divergence.build_tree(rows, cols, values, size)
        totals = divergence.PairDistances(zeros, terms, tree, size).totals
        expected = np.abs(dense[:, None] - dense[None]).sum(axis=2)
        assert (np.triu(totals, 1) == np.triu(expected, 1)).all()


def test_empty_table_and_registered_job(spark, sf_tiny):
    none = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(none).count() == 0
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text", "lang", "source").collect()
    found = divergence.document_source_divergence(spark, sf_tiny).collect()
    assert {tuple(r) for r in found} == plain_divergence(docs, 30, 50)
