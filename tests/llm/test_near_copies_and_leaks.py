"""SimHash grouping, link search, components and benchmark containment against brute force."""

import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, simhash
from reviewlens.llm.components import connected_components

DOCS = "doc_id long, text string, root string, n int"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest position reachable by steps of at most four bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(prints)), 2):
            if bin(prints[i] ^ prints[j]).count("1") <= 4 and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def odd_documents():
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "ONE TWO"), (5, "É é")]
    for i in range(6, 40):
        rows.append((i, " ".join(rng.choices(words, k=rng.choice([3, 40, 2000])))))
    for i in range(40, 70):
        text = rows[rng.randrange(6, 40)][1].split()
        text[rng.randrange(len(text))] = "changed"
        rows.append((i, " ".join(text)))
    return [(i, t, "clash", 1) for i, t in rows]


def test_groups_equal_brute_force(spark):
    rows = odd_documents()
    got = {r.doc_id: r for r in simhash.group_near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert [got[i].fingerprint % 2**64 for i in range(len(rows))] == prints
    assert [got[i].component_id for i in range(len(rows))] == plain_components(prints)


def test_links_connect_large_groups_like_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**62))
    prints = {centre}
    while len(prints) < 400:  # made-up near copies: up to five flipped bits each
        prints.add(centre ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(1, 6)))))
    prints = sorted(prints | {int(v) for v in rng.integers(0, 2**62, 50)})
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    root = {r.node: r.root for r in connected_components(links).collect()}
    want = [prints[i] for i in plain_components(prints)]
    assert [root.get(p, p) for p in prints] == want


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 301 and {r.root for r in found} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [(7, "a b c d e", "x", 1), (3, "A b c d e", "y", 2), (3, "A b c d e", "y", 2),
            (None, "quite another text here", "z", 3), (None, "quite another text here", "z", 3),
            (9, "something else again, is it not", None, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "root", "n"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[1], rows[3], rows[5]}, key=str)
    assert simhash.keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def shingles(text, size):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_containment_equals_brute_force(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 30, 90])))) for i in range(30)]
    items += [(30, None), (31, "  "), (32, items[0][1]), (32, items[0][1])]
    docs = [(100, None), (101, ""), (102, "a b"), (103, items[0][1])]
    for i in range(60):
        filler = [word() for _ in range(rng.choice([5, 3000]))]
        item = rng.choice(items[:30])[1].split()
        for _ in range(rng.randrange(4)):
            item[rng.randrange(len(item))] = "edited"
        docs.append((i, " ".join(filler + item + filler).upper()))
    docs.append(docs[10])
    got = decontamination.find_contained_items(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, doc_id int"))
    want = {}
    for doc_id, text in docs:
        for item_id, item in items:
            size = min(5, len((item or "").split()))
            own, need = shingles(text, size), shingles(item, size)
            if need and len(need & own) >= 0.8 * len(need):
                want[doc_id, item_id] = len(need & own) / len(need)
    got = [(r.doc_id, r.item_id, r.containment) for r in got.collect()]
    assert len(got) == len(want) and {(d, i): c for d, i, c in got} == want
    assert 20 < len(want) < 100


def test_short_items_and_items_without_id_are_found(spark):
    texts = ["kappa", "alpha beta", "one two three four five six", "uno dos tres cuatro cinco seis"]
    items = spark.createDataFrame([(None, t) for t in texts] + [(4, "beta gamma"), (4, "delta mu nu")], "item_id long, text string")
    docs = [(i, f"some words before {t.upper()}, and after it") for i, t in enumerate(texts)]
    docs += [(8, "alpha, not next to beta"), (9, "beta gamma and delta mu nu in one text")]
    found = decontamination.find_contained_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, None), (1, None), (2, None), (3, None), (9, 4), (9, 4)]


def test_contaminated_documents_go(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, f"x {item} y", "a"), (None, item, "b"), (2, "clean text", "c"), (3, None, "d")],
                                 "doc_id long, text string, key_doc_id string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()) == [2, 3]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 4
