"""Every corpus job on a small table: columns, types, held-out folds, thresholds and plain recounts."""

import re
import zlib

import numpy as np
import pytest

from reviewlens.llm import (boilerplate, decontamination, language, mixing, quality, sharding, simhash, toxicity,
                            vector_search)
from reviewlens.sources.tables import read_table
from test_near_copies_and_leaks import plain_components, plain_fingerprint

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def documents(spark, sf_tiny):
    return {r.doc_id: r for r in read_table(spark, sf_tiny, "documents").collect()}


def types(frame):
    return dict(frame.dtypes)


def test_near_copy_groups_equal_brute_force(spark, sf_tiny, documents):
    found = simhash.simhash_groups(spark, sf_tiny)
    assert types(found) == {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}
    ids = sorted(documents)
    prints = [plain_fingerprint(documents[i].text) for i in ids]
    want = {(i, f"{p:016x}", ids[root]) for i, p, root in zip(ids, prints, plain_components(prints))}
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("job, divisor, rest, threshold", [
    (toxicity.document_toxicity, 5, 0, 0.5), (quality.document_quality, 5, 0, 0.3), (language.document_languages, 4, 2, None)])
def test_scores_of_every_document(spark, sf_tiny, documents, job, divisor, rest, threshold):
    found = job(spark, sf_tiny)
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert types(found)["held_out"] == "boolean" and types(found)["score"] == "double"
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == rest) and 0 <= r.score <= 1
        if threshold:
            assert r.predicted == int(r.score >= threshold)
        else:
            assert r.lang_pred == "und" or r.lang_pred in {d.lang for d in documents.values()}


def test_mix_meets_plainly_shared_targets(spark, sf_tiny, documents):
    found = mixing.source_mix(spark, sf_tiny)
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == sorted(documents)
    assert {c: types(found)[c] for c in ("size", "source_size", "target", "taken")} == {
        "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}
    sizes = {i: len(WORD.findall(d.text or "")) for i, d in documents.items()}
    sources = sorted({d.source for d in documents.values()}, key=lambda s: (s is None, s or ""))
    total = {s: sum(sizes[i] for i, d in documents.items() if d.source == s) for s in sources}
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(sources)}
    target, free, left = {}, set(sources), 1.5 * sum(total.values())
    while over := {s for s in free if left * weight[s] / sum(weight[o] for o in free) > 2 * total[s]}:
        target |= {s: 2.0 * total[s] for s in over}
        free -= over
        left -= sum(target[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
    for i, r in rows.items():
        assert (r.size, r.source_size) == (sizes[i], total[documents[i].source]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[documents[i].source])
    for s in sources:
        own = [i for i, d in documents.items() if d.source == s]
        assert abs(sum(rows[i].taken for i in own) - target[s]) <= max(sizes[i] for i in own)


def test_vector_neighbours_equal_brute_force(spark, sf_tiny):
    usable = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int)
              for r in read_table(spark, sf_tiny, "embeddings").collect() if r.embedding and None not in r.embedding}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        order = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(order)}
    found = vector_search.embedding_neighbours(spark, sf_tiny)
    assert types(found) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert {tuple(r) for r in found.collect()} == want


def test_shards_lines_and_leaks_cover_all_documents(spark, sf_tiny, documents):
    shards = sharding.document_shards(spark, sf_tiny).collect()
    assert sorted(r.doc_id for r in shards) == sorted(documents)
    assert {(r.doc_id, r.shard) for r in shards} == {tuple(r) for r in sharding.document_shards(spark, sf_tiny).collect()}
    for r in boilerplate.documents_without_site_lines(spark, sf_tiny).collect():
        lines, kept = (documents[r.doc_id].text or "").split("\n"), (r.text or "").split("\n")
        if not r.dropped_lines:
            assert kept == lines
        left = iter(lines)
        assert all(line in left for line in kept if line)
    items = {r.item_id: " ".join(WORD.findall(r.text.lower())) for r in read_table(spark, sf_tiny, "benchmark").collect() if r.text}
    verbatim = {(d, i) for d, row in documents.items() for i, text in items.items()
                if text and f" {text} " in f" {' '.join(WORD.findall((row.text or '').lower()))} "}
    assert verbatim <= {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, sf_tiny).collect()}
