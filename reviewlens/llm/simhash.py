"""Near-duplicate texts by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints are cut
into blocks; two that differ in at most ``distance`` bits agree in at least
``blocks - distance`` whole blocks, so joining on every combination of that
many blocks finds each close pair, and the bit distance then verifies it.
Linked fingerprints form components.

Exact copies share a fingerprint and are folded before any comparison. A block
combination shared by very many fingerprints (a large family of near copies)
is compared in tiles that return only a spanning forest of its links, never all
pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.row_keys import row_key, rows_in, rows_not_in
from reviewlens.operators.sizing import at_most_rows
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 7
PAIRED_GROUP = 64
TILE = 16384
HASH_SEED = 42
_STEP = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one UTF-8 text; 0 if it has no word."""
    # bytes.lower changes A-Z alone and bytes.split cuts at ASCII white space alone.
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    count = len(columns[-1])
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*columns)), ">u8", count
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _STEP):
        part = hashes[at : at + _STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; null and wordless texts give 0."""

    def of_batch(texts: pa.Array) -> pa.Array:
        prints = (text_fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(of_batch, "long")(text)


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Two fingerprints are in one component of the links exactly if a chain of
    close pairs leads from one to the other.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    block_masks = [((1 << int(e)) - (1 << int(s))) for s, e in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block_masks, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select(
        "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("masked", "mask")
    ).select("masked", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint")
    shared = (
        keys.groupBy("masked", "bits")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .filter("n > 1")
        .checkpoint()
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    twos = shared.filter("n = 2").filter(near).select("a", "b")

    members = keys.join(shared.filter("n > 2").select("masked", "bits", "n"), ["masked", "bits"])
    members = members.checkpoint()
    few = members.filter(F.col("n") <= PAIRED_GROUP).drop("n")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), ["masked", "bits"])
        .filter(F.col("a") < F.col("b"))
        .filter(near)
        .select("a", "b")
    )

    # A large group is dealt to chunks, and each pair of chunks is one tile.
    chunks = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.hash("fingerprint"), chunks)
    tiles = (
        members.filter(F.col("n") > PAIRED_GROUP)
        .select("masked", "bits", "fingerprint", own.alias("own"),
                F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
        .select("masked", "bits", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"), "fingerprint")
    )

    def forest(tile: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(tile["fingerprint"].to_numpy(), distance)
        return pd.DataFrame({"a": a, "b": b})

    trees = tiles.groupBy("masked", "bits", "i", "j").applyInPandas(forest, "a long, b long")
    return twos.union(pairs).union(trees).distinct()


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``distance`` bits among ``prints``.

    A breadth-first walk: each visited value takes every unvisited one near it.
    """
    left = np.unique(prints).view(np.uint64)
    sources, targets = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            close = np.bitwise_count(left ^ value) <= distance
            if close.any():
                reached, left = left[close], left[~close]
                sources.append(np.full(len(reached), value))
                targets.append(reached)
                queue.extend(reached)
    none = np.zeros(0, np.uint64)
    return (np.concatenate([none, *sources]).view(np.int64),
            np.concatenate([none, *targets]).view(np.int64))


def group_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Each row's fingerprint and component.

    Takes ``doc_id`` and ``text`` and returns one row per input row: doc_id,
    text_key (a hash of the text), fingerprint (long), component_id, the
    smallest doc_id linked to the row by a chain of close fingerprints, itself
    included, and root, the component's smallest fingerprint. Null, empty and white-space texts have fingerprint 0 and are one
    group. Repeated rows stay repeated. Null doc_ids never name a component; a
    component of nothing else has a null component_id. An empty table gives no
    rows; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        *row_key(), fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(close_links(prints, distance, blocks))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = linked.join(smallest, "root").select("fingerprint", "component_id", "root")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id", "root")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near copies: the row with the smallest doc_id of each group stays.

    All columns are kept. Of rows that repeat the same doc_id and text, one
    stays; a group in which every doc_id is null keeps one row.
    """
    groups = group_near_copies(docs, **options)
    rows = groups.groupBy("root", "doc_id", "text_key").count().checkpoint()
    key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = rows.groupBy("root").agg(F.min(key).alias("chosen")).checkpoint()
    dropped = rows.join(chosen, "root").filter(~key.eqNullSafe(F.col("chosen"))).select("doc_id", "text_key")
    kept = rows_not_in(docs, dropped.checkpoint())
    repeated = rows.filter("count > 1").select("doc_id", "text_key")
    if at_most_rows(repeated, 0):
        return kept
    return rows_not_in(kept, repeated).union(rows_in(kept, repeated).dropDuplicates(["doc_id", "text"]))


def simhash_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id.
    """
    return group_near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
