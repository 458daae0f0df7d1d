"""Phrases of two to four words that stand together more often than apart, per language.

Tasks count phrases in a trie over word ids: a phrase hangs under its first word
(or pair of words), in a hash table of what follows. Rare heads share one table.
When that is full it bursts, and each head with many entries gets a table of its
own. When a task holds too many entries, whole subtrees leave as sorted runs, and
Spark merges the runs of each prefix partition.

Single words and pairs are counted first. A longer phrase can only be frequent if
all pairs in it are, so the second pass counts only those. It knows the frequent
pairs by a bit table of fixed size, which may let others through but never loses
one: the result is exact at any corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import SpanHasher, byte_set, lower_ascii, span_values, text_runs, word_spans
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase goes if a longer one accounts for this share of its occurrences, in percent.
ABSORBED = 80
TOP_PHRASES = 2000
SCORE_SCALE = 2_000_000
# Entries of a shared table before it bursts, of a head that then gets its own, and of one task.
BURST = 200_000
OWN_TABLE = 500
MAX_ENTRIES = 1_000_000
# Prefix partitions; corpora of many terabytes want more. The subtree of one head is dealt to
# SLOTS of them, as a frequent word may head a third of all pairs.
PARTITIONS = 4096
SLOTS = 64
FILTER_BITS = 1 << 26

BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = byte_set(b" \t.,;:!?\n\x0b\x0c\r")
_RUN = "lang string, prefix long, heads array<string>, tails array<string>, counts array<long>"
_LOW = (1 << 32) - 1


class PhraseTrie:
    """Counts of (head, tail) texts, each a word, a pair of words or empty."""

    def __init__(self, burst: int = BURST, own_table: int = OWN_TABLE, partitions: int = PARTITIONS):
        self.ids: dict[bytes, int] = {}
        self.shared: Counter = Counter()
        self.own: dict[int, Counter] = {}
        self._burst, self._own_table, self._partitions = burst, own_table, partitions

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.own.values()))

    def ids_of(self, texts: pa.Array) -> np.ndarray:
        """The id of each text; new texts get the next ones."""
        coded = texts.dictionary_encode()
        known = self.ids
        ids = [known.setdefault(text, len(known)) for text in coded.dictionary.to_pylist()]
        return np.array(ids, np.int64)[np.asarray(coded.indices)] if ids else np.zeros(0, np.int64)

    def add(self, heads: np.ndarray, tails: np.ndarray) -> None:
        """Count one occurrence of each (head, tail) pair of ids."""
        keys = (heads << 32) | tails
        if self.own:
            apart = np.isin(heads, np.fromiter(self.own, np.int64, len(self.own)))
            grouped = np.sort(keys[apart])
            keys = keys[~apart]
            found, starts = np.unique(grouped >> 32, return_index=True)
            for head, part in zip(found.tolist(), np.split(grouped, starts[1:])):
                self.own[head].update(part.tolist())
        self.shared.update(keys.tolist())
        if len(self.shared) > self._burst:
            self.burst()

    def burst(self) -> None:
        """Give each head with many entries in the shared table a table of its own."""
        keys = np.fromiter(self.shared, np.int64, len(self.shared))
        heads, sizes = np.unique(keys >> 32, return_counts=True)
        grown = {head: Counter() for head in heads[sizes >= self._own_table].tolist()}
        rare = Counter()
        for key, count in self.shared.items():
            grown.get(key >> 32, rare)[key] = count
        self.shared = rare
        self.own |= grown

    def spill(self, keep: int = 0) -> pa.RecordBatch:
        """Take out subtrees, the largest first, until ``keep`` entries or fewer are left.

        Returns prefix, heads, tails and counts: one run for each prefix partition,
        sorted by head and tail.
        """
        left, tables = len(self), []
        for head in sorted(self.own, key=lambda h: -len(self.own[h])):
            if left <= keep:
                break
            tables.append(self.own.pop(head))
            left -= len(tables[-1])
        if left > keep:
            tables.append(self.shared)
            self.shared = Counter()
        size = sum(map(len, tables))
        keys = np.fromiter(chain.from_iterable(tables), np.int64, size)
        counts = np.fromiter(chain.from_iterable(table.values() for table in tables), np.int64, size)
        names = pa.array(self.ids, pa.binary())
        places = np.empty(len(names), np.int64)
        places[np.asarray(pc.sort_indices(names))] = np.arange(len(names))
        hashes = np.fromiter(map(crc32, self.ids), np.int64, len(names))
        heads, tails = keys >> 32, keys & _LOW
        prefixes = (hashes[heads] + hashes[tails] % SLOTS) % self._partitions
        order = np.lexsort(((places[heads] << 32) | places[tails], prefixes))
        heads, tails, prefixes = heads[order], tails[order], prefixes[order]
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        if not len(self):
            self.ids = {}
        offsets = pa.array(np.append(starts, size), pa.int32())
        texts = (names.take(pa.array(ids)).cast(pa.string()) for ids in (heads, tails))
        lists = [pa.ListArray.from_arrays(offsets, values) for values in (*texts, pa.array(counts[order]))]
        return pa.RecordBatch.from_arrays([pa.array(prefixes[starts]), *lists], ["prefix", "heads", "tails", "counts"])


def _add_short(trie: PhraseTrie, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joined: np.ndarray) -> None:
    """Count all words, each word and each pair of neighbours."""
    words = trie.ids_of(span_values(data, starts, ends))
    nothing = trie.ids_of(pa.array([b""], pa.large_binary()))[0]
    follows = np.flatnonzero(joined)
    empty = np.full(len(words), nothing)
    trie.add(np.concatenate([empty, words, words[follows]]), np.concatenate([empty, empty, words[follows + 1]]))


def _add_long(
    trie: PhraseTrie, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joined: np.ndarray, frequent: np.ndarray
) -> None:
    """Count the phrases of three and four words whose pairs may all be frequent."""
    hashes = SpanHasher(data).hashes(starts, ends)
    pairs = np.zeros(len(starts) + 2, bool)
    at = np.flatnonzero(joined)
    places = _pair_place(hashes[at], hashes[at + 1])
    pairs[at] = frequent[places >> 3] >> (places & 7).astype(np.uint8) & 1
    three = np.flatnonzero(pairs[:-1] & pairs[1:])
    if not len(three):
        return
    needed = np.unique(np.concatenate([three, three + 1, three + 2]))
    words = trie.ids_of(span_values(data, starts[needed], ends[needed]))
    ids = np.zeros(len(starts) + 1, np.int64)
    ids[needed] = words
    # Each distinct pair of words is one unit of the trie.
    seconds = np.unique(np.concatenate([three, three + 1]))
    distinct, which = np.unique((ids[seconds] << 32) | ids[seconds + 1], return_inverse=True)
    names = list(trie.ids)
    texts = [names[key >> 32] + b" " + names[key & _LOW] for key in distinct.tolist()]
    units = np.zeros(len(starts) + 1, np.int64)
    units[seconds] = trie.ids_of(pa.array(texts, pa.large_binary()))[which]
    four = three[pairs[three + 2]]
    trie.add(np.concatenate([units[three], units[four]]), np.concatenate([ids[three + 2], units[four + 2]]))


def _pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of a pair of words in the table of frequent pairs, from the words' hashes."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(FILTER_BITS)).astype(np.int64)


def count_runs(
    texts: DataFrame, frequent=None, burst: int = BURST, max_entries: int = MAX_ENTRIES, partitions: int = PARTITIONS
) -> DataFrame:
    """Sorted runs of phrase counts from ``texts`` (lang, text).

    Without ``frequent`` they count single words, pairs and, under two empty texts,
    all words; with a broadcast bit table of frequent pairs, longer phrases.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def run(lang: str, keep: int = 0) -> pa.RecordBatch:
            found = tries[lang].spill(keep)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), *found.columns], ["lang", *found.schema.names])

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                trie = tries.setdefault(lang, PhraseTrie(burst, min(OWN_TABLE, burst), partitions))
                chosen = batch.filter(pc.equal(batch.column("lang"), lang))
                for data, offsets in text_runs(chosen.column("text"), 4 << 20, 1 << 14):
                    data = lower_ascii(data)
                    starts, ends, rows = word_spans(data, offsets, SEPARATORS)
                    if not len(starts):
                        continue
                    piece = np.cumsum(BREAKS[data])[starts]
                    joined = (np.diff(rows) == 0) & (np.diff(piece) == 0)
                    if frequent is None:
                        _add_short(trie, data, starts, ends, joined)
                    else:
                        _add_long(trie, data, starts, ends, joined, np.frombuffer(frequent.value, np.uint8))
                    while sum(len(t) + len(t.ids) for t in tries.values()) > max_entries:
                        largest = max(tries, key=lambda name: len(tries[name]) + len(tries[name].ids))
                        size = len(tries[largest])
                        # A trie that is mostly names is emptied, which drops them too.
                        yield run(largest, size // 2 if size > len(tries[largest].ids) else 0)
        yield from (run(lang) for lang in tries)

    return texts.mapInArrow(count, _RUN)


def merge_runs(runs: DataFrame, min_count: int) -> DataFrame:
    """lang, head, tail and count of phrases with at least ``min_count`` occurrences."""
    parts = runs.repartition("lang", "prefix")
    entries = parts.select("lang", "prefix", F.inline(F.arrays_zip("heads", "tails", "counts")))
    merged = entries.groupBy("lang", "prefix", F.col("heads").alias("head"), F.col("tails").alias("tail")).agg(
        F.sum("counts").alias("count"))
    return merged.filter(F.col("count") >= min_count).drop("prefix")


def _frequent_pairs(pairs: DataFrame) -> bytes:
    """A table of FILTER_BITS bits in which the bits of all ``pairs`` (head, tail) are set."""

    def places(heads: pa.Array, tails: pa.Array) -> pa.Array:
        hashes = [np.concatenate([np.zeros(0, np.uint64), *(
            SpanHasher(data).hashes(offsets[:-1], offsets[1:])
            for data, offsets in text_runs(words, max_rows=1 << 20))]) for words in (heads, tails)]
        return pa.array(_pair_place(*hashes) + 1)  # Spark's bitmaps number bits from 1

    place = pairs.select(F.arrow_udf(places, "long")("head", "tail").alias("place"))
    packed = place.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = bytearray(FILTER_BITS // 8)
    for row in packed.toLocalIterator():
        at = (row["bucket"] - 1) * len(row["bits"])
        table[at : at + len(row["bits"])] = row["bits"]
    return bytes(table)


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES,
    burst: int = BURST, max_entries: int = MAX_ENTRIES, partitions: int = PARTITIONS,
) -> DataFrame:
    """Each language's phrases that hold together best.

    Takes text and lang; a null lang is 'und'. Texts are cut at . , ; : ! ? and line
    ends, and words at spaces and tabs, A-Z lower-cased. A phrase has two to four
    words within one piece and at least ``min_count`` occurrences a. Cut after some
    word, its parts have l and r occurrences, and the cut scores 2,000,000 * a /
    (l + r), rounded down; the lowest cut counts, the first of equal ones. Phrases
    that a longer one accounts for are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and
    score for the first ``top`` of each language, by score, a, then phrase. Null and
    empty texts hold nothing; repeated rows count each time; an empty table gives no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = merge_runs(count_runs(texts, None, burst, max_entries, partitions), min_count).checkpoint()
    table = spark.sparkContext.broadcast(_frequent_pairs(short.filter("tail <> ''")))
    long = merge_runs(count_runs(texts, table, burst, max_entries, partitions), min_count)
    phrase = F.when(F.col("tail") == "", F.col("head")).otherwise(F.concat_ws(" ", "head", "tail"))
    counts = short.filter("head <> ''").union(long).select("lang", phrase.alias("phrase"), "count").checkpoint()
    totals = short.filter("head = ''").select("lang", F.col("count").alias("n"))

    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).filter(
        F.size("words") > 1)

    def text(first: F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", text(F.lit(1), F.col("k")).alias("first"),
        text(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("of_part"))
    left = known.toDF("lang", "first", "l")
    right = known.toDF("lang", "rest", "r")
    score = F.expr(f"cast(a as decimal(28,0)) * {SCORE_SCALE} div (l + r)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = candidates.filter(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    spans = spans.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    held = spans.groupBy("lang", text(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    stay = scored.join(held, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < ABSORBED * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = stay.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The fixed phrases of each language in the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
