"""How far the wording of each source is from that of the others, per language.

Every (language, source) group has a smoothed share for each term of its
language, in billionths. Two groups are as far apart as their shares differ, summed over all
terms.

Most groups lack most terms. The matrix of groups and terms is therefore kept as
a k2-tree: quadrants without a count are cut off, and only small blocks with
counts are stored. Two groups are compared by walking their parts of the tree
together. Where both are empty, every term adds the same difference, so the whole
quadrant is priced by its width.

All shares are integers, so results are exact and do not depend on the
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import NOT_LETTERS, lower_ascii, span_values, text_runs, word_spans
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

MIN_DOCS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Terms and groups that one task compares at once.
TILE_TERMS = 4096
TILE_GROUPS = 512
LEAF = 16


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, count and docs (texts with the term), summed over runs of texts.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z lower-cased.
    """
    for batch in batches:
        first = 0
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        width = len(sources.dictionary)
        group_of = np.asarray(langs.indices, np.int64) * width + np.asarray(sources.indices)
        for data, offsets in text_runs(batch.column("text"), max_bytes=8 << 20, max_rows=1 << 14):
            data = lower_ascii(data)
            starts, ends, rows = word_spans(data, offsets, NOT_LETTERS)
            terms = span_values(data, starts, ends).dictionary_encode()
            size = max(len(terms.dictionary), 1)
            # Once per text and term, then once per group and term.
            held, counts = np.unique(rows * size + np.asarray(terms.indices), return_counts=True)
            keys = group_of[first + held // size] * size + held % size
            order = np.argsort(keys, kind="stable")
            found, at = np.unique(keys[order], return_index=True)
            groups, codes = found // size, found % size
            if len(found):
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(groups // width)),
                    sources.dictionary.take(pa.array(groups % width)),
                    terms.dictionary.take(pa.array(codes)).cast(pa.large_string()).cast(pa.string()),
                    pa.array(np.add.reduceat(counts[order], at)),
                    pa.array(np.diff(np.append(at, len(keys)))),
                ], ["lang", "source", "term", "count", "docs"])
            first += len(offsets) - 1


def build_tree(rows: np.ndarray, terms: np.ndarray, shares: np.ndarray, size: int):
    """The k2-tree of a square matrix of ``size``: None without a cell, a leaf's cells, or four quadrants."""
    if not len(rows):
        return None
    if size <= LEAF:
        return rows, terms, shares
    half = size // 2
    low, left = rows < half, terms < half
    return [
        [build_tree(rows[m] - r * half, terms[m] - t * half, shares[m], half)
         for t, m in ((0, part & left), (1, part & ~left))]
        for r, part in ((0, low), (1, ~low))
    ]


class PairDistances:
    """Sums the differences of all pairs of groups over one tile of terms.

    ``zeros`` has each group's share of a term that it lacks, ``terms`` is how many
    terms the tile has. ``totals[g, h]`` is right for g < h.
    """

    def __init__(self, zeros: np.ndarray, terms: int, tree, size: int):
        self.zeros, self.terms = zeros, terms
        self.totals = np.zeros((len(zeros), len(zeros)), np.int64)
        self._absent = np.zeros_like(self.totals)
        self._walk(tree, tree, 0, 0, 0, size)
        self.totals += self._absent * np.abs(zeros[:, None] - zeros[None, :])

    def _walk(self, a, b, row_a: int, row_b: int, term: int, size: int) -> None:
        width = min(size, self.terms - term)
        if width <= 0 or row_a >= len(self.zeros) or row_b >= len(self.zeros):
            return
        here = np.s_[row_a : row_a + size, row_b : row_b + size]
        if a is None and b is None:
            self._absent[here] += width
        elif size <= LEAF:
            x, y = self._dense(a, row_a, size, width), self._dense(b, row_b, size, width)
            self.totals[here] += np.abs(x[:, None, :] - y[None, :, :]).sum(axis=2)
        else:
            half = size // 2
            for i in (0, 1):
                for j in (0, 1):
                    if row_a + i * half <= row_b + j * half:
                        for t in (0, 1):
                            self._walk(a and a[i][t], b and b[j][t], row_a + i * half, row_b + j * half,
                                       term + t * half, half)

    def _dense(self, leaf, row: int, size: int, width: int) -> np.ndarray:
        zeros = self.zeros[row : row + size]
        block = np.repeat(zeros[:, None], width, axis=1)
        if leaf is not None:
            block[leaf[0], leaf[1]] = leaf[2]
        return block


def _tile_distances(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """lang, source, item, value of all pairs of the tile's groups, over the tile's terms."""
    groups = groups.drop_duplicates("place").sort_values("place", ignore_index=True)
    zeros = groups["zero"].to_numpy(np.int64)
    codes, terms = pd.factorize(cells["term"])
    rows = np.searchsorted(groups["place"], cells["place"])
    size = LEAF
    while size < max(len(groups), len(terms)):
        size *= 2
    tree = build_tree(rows, codes, cells["share"].to_numpy(np.int64), size)
    width = int(groups["width"].iloc[0])
    # Terms that no group of this tile has come last and hold no cell.
    while size < width:
        tree, size = tree and [[tree, None], [None, None]], size * 2
    totals = PairDistances(zeros, width, tree, size).totals
    g, h = np.triu_indices(len(groups), 1)
    if groups["tile_a"].iloc[0] != groups["tile_b"].iloc[0]:
        side = groups["own"].to_numpy()
        g, h = g[side[g] != side[h]], h[side[g] != side[h]]
    names, values = groups["source"].to_numpy(), totals[g, h]
    return pd.DataFrame({
        "lang": groups["lang"].iloc[0], "source": np.concatenate([names[g], names[h]]),
        "item": np.concatenate([names[h], names[g]]), "value": np.concatenate([values, values])})


def _share(count: str, total: str) -> F.Column:
    """The smoothed share of ``count`` in ``total`` in billionths, without rounding on the way."""
    every = f"greatest({total} + {SMOOTHING} * terms, 1)"
    return F.expr(f"1 + cast({count} + {SMOOTHING} as decimal(28,0)) * {SCALE} div {every}")


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
    tile_terms: int = TILE_TERMS, tile_groups: int = TILE_GROUPS,
) -> DataFrame:
    """Distances between the sources of each language, and the terms each source favours.

    Takes text, lang and source, null ones read as ''. A language's terms are those
    in at least ``min_docs`` of its texts. Returns lang, source, part, item, value
    and rank (1 is the greatest value, ties by item):

    - part 'pair': item is another source of the language, value their distance, 0
      if the language has no such term;
    - part 'term': item is a term with a greater share in the source than in its
      language, value by how much; the first ``top_terms`` only.

    Sources without a term take part in pairs. A language's only source has no pair.
    Repeated rows count each time; an empty table gives no rows; other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_terms, "lang string, source string, term string, count long, docs long")
    same_term = Window.partitionBy("lang", "term")
    cells = (
        counted.repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "count", F.sum("docs").over(same_term).alias("lang_docs"),
                F.sum("count").over(same_term).alias("lang_count"))
        .filter(F.col("lang_docs") >= min_docs).drop("lang_docs").checkpoint()
    )
    widths = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(widths, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("zero", _share("0", "total")).checkpoint()
    )
    shares = cells.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favoured = shares.select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - _share("lang_count", "lang_total")).alias("value"),
    ).filter("value > 0").withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms)

    pairs = _pair_distances(shares, groups, tile_terms, tile_groups)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.union(favoured)


def _pair_distances(shares: DataFrame, groups: DataFrame, tile_terms: int, tile_groups: int) -> DataFrame:
    """lang, source, item, value: the distance of each pair of sources, in parts to be summed."""
    # Terms are dealt to tiles by hash, groups in order; each pair of group ranges is a tile of its own.
    term_tile = F.pmod(F.xxhash64("term"), F.greatest(F.ceil(F.col("terms") / tile_terms), F.lit(1)))
    own = F.floor(F.col("place") / tile_groups)
    groups = groups.toDF(*groups.columns)
    ranges = groups.groupBy("lang").agg(F.max(own).alias("last"))
    # New column identities, as shares and groups meet again below.
    placed = shares.select("lang", "place", "term", "share", term_tile).toDF("lang", "place", "term", "share", "tile")
    widths = placed.select("lang", "tile", "term").distinct().groupBy("lang", "tile").agg(F.count("*").alias("width"))
    tiles = groups.select("lang").distinct().join(widths, "lang", "left").fillna(0, ["tile", "width"])

    def met(rows: DataFrame) -> DataFrame:
        both = rows.withColumn("own", own).join(ranges, "lang").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
        return both.withColumns({"tile_a": F.least("own", "other"), "tile_b": F.greatest("own", "other")}).drop("other", "last")

    keys = ["lang", "tile", "tile_a", "tile_b"]
    whole = met(groups.select("lang", "source", "place", "zero")).join(tiles, "lang")
    return met(placed).groupBy(*keys).cogroup(whole.groupBy(*keys)).applyInPandas(
        _tile_distances, "lang string, source string, item string, value long")


def document_source_divergence(spark, data_dir: str) -> DataFrame:
    """How far the sources of the documents are apart, and the words that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
