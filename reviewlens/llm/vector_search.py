"""Exact top-k search by inner product with a table of pivot distances.

The distances of every vector to a few pivots are computed once. For a query, the
largest difference between its own and a vector's pivot distances is a lower bound
of their distance, and so gives an upper bound of their inner product. Vectors are
evaluated in the order of that bound until no remaining one can enter the top k.

Vectors and queries are dealt to blocks of bounded size, and each pair of blocks is
one task's work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

PIVOTS = 16
PIVOT_SAMPLE = 512
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
STEP = 256


def whole_components(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as a whole double; null if the vector is
    null or has a null or non-finite component."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")).cast("double")))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """The rows x dimensions matrix of a list column with lists of one length."""
    values = pa.concat_arrays([part.flatten() for part in column.chunks]) if rows else pa.array([], pa.float64())
    return values.to_numpy(zero_copy_only=False).reshape(rows, -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Pivots far from one another, from a fixed-size sample drawn by vec_id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(PIVOT_SAMPLE).select("vector").toPandas()
    points = np.array(sample["vector"].tolist())
    chosen, nearest = [], np.full(len(points), np.inf)
    for _ in range(min(pivots, len(points))):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def block_top_k(query: np.ndarray, own: int, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """ids and scores of the k best vectors of a block for one query, other than ``own``."""
    order = np.argsort(-bounds, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), STEP):
        part = order[at : at + STEP]
        # A vector that can only tie may still win by its smaller id.
        if len(best) == k and bounds[part[0]] < best[-1]:
            break
        part = part[ids[part] != own]
        best_ids = np.append(best_ids, ids[part])
        best = np.append(best, vectors[part] @ query)
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product.

    Both tables have vec_id and vector, an array of whole doubles; null vectors and
    null ids take no part, and shorter vectors count as if zeros followed. Returns
    query_id, rank (from 1), vec_id and score (long), ties by smaller vec_id. A
    query never finds rows with its own vec_id; fewer than ``k`` others are all
    returned. Rows repeated under one vec_id count once for each row. Scores are
    exact while they stay below 2**53. Either table may be empty.
    """
    checkpoint_root(vectors.sparkSession)
    valid = "vec_id is not null and vector is not null"
    vectors, queries = vectors.filter(valid), queries.filter(valid)
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 1, asked["width"] or 1, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    vectors, queries = vectors.select("vec_id", filled), queries.select("vec_id", filled)
    pivots = choose_pivots(vectors)
    pivots = pivots if len(pivots) else np.zeros((1, width))

    def measure(column: pa.Array) -> pa.Array:
        found = _distances(_matrix(pa.chunked_array([column]), len(column)), pivots)
        return pa.array(list(found), pa.list_(pa.float64()))

    to_pivots = F.arrow_udf(measure, "array<double>")("vector").alias("to_pivots")
    blocks, query_blocks = -(-size["n"] // BLOCK_ROWS), -(-asked["n"] // QUERY_ROWS)

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(count, 1))).cast("int")
        return table.select("*", to_pivots, block.alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("vec_id").to_numpy() for t in (block, asked))
        points, wanted = (_matrix(t.column("vector"), len(t)) for t in (block, asked))
        near, own = (_matrix(t.column("to_pivots"), len(t)) for t in (block, asked))
        squares, found = (points**2).sum(1), []
        for i in range(len(query_ids) if len(ids) else 0):
            least = np.abs(near - own[i]).max(axis=1)
            both = squares + wanted[i] @ wanted[i]
            # The margin covers the rounding of the distances.
            bounds = (both - least**2) / 2 + 1e-9 * both + 1e-6
            best_ids, best = block_top_k(wanted[i], query_ids[i], bounds, ids, points, k)
            found.append((np.full(len(best), query_ids[i]), best_ids, best.astype(np.int64)))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns))))

    left = dealt(vectors, "block", blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "block", blocks)
    partial = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding among all others."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_k_inner_product(vectors, vectors.filter("vec_id % 50 = 0"))
