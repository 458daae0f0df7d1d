"""Nearest stored vectors by cosine similarity: exact and approximate.

Exact search scores every usable stored vector against the query with built-in
array expressions (the query vector enters as a scalar subquery, evaluated
once) and keeps the top k with a bounded per-task top-k.

Approximate search stores a compact code for each vector: the sides of random
hyperplanes on which it lies, one bit each. Vectors at a small angle differ in few
bits, so a query compares codes first and scores exactly only a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import vectors as vx

CODE_BITS = 256
CODE_SEED = 17
SHORT_LIST = 0.15


def usable(vectors: DataFrame, query: Column, col: str = "embedding") -> DataFrame:
    """Stored vectors that can be scored against ``query``: non-null, no null
    element, non-zero length and the query's dimension."""
    return vectors.where(vx.is_usable_vector(col, F.size(query)))


def exact_top_k(
    vectors: DataFrame, query_id: int | Column, k: int = 10, id_col: str = "vec_id", col: str = "embedding"
) -> DataFrame:
    """rank, vec_id, cosine_similarity, cosine_distance of the k most similar vectors.

    The query is the stored vector with id ``query_id``; it is excluded from the
    result. No rows if the query is missing or unusable.
    """
    qid = query_id if isinstance(query_id, Column) else F.lit(query_id)
    q = vectors.where(F.col(id_col) == qid).select(col).scalar()
    return _ranked(_score(vectors.where(F.col(id_col) != qid), q, id_col, col), k, id_col)


def _score(stored: DataFrame, q: Column, id_col: str, col: str) -> DataFrame:
    """id, rounded cosine similarity to ``q`` for the usable stored vectors.

    The query enters as its own column first: a subquery may not sit inside
    the array lambdas that compute the cosine.
    """
    with_q = stored.withColumn("_q", q).where(vx.is_usable_vector("_q"))
    return usable(with_q, F.col("_q"), col).select(
        id_col, F.round(vx.cosine_similarity(col, "_q"), 6).alias("cosine_similarity")
    ).where(F.col("cosine_similarity").isNotNull())


def _ranked(scored: DataFrame, k: int, id_col: str) -> DataFrame:
    order = [F.desc("cosine_similarity"), F.asc(id_col)]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        id_col,
        "cosine_similarity",
        (F.lit(1.0) - F.col("cosine_similarity")).alias("cosine_distance"),
    )


def hyperplanes(dim: int, bits: int = CODE_BITS, seed: int = CODE_SEED) -> np.ndarray:
    """(bits, dim) Gaussian hyperplanes; same seed, same planes."""
    return np.random.default_rng(seed).standard_normal((bits, dim))


def sign_codes(x: np.ndarray, bits: int = CODE_BITS, seed: int = CODE_SEED) -> np.ndarray:
    """The sides of the hyperplanes on which each row of ``x`` lies, 64 to a long."""
    sides = x.astype(np.float64) @ hyperplanes(x.shape[1], bits, seed).T >= 0
    return np.packbits(sides, axis=1).view(np.int64)


def build_code_index(vectors: DataFrame, folder: str, id_col: str = "vec_id", col: str = "embedding") -> DataFrame:
    """Store (id, dim, code) of every usable vector under ``folder`` and read it back.

    Rows are sorted by dim, so a query reads only the codes of its own length.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for dim, part in pdf.groupby(pdf[col].str.len()):
                codes = sign_codes(np.stack(part[col].to_numpy()))
                yield pd.DataFrame({id_col: part[id_col], "dim": dim, "code": list(codes)})

    codes = vectors.where(vx.is_usable_vector(col)).select(id_col, col).mapInPandas(
        encode, f"{id_col} long, dim int, code array<long>")
    codes.repartitionByRange("dim", id_col).sortWithinPartitions("dim").write.mode("errorifexists").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def short_list(codes: DataFrame, query: np.ndarray, k: int, share: float = SHORT_LIST, id_col: str = "vec_id") -> DataFrame:
    """Ids of the ``share`` of vectors (at least ``k`` + 1) whose codes differ least from the query's."""
    own = sign_codes(query[None, :])[0]
    apart = sum((F.bit_count(F.col("code")[i].bitwiseXOR(F.lit(int(part)))) for i, part in enumerate(own)), F.lit(0))
    near = codes.where(F.col("dim") == len(query)).select(id_col, apart.alias("apart"))
    # At most one row for each possible number of differing bits.
    counts = sorted((r["apart"], r["count"]) for r in near.groupBy("apart").count().collect())
    wanted, found, cut = max(share * sum(n for _, n in counts), k + 1), 0, -1
    for bits, n in counts:
        if found < wanted:
            found, cut = found + n, bits
    return near.where(F.col("apart") <= cut).select(id_col)


def approx_top_k(
    vectors: DataFrame, query_id: int, codes: DataFrame, k: int = 10,
    id_col: str = "vec_id", col: str = "embedding",
) -> DataFrame:
    """Like ``exact_top_k`` but scoring only the vectors on the query's short list."""
    row = vectors.where((F.col(id_col) == query_id) & vx.is_usable_vector(col)).select(col).first()
    if row is None:
        return _ranked(vectors.select(id_col, F.lit(None).cast("double").alias("cosine_similarity")).limit(0), k, id_col)
    candidates = short_list(codes, np.array(row[0]), k, id_col=id_col)
    stored = vectors.where(F.col(id_col) != query_id).join(candidates, id_col, "left_semi")
    q = vectors.where(F.col(id_col) == query_id).select(col).scalar()
    return _ranked(_score(stored, q, id_col, col), k, id_col)


# Reference SQL over a view named embeddings: exact top 10 for the smallest vec_id.
DENSE_VECTOR_TOP_K_SQL = """
WITH q AS (SELECT embedding AS qv FROM embeddings WHERE vec_id = (SELECT min(vec_id) FROM embeddings)),
ok AS (SELECT e.vec_id, e.embedding, q.qv FROM embeddings e, q
       WHERE e.vec_id <> (SELECT min(vec_id) FROM embeddings)
         AND e.embedding IS NOT NULL AND q.qv IS NOT NULL
         AND len(e.embedding) = len(q.qv)
         AND list_bool_and(list_transform(e.embedding, lambda x: x IS NOT NULL))
         AND list_bool_and(list_transform(q.qv, lambda x: x IS NOT NULL))),
s AS (SELECT vec_id,
        list_sum(list_transform(list_zip(embedding, qv), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS d,
        sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS n1,
        sqrt(list_sum(list_transform(qv, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS n2
      FROM ok),
c AS (SELECT vec_id, round(d / (n1 * n2), 6) AS sim FROM s WHERE n1 > 0 AND n2 > 0)
SELECT CAST(rank AS INTEGER) AS rank, vec_id, sim AS cosine_similarity, 1 - sim AS cosine_distance FROM (
  SELECT *, row_number() OVER (ORDER BY sim DESC, vec_id) AS rank FROM c) WHERE rank <= 10
"""
