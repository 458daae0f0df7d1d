"""Models for several numbers of ALS iterations from one fit that goes on.

An iteration solves every item's factors from the users' and then every user's from
the items'. Nothing else carries over, so the model of n + 1 iterations is that of n
with one more. MLlib fits the first model; each later one takes the steps in between
instead of starting again.

Ratings stay in blocks of users and in blocks of items. Only factors move: those of a
user go to each block with an item that the user rated, and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Normal equations built and ratings added to them at a time, which bounds their memory.
_EQUATIONS, _RATINGS = 8_192, 32_768
_STEP = "id int, features array<float>, blocks array<int>"


def solve_factors(
    owner: np.ndarray, other: np.ndarray, rating: np.ndarray, factors: np.ndarray, reg: float
) -> np.ndarray:
    """Least-squares factors of owners 0, 1, ... whose ratings follow each other in ``owner``.

    ``other`` are rows of ``factors``. The regularisation counts once for each rating.
    """
    rank = factors.shape[1]
    counts = np.bincount(owner)
    ends = np.cumsum(counts)
    solved = np.empty((len(counts), rank), np.float32)
    for low in range(0, len(counts), _EQUATIONS):
        high = min(low + _EQUATIONS, len(counts))
        left = counts[low:high, None, None] * reg * np.eye(rank)
        right = np.zeros((high - low, rank))
        for start in range(ends[low] - counts[low], ends[high - 1], _RATINGS):
            part = slice(start, min(start + _RATINGS, ends[high - 1]))
            x, at = factors[other[part]].astype(np.float64), owner[part] - low
            first = np.flatnonzero(np.diff(at, prepend=-1))
            left[at[first]] += np.add.reduceat(x[:, :, None] * x[:, None, :], first)
            right[at[first]] += np.add.reduceat(x * rating[part, None], first)
        solved[low:high] = np.linalg.solve(left, right[:, :, None])[:, :, 0]
    return solved


def _half_step(ratings: DataFrame, factors: DataFrame, reg: float, blocks: int) -> DataFrame:
    """Factors of the ids of ``ratings`` (block, id, other, rating), and the blocks that need them.

    ``factors`` are those of the other side, with the blocks they are needed in.
    """

    def solve(rated: pa.Table, sent: pa.Table) -> pa.Table:
        ids, owner = np.unique(rated["id"].to_numpy(), return_inverse=True)
        order = np.argsort(owner, kind="stable")
        owner, other = owner[order], rated["other"].to_numpy()[order]
        known = sent["id"].to_numpy()
        features = sent["features"].combine_chunks().flatten().to_numpy().reshape(len(known), -1)
        by_id = np.argsort(known)
        rows = by_id[np.searchsorted(known, other, sorter=by_id)]
        solved = solve_factors(owner, rows, rated["rating"].to_numpy()[order], features, reg)
        needed = np.unique(owner * blocks + other % blocks)
        starts = np.searchsorted(needed, np.arange(len(ids) + 1) * blocks)
        each = np.arange(len(ids) + 1) * solved.shape[1]
        return pa.table({
            "id": pa.array(ids, pa.int32()),
            "features": pa.ListArray.from_arrays(pa.array(each, pa.int32()), pa.array(solved.ravel())),
            "blocks": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(needed % blocks, pa.int32()))})

    sent = factors.select("id", "features", F.explode("blocks").alias("block"))
    return ratings.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(solve, _STEP)


def continued_models(
    model: ALSModel, ratings: DataFrame, done: int, until: int, reg: float, blocks: int, folder: str
) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    """(iterations, user factors, item factors) of ``model``, fitted with ``done`` iterations, and
    after each further one up to ``until``.

    ``ratings`` (user_idx, item_idx, rating) are those that the model was fitted on. The
    factors (id, features) of every step are written under ``folder``.
    """
    spark = ratings.sparkSession
    yield done, model.userFactors, model.itemFactors
    if until <= done:
        return

    def blocked(own: str, other: str) -> DataFrame:
        # More partitions than blocks, as several blocks may fall into one.
        return ratings.select(
            (F.col(own) % blocks).alias("block"), F.col(own).alias("id"), F.col(other).alias("other"),
            F.col("rating").cast("float").alias("rating"),
        ).repartition(4 * blocks, "block").persist()

    of_users, of_items = blocked("user_idx", "item_idx"), blocked("item_idx", "user_idx")
    try:
        needed = of_users.groupBy("id").agg(F.collect_set(F.col("other") % blocks).alias("blocks"))
        users = model.userFactors.join(needed, "id")
        for n in range(done + 1, until + 1):
            _half_step(of_items, users, reg, blocks).write.parquet(f"{folder}/{n}/items")
            items = spark.read.parquet(f"{folder}/{n}/items")
            _half_step(of_users, items, reg, blocks).write.parquet(f"{folder}/{n}/users")
            users = spark.read.parquet(f"{folder}/{n}/users")
            yield n, users.select("id", "features"), items.select("id", "features")
    finally:
        of_users.unpersist()
        of_items.unpersist()
