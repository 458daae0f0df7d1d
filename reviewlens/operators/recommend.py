"""Collaborative filtering on star ratings with MLlib ALS.

Ratings are ``item, user, rating`` with string ids. ALS needs dense 32-bit
ids, so ``index_ids`` numbers users and items 0.. by rating count (most
frequent first, ties by id) without collecting the labels on the driver: the
count table is range-partitioned on the sort key, each partition numbers its
own rows, and a per-partition size table gives the offsets. The id tables are
stored with the model and every lookup is a join.

Defaults: explicit feedback, rank 10,
``regParam`` 0.005, 20 iterations, unclipped predictions, already-rated items
allowed in recommendations. Seeds are explicit so fits repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.als_iterations import continued_models
from reviewlens.operators.best_items import best_items
from reviewlens.storage import checkpoint_root, job_folder


DEFAULT_RANK = 10
DEFAULT_REG = 0.005
DEFAULT_MAX_ITER = 20
DEFAULT_SEED = 42

# Id tables with at most this many rows are broadcast to the joins that decode
# or encode ids; larger ones are shuffled (AQE splits a hot key).
MAX_BROADCAST_IDS = 2_000_000


def _dense_index(counts: DataFrame, id_col: str, partitions: int | None) -> DataFrame:
    """Number ``counts`` (id_col, n) from 0 by n desc, id asc: id_col, idx, n."""
    order = [F.desc("n"), F.asc(id_col)]
    spark = counts.sparkSession
    checkpoint_root(spark)
    # Range partitions hold consecutive stretches of the order (AQE may merge
    # neighbours, which keeps that true), so numbering each partition and
    # adding the sizes of the ones before it gives global indices.
    by_range = counts.repartitionByRange(partitions, *order) if partitions else counts.repartitionByRange(*order)
    ranged = by_range.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        id_col, (F.col("_offset") + F.col("_local") - 1).cast("int").alias("idx"), "n"
    )


def index_ids(
    ratings: DataFrame, user_col: str = "user", item_col: str = "item", partitions: int | None = None
) -> DataFrame:
    """kind ('user' or 'item'), id, idx, n: dense indices, most frequent first."""
    users = ratings.groupBy(F.col(user_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    items = ratings.groupBy(F.col(item_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return _dense_index(users, "id", partitions).select(F.lit("user").alias("kind"), "*").unionByName(
        _dense_index(items, "id", partitions).select(F.lit("item").alias("kind"), "*")
    )


def id_tables(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users: user, user_idx) and (items: item, item_idx), each marked for
    broadcast when its row count, checked once, is at most MAX_BROADCAST_IDS."""
    counts = {r["kind"]: r["c"] for r in ids.groupBy("kind").agg(F.count(F.lit(1)).alias("c")).collect()}
    users = ids.where(F.col("kind") == "user").select(F.col("id").alias("user"), F.col("idx").alias("user_idx"))
    items = ids.where(F.col("kind") == "item").select(F.col("id").alias("item"), F.col("idx").alias("item_idx"))
    if counts.get("user", 0) <= MAX_BROADCAST_IDS:
        users = F.broadcast(users)
    if counts.get("item", 0) <= MAX_BROADCAST_IDS:
        items = F.broadcast(items)
    return users, items


@dataclass
class Recommender:
    """A fitted ALS model with the id tables that map its indices to ids."""

    model: ALSModel
    ids: DataFrame  # kind, id, idx, n
    _tables: tuple[DataFrame, DataFrame] | None = None

    def tables(self) -> tuple[DataFrame, DataFrame]:
        if self._tables is None:
            self._tables = id_tables(self.ids)
        return self._tables

    def users(self) -> DataFrame:
        return self.tables()[0]

    def items(self) -> DataFrame:
        return self.tables()[1]


def encode(ratings: DataFrame, ids: DataFrame, tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add user_idx and item_idx to ratings (rows with an unknown id drop)."""
    users, items = tables or id_tables(ids)
    return ratings.join(users, "user").join(items, "item")


def als_estimator(
    max_iter: int = DEFAULT_MAX_ITER,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    blocks: int | None = None,
) -> ALS:
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=False,
        implicitPrefs=False,
        seed=seed,
        checkpointInterval=10,
    )
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als


# Blocks of users and of items. Starting factors depend on it, so it is a setting
# of the model and does not follow the data or the cluster; large tables want more.
DEFAULT_BLOCKS = 10
# Items of one block in similar_items; each block meets blocks of four times as many.
SIMILARITY_BLOCK = 32_768
# Rows on either side of one small product of matrices.
PRODUCT_TILE = 512


def fit(
    ratings: DataFrame,
    ids: DataFrame | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    blocks: int = DEFAULT_BLOCKS,
) -> Recommender:
    """Fit ALS on ``ratings`` (item, user, rating); index ids first if not given."""
    if ids is None:
        ids = index_ids(ratings)
    encoded = encode(ratings, ids).select("user_idx", "item_idx", "rating")
    model = als_estimator(max_iter, rank, reg, seed, blocks).fit(encoded)
    return Recommender(model, ids)


def sweep_iterations(
    train: DataFrame,
    test: DataFrame,
    ids: DataFrame,
    iterations,
    rank: int = DEFAULT_RANK,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
    blocks: int = DEFAULT_BLOCKS,
    errors_folder: str | None = None,
) -> list[tuple[int, float | None, int]]:
    """(max_iter, rmse, n_scored) of the ALS model of each iteration count.

    Both sides are encoded once and persisted. The model with the fewest iterations is
    fitted and then continued, which gives the same models as a fit for each count (see
    ``als_iterations``). They are scored a few at once, from driver threads.
    Only one (rmse, count) pair per model comes back to the driver. With
    ``errors_folder``, each model's squared errors are written there (user_idx,
    item_idx, squared) under its ``max_iter``.
    """
    from concurrent.futures import ThreadPoolExecutor

    wanted = list(iterations)
    if not wanted:
        return []
    tables = id_tables(ids)
    train_enc = encode(train, ids, tables).select("user_idx", "item_idx", "rating").persist()
    test_enc = encode(test, ids, tables).select("user_idx", "item_idx", "rating").persist()

    def score(fitted: tuple[int, DataFrame, DataFrame]) -> tuple[int, float | None, int]:
        n, users, items = fitted
        scored = score_pairs(test_enc, users, items)
        if errors_folder:
            error = F.col("prediction").cast("double") - F.col("rating")
            scored.select("user_idx", "item_idx", (error * error).alias("squared")).write.parquet(
                f"{errors_folder}/max_iter={n}")
        r = rmse(scored).first()
        return n, r["rmse"], r["n_scored"]

    try:
        model = als_estimator(min(wanted), rank, reg, seed, blocks).fit(train_enc)
        models = continued_models(
            model, train_enc, min(wanted), max(wanted), reg, blocks, job_folder(train.sparkSession, "als_iterations"))
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = {r[0]: r for r in pool.map(score, (m for m in models if m[0] in wanted))}
        return [scores[n] for n in wanted]
    finally:
        train_enc.unpersist()
        test_enc.unpersist()


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs`` (user_idx, item_idx, ...) with ``prediction``; those without factors (id, features) drop."""
    users = users.select(F.col("id").alias("user_idx"), F.col("features").alias("u"))
    items = items.select(F.col("id").alias("item_idx"), F.col("features").alias("i"))
    product = F.aggregate(F.zip_with("u", "i", lambda x, y: x * y), F.lit(0.0).cast("float"), lambda a, x: a + x)
    return pairs.join(users, "user_idx").join(items, "item_idx").withColumn("prediction", product).drop("u", "i")


def predict(rec: Recommender, ratings: DataFrame) -> DataFrame:
    """user, item, rating, prediction for rows whose user and item the model knows."""
    encoded = encode(ratings, rec.ids, rec.tables())
    scored = rec.model.transform(encoded)
    return scored.select("user", "item", "rating", F.col("prediction").cast("float").alias("prediction"))


def rmse(predictions: DataFrame) -> DataFrame:
    """One row: rmse (null when nothing was scored) and n_scored."""
    err = F.col("prediction").cast("double") - F.col("rating")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    )


def factors(rec: Recommender) -> DataFrame:
    """kind, id, factors for every user and item of the model."""
    ids = rec.ids.select("kind", F.col("id").alias("label"), F.col("idx").alias("id"))
    users = rec.model.userFactors.join(ids.where(F.col("kind") == "user"), "id")
    items = rec.model.itemFactors.join(ids.where(F.col("kind") == "item"), "id")
    return users.unionByName(items).select(
        "kind", F.col("label").alias("id"), F.col("features").alias("factors")
    )


def flatten_recommendations(rec: Recommender, nested: DataFrame) -> DataFrame:
    """Flatten (user_idx, recommendations) to user, rank, item, rating.

    One row per recommended item, ``rank`` from its position in the list; the
    indices are decoded back to id strings by joins with the id tables.
    """
    flat = nested.select(
        "user_idx", F.posexplode("recommendations").alias("pos", "r")
    ).select(
        "user_idx",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.item_idx").alias("item_idx"),
        F.col("r.rating").alias("rating"),
    )
    return flat.join(rec.users(), "user_idx").join(rec.items(), "item_idx").select(
        "user", "rank", "item", "rating"
    )


def similar_items(rec: Recommender, k: int = 10) -> DataFrame:
    """item, rank, similar_item, similarity: the k items whose factors have the highest cosine.

    Every item is compared with every other. Items are dealt to blocks, and each pair of
    blocks is one task that keeps k rows an item. Items whose factors are all zero take no part.
    """
    named = rec.model.itemFactors.join(rec.items(), F.col("id") == F.col("item_idx"))
    items = named.where(F.exists("features", lambda x: x != 0)).select("item", "features").checkpoint()
    n_items = items.count()

    def block(rows: int, seed: int) -> tuple[Column, Column]:
        """The block of an item among blocks of ``rows`` items, and all such blocks."""
        count = max(1, -(-n_items // rows))
        own = F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(count)).cast("int")
        return own, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    own, every = block(SIMILARITY_BLOCK, 0)
    other, every_other = block(4 * SIMILARITY_BLOCK, 1)
    left = items.select("*", own.alias("block"), every_other.alias("other"))
    right = items.select("*", other.alias("other"), every.alias("block"))

    def nearest(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"item": [], "similar_item": [], "similarity": []})
        b = b.sort_values("item", ignore_index=True)
        x, y = (np.stack(t["features"].to_numpy()).astype(np.float64) for t in (a, b))
        x, y = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
        # One more than wanted, as an item finds itself.
        places, scores = highest_products(x, y, k + 1)
        names, found = a["item"].to_numpy(), b["item"].to_numpy()[places]
        others = (scores > -np.inf) & (found != names[:, None])
        rows, columns = np.nonzero(others & (others.cumsum(axis=1) <= k))
        return pd.DataFrame({
            "item": names[rows], "similar_item": found[rows, columns], "similarity": scores[rows, columns]})

    pairs = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInPandas(
        nearest, "item string, similar_item string, similarity double")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar_item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item", "rank", "similar_item", "similarity")


def highest_products(x: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the k rows of ``y`` with the highest dot products: positions and products.

    Best first, equal products by position; missing ones have position 0 and product -inf.
    Products are taken in small tiles, and only those above a row's k-th best so far are sorted.
    """
    places, scores = np.zeros((len(x), k), np.int64), np.full((len(x), k), -np.inf)
    for start in range(0, len(x), PRODUCT_TILE):
        best, at = scores[start : start + PRODUCT_TILE], places[start : start + PRODUCT_TILE]
        for first in range(0, len(y), PRODUCT_TILE):
            found = x[start : start + PRODUCT_TILE] @ y[first : first + PRODUCT_TILE].T
            if first == 0 and found.shape[1] > k:
                rows, columns = np.nonzero(found >= np.partition(found, -k, axis=1)[:, [-k]])
            else:
                rows, columns = np.nonzero(found > best[:, -1:])
            changed = np.unique(rows)
            row = np.concatenate([np.repeat(changed, k), rows])
            score = np.concatenate([best[changed].ravel(), found[rows, columns]])
            place = np.concatenate([at[changed].ravel(), columns + first])
            order = np.lexsort((place, -score, row))
            row = row[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            kept = rank < k
            best[row[kept], rank[kept]] = score[order][kept]
            at[row[kept], rank[kept]] = place[order][kept]
    return places, scores


def recommend_unseen(rec: Recommender, seen: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """user, rank, item, prediction: each user's k best items that are not in ``seen`` (user, item).

    A user with n seen items needs at most n + k predictions. Users are served in
    groups by the size of n, so one heavy user does not lengthen all lists.
    """
    counts = seen.join(users, "user", "left_semi").groupBy("user").agg(F.count("*").alias("n"))
    sized = counts.select("user", F.ceil(F.log2("n")).cast("int").alias("size")).checkpoint()
    lists = None
    for row in sized.select("size").distinct().orderBy("size").collect():
        group = sized.where(F.col("size") == row["size"]).select("user")
        found = recommend_users(rec, group, k + 2 ** row["size"])
        lists = found if lists is None else lists.union(found)
    if lists is None:
        return seen.limit(0).select("user", F.lit(0).alias("rank"), "item", F.lit(0.0).cast("float").alias("prediction"))
    order = Window.partitionBy("user").orderBy("rank")
    new = lists.join(seen.select("user", "item"), ["user", "item"], "left_anti")
    new = new.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return new.select("user", F.col("place").alias("rank"), "item", F.col("rating").alias("prediction"))


def recommend_all(rec: Recommender, k: int = 10) -> DataFrame:
    """user, rank, item, rating: the k highest predictions of every user.

    Users are scored against the items with the longest factors first, and only as
    far as a better item is possible (see ``best_items``).
    """
    lists = best_items(rec.model.userFactors, rec.model.itemFactors, k)
    return flatten_recommendations(rec, lists.withColumnRenamed("id", "user_idx"))


def recommend_users(rec: Recommender, users: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations for the users listed in ``users`` (column ``user``) only."""
    wanted = users.select("user").distinct().join(rec.users(), "user").select("user_idx")
    return flatten_recommendations(rec, rec.model.recommendForUserSubset(wanted, k))


def save(rec: Recommender, path: str) -> None:
    """Write the ALS model and its id tables under ``path``."""
    rec.model.write().save(f"{path}/als")
    rec.ids.write.mode("errorifexists").parquet(f"{path}/ids")


def load(spark: SparkSession, path: str) -> Recommender:
    return Recommender(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/ids"))


def serve_requests(rec: Recommender, requests: DataFrame, k: int = 10) -> DataFrame:
    """request_id, status, rank, item, rating for a table of requests.

    The id is trimmed of surrounding whitespace and matched exactly. Status is
    'missing_user' (null or empty), 'unknown_user' (not in the model) or 'ok';
    ok requests get their user's k rows, the others one row of nulls.
    """
    ws = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"
    asked = requests.select("request_id", F.regexp_replace("reviewerID", ws, "").alias("user"))
    known = rec.users().select("user").withColumn("known", F.lit(True))
    flagged = asked.join(known, "user", "left").withColumn(
        "status",
        F.when(F.col("user").isNull() | (F.col("user") == ""), "missing_user")
        .when(F.col("known").isNull(), "unknown_user")
        .otherwise("ok"),
    )
    ok_users = flagged.where(F.col("status") == "ok").select("user").distinct()
    recs = recommend_users(rec, ok_users, k)
    served = flagged.join(recs, "user", "left")
    return served.select(
        "request_id", "status",
        F.when(F.col("status") == "ok", F.col("rank")).alias("rank"),
        F.when(F.col("status") == "ok", F.col("item")).alias("item"),
        F.when(F.col("status") == "ok", F.col("rating")).alias("rating"),
    )


def five_core(
    ratings: DataFrame, k: int = 5, user_col: str = "user", item_col: str = "item"
) -> tuple[DataFrame, int]:
    """The largest subset of ratings where every user and item has >= k ratings.

    Each round counts ratings per user and per item (partial aggregation, so a
    hot item costs one partial row per task) and drops the under-threshold
    ones with semi-joins. The surviving table is checkpointed every round, so
    lineage stays short and a lost executor costs one round. Returns the
    result and the number of rounds that removed ratings before the fixed point.
    """
    checkpoint_root(ratings.sparkSession)
    current = ratings.checkpoint(eager=True)
    size = current.count()
    rounds = 0
    while True:
        good_users = current.groupBy(user_col).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= k)
        good_items = current.groupBy(item_col).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= k)
        nxt = (
            current.join(good_users.select(user_col), user_col, "left_semi")
            .join(good_items.select(item_col), item_col, "left_semi")
            .select(*ratings.columns)
            .checkpoint(eager=True)
        )
        new_size = nxt.count()
        if new_size == size:
            return current, rounds
        rounds += 1
        current, size = nxt, new_size
