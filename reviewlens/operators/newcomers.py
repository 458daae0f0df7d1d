"""Recommendations for reviewers whom a fitted model does not know.

The item factors stay as they are. A newcomer's factors are those that fit the
newcomer's own ratings best, with the regularisation of the fit: one small linear
system each. Its sums are grouped by Spark, so one newcomer with very many ratings
costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.best_items import best_items
from reviewlens.operators.recommend import DEFAULT_REG, Recommender


def latest_line_ratings(ratings: DataFrame) -> DataFrame:
    """user, item and rating: of repeated pairs the latest timestamp counts, then the last line."""
    newest = F.max(F.struct("timestamp", "file_name", "line_no", "rating")).alias("newest")
    return ratings.groupBy("user", "item").agg(newest).select("user", "item", "newest.rating")


def fold_in(ratings: DataFrame, items: DataFrame, rank: int, reg: float = DEFAULT_REG) -> DataFrame:
    """user, n_known and features of every user of ``ratings`` (user, item, rating) with a known item.

    ``items`` has item and features of length ``rank``.
    """
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    products = [F.sum(y[i] * y[j]) for i in range(rank) for j in range(i, rank)]
    answers = [F.sum(F.col("rating") * y[i]) for i in range(rank)]
    sums = ratings.join(items, "item").groupBy("user").agg(
        F.count("*").alias("n_known"), F.array(*products).alias("products"), F.array(*answers).alias("answers"))
    rows, columns = np.triu_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                systems = np.zeros((len(batch), rank, rank))
                systems[:, rows, columns] = systems[:, columns, rows] = np.stack(batch["products"].to_numpy())
                systems += reg * batch["n_known"].to_numpy()[:, None, None] * np.eye(rank)
                found = np.linalg.solve(systems, np.stack(batch["answers"].to_numpy())[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user": batch["user"], "n_known": batch["n_known"], "features": list(found)})

    return sums.mapInPandas(solve, "user string, n_known long, features array<double>")


def recommend_newcomers(rec: Recommender, ratings: DataFrame, k: int = 10, reg: float = DEFAULT_REG) -> DataFrame:
    """user, status, n_known, rank, item and rating for users of ``ratings`` whom ``rec`` does not know.

    A newcomer with a known item has status 'ok' and the ``k`` best items, items
    already rated included; any other has one row with status 'no_known_item'.
    """
    new = ratings.join(rec.users().select("user"), "user", "left_anti")
    items = rec.items().join(rec.model.itemFactors, F.col("item_idx") == F.col("id")).select("item", "features")
    factors = fold_in(new, items, rec.model.rank, reg).checkpoint()
    lists = best_items(factors.select(F.col("user").alias("id"), "features"), rec.model.itemFactors, k)
    flat = lists.select(F.col("id").alias("user"), F.posexplode("recommendations").alias("place", "found"))
    named = flat.join(rec.items(), F.col("found.item_idx") == F.col("item_idx")).select(
        "user", (F.col("place") + 1).cast("int").alias("rank"), "item", "found.rating")
    known = new.select("user").distinct().join(factors.select("user", "n_known"), "user", "left")
    status = F.when(F.col("n_known").isNull(), "no_known_item").otherwise("ok")
    return known.join(named, "user", "left").select(
        "user", status.alias("status"), F.coalesce("n_known", F.lit(0)).alias("n_known"), "rank", "item", "rating")
