"""The items with the highest predictions for many users, without scoring every pair.

A prediction is a dot product, so it is at most the length of the user's factors
times that of the item's. Items are taken from the longest to the shortest, and a
user leaves the search as soon as no later item can reach the user's k-th score.
The lists are exact.

Item factors travel to the tasks in rounds of bounded size; users stay where they
are, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items sent to all tasks at once (about 100 bytes each at rank 10).
ROUND_ITEMS = 1_000_000
# Items scored together, before users are looked at again.
STEP = 256
# Users scored together.
USERS = 4096
# Dot products may exceed the bound by rounding.
SLACK = 1 + 1e-9


class BestItems:
    """The k best items of each of ``users`` (one row of factors each) so far."""

    def __init__(self, users: np.ndarray, k: int):
        self.users, self.k = users, k
        self.lengths = np.linalg.norm(users, axis=1) * SLACK
        self.scores = np.full((len(users), k), -np.inf)
        self.items = np.full((len(users), k), -1, np.int64)
        self.pairs_scored = 0

    def look_at(self, items: np.ndarray, lengths: np.ndarray, names: np.ndarray) -> None:
        """Take in ``items``, sorted by ``lengths`` from the longest, with integer ``names``."""
        for start in range(0, len(items), STEP):
            open_users = np.flatnonzero(self.lengths * lengths[start] >= self.scores[:, -1])
            if not len(open_users):
                return
            step = slice(start, start + STEP)
            found = self.users[open_users] @ items[step].T
            self.pairs_scored += found.size
            scores = np.concatenate([self.scores[open_users], found], axis=1)
            known = np.concatenate(
                [self.items[open_users], np.broadcast_to(names[step], found.shape)], axis=1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
            self.scores[open_users] = np.take_along_axis(scores, order, axis=1)
            self.items[open_users] = np.take_along_axis(known, order, axis=1)


def best_items(users: DataFrame, items: DataFrame, k: int = 10, round_items: int = ROUND_ITEMS) -> DataFrame:
    """id and recommendations (item_idx, rating; best first) of the ``k`` best items of each user.

    ``users`` and ``items`` have id and features; item ids are integers. Of items
    with equal scores the one with longer factors comes first.
    """
    measured = items.select("id", "features", F.sqrt(F.aggregate(
        F.transform("features", lambda x: x.cast("double") * x), F.lit(0.0), lambda a, b: a + b)).alias("length"))
    nothing = F.array()
    lists = users.select("id", "features", nothing.cast("array<long>").alias("items"),
                         nothing.cast("array<double>").alias("scores"))
    rest = measured
    while True:
        part = rest.orderBy(F.desc("length"), "id").limit(round_items).toPandas()
        if part.empty:
            break
        lists = _look_at(lists, part, k)
        if len(part) < round_items:
            break
        last = part.iloc[-1]
        later = (F.col("length") == float(last["length"])) & (F.col("id") > int(last["id"]))
        rest = measured.where((F.col("length") < float(last["length"])) | later)
    named = F.zip_with("items", "scores", lambda item, score: F.struct(
        item.cast("int").alias("item_idx"), score.cast("float").alias("rating")))
    return lists.select("id", named.alias("recommendations"))


def _look_at(lists: DataFrame, part: pd.DataFrame, k: int) -> DataFrame:
    factors = lists.sparkSession.sparkContext.broadcast(
        (np.stack(part["features"].to_numpy()).astype(np.float64), part["length"].to_numpy(), part["id"].to_numpy()))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS):
                some = batch.iloc[start : start + USERS]
                best = BestItems(np.stack(some["features"].to_numpy()).astype(np.float64), k)
                for row, (names, scores) in enumerate(zip(some["items"], some["scores"])):
                    best.items[row, : len(names)], best.scores[row, : len(scores)] = names, scores
                best.look_at(*factors.value)
                full = best.items >= 0
                yield some.assign(
                    items=[names[f] for names, f in zip(best.items, full)],
                    scores=[scores[f] for scores, f in zip(best.scores, full)])

    return lists.mapInPandas(look, lists.schema)
