"""Error ranges of several models on the same test ratings, by resampling.

Drawing n of n ratings with replacement takes each rating about Poisson(1) times. So
every rating draws its own number of copies for each resample, from a hash of its
user and item: one pass over the ratings, no rating moves, and all models share the
same resamples. Squared errors are summed as whole billionths, which makes the sums,
and so the ranges, independent of the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 1000
SEED = 1234
RANGE = (2.5, 97.5)
_UNIT = 1e9
_ROWS = 256
# A rating drawn more than 15 times in one resample is rarer than one in a trillion.
_SHARES = np.cumsum([exp(-1) / factorial(n) for n in range(16)])


def copies(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key (a 64-bit hash) is drawn in each resample."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = (mixed ^ (mixed >> np.uint64(31))) / 2.0**64
    return np.searchsorted(_SHARES, uniform).astype(np.int64)


def resampled_errors(errors: DataFrame, models: int, resamples: int = RESAMPLES, seed: int = SEED) -> np.ndarray:
    """The rmse of each model (column) in each resample (row).

    ``errors`` has user, item and squared, the squared errors of ``models`` models.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((resamples, models + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                some = batch.iloc[start : start + _ROWS]
                units = np.rint(np.stack(some["squared"].to_numpy()) * _UNIT).astype(np.int64)
                drawn = copies(some["pair"].to_numpy().view(np.uint64), resamples)
                total += drawn.T @ np.column_stack([np.ones(len(some), np.int64), units])
        yield pd.DataFrame({"resample": np.arange(resamples), "sums": list(total)})

    keyed = errors.select(F.xxhash64("user", "item", F.lit(seed)).alias("pair"), "squared")
    parts = keyed.mapInPandas(sums, "resample int, sums array<long>")
    # One row of a few sums for each resample, whatever the number of ratings.
    totals = parts.groupBy("resample").agg(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(models + 1)])
    found = totals.orderBy("resample").drop("resample").toPandas().to_numpy(float)
    found = found[found[:, 0] > 0]
    return np.sqrt(found[:, 1:] / _UNIT / found[:, :1])


def error_ranges(resampled: np.ndarray, chosen: int) -> list[tuple]:
    """low, high, diff_low, diff_high and noise of each model, compared with the ``chosen`` one."""
    low, high = np.percentile(resampled, RANGE, axis=0)
    diff_low, diff_high = np.percentile(resampled - resampled[:, [chosen]], RANGE, axis=0)
    noise = (diff_low <= 0) & (diff_high >= 0)
    return [tuple(x.item() for x in row) for row in zip(low, high, diff_low, diff_high, noise)]
