"""Seeded sampling and train/test splits that do not depend on partitioning.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so the same seed
gives different rows when the input is partitioned differently. Here each draw
is a hash of the row's content and the seed, so it is the same on every run,
cluster size and partitioning, and needs no shuffle beyond what is stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def _uniform(*cols: Column) -> Column:
    """A value in [0, 1) from a 64-bit hash of ``cols``."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_UNIT)


def md5_uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1): the first 32 bits of md5(seed, cols...) over 2^32.

    Slower than xxhash64 but reproducible in other SQL engines, which makes
    the draw checkable from outside Spark.
    """
    key = F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# Copies of one distinct row handled by one generated row; a heavily repeated
# row is cut into chunks of this many copies that are spread over the cluster.
COPIES_PER_CHUNK = 100_000


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Identical rows are told apart by a copy number, so each copy is drawn on
    its own: the rows are grouped by their full content (partially aggregated
    before the shuffle, so heavy repeats collapse early), and each copy is kept
    when the hash of (seed, row, copy number) falls below ``fraction``. A row
    repeated very many times is expanded chunk by chunk on many tasks, never
    in one.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunk = F.lit(COPIES_PER_CHUNK).cast("long")
    light = grouped.where(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    )
    n_chunks = F.floor((F.col("_copies") - 1) / chunk).cast("long")
    chunks = grouped.where(F.col("_copies") > chunk).select(
        *cols, "_copies", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)).alias("_chunk")
    )
    # Only the chunks of heavily repeated rows move, each to its own task.
    spread = chunks.repartition("_chunk", F.xxhash64(*cols))
    heavy = spread.select(
        *cols,
        F.explode(
            F.sequence(F.col("_chunk") * chunk + 1, F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))
        ).alias("_copy"),
    )
    copies = light.unionByName(heavy)
    draw = _uniform(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    return copies.where(draw < F.lit(fraction)).select(*cols)


def sample_by_content(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``bernoulli_sample`` for wide rows: draws are made on two hashes of a row,
    and only the rows that are kept are moved as a whole."""
    hashes = [F.xxhash64(F.lit(i), *df.columns).alias(f"_hash{i}") for i in (1, 2)]
    hashed = df.select("*", *hashes)
    names = ["_hash1", "_hash2"]
    kept = bernoulli_sample(hashed.select(*names), fraction, seed).groupBy(*names).agg(F.count("*").alias("_times"))
    rows = hashed.join(kept, names).dropDuplicates(names)
    return rows.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_times")).alias("_copy")).drop("_copy")


def split_by_pair(
    ratings: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 1234,
    user_col: str = "user",
    item_col: str = "item",
) -> DataFrame:
    """Add ``side`` = 'test' or 'train', drawn once per (user, item) pair."""
    u = md5_uniform(seed, user_col, item_col)
    return ratings.withColumn("side", F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def split_train_test(
    ratings: DataFrame, test_fraction: float = 0.2, seed: int = 1234
) -> tuple[DataFrame, DataFrame]:
    """(train, test) sides of ``split_by_pair``."""
    sided = split_by_pair(ratings, test_fraction, seed)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )
