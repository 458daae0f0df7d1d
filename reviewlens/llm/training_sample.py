"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """crc32 of the doc_id's decimal text, modulo ``divisor``; null ids give null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def labelled_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, drawn by doc_id; all of them if there are fewer.

    Draws only by hash, so the same rows give the same sample in any order.
    """
    share = max_rows / max(rows.count(), 1)
    draws = [F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) for seed in (5, 6)]
    return rows.filter(draws[0] + draws[1] / 1_000_000 < share * 1_000_000)


def with_labels(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """text and label (int) of a bounded sample of the labelled documents.

    Null labels are left out. The sampled labels are few by construction and are
    broadcast, so the texts are read once and not shuffled.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    chosen = labelled_sample(known.select("doc_id", F.col(label).alias("label")), max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
