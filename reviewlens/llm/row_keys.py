"""Naming a row by its doc_id and a hash of its text.

Decisions about documents travel as these two values, so that texts are not
carried along and rows with a null or repeated doc_id are still told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sizing import bounded_broadcast

MAX_BROADCAST_KEYS = 200_000


def row_key() -> list[Column]:
    """The doc_id and text_key columns of a table with doc_id and text."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_key")]


def rows_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``keys`` (doc_id, text_key), with all their columns.

    Up to a fixed number of keys are broadcast; more are joined by a shuffle.
    """
    return docs.join(*_same(docs, keys), "left_semi")


def rows_not_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` not named in ``keys`` (doc_id, text_key), with all their columns."""
    return docs.join(*_same(docs, keys), "left_anti")


def _same(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    named = keys.select(F.col("doc_id").alias("key_doc_id"), F.col("text_key").alias("key_text_key"))
    named = bounded_broadcast(named, MAX_BROADCAST_KEYS)
    same_text = F.xxhash64(docs["text"]) == named["key_text_key"]
    return named, docs["doc_id"].eqNullSafe(named["key_doc_id"]) & same_text
