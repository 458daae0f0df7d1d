"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "product_reviews", "review_json_lines", "rating_lines", "search_questions",
    "recommend_requests", "embeddings",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> None:
    """Spark's rows equal DuckDB's as multisets (floats rounded to ``digits``)."""
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(duck_rows(con, sql), digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
