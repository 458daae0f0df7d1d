"""Size checks that decide when a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise return it
    unchanged so the planner (and AQE at run time) picks a shuffle join."""
    return F.broadcast(df) if at_most_rows(df, max_rows) else df
