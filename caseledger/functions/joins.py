"""Joins whose small side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold, about 30 MB.
MOST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``df``, to be broadcast if it has ``most_rows`` at most, which is counted now; otherwise both sides of a
    join are shuffled. For sides of a few rows that Spark can't size when planning, such as the result of an
    aggregation over a large table."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
