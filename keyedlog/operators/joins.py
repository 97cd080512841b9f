"""Joins with small tables: broadcast after checking the size, shuffle beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a side is broadcast (a few tens of MB for the narrow
# tables used here: positions, slice counts and partition lists).
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check runs the (small) side once; a larger side is left to a shuffle
    join.  Without the mark, adaptive execution would only switch to a
    broadcast after the large side had been shuffled.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
