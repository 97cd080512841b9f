"""Record-at-a-time transforms of a keyed stream, as column expressions.

Each takes a function from ``Column`` to ``Column``, so Catalyst sees the
whole expression; a caller may pass a ``pandas_udf`` where no built-in
function fits.  None of them moves rows between tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnFn = Callable[[Column], Column]


def map_values(df: DataFrame, fn: ColumnFn) -> DataFrame:
    """New value from the old one; the key (and so the partitioning) is unchanged."""
    return df.withColumn("value", fn(F.col("value")))


def update_field(df: DataFrame, path: str, fn: ColumnFn) -> DataFrame:
    """Rewrite one (possibly nested) field of a struct value and keep the rest."""
    current = F.col(f"value.{path}")
    return df.withColumn("value", F.col("value").withField(path, fn(current)))


def map_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """New key and value computed from the same source record."""
    return df.withColumns({"key": key, "value": value})


def key_by_value(df: DataFrame) -> DataFrame:
    """The value becomes the key as well (an operation record re-keyed by its user)."""
    return df.withColumn("key", F.col("value"))


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Records for which ``predicate`` is true."""
    return df.where(F.coalesce(predicate, F.lit(False)))
