"""Streams turned into tables: the latest value per key, filters and upserts.

A table keeps, per key, the record that comes last in an explicit order
(arrival order is ``timestamp, partition, offset``).  A record with a null
value deletes its key; records with a null key are ignored.  The latest record
is found with one grouped ``max`` over a struct that starts with the order
columns, which Spark computes in two phases (partial per task, then final), so
a hot key is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["timestamp", "partition", "offset"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The last row per key in ``order`` (largest last), with ``values`` and ``order`` columns.

    Deletes are not applied here: the caller decides what a null value means.
    Order columns must be non-null and unique per key for a deterministic winner.
    """
    keys, order, values = list(keys), list(order), list(values)
    carried = [c for c in values if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + carried])


def to_table(records: DataFrame, key: str = "key", value_cols: Sequence[str] = ("value",),
             order: Sequence[str] = ARRIVAL, delete_when: Column | None = None) -> DataFrame:
    """Snapshot of a keyed stream: last record per key wins; a null value deletes.

    Null keys are dropped before grouping.  The delete test runs after the
    aggregate, so a delete removes earlier values of its key.  ``delete_when``
    overrides the default test (``value`` is null).
    """
    value_cols = list(value_cols)
    latest = latest_per_key(records.where(F.col(key).isNotNull()), [key], order, value_cols)
    deleted = delete_when if delete_when is not None else F.col(value_cols[0]).isNull()
    return latest.where(~deleted)


def filter_table(snapshot: DataFrame, predicate: Column) -> DataFrame:
    """Rows of a latest-value table whose latest record passes ``predicate``.

    Applied after the latest record is chosen, a failing update removes the key
    instead of letting an older passing record survive.
    """
    return snapshot.where(F.coalesce(predicate, F.lit(False)))


def changelog_filter(changes: DataFrame, predicate: Column, value_cols: Sequence[str]) -> DataFrame:
    """Changelog form of ``filter_table``: a failing update becomes a delete (null values)."""
    cols = [F.when(predicate, F.col(c)).alias(c) if c in value_cols else F.col(c)
            for c in changes.columns]
    return changes.select(*cols)


def upsert(snapshot: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``snapshot`` by key, keeping the row that is later in ``order``.

    Both inputs have the same columns.  The union is reduced with the same
    two-phase max as ``latest_per_key``.
    """
    keys, order = list(keys), list(order)
    values = [c for c in snapshot.columns if c not in keys]
    merged = snapshot.unionByName(batch.select(*snapshot.columns))
    return latest_per_key(merged, keys, order, values).select(*snapshot.columns)
