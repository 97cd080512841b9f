"""Windowed counts per user and the late-data rule of a windowed count.

Operation records carry the operation in ``key`` and the user in ``value``.
Counting re-keys each record by its user, groups by user and an epoch-aligned
tumbling window on the record timestamp, and counts.  The aggregate combines
partially on the map side, so a user who holds a large share of all records
is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.operators.ordered import running_max_by_offset
from keyedlog.sources.logs import distinct_records

DEFAULT_SIZE = "20 seconds"
DEFAULT_THRESHOLD = 200
# Default lateness allowance of a windowed count: one day minus the window size.
DEFAULT_GRACE_SECONDS = 86_400 - 20


def interval_seconds(size: str) -> int:
    """Seconds in a duration such as '20 seconds', '1 hour' or '1 day'."""
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * factor)


def key_by_value(df: DataFrame) -> DataFrame:
    """Re-key operation records by user: the user (value) becomes the key."""
    return df.withColumn("key", F.col("value"))


def group_by_key(df: DataFrame, *extra: Column | str):
    """Group records by key; records with a null key are dropped first."""
    return df.where(F.col("key").isNotNull()).groupBy("key", *extra)


def window_bounds(ts: Column, size: str) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window that holds ``ts``."""
    w = F.window(ts, size)
    return w.start, w.end


def windowed_count(df: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Records per (key, window) for every non-empty window.

    Returns ``user, window_start, window_end, operations``.  Works on batch and
    streaming input.
    """
    w = F.window("timestamp", size)
    counted = group_by_key(df, w.alias("w")).agg(F.count(F.lit(1)).alias("operations"))
    return counted.select(F.col("key").alias("user"), F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "operations")


def above_threshold(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Keep counts strictly greater than ``threshold`` (a HAVING after the count)."""
    return counts.where(F.col("operations") > F.lit(int(threshold)))


def user_windows(records: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Windowed counts over operation records, redeliveries counted once."""
    needed = records.select("value", "topic", "partition", "offset", "timestamp")
    return windowed_count(key_by_value(distinct_records(needed)), size)


def heavy_users(records: DataFrame, size: str = DEFAULT_SIZE,
                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` operations in one tumbling window."""
    return above_threshold(user_windows(records, size), threshold)


def with_stream_time(records: DataFrame) -> DataFrame:
    """Add ``stream_time``: the greatest timestamp so far in the record's partition.

    Records are taken in offset order within (topic, partition); every record
    counts toward stream time, whatever its user.
    """
    return running_max_by_offset(records, ["topic", "partition"], "timestamp", "stream_time")


def late_flags(records: DataFrame, size: str = DEFAULT_SIZE,
               grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Distinct records with ``window_end``, ``stream_time`` and ``late``.

    A record is late when its window closed at least ``grace_seconds`` before
    the stream time of its partition: ``window_end <= stream_time - grace``.
    """
    needed = records.select("value", "topic", "partition", "offset", "timestamp")
    timed = with_stream_time(distinct_records(needed))
    _, end = window_bounds(F.col("timestamp"), size)
    timed = timed.withColumn("window_end", end)
    late = F.col("window_end") <= F.col("stream_time") - F.make_dt_interval(
        secs=F.lit(int(grace_seconds)))
    return timed.withColumn("late", late)


def late_operations(records: DataFrame, size: str = DEFAULT_SIZE,
                    grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Records with a user that the late-data rule drops, with the times that decide it."""
    flagged = late_flags(records, size, grace_seconds)
    return flagged.where(F.col("late") & F.col("value").isNotNull()).select(
        "partition", "offset", F.col("value").alias("user"), "timestamp", "window_end",
        "stream_time")


def heavy_users_exact_late(records: DataFrame, size: str = DEFAULT_SIZE,
                           threshold: int = DEFAULT_THRESHOLD,
                           grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Heavy users counting only records the per-partition late rule keeps."""
    kept = late_flags(records, size, grace_seconds).where(~F.col("late"))
    kept = kept.select("value", "topic", "partition", "offset", "timestamp")
    return above_threshold(windowed_count(key_by_value(kept), size), threshold)


def tumbling_window(df: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window of each record."""
    start, end = window_bounds(F.col("timestamp"), size)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def drop_late(records: DataFrame, size: str = DEFAULT_SIZE,
              grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Distinct records without those the per-partition late rule drops."""
    flagged = late_flags(records, size, grace_seconds)
    return flagged.where(~F.col("late")).drop("late", "window_end", "stream_time")
