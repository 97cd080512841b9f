"""Windowed user counts maintained by streaming queries, written as changelogs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedlog.operators import windows
from keyedlog.sources.logs import POSITION, read_table_stream
from keyedlog.streaming.sinks import latest_from_changelog, read_batches, run_available, write_batch

COUNT_KEYS = ["user", "window_start"]


def changelog_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
    return handle


def windowed_count_changelog(spark: SparkSession, location: str, table: str, out: str,
                             checkpoint: str, size: str = windows.DEFAULT_SIZE,
                             grace_seconds: int | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    """Maintain (user, window) counts over a stream; each batch writes the counts it changed.

    Without ``grace_seconds`` every record counts however late, and window
    state is kept for the life of the query.  With it, Spark's watermark
    (greatest event time seen minus the grace) drops records of windows that
    closed and evicts their state.
    """
    stream = read_table_stream(spark, location, table, max_files_per_trigger)
    if grace_seconds is not None:
        stream = stream.withWatermark("timestamp", f"{int(grace_seconds)} seconds")
        # Copies of a position carry the same timestamp, so they meet within the watermark.
        stream = stream.dropDuplicatesWithinWatermark(POSITION)
    else:
        stream = stream.dropDuplicates(POSITION)
    counts = windows.windowed_count(windows.key_by_value(stream), size)
    run_available(counts, changelog_handler(out), checkpoint, output_mode="update")


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts table as of the last batch: per (user, window), its latest emitted count."""
    return latest_from_changelog(read_batches(spark, out), COUNT_KEYS).select(
        "user", "window_start", "window_end", "operations")


# --- exact per-partition late rule -------------------------------------------

PARTIAL_SCHEMA = ("topic string, partition int, user string, window_start timestamp, "
                  "window_end timestamp, operations bigint")
STATE_SCHEMA = ("stream_time long, last_offset long, users array<string>, "
                "starts array<long>, counts array<long>")


def exact_late_counter(size_us: int, grace_us: int):
    """State function per log partition: stream time, late rule and partial counts.

    Records of one partition are taken in offset order; copies of an offset
    already handled are skipped.  Stream time is the greatest timestamp so
    far; a record is late when its window ended at least the grace before it.
    Each call emits the partial counts of the (user, window) pairs it changed
    and evicts windows that no later record of this partition can reach.
    """
    def count(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        topic, part = key
        if state.exists:
            stream_time, last_offset, users, starts, counts = state.get
            partial = {(u, s): c for u, s, c in zip(users, starts, counts)}
        else:
            stream_time, last_offset, partial = None, -1, {}
        frames = [b for b in batches if len(b)]
        if frames:
            pdf = pd.concat(frames).sort_values("offset").drop_duplicates("offset")
            pdf = pdf[pdf["offset"] > last_offset]
        else:
            pdf = pd.DataFrame(columns=["offset", "value", "timestamp"])
        touched = set()
        if len(pdf):
            ts = pdf["timestamp"].values.astype("datetime64[us]").astype(np.int64)
            running = np.maximum.accumulate(ts)
            if stream_time is not None:
                running = np.maximum(running, stream_time)
            start = ts - np.mod(ts, size_us)
            late = start + size_us <= running - grace_us
            keep = (~late) & pdf["value"].notna().values
            if keep.any():
                added = pd.DataFrame({"user": pdf["value"].values[keep], "start": start[keep]})
                for (user, s), c in added.groupby(["user", "start"]).size().items():
                    k = (user, int(s))
                    partial[k] = partial.get(k, 0) + int(c)
                    touched.add(k)
            stream_time = int(running[-1])
            last_offset = int(pdf["offset"].values[-1])
        rows = [(u, s, partial[(u, s)]) for (u, s) in touched]
        if stream_time is not None:
            closed = [k for k in partial if k[1] + size_us <= stream_time - grace_us]
            for k in closed:
                del partial[k]
        items = list(partial.items())
        state.update((stream_time, last_offset, [k[0] for k, _ in items],
                      [k[1] for k, _ in items], [v for _, v in items]))
        if rows:
            starts = np.array([r[1] for r in rows], dtype=np.int64)
            yield pd.DataFrame({
                "topic": topic, "partition": part, "user": [r[0] for r in rows],
                "window_start": pd.to_datetime(starts, unit="us"),
                "window_end": pd.to_datetime(starts + size_us, unit="us"),
                "operations": np.array([r[2] for r in rows], dtype=np.int64)})
    return count


def exact_late_changelog(spark: SparkSession, location: str, table: str, out: str,
                         checkpoint: str, size: str = windows.DEFAULT_SIZE,
                         grace_seconds: int = windows.DEFAULT_GRACE_SECONDS,
                         max_files_per_trigger: int | None = None) -> None:
    """Partial counts per log partition under the exact late rule, as a changelog."""
    stream = read_table_stream(spark, location, table, max_files_per_trigger)
    stream = stream.select("topic", "partition", "offset", "value", "timestamp")
    fn = exact_late_counter(windows.interval_seconds(size) * 1_000_000, grace_seconds * 1_000_000)
    partials = stream.groupBy("topic", "partition").applyInPandasWithState(
        fn, PARTIAL_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    run_available(partials, changelog_handler(out), checkpoint, output_mode="update")


def exact_late_totals(spark: SparkSession, out: str,
                      threshold: int = windows.DEFAULT_THRESHOLD) -> DataFrame:
    """(user, window) totals over partitions from the latest partial counts, over the threshold."""
    latest = latest_from_changelog(read_batches(spark, out),
                                   ["topic", "partition", "user", "window_start"])
    totals = latest.groupBy("user", "window_start", "window_end").agg(
        F.sum("operations").alias("operations"))
    return windows.above_threshold(totals, threshold)
