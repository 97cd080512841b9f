"""Sessions of activity: records of one user without a long gap between them.

A busy user may hold a large share of all records, so no step here puts a
whole user, or a whole session, into one task.  Records are first counted per
user and instant, then cut into slices of time that also hold their neighbours'
nearest instants.  So each slice finds its own sessions and their busiest spans,
and only sessions that may go on in another slice are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.operators.ordered import running_max_by_offset
from keyedlog.operators.windows import DEFAULT_SIZE, DEFAULT_THRESHOLD, interval_seconds
from keyedlog.session import WorkTables
from keyedlog.sources.logs import distinct_records

MICROS = 1_000_000
# Microseconds of one user's activity that one task orders.
SLICE = 3600 * MICROS
# Slices whose unfinished sessions, two in each at most, one task orders.
SLICES = 1000


def user_sessions(records: DataFrame, gap: str = DEFAULT_SIZE, size: str = DEFAULT_SIZE,
                  threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per user and session, with its busiest tumbling window and busiest span.

    A record belongs to the session of the one before it if at most ``gap``
    lies between them.  ``window_peak`` counts epoch-aligned windows of
    ``size``, ``span_peak`` any span of that length; ``split_burst`` marks
    sessions that exceed ``threshold`` only in a span across a window boundary.
    Records without a user or a timestamp are left out.  The sessions of all
    slices are stored in the checkpoint folder, so that they are found once.
    """
    gap_micros, width = (interval_seconds(x) * MICROS for x in (gap, size))
    needed = records.select("value", "topic", "partition", "offset", "timestamp")
    instants = (distinct_records(needed).where("value IS NOT NULL AND timestamp IS NOT NULL")
                .groupBy(F.col("value").alias("user"), F.unix_micros("timestamp").alias("at"))
                .agg(F.count(F.lit(1)).alias("n")))

    # A slice is made of whole windows.  It needs the window after it, where its
    # last spans end, and those before it that a gap can reach back to.
    reach = gap_micros // width + 1
    length = max(-(-SLICE // width), reach)

    def window_of(at: Column) -> Column:
        return F.floor(at / width)

    def slice_of(window: Column) -> Column:
        return F.floor(window / length)

    window = window_of(F.col("at"))
    held = instants.select("user", "at", "n", F.explode(
        F.sequence(slice_of(window - 1), slice_of(window + reach))).alias("slice"))
    ordered = Window.partitionBy("user", "slice").orderBy("at")
    apart = F.col("previous").isNull() | (F.col("at") - F.col("previous") > gap_micros)
    # No start: the session began in an earlier slice.
    start = F.max(F.when((slice_of(window) >= F.col("slice")) & apart, F.col("at"))).over(ordered)
    # What the slice had counted when the current window of the current session began.
    opens = apart | (window > window_of(F.col("previous")))
    earlier = F.max(F.when(opens, F.col("total") - F.col("n"))).over(ordered)
    started = held.withColumns({"previous": F.lag("at").over(ordered), "total": F.sum("n").over(ordered)}).select(
        "user", "slice", "at", "n", start.alias("start"), (F.col("total") - earlier).alias("in_window"))
    ahead = Window.partitionBy("user", "slice", "start").orderBy("at").rangeBetween(0, width - 1)
    parts = (started.withColumn("in_span", F.sum("n").over(ahead)).where(slice_of(window) == F.col("slice"))
             .groupBy("user", "slice", "start").agg(
                 F.max("at").alias("last"), F.sum("n").alias("operations"),
                 F.max("in_window").alias("window_peak"), F.max("in_span").alias("span_peak")))
    reaches = slice_of(window_of(F.col("last") + gap_micros)) > F.col("slice")
    parts = WorkTables(records.sparkSession, "user-sessions").store(
        parts.withColumn("unfinished", F.col("start").isNull() | reaches).drop("slice"), "parts")

    joined = running_max_by_offset(parts.where("unfinished"), ["user"], "start", "session",
                                   slice_rows=SLICES * length * width, order_col="last")
    found = joined.groupBy("user", "session").agg(
        F.max("last").alias("last"), F.sum("operations").alias("operations"),
        F.max("window_peak").alias("window_peak"), F.max("span_peak").alias("span_peak")).unionByName(
        parts.where("NOT unfinished").withColumnRenamed("start", "session").drop("unfinished"))
    return found.select(
        "user", F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "operations", "window_peak", "span_peak",
        ((F.col("span_peak") > threshold) & (F.col("window_peak") <= threshold)).alias("split_burst"))
