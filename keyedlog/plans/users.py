"""Jobs over the user-operations log: per-user activity and heavy-user alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import sessions, windows
from keyedlog.session import work_location
from keyedlog.sources.logs import distinct_records, read_table, to_records, utc_instant

OPERATIONS = "user_operations"


def operations(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, OPERATIONS)


def heavy_users(spark: SparkSession, location: str, size: str = windows.DEFAULT_SIZE,
                threshold: int = windows.DEFAULT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` operations in one ``size`` tumbling window."""
    return windows.heavy_users(operations(spark, location), size, threshold)


HEAVY_USERS_SQL = """
SELECT value AS "user",
       to_timestamp((epoch_ms("timestamp") // 20000) * 20) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end,
       count(*) AS operations
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 200
"""


def windowed_user_counts(spark: SparkSession, location: str,
                         size: str = windows.DEFAULT_SIZE) -> DataFrame:
    """Operations per user in every non-empty tumbling window."""
    return windows.user_windows(operations(spark, location), size)


WINDOWED_USER_COUNTS_SQL = """
SELECT value AS "user",
       to_timestamp((epoch_ms("timestamp") // 20000) * 20) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end,
       count(*) AS operations
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
"""


def operations_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Each user's operation count, distinct operation kinds and first/last time seen."""
    recs = distinct_records(operations(spark, location)).where(F.col("value").isNotNull())
    return recs.groupBy(F.col("value").alias("user")).agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_distinct("key").alias("kinds"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


OPERATIONS_PER_USER_SQL = """
SELECT value AS "user", count(*) AS operations, count(DISTINCT "key") AS kinds,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
WHERE value IS NOT NULL
GROUP BY 1
"""


def events_as_operations(events: DataFrame) -> DataFrame:
    """Operation records from the shared events table.

    key = event_type, value = user_id as decimal text, timestamp = ts read as
    UTC.  Rows without a user or time are dropped; repeated event ids all count.
    """
    ts = utc_instant(F.col("ts"))
    recs = to_records(events, F.col("event_type"), F.col("user_id").cast("string"), ts)
    return recs.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull())


def daily_heavy_users_from_events(spark: SparkSession, location: str,
                                  threshold: int = 3) -> DataFrame:
    """Users with more than ``threshold`` events in one UTC day of the events table."""
    recs = events_as_operations(read_table(spark, location, "events"))
    counts = windows.windowed_count(windows.key_by_value(recs), "1 day")
    return windows.above_threshold(counts, threshold)


DAILY_HEAVY_USERS_FROM_EVENTS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS "user",
       to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS window_start,
       to_timestamp((epoch_us(ts) // 86400000000) * 86400 + 86400) AS window_end,
       count(*) AS operations
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 3
"""


def late_operations(spark: SparkSession, location: str, size: str = windows.DEFAULT_SIZE,
                    grace_seconds: int = windows.DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Records the windowed count's late rule drops, written to a quarantine table."""
    late = windows.late_operations(operations(spark, location), size, grace_seconds)
    out = work_location(spark, "late-operations")
    late.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LATE_OPERATIONS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations),
timed AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
         to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end
  FROM recs)
SELECT "partition", "offset", value AS "user", "timestamp", window_end, stream_time
FROM timed
WHERE value IS NOT NULL AND window_end <= stream_time - INTERVAL 86380 SECOND
"""


def heavy_users_exact_late(spark: SparkSession, location: str,
                           size: str = windows.DEFAULT_SIZE,
                           threshold: int = windows.DEFAULT_THRESHOLD,
                           grace_seconds: int = windows.DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Heavy users without the records the per-partition late rule drops."""
    return windows.heavy_users_exact_late(operations(spark, location), size, threshold,
                                          grace_seconds)


HEAVY_USERS_EXACT_LATE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations),
timed AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
         to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end
  FROM recs)
SELECT value AS "user", window_end - INTERVAL 20 SECOND AS window_start, window_end,
       count(*) AS operations
FROM timed
WHERE value IS NOT NULL AND NOT (window_end <= stream_time - INTERVAL 86380 SECOND)
GROUP BY 1, 2, 3
HAVING count(*) > 200
"""


def operation_window_counts(spark: SparkSession, location: str,
                            size: str = windows.DEFAULT_SIZE) -> DataFrame:
    """Records per operation (the record key) and tumbling window, redeliveries once.

    The same windowed count as for users, grouped by the key the records
    arrive with; it shows which operations drive bursts.  Null keys are dropped.
    """
    recs = distinct_records(operations(spark, location).select(
        "key", "topic", "partition", "offset", "timestamp"))
    counted = windows.windowed_count(recs, size)
    return counted.withColumnRenamed("user", "operation")


OPERATION_WINDOW_COUNTS_SQL = """
SELECT "key" AS operation,
       to_timestamp((epoch_ms("timestamp") // 20000) * 20) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end,
       count(*) AS operations
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
WHERE "key" IS NOT NULL
GROUP BY 1, 2, 3
"""


def session_bursts(spark: SparkSession, location: str, gap: str = windows.DEFAULT_SIZE,
                   size: str = windows.DEFAULT_SIZE,
                   threshold: int = windows.DEFAULT_THRESHOLD) -> DataFrame:
    """Each user's sessions of activity, and bursts that fixed windows miss at their boundaries."""
    return sessions.user_sessions(operations(spark, location), gap, size, threshold)


SESSION_BURSTS_SQL = """
WITH recs AS (SELECT value AS "user", "timestamp", epoch_us("timestamp") AS micros
              FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
              WHERE value IS NOT NULL),
steps AS (SELECT *, CASE WHEN micros - lag(micros) OVER (PARTITION BY "user" ORDER BY micros) <= 20000000
                         THEN 0 ELSE 1 END AS opens FROM recs),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY micros) AS session FROM steps),
peaks AS (SELECT *, count(*) OVER (PARTITION BY "user", session, micros // 20000000) AS in_window,
                 count(*) OVER (PARTITION BY "user", session ORDER BY micros
                                RANGE BETWEEN CURRENT ROW AND 19999999 FOLLOWING) AS in_span
          FROM numbered)
SELECT "user", min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS operations, max(in_window) AS window_peak, max(in_span) AS span_peak,
       max(in_span) > 200 AND max(in_window) <= 200 AS split_burst
FROM peaks GROUP BY "user", session
"""
