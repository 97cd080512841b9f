"""Streaming jobs over the logs, each run until the available input is exhausted.

Each job starts a Structured Streaming query with a checkpoint in a fresh
folder under the session's checkpoint root, processes what is available,
and returns the table its outputs add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedlog.operators import windows
from keyedlog.operators.payloads import SCHEMA_ID, Registry
from keyedlog.plans.payloads import (OBSERVATION_SUBJECT, READINGS_SUBJECT, REGISTRY_TOPIC, UPPER_SUBJECT,
                                      registry)
from keyedlog.session import work_location
from keyedlog.sources import appends
from keyedlog.sources.commits import group_starts
from keyedlog.sources.logs import read_table
from keyedlog.streaming import commits as commit_stream
from keyedlog.streaming import copy, counts, late, weather
from keyedlog.streaming import tables as stream_tables

TEXT = "text_records"
OPERATIONS = "user_operations"


def uppercase_text_stream(spark: SparkSession, location: str, topic: str = "free-text",
                          out: str | None = None) -> DataFrame:
    """Upper-case each text value as a stream, writing an output topic and labeled lines."""
    base = out or work_location(spark, "uppercase")
    copy.uppercase_stream(spark, location, TEXT, topic, f"{base}/out", f"{base}/checkpoint")
    return copy.uppercased_records(spark, f"{base}/out").select(
        "key", "value", "source_partition", "source_offset", "timestamp")


def copy_topic_stream(spark: SparkSession, location: str, topic: str = "alerts-text",
                      out: str | None = None) -> DataFrame:
    """Copy a topic as a stream into an output topic; restarts resume from the checkpoint."""
    base = out or work_location(spark, "copy")
    copy.copy_topic(spark, location, TEXT, topic, f"{base}/out", f"{base}/checkpoint")
    return copy.copied_records(spark, f"{base}/out").select(
        "partition", "offset", "key", "value", "timestamp")


def consume_with_manual_commit(spark: SparkSession, location: str, group: str = "audit-reader",
                               topic: str = "free-text",
                               max_files_per_trigger: int | None = None,
                               out: str | None = None) -> DataFrame:
    """Handle a topic in batches from the group's positions, committing after each batch."""
    base = out or work_location(spark, "manual-commit")
    starts = group_starts(read_table(spark, location, "offset_commits"), group, topic)
    commit_stream.consume_with_commits(spark, location, TEXT, starts, group, topic,
                                       f"{base}/out", f"{base}/commits", f"{base}/checkpoint",
                                       max_files_per_trigger)
    return commit_stream.consumed(spark, f"{base}/out").select("partition", "offset", "key", "value")


def heavy_users_streaming(spark: SparkSession, location: str, size: str = windows.DEFAULT_SIZE,
                          threshold: int = windows.DEFAULT_THRESHOLD,
                          grace_seconds: int = windows.DEFAULT_GRACE_SECONDS,
                          out: str | None = None) -> DataFrame:
    """Heavy users over the operations stream with Spark's watermark as lateness allowance."""
    base = out or work_location(spark, "heavy-users-stream")
    counts.windowed_count_changelog(spark, location, OPERATIONS, f"{base}/changes",
                                    f"{base}/checkpoint", size, grace_seconds)
    return windows.above_threshold(counts.final_counts(spark, f"{base}/changes"), threshold)


def heavy_users_changelog(spark: SparkSession, location: str, size: str = windows.DEFAULT_SIZE,
                          threshold: int = windows.DEFAULT_THRESHOLD,
                          out: str | None = None) -> DataFrame:
    """Windowed counts as a streaming changelog; the final snapshot over the threshold."""
    base = out or work_location(spark, "user-counts-changelog")
    counts.windowed_count_changelog(spark, location, OPERATIONS, f"{base}/changes",
                                    f"{base}/checkpoint", size, None)
    return windows.above_threshold(counts.final_counts(spark, f"{base}/changes"), threshold)


def heavy_users_exact_late_stream(spark: SparkSession, location: str,
                                  size: str = windows.DEFAULT_SIZE,
                                  threshold: int = windows.DEFAULT_THRESHOLD,
                                  grace_seconds: int = windows.DEFAULT_GRACE_SECONDS,
                                  out: str | None = None) -> DataFrame:
    """Heavy users as a stream under the exact per-partition late rule.

    Each micro-batch carries only two numbers per log partition (stream time
    and last offset) and writes count deltas, so no window state is held and
    no log partition is one task's work.  ``keyedlog.streaming.counts`` has the
    same rule as a per-partition stateful operator.
    """
    base = out or work_location(spark, "exact-late-stream")
    late.exact_late_deltas(spark, location, OPERATIONS, f"{base}/late", f"{base}/checkpoint",
                           size, grace_seconds)
    return late.totals(spark, f"{base}/late", threshold)


def latest_readings_changelog(spark: SparkSession, location: str,
                              out: str | None = None) -> DataFrame:
    """Latest readings per city maintained as a stream and written as a changelog."""
    reg = registry(spark, location)
    base = out or work_location(spark, "readings-changelog")
    stream_tables.latest_readings_changelog(
        spark, location, "weather_payloads", REGISTRY_TOPIC, reg, SCHEMA_ID,
        reg.id_for(OBSERVATION_SUBJECT, 1), f"{base}/changes", f"{base}/checkpoint")
    snap = stream_tables.readings_snapshot(spark, f"{base}/changes")
    return snap.select("city", "temp", "pressure", "humidity", "temp_min", "temp_max",
                       "timestamp", "partition", "offset")


def ingest_weather_stream(spark: SparkSession, location: str,
                          out: str | None = None) -> DataFrame:
    """Landed weather responses encoded into the registry-framed topic as they arrive."""
    reg = registry(spark, location)
    base = out or work_location(spark, "ingest-stream")
    stream_tables.ingest_responses_stream(
        spark, location, "weather_responses", reg, SCHEMA_ID, reg.id_for(OBSERVATION_SUBJECT, 1),
        f"{base}/out", f"{base}/checkpoint")
    return stream_tables.ingested(spark, f"{base}/out").select("fetch_id", "key", "value",
                                                                "timestamp")


def responses_to_cities(spark: SparkSession, landed: str, out: str, reg: Registry,
                        files_per_batch: int | None = None) -> DataFrame:
    """Bring the weather flow up to date with the landed responses; returns the latest readings per city.

    ``out`` holds both streams' outputs and checkpoints: run again with it, they
    go on where they stopped.
    """
    observation = reg.id_for(OBSERVATION_SUBJECT, 1)
    weather.observe_responses(spark, landed, f"{out}/observations", f"{out}/checkpoints/observations", reg,
                              observation, files_per_batch=files_per_batch)
    weather.publish_cities(spark, f"{out}/observations/topic", f"{out}/published", f"{out}/checkpoints/published",
                           reg, observation, reg.latest(UPPER_SUBJECT), reg.latest(READINGS_SUBJECT))
    return appends.current(spark, f"{out}/published/cities", weather.CITIES)


# The streaming jobs end in the same tables as these batch queries.
HEAVY_USERS_CHANGELOG_SQL = """
SELECT value AS "user",
       to_timestamp((epoch_ms("timestamp") // 20000) * 20) AS window_start,
       to_timestamp((epoch_ms("timestamp") // 20000) * 20 + 20) AS window_end,
       count(*) AS operations
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_operations)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 200
"""

HEAVY_USERS_EXACT_LATE_STREAM_SQL = """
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

COPY_TOPIC_STREAM_SQL = """
SELECT "partition", "offset", "key", value, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_records)
WHERE topic = 'alerts-text'
"""

CONSUME_WITH_MANUAL_COMMIT_SQL = """
WITH starts AS (
  SELECT "partition", arg_max(next_offset, (committed_at, next_offset)) AS start
  FROM offset_commits WHERE group_id = 'audit-reader' AND topic = 'free-text'
  GROUP BY "partition")
SELECT r."partition", r."offset", r."key", r.value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_records) r
LEFT JOIN starts s ON r."partition" = s."partition"
WHERE r.topic = 'free-text' AND r."offset" >= coalesce(s.start, 0)
"""
