"""Jobs that read record logs by topic, partition and position, and report on them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import text
from keyedlog.operators import reports, tables
from keyedlog.session import read_if_any, work_location
from keyedlog.sources import commits as commit_log
from keyedlog.sources.logs import (ENVELOPE, POSITION, distinct_records, read_from_offsets,
                                   read_from_positions, read_partitions, read_table,
                                   read_topic as read_log_topic, select_topic)

TEXT = "text_records"
LOGS = ("user_operations", "text_records", "weather_payloads")
COMMITS = "offset_commits"

_DISTINCT = """(SELECT DISTINCT ON (topic, "partition", "offset") * FROM {t})"""


def all_logs(spark: SparkSession, location: str) -> DataFrame:
    """The three record logs as one envelope table (payload bytes not needed)."""
    frames = [read_table(spark, location, t).select(
        "key", F.col("value").isNull().alias("_value_null"), "topic", "partition", "offset",
        "timestamp") for t in LOGS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _logs_for_positions(spark: SparkSession, location: str) -> DataFrame:
    """All three logs with a value marker in place of the value (bytes are not compared)."""
    return all_logs(spark, location).withColumnRenamed("_value_null", "value")


def read_topic(spark: SparkSession, location: str, topic: str = "alerts-text",
               streaming: bool = False) -> DataFrame:
    """One topic of the text log with its envelope, each record once."""
    if streaming:
        from keyedlog.streaming.copy import stream_topic_snapshot
        return stream_topic_snapshot(spark, location, TEXT, topic)
    return read_log_topic(spark, location, TEXT, topic).select(*ENVELOPE)


READ_TOPIC_SQL = f"""
SELECT "key", value, topic, "partition", "offset", "timestamp"
FROM {_DISTINCT.format(t="text_records")} WHERE topic = 'alerts-text'
"""


def dedupe_replayed_records(spark: SparkSession, location: str) -> DataFrame:
    """One row per log position of the operations log; disagreeing copies are quarantined."""
    pos = reports.positions(read_table(spark, location, "user_operations"))
    out = work_location(spark, "dedupe")
    pos.where(~F.col("consistent")).select(*POSITION).distinct().write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    clean = pos.where(F.col("consistent")).select(*ENVELOPE)
    clean.write.mode("overwrite").partitionBy("topic", "partition").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log").select(*ENVELOPE)


DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT any_value("key") AS "key", any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp"
FROM user_operations
GROUP BY topic, "partition", "offset"
HAVING count(DISTINCT ("key", value, "timestamp")) = 1
"""


def list_assigned_partitions(spark: SparkSession, location: str, topic: str = "free-text",
                             partitions: Iterable[int] = (0, 1)) -> DataFrame:
    """Records of chosen partitions from their beginning, without a group position."""
    log = read_partitions(select_topic(read_table(spark, location, TEXT), topic), partitions)
    return distinct_records(log).select("topic", "partition", "offset", "key", "value",
                                        "timestamp")


LIST_ASSIGNED_PARTITIONS_SQL = f"""
SELECT topic, "partition", "offset", "key", value, "timestamp"
FROM {_DISTINCT.format(t="text_records")}
WHERE topic = 'free-text' AND "partition" IN (0, 1)
"""

DEFAULT_SEEK = {0: "beginning", 1: "end", 2: 500}


def list_from_seek_positions(spark: SparkSession, location: str, topic: str = "free-text",
                             starts: Mapping[int, object] | None = None,
                             streaming: bool = False) -> DataFrame:
    """Records at or after an explicit start per partition: beginning, end or an offset.

    Read as a stream, 'end' is the partition's end offset when the job starts,
    so only records that land afterwards are listed for it.
    """
    if streaming:
        from keyedlog.streaming.copy import seek_stream_listing
        return seek_stream_listing(spark, location, TEXT, topic, starts or DEFAULT_SEEK)
    log = select_topic(read_table(spark, location, TEXT), topic)
    chosen = read_from_offsets(log, starts or DEFAULT_SEEK)
    return distinct_records(chosen).select("topic", "partition", "offset", "key", "value",
                                           "timestamp")


LIST_FROM_SEEK_POSITIONS_SQL = f"""
SELECT topic, "partition", "offset", "key", value, "timestamp"
FROM {_DISTINCT.format(t="text_records")}
WHERE topic = 'free-text' AND ("partition" = 0 OR ("partition" = 2 AND "offset" >= 500))
"""


def _commits(spark: SparkSession, location: str, saved: str | None) -> DataFrame:
    """The commit log of the tables, with the commits that jobs have saved since."""
    commits = read_table(spark, location, COMMITS)
    return commits.unionByName(read_if_any(spark, saved, commit_log.COMMIT_SCHEMA)) if saved else commits


def list_subscribed_records(spark: SparkSession, location: str, group: str = "listing-app",
                            topic: str = "free-text", saved: str | None = None) -> DataFrame:
    """A group reads a topic from its committed positions and commits its new positions.

    ``saved`` is a commit log that lasts between runs: the next run starts there.
    """
    commits = _commits(spark, location, saved)
    log = select_topic(read_table(spark, location, TEXT), topic)
    listed = distinct_records(read_from_positions(log, commit_log.group_starts(commits, group, topic)))
    listed = listed.select("topic", "partition", "offset", "key", "value",
                           F.unix_millis("timestamp").alias("timestamp_ms"))
    out = work_location(spark, "subscribed")
    listed.write.mode("overwrite").parquet(f"{out}/listing")
    result = spark.read.parquet(f"{out}/listing")
    commit_log.new_commits(result, group).write.mode("append").parquet(saved or f"{out}/commits")
    return result


LIST_SUBSCRIBED_RECORDS_SQL = f"""
WITH starts AS (
  SELECT "partition", arg_max(next_offset, (committed_at, next_offset)) AS start
  FROM offset_commits WHERE group_id = 'listing-app' AND topic = 'free-text'
  GROUP BY "partition")
SELECT r.topic, r."partition", r."offset", r."key", r.value, epoch_ms(r."timestamp") AS timestamp_ms
FROM {_DISTINCT.format(t="text_records")} r LEFT JOIN starts s ON r."partition" = s."partition"
WHERE r.topic = 'free-text' AND r."offset" >= coalesce(s.start, 0)
"""


def export_record_listing(spark: SparkSession, location: str, topic: str = "free-text",
                          layout: str = "position") -> DataFrame:
    """A topic as listing lines in one of the consumer layouts, written as text."""
    recs = distinct_records(select_topic(read_table(spark, location, TEXT), topic))
    lines = recs.select("partition", "offset", text.listing_line(layout).alias("line"))
    out = work_location(spark, "listing")
    lines.write.mode("overwrite").parquet(f"{out}/table")
    lines = spark.read.parquet(f"{out}/table")
    lines.select("line").write.mode("overwrite").text(f"{out}/text")
    return lines


EXPORT_RECORD_LISTING_SQL = f"""
SELECT "partition", "offset",
       printf('partition = %2d   offset = %5d   key = %7s   value = %12s', "partition", "offset",
              coalesce("key", 'null'), coalesce(value, 'null')) AS line
FROM {_DISTINCT.format(t="text_records")} WHERE topic = 'free-text'
"""


def labeled_record_lines(spark: SparkSession, location: str, topic: str = "alerts-text",
                         label: str | None = None) -> DataFrame:
    """``[label]: key, value`` per record of a topic, written to a text sink."""
    recs = distinct_records(select_topic(read_table(spark, location, TEXT), topic))
    line = text.labeled_line(label if label is not None else topic, F.col("key"), F.col("value"))
    lines = recs.select("partition", "offset", line.alias("line"))
    out = work_location(spark, "labeled")
    lines.write.mode("overwrite").parquet(f"{out}/table")
    lines = spark.read.parquet(f"{out}/table")
    lines.select("line").write.mode("overwrite").text(f"{out}/text")
    return lines


LABELED_RECORD_LINES_SQL = f"""
SELECT "partition", "offset",
       '[alerts-text]: ' || coalesce("key", 'null') || ', ' || coalesce(value, 'null') AS line
FROM {_DISTINCT.format(t="text_records")} WHERE topic = 'alerts-text'
"""


def convert_text_values(spark: SparkSession, location: str, topic: str = "free-text") -> DataFrame:
    """Values as UTF-8 bytes for a byte-typed sink, and the bytes decoded back to text."""
    recs = distinct_records(select_topic(read_table(spark, location, TEXT), topic))
    as_bytes = recs.select("partition", "offset", "key",
                           text.utf8_bytes(F.col("value")).alias("value_bytes"))
    return as_bytes.withColumn("value_text", text.utf8_text(F.col("value_bytes")))


CONVERT_TEXT_VALUES_SQL = f"""
SELECT "partition", "offset", "key", encode(value) AS value_bytes, value AS value_text
FROM {_DISTINCT.format(t="text_records")} WHERE topic = 'free-text'
"""


def compact_topic(spark: SparkSession, location: str, topic: str = "free-text",
                  out: str | None = None) -> DataFrame:
    """Latest value per key of a topic; a null value deletes; the snapshot is rewritten."""
    recs = distinct_records(select_topic(read_table(spark, location, TEXT), topic))
    snap = tables.to_table(recs, "key", ["value"], tables.ARRIVAL)
    snap = snap.select("key", "value", "partition", "offset", "timestamp")
    out = out or work_location(spark, "compacted")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COMPACT_TOPIC_SQL = f"""
SELECT "key", value, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY "key"
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM {_DISTINCT.format(t="text_records")}
  WHERE topic = 'free-text' AND "key" IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


def partition_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per topic partition of all logs: records, redeliveries, offsets, times, keys, nulls."""
    log = _logs_for_positions(spark, location)
    log = log.withColumn("value", F.when(~F.col("value"), F.lit("")))
    return reports.partition_summary(log)


PARTITION_SUMMARY_SQL = """
WITH raw AS (
  SELECT "key", value IS NULL AS vnull, topic, "partition", "offset", "timestamp" FROM user_operations
  UNION ALL SELECT "key", value IS NULL, topic, "partition", "offset", "timestamp" FROM text_records
  UNION ALL SELECT "key", value IS NULL, topic, "partition", "offset", "timestamp" FROM weather_payloads),
pos AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM raw),
rowcount AS (SELECT topic, "partition", count(*) AS n FROM raw GROUP BY ALL)
SELECT p.topic, p."partition", count(*) AS records, any_value(r.n) - count(*) AS redelivered,
       min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(DISTINCT "key") AS keys, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE vnull) AS null_values
FROM pos p JOIN rowcount r ON p.topic = r.topic AND p."partition" = r."partition"
GROUP BY p.topic, p."partition"
"""


def log_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    """Per topic partition: offset gaps, conflicting redeliveries, records behind in time."""
    logs = [read_table(spark, location, t).select(
        "key", F.col("value").cast("binary").alias("value"), "topic", "partition", "offset",
        "timestamp") for t in LOGS]
    log = logs[0].unionByName(logs[1]).unionByName(logs[2])
    return reports.log_integrity(log)


LOG_INTEGRITY_REPORT_SQL = """
WITH raw AS (
  SELECT "key", encode(value) AS value, topic, "partition", "offset", "timestamp" FROM user_operations
  UNION ALL SELECT "key", encode(value), topic, "partition", "offset", "timestamp" FROM text_records
  UNION ALL SELECT "key", value, topic, "partition", "offset", "timestamp" FROM weather_payloads),
pos AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts,
         count(DISTINCT ("key", value, "timestamp")) > 1 AS conflict
  FROM raw GROUP BY ALL),
timed AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM pos)
SELECT topic, "partition", count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE conflict) AS conflicts,
       count(*) FILTER (WHERE ts < prior) AS behind,
       coalesce(max(epoch_ms(prior) - epoch_ms(ts)) FILTER (WHERE ts < prior), 0) AS max_behind_ms,
       (max("offset") - min("offset") + 1 - count(*)) = 0
         AND count(*) FILTER (WHERE conflict) = 0 AS valid
FROM timed GROUP BY topic, "partition"
"""


def approx_distinct_keys_per_partition(spark: SparkSession, location: str) -> DataFrame:
    """Per topic partition: exact record count and an estimate of distinct keys."""
    return reports.approx_distinct_keys(_logs_for_positions(spark, location))


def latest_committed_positions(spark: SparkSession, location: str, saved: str | None = None
                               ) -> DataFrame:
    """Each group's current position per topic partition, and whether it ever rewound."""
    return commit_log.latest_positions_with_rewinds(_commits(spark, location, saved))


LATEST_COMMITTED_POSITIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
s AS (SELECT *, next_offset < lag(next_offset) OVER (
        PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset) AS back
      FROM c)
SELECT group_id, topic, "partition",
       arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
       max(committed_at) AS committed_at,
       coalesce(bool_or(back), false) AS rewound
FROM s GROUP BY ALL
"""


def topic_commit_report(spark: SparkSession, location: str) -> DataFrame:
    """Every group and topic partition: records, offsets, committed position and lag."""
    log = all_logs(spark, location)
    return reports.commit_report(log, read_table(spark, location, COMMITS))


TOPIC_COMMIT_REPORT_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset" FROM user_operations
  UNION ALL SELECT topic, "partition", "offset" FROM text_records
  UNION ALL SELECT topic, "partition", "offset" FROM weather_payloads),
held AS (SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
                max("offset") + 1 AS end_offset FROM raw GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM offset_commits),
latest AS (SELECT group_id, topic, "partition",
                  arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
           FROM offset_commits GROUP BY ALL)
SELECT g.group_id, h.topic, h."partition", h.records, h.first_offset, h.end_offset,
       l.committed_offset, h.end_offset - l.committed_offset AS lag
FROM held h CROSS JOIN groups g
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = h.topic AND l."partition" = h."partition"
"""


def consumer_group_lag_over_time(spark: SparkSession, location: str) -> DataFrame:
    """Each reader group's lag per topic partition at each of its commits, to see groups falling behind."""
    return reports.lag_at_commits(all_logs(spark, location), read_table(spark, location, COMMITS))


CONSUMER_GROUP_LAG_OVER_TIME_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp" FROM user_operations
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_records
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM weather_payloads),
once AS (SELECT group_id, topic, "partition", committed_at, max(next_offset) AS next_offset
         FROM offset_commits GROUP BY ALL),
ends AS (SELECT c.group_id, c.topic, c."partition", c.committed_at, c.next_offset,
                coalesce(min(r."offset") FILTER (r."timestamp" > c.committed_at), max(r."offset") + 1)
                  AS end_offset
         FROM once c LEFT JOIN raw r ON r.topic = c.topic AND r."partition" = c."partition"
         GROUP BY 1, 2, 3, 4, 5)
SELECT *, end_offset - next_offset AS lag FROM ends
"""


def reset_group_positions(spark: SparkSession, location: str, group: str = "listing-app",
                          topic: str = "free-text", targets: Mapping[int, object] | None = None,
                          default: object = "beginning", at: Column | None = None,
                          saved: str | None = None) -> DataFrame:
    """New commits moving a group to beginning, end or an offset per partition, appended to a commit log."""
    log = read_table(spark, location, TEXT)
    commits = commit_log.reset_positions(log, group, topic, targets, default, at)
    out = saved or work_location(spark, "commits")
    commits.write.mode("append").parquet(out)
    return spark.read.parquet(out)
