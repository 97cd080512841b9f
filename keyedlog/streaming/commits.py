"""Consuming a topic in batches with commits after each batch's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.session import path_exists, read_if_any
from keyedlog.sources.commits import COMMIT_SCHEMA, GROUP_PARTITION, new_commits
from keyedlog.sources.logs import read_from_positions, read_table_stream, select_topic
from keyedlog.streaming.sinks import read_batches, run_available, write_batch


def commit_after_write_handler(starts: DataFrame, group: str, out: str, commit_log: str):
    """Batch handler: write the batch's records, then commit the group's next offsets.

    The commit is appended only after the output of the batch is written; a
    batch that fails before committing is replayed and its output replaced.
    A batch of redelivered records never moves a position back.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = read_from_positions(batch, starts).distinct()
        rows = rows.select("topic", "partition", "offset", "key", "value").persist()
        try:
            write_batch(rows.drop("topic"), out, batch_id)
            commits = new_commits(rows, group)
            before = committed_positions(batch.sparkSession, commit_log).select(
                *GROUP_PARTITION, F.col("next_offset").alias("_before"))
            commits = commits.join(before, GROUP_PARTITION, "left").withColumn(
                "next_offset", F.greatest("next_offset", "_before")).drop("_before")
            commits.write.mode("append").parquet(commit_log)
        finally:
            rows.unpersist()
    return handle


def consume_with_commits(spark: SparkSession, location: str, table: str, starts: DataFrame,
                         group: str, topic: str, out: str, commit_log: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, handler=None) -> None:
    """Handle a topic from the group's positions in micro-batches, committing after each.

    The starting positions are fixed when the job first starts and kept beside
    the checkpoint; later commits (including this job's own) do not move them,
    since the checkpoint already records how far the stream has read.
    """
    fixed = f"{checkpoint.rstrip('/')}-starts"
    if not path_exists(spark, f"{fixed}/_SUCCESS"):
        starts.write.mode("overwrite").parquet(fixed)
    starts = spark.read.parquet(fixed)
    stream = select_topic(read_table_stream(spark, location, table, max_files_per_trigger), topic)
    run_available(stream, handler or commit_after_write_handler(starts, group, out, commit_log),
                  checkpoint)


def consumed(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).drop("batch_id").distinct()


def committed_positions(spark: SparkSession, commit_log: str) -> DataFrame:
    """The group's latest commit per partition in the commit log written by the handler."""
    commits = read_if_any(spark, commit_log, COMMIT_SCHEMA)
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max("next_offset").alias("next_offset"))


def consume_incrementally(stream: DataFrame, checkpoint: str, handler) -> None:
    """Run ``handler(batch, batch_id)`` over everything new since the last run.

    The checkpoint is the reader's saved position: a batch counts as read only
    after the handler returns, so a failure replays it (at least once); a
    handler that replaces its batch's output makes the result exactly once.
    """
    run_available(stream, handler, checkpoint)
