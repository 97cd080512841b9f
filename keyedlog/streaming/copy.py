"""Streams that copy or transform a topic record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.text import labeled_line, upper_full
from keyedlog.session import path_exists, work_location
from keyedlog.sources.logs import (ENVELOPE, read_from_seek, read_table, read_table_stream,
                                   seek_positions, select_topic)
from keyedlog.streaming.sinks import read_batches, run_available, write_batch


def copy_handler(out: str):
    """Batch handler: copies of one position collapse, then the batch output is replaced."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), out, batch_id)
    return handle


def copy_topic(spark: SparkSession, location: str, table: str, topic: str, out: str,
               checkpoint: str, max_files_per_trigger: int | None = None, handler=None) -> None:
    """Copy one topic as a stream into ``out`` (one folder per micro-batch)."""
    stream = select_topic(read_table_stream(spark, location, table, max_files_per_trigger), topic)
    run_available(stream, handler or copy_handler(out), checkpoint)


def copied_records(spark: SparkSession, out: str) -> DataFrame:
    """The copied topic: every position once, whatever batches overlapped.

    A redelivered record is an identical row, so removing identical rows
    leaves each position once.
    """
    return read_batches(spark, out).drop("batch_id").distinct()


def stream_topic_snapshot(spark: SparkSession, location: str, table: str,
                          topic: str) -> DataFrame:
    """Read a topic as a stream to its end; the rows it delivered, each record once."""
    base = work_location(spark, "stream-read")
    copy_topic(spark, location, table, topic, f"{base}/out", f"{base}/checkpoint")
    return copied_records(spark, f"{base}/out").select(*ENVELOPE)


def uppercase_handler(out: str, label: str):
    """Batch handler: upper-case values, write the output topic and the labeled lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().select(
            "key", upper_full(F.col("value")).alias("value"),
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"), "timestamp")
        rows.persist()
        try:
            write_batch(rows, f"{out}/topic", batch_id)
            lines = rows.select(labeled_line(label, F.col("key"), F.col("value")).alias("value"))
            write_batch(lines, f"{out}/lines", batch_id, fmt="text")
        finally:
            rows.unpersist()
    return handle


def uppercase_stream(spark: SparkSession, location: str, table: str, topic: str, out: str,
                     checkpoint: str, label: str | None = None,
                     max_files_per_trigger: int | None = None, handler=None) -> None:
    """Upper-case each text value under the same key, as a stream."""
    stream = select_topic(read_table_stream(spark, location, table, max_files_per_trigger), topic)
    run_available(stream, handler or uppercase_handler(out, label or f"{topic}-upper"), checkpoint)


def uppercased_records(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/topic").drop("batch_id").distinct()


def seek_stream_listing(spark: SparkSession, location: str, table: str, topic: str, starts,
                        landed_later: str | None = None, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """List a topic read as a stream from explicit starts per partition.

    End offsets for 'end' are captured from the log when the job starts; the
    stream then lists every record at or after each start, including records
    that land later (in ``landed_later`` when given, else the same location).
    """
    base = work_location(spark, "seek-stream")
    out = out or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    # The starts are fixed once, when the job first starts, and kept beside the
    # checkpoint: the static side of a stream join is read again every batch,
    # so a live end offset would move forward with the log.
    fixed = f"{checkpoint.rstrip('/')}-starts"
    if not path_exists(spark, f"{fixed}/_SUCCESS"):
        now = select_topic(read_table(spark, location, table), topic)
        seek_positions(spark, starts, now).write.mode("overwrite").parquet(fixed)
    positions = spark.read.parquet(fixed)
    stream = select_topic(read_table_stream(spark, landed_later or location, table), topic)
    run_available(read_from_seek(stream, positions), copy_handler(out), checkpoint)
    return copied_records(spark, out).select("topic", "partition", "offset", "key", "value",
                                             "timestamp")
