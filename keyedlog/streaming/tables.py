"""Streaming tables: latest readings per city as a changelog, and landed-file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.text import upper_full
from keyedlog.operators.payloads import Registry, decode_frames, encode_frames
from keyedlog.operators.weather import READING_FIELDS, to_observations
from keyedlog.sources.logs import read_table_stream, select_topic, spread_rows
from keyedlog.streaming.sinks import latest_from_changelog, read_batches, run_available, write_batch


def latest_readings_stream(stream: DataFrame, registry: Registry, framing: str,
                           reader_id: int) -> DataFrame:
    """Latest readings per upper-cased city name over a stream of framed observations.

    In update mode each micro-batch yields the cities it touched with their
    latest readings so far.  The latest record is the largest
    (timestamp, partition, offset), so redelivered copies change nothing.
    """
    decoded = decode_frames(stream, registry, framing, reader_id).where(F.col("status") == "ok")
    city = upper_full(F.coalesce(F.col("record.name"), F.lit("null")))
    rows = decoded.select(city.alias("city"), "timestamp", "partition", "offset",
                          *[F.col(f"record.readings.{f}").alias(f) for f in READING_FIELDS])
    packed = F.max(F.struct("timestamp", "partition", "offset", *READING_FIELDS)).alias("_last")
    latest = rows.groupBy("city").agg(packed)
    return latest.select("city", *[F.col(f"_last.{f}").alias(f) for f in READING_FIELDS],
                         "_last.timestamp", "_last.partition", "_last.offset")


def latest_readings_changelog(spark: SparkSession, location: str, table: str, topic: str,
                              registry: Registry, framing: str, reader_id: int, out: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the latest-readings table as a stream; each batch writes the cities it changed."""
    stream = select_topic(read_table_stream(spark, location, table, max_files_per_trigger), topic)
    table_stream = latest_readings_stream(stream, registry, framing, reader_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(table_stream, handle, checkpoint, output_mode="update")


def readings_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The latest-readings table as of the last batch."""
    return latest_from_changelog(read_batches(spark, out), ["city"])


def ingest_responses_stream(spark: SparkSession, location: str, table: str, registry: Registry,
                            framing: str, schema_id: int, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Encode newly landed weather responses into a topic; rejects go to their own output.

    Each batch replaces its own output folders, so a replayed batch after a
    restart produces every response once.
    """
    stream = read_table_stream(spark, location, table, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = to_observations(spread_rows(batch)).persist()
        try:
            ok = parsed.where(F.col("error").isNull()).select(
                "fetch_id", F.col("city").alias("key"),
                encode_frames("observation", registry, framing, schema_id).alias("value"),
                F.col("fetched_at").alias("timestamp"))
            write_batch(ok, f"{out}/topic", batch_id)
            rejects = parsed.where(F.col("error").isNotNull()).select(
                "fetch_id", "city", "fetched_at", F.col("error").alias("reason"))
            write_batch(rejects, f"{out}/rejects", batch_id)
        finally:
            parsed.unpersist()

    run_available(stream, handle, checkpoint)


def ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/topic").drop("batch_id").distinct()
