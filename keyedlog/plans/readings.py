"""Jobs over the readings topic and stored latest-readings snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import tables
from keyedlog.operators.payloads import READINGS, SCHEMA_ID, Registry, decode_frames
from keyedlog.operators.weather import READING_FIELDS
from keyedlog.sources import appends

SNAPSHOT_COLUMNS = ["city", *READING_FIELDS, "timestamp", "partition", "offset"]
SNAPSHOT_SCHEMA = (f"city string, {', '.join(f'{field} int' for field in READING_FIELDS)}, "
                   "timestamp timestamp, partition int, offset bigint")


def decode_readings_topic(topic: DataFrame, registry: Registry, reader_id: int) -> DataFrame:
    """Decode a schema-id framed readings topic and list each record by city.

    ``topic`` has ``key, value, source_partition, source_offset``; undecodable
    records are left out.
    """
    decoded = decode_frames(topic, registry, SCHEMA_ID, reader_id, expected=READINGS)
    ok = decoded.where(F.col("status") == "ok")
    return ok.select("key", *[F.col(f"record.{f}").alias(f) for f in READING_FIELDS],
                     "source_partition", "source_offset")


def merge_snapshot(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of readings into the stored latest-readings table under ``table``.

    For each city the later of the stored row and the batch's latest record
    (timestamp, partition, offset) is kept.  The table has one name and numbered
    versions: readers see the old one until the new one is finished, also after a
    crash.  Merging the same batch again changes nothing.
    """
    stored = appends.current(spark, table, SNAPSHOT_SCHEMA)
    appends.replace(tables.upsert(stored, batch.select(*SNAPSHOT_COLUMNS), ["city"], tables.ARRIVAL), table)
    return appends.current(spark, table, SNAPSHOT_SCHEMA)
