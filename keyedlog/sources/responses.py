"""Landed HTTP response bodies: one file per response, or many responses in each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_responses(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per landed file: ``body`` (the whole text, multi-line bodies kept) and its path.

    As a stream, each newly landed file is read once.
    """
    if streaming:
        raw = spark.readStream.option("wholetext", "true").text(path)
    else:
        raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("value").alias("body"),
                      F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"))


#: Ends a response in a file of many, and parts its fields: characters that no response has.
RESPONSE_END, FIELD_END = "\x1e", "\x1f"


def write_response_files(responses: DataFrame, path: str) -> None:
    """Land ``fetch_id, city, fetched_at, body`` rows as text files that keep bodies as they are.

    The body comes last; a null one leaves out its field.
    """
    line = F.concat_ws(FIELD_END, F.col("fetch_id").cast("string"), F.unix_micros("fetched_at").cast("string"),
                       F.coalesce("city", F.lit("")), "body")
    responses.select(line).write.mode("append").option("lineSep", RESPONSE_END).text(path)


def read_response_files(spark: SparkSession, path: str, streaming: bool = False,
                        files_per_batch: int | None = None) -> DataFrame:
    """The responses in files of many.  As a stream, each newly landed file is read once."""
    reader = (spark.readStream if streaming else spark.read).option("lineSep", RESPONSE_END)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fields = F.split("value", FIELD_END, 4)
    return reader.text(path).select(
        fields[0].cast("bigint").alias("fetch_id"), fields[2].alias("city"),
        F.timestamp_micros(fields[1].cast("bigint")).alias("fetched_at"), F.get(fields, F.lit(3)).alias("body"))
