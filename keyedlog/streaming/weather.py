"""The weather flow as two chained streams: landed responses to observations, these to cities.

Both streams hand over whole appends (see ``keyedlog.sources.appends``) that are
named after the batch.  A batch that is repeated after a stop finds its finished
appends and makes only the missing ones, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.text import labeled_line, upper_full
from keyedlog.operators import routing
from keyedlog.operators.payloads import SCHEMA_ID, Registry, decode_frames, encode_frames
from keyedlog.operators.weather import READING_FIELDS, to_observations
from keyedlog.sources import appends
from keyedlog.sources.responses import read_response_files
from keyedlog.streaming.sinks import fan_out_handler, run_available

RECORD = "fetch_id bigint, key string, value binary, topic string, partition int, offset bigint, timestamp timestamp"
READINGS = ", ".join(f"{field} int" for field in READING_FIELDS)
CITIES = f"city string, records bigint, fetch_id bigint, fetched_at timestamp, {READINGS}"


def _append_batch(rows: DataFrame, place: str, batch_id: int) -> None:
    appends.append(rows, place, f"batch-{batch_id:012d}")


def _numbered(records: DataFrame, topic: str, place: str, n: int, batch_id: int) -> DataFrame:
    """Keyed records with their place in a topic, after what earlier batches put there."""
    spark = records.sparkSession
    earlier = [name for name in appends.finished(spark, place) if name < f"batch-{batch_id:012d}"]
    ends = routing.end_offsets(appends.read(spark, place, RECORD, earlier)).select("partition", "base")
    routed = routing.partition_by_key(records, n, ["fetch_id"])
    return routing.produce(routed, topic, ["timestamp", "fetch_id"], ends).select(
        *[part.split()[0] for part in RECORD.split(", ")])


def _lines(label: str, key: Column, value: Column) -> Column:
    return labeled_line(label, key, F.to_json(value, {"ignoreNullFields": "false"})).alias("line")


def observe_responses(spark: SparkSession, landed: str, out: str, checkpoint: str, registry: Registry,
                      schema_id: int, topic: str = "weather-obs-registry", n: int = 3,
                      files_per_batch: int | None = None) -> None:
    """Turn newly landed responses into an observation topic under ``out``.

    Besides the topic, each batch gives ``rejects``, the failed responses with the
    reason, and ``lines``, the records as they are printed.
    """
    ok = F.col("error").isNull()

    def records(batch: DataFrame, batch_id: int) -> DataFrame:
        value = encode_frames("observation", registry, SCHEMA_ID, schema_id)
        keyed = batch.where(ok).select("fetch_id", F.col("city").alias("key"), value.alias("value"),
                                       F.col("fetched_at").alias("timestamp"))
        return _numbered(keyed, topic, f"{out}/topic", n, batch_id)

    branches = {
        "rejects": lambda batch, _: batch.where(~ok).select("fetch_id", "city", "fetched_at",
                                                            F.col("error").alias("reason")),
        "lines": lambda batch, _: batch.where(ok).select(_lines(topic, F.col("city"), F.col("observation"))),
        "topic": records,
    }
    responses = to_observations(read_response_files(spark, landed, True, files_per_batch)).drop("body")
    run_available(responses, fan_out_handler(branches, out, _append_batch), checkpoint)


def publish_cities(spark: SparkSession, observations: str, out: str, checkpoint: str, registry: Registry,
                   reader_id: int, upper_id: int, readings_id: int, n: int = 3,
                   appends_per_batch: int | None = None) -> None:
    """Follow an observation topic and publish it by city.

    Each batch gives ``upper``, observations with upper-cased names under the same
    keys; ``readings``, the readings keyed by these names; ``lines``, both as they
    are printed; and a new version of ``cities``, the latest readings per name.
    """
    upper = F.struct("record.*").withField("name", F.col("city"))

    def topic(name: str, key: str, value: str, schema_id: int):
        def records(batch: DataFrame, batch_id: int) -> DataFrame:
            framed = encode_frames(value, registry, SCHEMA_ID, schema_id)
            keyed = batch.select("fetch_id", F.col(key).alias("key"), framed.alias("value"), "timestamp")
            return _numbered(keyed, f"weather-{name}", f"{out}/{name}", n, batch_id)
        return records

    def lines(batch: DataFrame, _: int) -> DataFrame:
        return batch.select(_lines("weather-upper", F.col("key"), F.col("upper"))).union(
            batch.select(_lines("weather-readings", F.col("city"), F.col("record.readings"))))

    write = fan_out_handler({"upper": topic("upper", "key", "upper", upper_id),
                             "readings": topic("readings", "city", "upper.readings", readings_id),
                             "lines": lines}, out, _append_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = appends.read_batch(batch, observations, RECORD)
        decoded = decode_frames(records, registry, SCHEMA_ID, reader_id).where("status = 'ok'")
        named = decoded.withColumn("city", upper_full(F.coalesce("record.name", F.lit("null"))))
        named = named.withColumn("upper", upper).persist()
        try:
            write(named, batch_id)
            before = appends.current(spark, f"{out}/cities", CITIES, before=batch_id)
            new = named.select("city", F.lit(1).cast("bigint").alias("records"), "fetch_id",
                               F.col("timestamp").alias("fetched_at"), "record.readings.*")
            appends.replace(merge_cities(before, new), f"{out}/cities", version=batch_id)
        finally:
            named.unpersist()

    run_available(appends.read_stream(spark, observations, appends_per_batch), handle, checkpoint)


def merge_cities(table: DataFrame, new: DataFrame) -> DataFrame:
    """Per city: records added up, and the values of the latest response, ties by its id."""
    latest = F.max(F.struct("fetched_at", "fetch_id", *READING_FIELDS)).alias("last")
    both = table.unionByName(new).groupBy("city").agg(F.sum("records").alias("records"), latest)
    return both.select("city", "records", "last.fetch_id", "last.fetched_at",
                       *[f"last.{field}" for field in READING_FIELDS])
