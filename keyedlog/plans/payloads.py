"""Jobs over encoded weather payloads: decode, audit, re-frame, re-key and ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.text import labeled_line, upper_full, utf8_text
from keyedlog.operators import tables
from keyedlog.operators.payloads import (SCHEMA_ID, SINGLE_OBJECT,
                                         Registry, decode_frames, encode_frames,
                                         observation_fields)
from keyedlog.operators.weather import READING_FIELDS
from keyedlog.plans.weather import parsed_responses
from keyedlog.session import work_location
from keyedlog.sources.logs import distinct_records, read_table, select_topic, spread_rows

PAYLOADS = "weather_payloads"
SINGLE_OBJECT_TOPIC = "weather-obs"
REGISTRY_TOPIC = "weather-obs-registry"
OBSERVATION_SUBJECT = "weather-obs-registry-value"
READINGS_SUBJECT = "weather-readings-value"
UPPER_SUBJECT = "weather-obs-upper-value"
FRAMING = {SINGLE_OBJECT_TOPIC: SINGLE_OBJECT, REGISTRY_TOPIC: SCHEMA_ID}


def registry(spark: SparkSession, location: str) -> Registry:
    return Registry.from_table(read_table(spark, location, "registered_schemas"))


def decoded_topic(spark: SparkSession, location: str, topic: str, reg: Registry,
                  reader_id: int | None = None, dedupe: bool = True) -> DataFrame:
    """A weather topic with ``status``, ``writer_id`` and the observation ``record``.

    Payloads are decoded where they are read, before copies of a position are
    removed: copies are identical, so this changes no result and keeps the
    decoding in the scan's tasks rather than after a shuffle.
    """
    reader_id = reader_id or reg.id_for(OBSERVATION_SUBJECT, 1)
    raw = spread_rows(select_topic(read_table(spark, location, PAYLOADS), topic))
    decoded = decode_frames(raw, reg, FRAMING[topic], reader_id)
    return distinct_records(decoded) if dedupe else decoded


def _set_aside(spark: SparkSession, decoded: DataFrame, name: str) -> str:
    """Write records that could not be decoded, value bytes included, with the reason."""
    out = work_location(spark, name)
    bad = decoded.where(~F.col("status").isin("ok", "null"))
    bad.select("topic", "partition", "offset", "key", "value", "timestamp", "status",
               "writer_id").write.mode("overwrite").parquet(out)
    return out


def _persisted(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = work_location(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def list_decoded_weather(spark: SparkSession, location: str) -> DataFrame:
    """Single-object framed observations as compact JSON text with position and key."""
    reg = registry(spark, location)
    decoded = _persisted(spark, decoded_topic(spark, location, SINGLE_OBJECT_TOPIC, reg),
                         "decoded-weather")
    _set_aside(spark, decoded, "undecodable-weather")
    ok = decoded.where(F.col("status") == "ok")
    return ok.select("partition", "offset", "key", "timestamp",
                     F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))


def list_decoded_registry_weather(spark: SparkSession, location: str) -> DataFrame:
    """Schema-id framed observations resolved to the version-1 reader, as typed columns."""
    reg = registry(spark, location)
    decoded = _persisted(spark, decoded_topic(spark, location, REGISTRY_TOPIC, reg),
                         "decoded-registry-weather")
    _set_aside(spark, decoded, "undecodable-registry-weather")
    ok = decoded.where(F.col("status") == "ok")
    return ok.select("partition", "offset", "key", "timestamp",
                     F.col("writer_id").alias("schema_id"), *observation_fields())


def decode_registry_as_latest_version(spark: SparkSession, location: str) -> DataFrame:
    """Schema-id framed observations resolved to the newest registered version."""
    reg = registry(spark, location)
    decoded = decoded_topic(spark, location, REGISTRY_TOPIC, reg, reg.latest(OBSERVATION_SUBJECT))
    ok = decoded.where(F.col("status") == "ok")
    return ok.select("partition", "offset", "key", "timestamp",
                     F.col("writer_id").alias("schema_id"), *observation_fields(),
                     F.col("record.station").alias("station"))


def _both_topics(spark: SparkSession, location: str, reg: Registry) -> DataFrame:
    frames = [decoded_topic(spark, location, t, reg) for t in FRAMING]
    return frames[0].unionByName(frames[1])


def payload_schema_usage(spark: SparkSession, location: str) -> DataFrame:
    """Records per topic, decode status and writer schema."""
    reg = registry(spark, location)
    both = _both_topics(spark, location, reg)
    return both.groupBy("topic", "status", "writer_id").agg(
        F.count(F.lit(1)).alias("records"))


def daily_city_weather(spark: SparkSession, location: str) -> DataFrame:
    """Each city's weather per UTC day: extremes, means and the most frequent condition.

    Both weather topics count.  An observation counts once for each different
    condition it lists; of equally frequent ones the first in code point order
    is reported.
    """
    record = F.col("record")
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    seen = _both_topics(spark, location, registry(spark, location)).where("status = 'ok'").select(
        upper_full(record["name"]).alias("city"), day.alias("day"), record["readings"].alias("r"),
        F.array_distinct(record["conditions"]["main"]).alias("mains"))
    seen = _persisted(spark, seen, "daily-weather")
    days = seen.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.min("r.temp_min").alias("lowest_temp"),
        F.max("r.temp_max").alias("highest_temp"),
        *[F.avg(f"r.{f}").alias(f"mean_{f}") for f in ("temp", "pressure", "humidity")])
    mains = (seen.select("city", "day", F.explode("mains").alias("main")).where("main IS NOT NULL")
             .groupBy("city", "day", "main").agg((-F.count(F.lit(1))).alias("rank"))
             .groupBy("city", "day").agg(F.min(F.struct("rank", "main"))["main"].alias("main_condition")))
    return days.join(mains, ["city", "day"], "left")


def undecodable_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Records of both weather topics that cannot be decoded, written to a dead-letter table."""
    reg = registry(spark, location)
    out = _set_aside(spark, _both_topics(spark, location, reg), "dead-letter")
    return spark.read.parquet(out).select("topic", "partition", "offset", "key", "timestamp",
                                          "status", "writer_id")


def decoded_registry_records(spark: SparkSession, location: str, reg: Registry) -> DataFrame:
    """Decodable records of the schema-id framed topic, each once, resolved to version 1."""
    decoded = decoded_topic(spark, location, REGISTRY_TOPIC, reg)
    return decoded.where(F.col("status") == "ok")


def reframe_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Schema-id framed observations re-framed as single-object payloads of the reader schema.

    Decoding and re-encoding run where the records are read; copies of a
    position are removed afterwards (they are identical, and so are their
    encodings).
    """
    reg = registry(spark, location)
    reader = reg.id_for(OBSERVATION_SUBJECT, 1)
    ok = decoded_topic(spark, location, REGISTRY_TOPIC, reg, dedupe=False).where(
        F.col("status") == "ok")
    out = ok.select("partition", "offset", "key",
                    encode_frames("record", reg, SINGLE_OBJECT, reader).alias("value"),
                    "timestamp")
    return _persisted(spark, out.distinct(), "reframed")


def with_upper_name(record: Column) -> Column:
    """The observation with its city name upper-cased (full Unicode mapping)."""
    return record.withField("name", upper_full(F.coalesce(record["name"], F.lit("null"))))


def normalize_city_names(spark: SparkSession, location: str) -> DataFrame:
    """Observations with upper-cased city names, re-encoded under the output subject.

    One pass decodes, upper-cases and re-encodes where the records are read,
    then removes copies and stores the result; the output topic, the
    set-aside records and the printed lines are all taken from that table.
    """
    reg = registry(spark, location)
    out_id = reg.latest(UPPER_SUBJECT)
    decoded = decoded_topic(spark, location, REGISTRY_TOPIC, reg, dedupe=False)
    upper = F.when(F.col("status") == "ok", with_upper_name(F.col("record")))
    staged = decoded.withColumn("record", upper).withColumn(
        "encoded", F.when(F.col("status") == "ok",
                          encode_frames("record", reg, SCHEMA_ID, out_id)))
    done = _persisted(spark, staged.distinct(), "normalized-stage")
    _set_aside(spark, done, "undecodable-normalize")
    ok = done.where(F.col("status") == "ok")
    out = work_location(spark, "normalized")
    result = ok.select(F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"), "key",
                       F.col("encoded").alias("value"), "timestamp")
    result.write.mode("overwrite").parquet(f"{out}/topic")
    lines = ok.select(labeled_line("weather-obs-upper", F.col("key"), F.col("record"),
                                   ok.schema["record"].dataType).alias("line"))
    lines.write.mode("overwrite").text(f"{out}/lines")
    return spark.read.parquet(f"{out}/topic")


def readings_records(ok: DataFrame) -> DataFrame:
    """Decoded observations re-keyed by upper-cased city name, with the readings as value."""
    key = upper_full(F.coalesce(F.col("record.name"), F.lit("null")))
    return ok.select(key.alias("key"), *[F.col(f"record.readings.{f}").alias(f) for f in READING_FIELDS],
                     F.col("partition").alias("source_partition"),
                     F.col("offset").alias("source_offset"), "timestamp")


def encoded_readings(readings: DataFrame, reg: Registry) -> DataFrame:
    """Readings records framed under the readings subject (schema-id framing)."""
    rid = reg.latest(READINGS_SUBJECT)
    value = encode_frames(f"struct({', '.join(READING_FIELDS)})", reg, SCHEMA_ID, rid)
    return readings.select("key", value.alias("value"), "timestamp", "source_partition",
                           "source_offset")


def readings_by_city(spark: SparkSession, location: str) -> DataFrame:
    """Decoded observations re-keyed by city name, written to a readings topic."""
    reg = registry(spark, location)
    readings = readings_records(decoded_registry_records(spark, location, reg))
    out = work_location(spark, "readings-by-city")
    readings.write.mode("overwrite").parquet(f"{out}/table")
    readings = spark.read.parquet(f"{out}/table")
    encoded_readings(readings, reg).write.mode("overwrite").parquet(f"{out}/topic")
    return readings


def latest_readings(readings: DataFrame) -> DataFrame:
    """Latest readings per city in arrival order (timestamp, partition, offset)."""
    renamed = readings.withColumnRenamed("key", "city").withColumnRenamed(
        "source_partition", "partition").withColumnRenamed("source_offset", "offset")
    latest = tables.latest_per_key(renamed, ["city"], tables.ARRIVAL, READING_FIELDS)
    return latest.select("city", *READING_FIELDS, "timestamp", "partition", "offset")


def city_readings(spark: SparkSession, location: str) -> DataFrame:
    """Publish upper-cased observations and readings by city; keep the latest readings per city.

    One pass decodes, upper-cases and encodes both published forms where the
    records are read; copies are removed and the result stored once, and the
    two topics, the printed lines and the latest-readings table come from it.
    """
    reg = registry(spark, location)
    upper_id = reg.latest(UPPER_SUBJECT)
    readings_id = reg.latest(READINGS_SUBJECT)
    ok = decoded_topic(spark, location, REGISTRY_TOPIC, reg, dedupe=False).where(
        F.col("status") == "ok")
    ok = ok.withColumn("record", with_upper_name(F.col("record")))
    staged = ok.select(
        "key", "timestamp", "partition", "offset", "record",
        encode_frames("record", reg, SCHEMA_ID, upper_id).alias("upper_value"),
        encode_frames("record.readings", reg, SCHEMA_ID, readings_id).alias("readings_value"))
    out = work_location(spark, "city-readings")
    staged.distinct().write.mode("overwrite").parquet(f"{out}/staged")
    done = spark.read.parquet(f"{out}/staged")
    done.select("key", F.col("upper_value").alias("value"), "timestamp",
                F.col("partition").alias("source_partition"),
                F.col("offset").alias("source_offset")).write.mode("overwrite").parquet(
        f"{out}/upper-topic")
    readings = readings_records(done)
    # The record's name is already upper-cased, so it is the readings key as is.
    done.select(F.col("record.name").alias("key"), F.col("readings_value").alias("value"),
                "timestamp", F.col("partition").alias("source_partition"),
                F.col("offset").alias("source_offset")).write.mode("overwrite").parquet(
        f"{out}/readings-topic")
    rec_type = done.schema["record"].dataType
    upper_lines = done.select(labeled_line("weather-obs-upper", F.col("key"), F.col("record"),
                                           rec_type).alias("line"))
    reading_lines = readings.select(labeled_line(
        "weather-readings", F.col("key"), F.struct(*READING_FIELDS),
        readings.select(F.struct(*READING_FIELDS)).schema[0].dataType).alias("line"))
    upper_lines.unionByName(reading_lines).write.mode("overwrite").text(f"{out}/lines")
    latest_readings(readings).write.mode("overwrite").parquet(f"{out}/latest")
    return spark.read.parquet(f"{out}/latest")


def filtered_latest_readings(spark: SparkSession, location: str,
                             predicate: Column | None = None) -> DataFrame:
    """Latest readings per city, kept only while the latest record passes ``predicate``."""
    predicate = predicate if predicate is not None else F.col("temp") < 290
    reg = registry(spark, location)
    latest = latest_readings(readings_records(decoded_registry_records(spark, location, reg)))
    return tables.filter_table(latest, predicate)


def _ingest(spark: SparkSession, location: str, framing: str, topic: str) -> DataFrame:
    reg = registry(spark, location)
    schema_id = reg.id_for(OBSERVATION_SUBJECT, 1)
    out = work_location(spark, f"ingest-{topic}")
    # Parsed once into a table; rejects and produced records both come from it.
    parsed_responses(spark, location).select(
        "fetch_id", "city", "fetched_at", "error", "observation").write.parquet(f"{out}/parsed")
    parsed = spread_rows(spark.read.parquet(f"{out}/parsed"))
    parsed.where(F.col("error").isNotNull()).select(
        "fetch_id", "city", "fetched_at", F.col("error").alias("reason")).write.mode(
        "overwrite").parquet(f"{out}/rejects")
    produced = parsed.where(F.col("error").isNull()).select(
        "fetch_id", F.col("city").alias("key"),
        encode_frames("observation", reg, framing, schema_id).alias("value"),
        F.col("fetched_at").alias("timestamp"), F.lit(topic).alias("topic"))
    produced.write.mode("append").partitionBy("topic").parquet(f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select("fetch_id", "key", "value", "timestamp")


def ingest_weather_single_object(spark: SparkSession, location: str) -> DataFrame:
    """Landed responses as single-object framed observations keyed by requested city."""
    return _ingest(spark, location, SINGLE_OBJECT, SINGLE_OBJECT_TOPIC)


def ingest_weather_schema_id(spark: SparkSession, location: str) -> DataFrame:
    """Landed responses as schema-id framed observations keyed by requested city."""
    return _ingest(spark, location, SCHEMA_ID, REGISTRY_TOPIC)


def archive_topics(records: DataFrame, reg: Registry, framing: dict[str, str], out: str) -> DataFrame:
    """Archive raw records of many topics as readable text, each value by its topic's format.

    ``records`` has keys and values as the bytes that a broker delivers.  Values
    of the topics in ``framing`` are encoded observations, archived as JSON; all
    others are text.  One pass decodes every topic.  ``raw`` keeps the bytes of
    values that cannot be decoded, with the reason in ``status``.
    """
    reader = reg.id_for(OBSERVATION_SUBJECT, 1)
    decoded = decode_frames(spread_rows(records), reg, framing, reader)
    plain = ~F.col("topic").isin(*framing)
    status = F.when(plain, F.when(F.col("value").isNull(), "null").otherwise("ok")).otherwise(F.col("status"))
    text = F.when(plain, utf8_text(F.col("value"))).otherwise(
        F.to_json("record", {"ignoreNullFields": "false"}))
    rows = decoded.select("topic", "partition", "offset", "timestamp", utf8_text(F.col("key")).alias("key"),
                          status.alias("status"), text.alias("text"),
                          F.when(~status.isin("ok", "null"), F.col("value")).alias("raw"))
    distinct_records(rows).write.partitionBy("topic").parquet(out)
    return records.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)
