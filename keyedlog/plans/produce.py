"""Jobs that produce records into topics: routing by key hash and numbering offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.hashing import string_hash_partition
from keyedlog.operators import routing
from keyedlog.operators.joins import small_side
from keyedlog.session import work_location
from keyedlog.sources import appends
from keyedlog.sources.logs import read_table, select_topic, spread_rows, utc_instant

OUTBOUND = "outbound_messages"
MESSAGE_COLUMNS = ["message_id", "key", "value", "topic", "partition", "offset", "timestamp"]
MESSAGE_SCHEMA = ("message_id bigint, key string, value string, topic string, partition int, offset bigint, "
                  "timestamp timestamp")
MESSAGE_ORDER = ["timestamp", "message_id"]


def outbound(spark: SparkSession, location: str, route=None) -> DataFrame:
    """Messages waiting to be produced, each message once, as records.

    ``route`` (a DataFrame -> DataFrame function that adds ``partition``) runs
    before repeated messages are removed, so key hashing happens in the scan's
    tasks; repeated rows are identical and get the same partition.
    """
    msgs = spread_rows(read_table(spark, location, OUTBOUND)).select(
        "message_id", "key", F.col("body").alias("value"), F.col("created_at").alias("timestamp"))
    if route is not None:
        msgs = route(msgs)
    return msgs.dropDuplicates(["message_id"])


def append_messages(routed: DataFrame, topic: str, folder: str, name: str | None = None,
                    after: DataFrame | None = None) -> DataFrame:
    """Append routed messages to a topic folder, after the records it already holds.

    ``after`` has records of the topic that are stored elsewhere.  An append
    whose ``name`` is finished is not made again.  Returns the folder's records.
    """
    spark = routed.sparkSession
    if name is None or name not in appends.finished(spark, folder):
        held = appends.read(spark, folder, MESSAGE_SCHEMA).where(F.col("topic") == topic)
        held = held.select("topic", "partition", "offset")
        base = routing.end_offsets(held if after is None else held.union(after.select(held.columns)))
        new = routing.produce(routed, topic, MESSAGE_ORDER, base.select("partition", "base"))
        appends.append(new.select(*MESSAGE_COLUMNS), folder, name, ["topic", "partition"])
    return appends.read(spark, folder, MESSAGE_SCHEMA)


def produce_with_default_partitioner(spark: SparkSession, location: str, topic: str = "outbound",
                                     n: int = 3, out: str | None = None) -> DataFrame:
    """Produce outbound messages to ``n`` partitions routed by murmur2 of the key.

    ``out`` is the topic's folder; offsets continue after what it holds.
    """
    routed = outbound(spark, location, lambda m: routing.partition_by_key(m, n, ["message_id"]))
    return append_messages(routed, topic, out or work_location(spark, "topic"))


def produce_with_string_hash_partitioner(spark: SparkSession, location: str, topic: str = "outbound",
                                         n: int = 3, out: str | None = None) -> DataFrame:
    """Produce outbound messages routed by the string-hash partitioner; null keys are rejected.

    ``out`` is the topic's folder; offsets continue after what it holds.
    """
    msgs = outbound(spark, location, lambda m: m.withColumn(
        "partition", string_hash_partition("key", n)))
    routed, rejected = msgs.where(F.col("key").isNotNull()), msgs.where(F.col("key").isNull())
    out = out or work_location(spark, "topic")
    appends.append(rejected.select("message_id", F.lit("null_key").alias("reason")), f"{out}-rejected")
    return append_messages(routed, topic, out)


def compare_partitioners(spark: SparkSession, location: str, n: int = 3) -> DataFrame:
    """Messages, distinct keys and share per partition under both partitioners."""
    keyed = outbound(spark, location).where(F.col("key").isNotNull())
    return routing.route_counts(keyed, n)


def reroute_by_key(spark: SparkSession, location: str, source_topic: str = "user-ops",
                   n: int = 12, topic: str | None = None) -> DataFrame:
    """Copy a topic into ``n`` partitions by key hash, keeping each key's order."""
    src = spread_rows(select_topic(read_table(spark, location, "user_operations"), source_topic))
    moved = routing.reroute(src, topic or f"{source_topic}-rerouted", n)
    out = work_location(spark, "rerouted")
    routing.write_topic(moved, out)
    return spark.read.parquet(out).select("key", "value", "partition", "offset", "timestamp",
                                          "source_partition", "source_offset")


def append_to_topic(spark: SparkSession, location: str, topic: str = "alerts-text",
                    out: str | None = None) -> DataFrame:
    """Append outbound messages to an existing text topic, continuing each partition's offsets.

    Partitions of the target, sorted, are slots 0..n-1; a key goes to slot
    murmur2 mod n.  The appended records land in ``out``, the folder of what jobs
    have added to the topic, and follow what it holds.
    """
    log = read_table(spark, location, "text_records").where(F.col("topic") == topic)
    slots = routing.index_partitions(log, topic)
    # Number of target partitions, as a scalar subquery (no join).
    n = slots.select(F.count(F.lit(1)).cast("int")).scalar()
    msgs = outbound(spark, location, lambda m: routing.partition_by_key(m, n, ["message_id"]))
    # Map slot 0..n-1 to the partition number: one row per partition.
    msgs = msgs.withColumnRenamed("partition", "slot").join(small_side(slots), "slot").drop("slot")
    return append_messages(msgs, topic, out or work_location(spark, "appended"), after=log)


def events_to_log(spark: SparkSession, location: str, topic: str = "events", n: int = 3) -> DataFrame:
    """Number the events table into a keyed log of ``n`` partitions, offsets by event id."""
    events = spread_rows(read_table(spark, location, "events"))
    recs = events.select("event_id", F.col("user_id").cast("string").alias("key"),
                         F.col("event_type").alias("value"),
                         utc_instant(F.col("ts")).alias("timestamp"))
    routed = routing.partition_by_key(recs, n, ["event_id"])
    logged = routing.produce(routed, topic, ["event_id"])
    out = work_location(spark, "events-log")
    routing.write_topic(logged, out)
    return spark.read.parquet(out).select("event_id", "key", "value", "partition", "offset",
                                          "timestamp")
