"""Routing records to log partitions and numbering them within each partition.

A producer decides a record's partition from its key (``partition_by_key`` for
the default murmur2 partitioner, ``partition_by_string_hash`` for the custom
string-hash one) and the log gives it the next offset of that partition.  Here
both happen in bulk: partitions are a computed column, offsets come from
``assign_dense_offsets``, which never puts a whole partition into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.functions.hashing import murmur2_partition, spread_partition, string_hash_partition
from keyedlog.operators.ordered import assign_dense_offsets

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def partition_by_key(df: DataFrame, n: int | Column, spread_by: Sequence[str]) -> DataFrame:
    """Add ``partition`` from the default murmur2 partitioner over ``n`` partitions.

    Records with a null key may go to any partition; they are spread by a hash
    of ``spread_by`` so they do not pile onto one partition.
    """
    spread = spread_partition(n, *[F.col(c) for c in spread_by])
    return df.withColumn("partition", F.coalesce(murmur2_partition("key", n), spread))


def partition_by_string_hash(df: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Route by the custom string-hash partitioner; returns (routed, rejected null keys)."""
    routed = df.where(F.col("key").isNotNull()).withColumn(
        "partition", string_hash_partition("key", n))
    return routed, df.where(F.col("key").isNull())


def produce(records: DataFrame, topic: str, order: Sequence[str],
            base: DataFrame | None = None) -> DataFrame:
    """Give routed records their topic and dense offsets per partition in ``order``.

    ``records`` has ``partition`` set.  ``base`` (``partition, base``) starts a
    partition's numbering after its existing records.
    """
    with_topic = records.withColumn("topic", F.lit(topic))
    base_by = None
    if base is not None:
        base_by = base.select(F.lit(topic).alias("topic"), "partition", "base")
    return assign_dense_offsets(with_topic, ["topic", "partition"], order, "offset", base_by)


def end_offsets(log: DataFrame) -> DataFrame:
    """``topic, partition, base``: each partition's end offset (last offset + 1)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("base"))


def index_partitions(log: DataFrame, topic: str) -> DataFrame:
    """Partitions of ``topic`` sorted ascending with their index ``slot`` 0..n-1.

    The sorted list of a topic's partitions (one entry per partition) is a
    scalar subquery; each partition finds its place in it.
    """
    parts = log.where(F.col("topic") == topic).select("partition").distinct()
    ordered = parts.select(F.sort_array(F.collect_list("partition"))).scalar()
    return parts.withColumn("slot", (F.array_position(ordered, F.col("partition")) - 1).cast("int"))


def write_topic(records: DataFrame, destination: str) -> None:
    """Append records to a topic folder partitioned by topic and partition.

    Existing files are never rewritten: new records land in new files.
    """
    records.write.mode("append").partitionBy("topic", "partition").parquet(destination)


def route_counts(keyed: DataFrame, n: int) -> DataFrame:
    """How both partitioners spread keyed messages over ``n`` partitions.

    One row per (partitioner, partition 0..n-1), empty partitions included:
    messages, distinct keys and share of all messages considered.  Messages
    are first counted per key, so each distinct key is hashed once.
    """
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    both = per_key.select("key", "n", F.explode(F.array(
        F.struct(F.lit("murmur2").alias("partitioner"),
                 murmur2_partition("key", n).alias("partition")),
        F.struct(F.lit("string_hash").alias("partitioner"),
                 string_hash_partition("key", n).alias("partition")))).alias("r"))
    counts = both.groupBy(F.col("r.partitioner").alias("partitioner"),
                          F.col("r.partition").alias("partition")).agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("keys"))
    spark = keyed.sparkSession
    grid = spark.range(n).select(F.col("id").cast("int").alias("partition"), F.explode(
        F.array(F.lit("murmur2"), F.lit("string_hash"))).alias("partitioner"))
    full = grid.join(counts, ["partitioner", "partition"], "left").fillna(0, ["messages", "keys"])
    total = F.sum("messages").over(Window.partitionBy("partitioner"))
    share = F.when(total > 0, F.col("messages") / total).otherwise(F.lit(0.0))
    return full.select("partitioner", "partition", F.col("messages").cast("bigint"),
                       F.col("keys").cast("bigint"), share.cast("double").alias("share"))


def with_source_position(records: DataFrame) -> DataFrame:
    """Keep a record's original partition and offset before it is routed again."""
    return records.withColumnRenamed("partition", "source_partition").withColumnRenamed(
        "offset", "source_offset")


def reroute(records: DataFrame, topic: str, n: int, null_partition: int | None = None) -> DataFrame:
    """Copy records into a topic of ``n`` partitions by key hash, keeping each key's order.

    Offsets follow (timestamp, source partition, source offset), so two records
    of one key keep their relative order in the new partition.  Null keys are
    spread over all partitions unless ``null_partition`` names theirs.  The key is
    hashed before copies of a source position are removed (copies are
    identical), so hashing stays in the scan's tasks.
    """
    src = with_source_position(records.drop("topic"))
    routed = partition_by_key(src, n, ["source_partition", "source_offset"])
    if null_partition is not None:
        routed = routed.withColumn("partition", F.when(F.col("key").isNull(), null_partition).otherwise(
            F.col("partition")))
    routed = routed.dropDuplicates(["source_partition", "source_offset"])
    return produce(routed, topic, ["timestamp", "source_partition", "source_offset"])


def assign_offsets(df: DataFrame, order_by: Sequence[str], base: DataFrame | None = None) -> DataFrame:
    """Number records per (topic, partition) 0, 1, 2, ... in ``order_by`` order, after ``base``.

    ``base`` has ``topic, partition, base`` (for example ``end_offsets`` of the
    existing log) so new records continue a partition's offsets.
    """
    return assign_dense_offsets(df, ["topic", "partition"], order_by, "offset", base)
