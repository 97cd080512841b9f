"""Record logs: one row per record as a log reader sees it.

A log table has the envelope ``key, value, topic, partition, offset,
timestamp``.  A record is identified by its position ``(topic, partition,
offset)``; a log may hold the same record more than once (redelivery).  The
readers here select topics, partitions and start positions as filters that
Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Batch read of one Parquet table in ``location``."""
    return spark.read.parquet(table_path(location, name))


def read_table_stream(spark: SparkSession, location: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every landed file becomes input once.

    The table may be a single file or a folder of files; both are read as a
    folder filtered to the table's files, so new files that land under the
    same name pattern are picked up by later micro-batches.
    """
    path = table_path(location, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def select_topic(df: DataFrame, topic: str | None) -> DataFrame:
    """Records of one topic (all topics when ``topic`` is None)."""
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log position; redelivered copies collapse to one.

    A redelivery repeats the whole row (same position, same key, value and
    timestamp), so removing identical rows leaves one row per position.  This
    plans as a hash aggregate keyed by the row, which is close to unique (no
    hot key) and combines partially before the shuffle; select the columns a
    job needs first so the scan reads only those.  Logs whose copies might
    disagree are checked with ``reports.positions`` (see the dedupe job).
    """
    return df.distinct()


def read_topic(spark: SparkSession, location: str, table: str, topic: str | None,
               streaming: bool = False) -> DataFrame:
    """One topic of a log table with full envelope, each record once.

    In streaming mode the copies of one position are removed within each
    micro-batch by the sink (see ``keyedlog.streaming``); the batch form removes
    them here.
    """
    if streaming:
        return select_topic(read_table_stream(spark, location, table), topic)
    return distinct_records(select_topic(read_table(spark, location, table), topic))


def read_partitions(df: DataFrame, partitions: Iterable[int]) -> DataFrame:
    """Only the chosen partitions; the others are never read."""
    return df.where(F.col("partition").isin([int(p) for p in partitions]))


def start_condition(starts: Mapping[int, object]) -> Column:
    """Filter for explicit starts per partition.

    ``starts`` maps a partition to ``'beginning'``, ``'end'`` or an inclusive
    offset.  ``'end'`` is the end offset when the job starts, so over a table
    that is already complete it selects nothing.  Partitions without a start
    are not read.
    """
    cond = F.lit(False)
    for part, start in starts.items():
        if start == "end":
            continue
        on_part = F.col("partition") == F.lit(int(part))
        if start != "beginning":
            on_part = on_part & (F.col("offset") >= F.lit(int(start)))
        cond = cond | on_part
    return cond


def read_from_offsets(df: DataFrame, starts: Mapping[int, object]) -> DataFrame:
    """Records at or after each partition's start (see ``start_condition``)."""
    return df.where(start_condition(starts))


def seek_positions(spark: SparkSession, starts: Mapping[int, object],
                   log_now: DataFrame | None = None) -> DataFrame:
    """Start offset per chosen partition: ``partition, start``.

    'beginning' is offset 0 and an integer is itself; 'end' is the partition's
    end offset in ``log_now`` (the log as it is when the job starts), so only
    records added later are read.  Partitions absent from ``starts`` get no row.
    """
    rows = [(int(p), None if s == "end" else 0 if s == "beginning" else int(s))
            for p, s in starts.items()]
    pos = spark.createDataFrame(rows, "partition int, start bigint")
    ends = [int(p) for p, s in starts.items() if s == "end"]
    if not ends:
        return pos
    if log_now is None:
        return pos.where(F.col("start").isNotNull())
    end_now = log_now.where(F.col("partition").isin(ends)).groupBy("partition").agg(
        (F.max("offset") + 1).alias("_end"))
    return pos.join(end_now, "partition", "left").select(
        "partition", F.coalesce("start", "_end", F.lit(0)).alias("start"))


def read_from_seek(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start; partitions without a start are not read.

    Works on batch and streaming ``df`` (a join with the small positions table).
    """
    from keyedlog.operators.joins import small_side
    return df.join(small_side(positions), "partition").where(F.col("offset") >= F.col("start")).drop("start")


def read_from_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after a per-partition start held in a DataFrame.

    ``positions`` has ``topic, partition, start``; partitions missing from it
    start at 0.  It holds one row per topic partition, so it is broadcast
    once its size is checked (and joined by shuffle otherwise).
    """
    from keyedlog.operators.joins import small_side
    pos = small_side(positions.select("topic", "partition", "start"))
    joined = df.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("start"), F.lit(0))).drop("start")


def utc_instant(local_time: Column) -> Column:
    """A timestamp without time zone read as UTC, whatever the session time zone."""
    secs = F.date_part(F.lit("SECOND"), local_time)
    return F.make_timestamp(F.year(local_time), F.month(local_time), F.dayofmonth(local_time),
                            F.hour(local_time), F.minute(local_time), secs, F.lit("UTC"))


def to_records(df: DataFrame, key: Column, value: Column, timestamp: Column,
               keep: Iterable[str] = ()) -> DataFrame:
    """Turn any table into keyed records: ``key``, ``value``, ``timestamp``."""
    return df.select(*keep, key.alias("key"), value.alias("value"), timestamp.alias("timestamp"))


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work, when the scan is narrow.

    A scan yields one task per file split; a few large unsplittable files
    leave most cores idle during parsing, hashing or payload coding.  Only
    then are rows dealt round-robin to ``defaultParallelism`` tasks; a wide
    scan is left as it is, so at scale this adds no shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    if current < target:
        return df.repartition(target)
    return df
