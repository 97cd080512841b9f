"""The exact per-partition late-data rule as a stream, without per-partition tasks.

Stream time is sequential along a log partition, but it only needs two
numbers carried between micro-batches: the greatest timestamp and the last
offset handled in each partition.  Each micro-batch

1. drops offsets already handled (redeliveries), and identical copies;
2. computes every record's stream time with the sliced running maximum
   (``running_max_by_offset``), raised to the stream time carried in;
3. counts the records that are not late per (user, window) and writes those
   counts as this batch's deltas;
4. writes the carried numbers for the next batch.

Both outputs are stored under the batch id and replaced on replay; the carried
numbers a batch reads are those of the batch before it, so a replay computes
the same result.  Counts live in the delta files, not in executor memory, so
no window state has to be evicted; the totals are the sum of the deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.session import read_if_any
from keyedlog.operators import windows
from keyedlog.operators.ordered import running_max_by_offset
from keyedlog.sources.logs import read_table_stream
from keyedlog.streaming.sinks import run_available, write_batch

TOPIC_PARTITION = ["topic", "partition"]
STATE_SCHEMA = "topic string, partition int, stream_time timestamp, last_offset bigint, batch_id bigint"


def carried_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Per partition ``stream_time`` and ``last_offset`` after the batch before ``batch_id``."""
    states = read_if_any(spark, state_dir, STATE_SCHEMA)
    earlier = states.where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).scalar()
    return earlier.where(F.col("batch_id") == last).drop("batch_id")


def late_rule_handler(out: str, size: str, grace_seconds: int):
    spark_holder = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = spark_holder.setdefault("s", batch.sparkSession)
        prev = carried_state(spark, f"{out}/state", batch_id)
        recs = batch.select("topic", "partition", "offset", "value", "timestamp").distinct()
        recs = recs.join(prev, TOPIC_PARTITION, "left").where(
            F.col("offset") > F.coalesce(F.col("last_offset"), F.lit(-1)))
        carried = F.col("stream_time")
        recs = recs.withColumn("_carried", carried).select(
            "topic", "partition", "offset", "value", "timestamp", "_carried")
        timed = running_max_by_offset(recs, TOPIC_PARTITION, "timestamp", "_run")
        stream_time = F.greatest("_run", "_carried")
        _, end = windows.window_bounds(F.col("timestamp"), size)
        late = end <= stream_time - F.make_dt_interval(secs=F.lit(int(grace_seconds)))
        kept = timed.where(~late & F.col("value").isNotNull())
        deltas = windows.windowed_count(windows.key_by_value(kept.select(
            "value", "timestamp")), size)
        write_batch(deltas, f"{out}/deltas", batch_id)
        moved = recs.groupBy(*TOPIC_PARTITION).agg(
            F.max("timestamp").alias("_ts"), F.max("offset").alias("_off"))
        state = prev.join(moved, TOPIC_PARTITION, "full").select(
            *TOPIC_PARTITION, F.greatest("stream_time", "_ts").alias("stream_time"),
            F.greatest("last_offset", "_off").alias("last_offset"))
        write_batch(state, f"{out}/state", batch_id)

    return handle


def exact_late_deltas(spark: SparkSession, location: str, table: str, out: str, checkpoint: str,
                      size: str = windows.DEFAULT_SIZE,
                      grace_seconds: int = windows.DEFAULT_GRACE_SECONDS,
                      max_files_per_trigger: int | None = None) -> None:
    """Run the late rule over a log stream, writing per-batch count deltas under ``out``."""
    stream = read_table_stream(spark, location, table, max_files_per_trigger)
    run_available(stream, late_rule_handler(out, size, grace_seconds), checkpoint)


def totals(spark: SparkSession, out: str, threshold: int = windows.DEFAULT_THRESHOLD) -> DataFrame:
    """(user, window) counts over all batches, kept when above ``threshold``."""
    deltas = spark.read.parquet(f"{out}/deltas")
    summed = deltas.groupBy("user", "window_start", "window_end").agg(
        F.sum("operations").alias("operations"))
    return windows.above_threshold(summed, threshold)
