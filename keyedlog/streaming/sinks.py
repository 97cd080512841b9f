"""Per-batch outputs and the tables read back from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, location: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``location/batch_id=N``, replacing a replayed batch."""
    df.write.mode("overwrite").format(fmt).save(f"{location}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """All batch outputs under ``location`` with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def latest_from_changelog(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final table of a changelog: per key, the row of the latest batch that emitted it."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    packed = F.max(F.struct("batch_id", *values)).alias("_last")
    latest = changes.groupBy(*keys).agg(packed)
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def run_available(stream: DataFrame, handler: BatchFn, checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop.

    The checkpoint records which input was handled; running again with the
    same checkpoint resumes after the last completed batch.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def fan_out_handler(branches: dict[str, Callable[[DataFrame, int], DataFrame]], out: str,
                    write: Callable[[DataFrame, str, int], None] = write_batch) -> BatchFn:
    """One micro-batch feeding several outputs: computed once, each branch written.

    The batch is persisted so the branches share its upstream work; a batch that
    its caller has persisted stays so, for what the caller does with it next.
    ``write`` stores the rows of a branch in ``out/<branch>`` under the batch's number.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        shared = batch.is_cached
        if not shared:
            batch.persist()
        try:
            for name, make in branches.items():
                write(make(batch, batch_id), f"{out}/{name}", batch_id)
        finally:
            if not shared:
                batch.unpersist()
    return handle


def console_lines(lines: DataFrame, checkpoint: str) -> StreamingQuery:
    """Print a stream of ``line`` strings on the console, as the labeled printer does."""
    return (lines.select("line").writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
