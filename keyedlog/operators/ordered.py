"""Order-dependent values per log partition, computed without one task per partition.

Running values along a log partition (a running maximum of timestamps, dense
offsets) naively need a window over the whole partition, which puts one log
partition -- possibly a third of all records -- into a single task.  Here the
order is cut into slices: each slice is summarised on its own (maximum or row
count), the few slice summaries are combined in order with a window over a small
table, and the combined value is joined back and finished inside each slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.operators.joins import small_side
from keyedlog.session import work_location

# Rows per slice of a log partition when slicing by offset.
DEFAULT_SLICE_ROWS = 1 << 18


def evaluate_once(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of struct ``fields`` as columns, computed exactly once per row.

    The struct goes through a one-element ``inline``.  Catalyst does not copy a
    generator's output back into later filters and projections, so an
    expensive expression (a JSON parse, a validity check) referenced many
    times downstream is still evaluated once.
    """
    return df.select("*", F.inline(F.array(fields)))


def running_max_by_offset(df: DataFrame, group_cols: Sequence[str], value_col: str,
                          out_col: str, inclusive: bool = True,
                          slice_rows: int = DEFAULT_SLICE_ROWS,
                          order_col: str = "offset") -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over earlier offsets of the same group.

    Rows are ordered by ``offset`` within ``group_cols``.  With ``inclusive`` the
    row itself counts; otherwise only strictly lower offsets do (null when there
    are none).  Offsets are dense positions, so ``offset div slice_rows`` cuts a
    group into slices of bounded size whatever its total size.  One shuffle by
    (group, slice) feeds both the running maximum inside each slice and the
    slice maxima; the slice maxima (one row per slice) are combined in order
    and joined back.  Any other whole number can take the place of the offset as
    ``order_col``; a slice then spans ``slice_rows`` of its units.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "_slice"]
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(slice_rows)))
    within = Window.partitionBy(*keys).orderBy(order_col)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = (sliced.withColumn("_local_max", F.max(value_col).over(frame))
             .withColumn("_slice_max", F.max(value_col).over(Window.partitionBy(*keys))))
    per_slice = local.groupBy(*keys).agg(F.max("_slice_max").alias("_slice_max"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_slice.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)],
                              F.max("_slice_max").over(before).alias("_prefix_max"))
    # A null-safe match adds no inferred not-null filter to either side, so both
    # uses of ``local`` keep the same plan and share one scan and shuffle.
    cond = [local[k].eqNullSafe(prefix[f"_p{i}"]) for i, k in enumerate(keys)]
    joined = local.drop("_slice_max").join(prefix, cond, "left")
    return joined.withColumn(out_col, F.greatest("_prefix_max", "_local_max")).drop(
        "_slice", "_prefix_max", "_local_max", *[f"_p{i}" for i in range(len(keys))])


def assign_dense_offsets(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                         out_col: str = "offset", base: DataFrame | None = None,
                         slices: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... per group in ``order_cols`` order (plus a base per group).

    The rows are range-partitioned on (group, order) so every task holds one
    contiguous slice of the global order, sorted inside.  The slice and the row
    position are stored with the rows as a table in the checkpoint folder,
    which fixes the numbering across recomputation (or lost executors) and
    cuts the lineage.  Rows per (group,
    slice) are counted, the counts are summed in slice order per group over a
    table of (groups + slices) rows, and each row's offset is its slice's start
    plus its place in the slice.  ``base`` (columns ``group_cols`` and ``base``)
    shifts a group's numbering, for appends after existing offsets.
    """
    spark = df.sparkSession
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    stored = work_location(spark, "numbered")
    ranged.write.parquet(stored)
    ranged = spark.read.parquet(stored)
    counts = ranged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if base is not None:
        counts = counts.join(base.select(*group_cols, "base"), group_cols, "left")
        start = F.coalesce(F.col("base"), F.lit(0)) + F.col("_before")
    else:
        start = F.col("_before")
    counts = counts.select(*group_cols, "_slice", "_first", start.alias("_start"))
    # At most (groups + slices) rows: broadcast once its size is checked.
    out = ranged.join(small_side(counts), [*group_cols, "_slice"])
    out = out.withColumn(out_col, (F.col("_start") + F.col("_pos") - F.col("_first")).cast("bigint"))
    return out.drop("_slice", "_pos", "_first", "_start")
