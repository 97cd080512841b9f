"""Approximate statistics over the operations log, from mergeable sketches.

Each estimate is an aggregate whose per-task state is a small sketch
(HyperLogLog++ for distinct counts, a frequent-items sketch for heavy hitters,
a quantile summary for percentiles), so tasks reduce their rows locally and
only sketches cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import windows
from keyedlog.plans.users import operations
from keyedlog.sources.logs import distinct_records

# Relative standard error of the distinct-count sketch (well inside 2%).
DISTINCT_RSD = 0.01
# The frequent-items sketch tracks this many items for each one that can reach
# the asked share, which keeps its count error within a few percent of the cut.
TRACKED_PER_ITEM = 160
MAX_TRACKED_ITEMS = 1_000_000
# Quantile summary accuracy: rank error about 1/accuracy of the population.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_users_per_window(spark: SparkSession, location: str,
                                     size: str = "1 hour") -> DataFrame:
    """Estimated distinct active users per epoch-aligned window."""
    recs = operations(spark, location).where(F.col("value").isNotNull())
    per = recs.groupBy(F.window("timestamp", size).alias("w")).agg(
        F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("users_estimate"))
    return per.select(F.col("w.start").alias("window_start"), "users_estimate")


def approx_top_users(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all operations, with estimated counts.

    One pass computes the record count and a frequent-items sketch of users;
    candidates are kept when their estimate reaches 95% of the cut, which
    admits every user at the cut and no user 10% below it.  The sketch grows
    with ``1 / share``; a share too small for the largest sketch is an error.
    """
    most = math.ceil(1 / (0.9 * share))
    tracked = most * TRACKED_PER_ITEM
    if tracked > MAX_TRACKED_ITEMS:
        raise ValueError(f"a share of {share} needs more than {MAX_TRACKED_ITEMS} tracked items")
    recs = distinct_records(operations(spark, location)).where(F.col("value").isNotNull())
    summary = recs.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("value"), F.lit(most),
                        F.lit(tracked)).alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(share * 0.95)).select(
        F.col("t.item").alias("user"), F.col("t.count").cast("double").alias("operations_estimate"))


def approx_window_count_quantiles(spark: SparkSession, location: str,
                                  size: str = windows.DEFAULT_SIZE) -> DataFrame:
    """Estimated quantiles of per-user, per-window operation counts."""
    counts = windows.user_windows(operations(spark, location), size)
    qs = F.percentile_approx("operations", QUANTILES, QUANTILE_ACCURACY).alias("v")
    est = counts.agg(qs)
    pairs = est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("operations"))).alias("p"))
    return pairs.select(F.col("p.q").cast("double").alias("q"),
                        F.col("p.operations").cast("double").alias("operations"))
