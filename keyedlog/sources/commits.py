"""Commit logs: positions saved by reader groups.

A commit row is ``group_id, topic, partition, next_offset, committed_at``;
``next_offset`` is the next offset the group will read.  A group's position on
a partition is its latest commit by ``committed_at`` (the larger next offset
wins a tie).  Identical repeated commits count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMIT_COLUMNS = ["group_id", "topic", "partition", "next_offset", "committed_at"]
COMMIT_SCHEMA = ("group_id string, topic string, partition int, next_offset bigint, "
                 "committed_at timestamp")
GROUP_PARTITION = ["group_id", "topic", "partition"]


def latest_positions(commits: DataFrame) -> DataFrame:
    """One row per (group, topic, partition): the latest ``next_offset`` and its time."""
    packed = F.max(F.struct("committed_at", "next_offset")).alias("_last")
    latest = commits.groupBy(*GROUP_PARTITION).agg(packed)
    return latest.select(*GROUP_PARTITION, "_last.next_offset", "_last.committed_at")


def latest_positions_with_rewinds(commits: DataFrame) -> DataFrame:
    """``latest_positions`` plus ``rewound``: did the group ever move a position back?

    A rewind is a commit whose next offset is lower than the commit just
    before it on the same partition, in commit-time order.  Repeated identical
    commits are removed first so they cannot look like steps.  Commits are
    numbered per (group, topic, partition) in order without a per-partition
    window (see ``assign_dense_offsets``), and each is joined with its
    predecessor by number, so a busy partition is never one task's work.
    """
    from keyedlog.operators.ordered import assign_dense_offsets

    distinct = commits.select(*COMMIT_COLUMNS).distinct()
    numbered = assign_dense_offsets(distinct, GROUP_PARTITION, ["committed_at", "next_offset"],
                                    "_seq")
    prev = numbered.select(*GROUP_PARTITION, (F.col("_seq") + 1).alias("_seq"),
                           F.col("next_offset").alias("_prev"))
    stepped = numbered.join(prev, [*GROUP_PARTITION, "_seq"], "left")
    flags = stepped.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_last"),
        F.max(F.coalesce(F.col("next_offset") < F.col("_prev"), F.lit(False)).cast("int"))
        .alias("_rewinds"))
    return flags.select(*GROUP_PARTITION, "_last.next_offset", "_last.committed_at",
                        (F.col("_rewinds") > 0).alias("rewound"))


def group_starts(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Start offsets of one group on one topic: ``topic, partition, start``."""
    mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_positions(mine).select("topic", "partition",
                                         F.col("next_offset").alias("start"))


def new_commits(listed: DataFrame, group: str, at: Column | None = None) -> DataFrame:
    """Commits that move ``group`` past what was just read: last offset + 1 per partition."""
    at = at if at is not None else F.current_timestamp()
    return listed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
        at.alias("committed_at"))


def reset_positions(log: DataFrame, group: str, topic: str,
                    targets: Mapping[int, object] | None = None,
                    default: object = "beginning", at: Column | None = None) -> DataFrame:
    """New commits that move ``group`` to 'beginning', 'end' or an offset per partition.

    Offsets are clamped to the partition's [first offset, end offset].  Only
    partitions present in ``log`` get a commit.
    """
    at = at if at is not None else F.current_timestamp()
    bounds = log.where(F.col("topic") == topic).groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    targets = dict(targets or {})

    def target_for(choice):
        if choice == "beginning":
            return F.col("_first")
        if choice == "end":
            return F.col("_end")
        return F.least(F.greatest(F.lit(int(choice)), F.col("_first")), F.col("_end"))

    expr = target_for(default)
    for part, choice in targets.items():
        expr = F.when(F.col("partition") == int(part), target_for(choice)).otherwise(expr)
    return bounds.select(F.lit(group).alias("group_id"), "topic", "partition",
                         expr.cast("bigint").alias("next_offset"),
                         at.cast("timestamp").alias("committed_at"))
