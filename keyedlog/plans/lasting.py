"""Jobs on topics that last between runs: produce, read on from where a group stopped, move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import routing
from keyedlog.operators.joins import small_side
from keyedlog.plans import produce
from keyedlog.session import work_location
from keyedlog.sources import appends
from keyedlog.sources.commits import COMMIT_SCHEMA, group_starts, latest_positions, new_commits
from keyedlog.sources.logs import read_from_positions, read_table


def _stored(rows: DataFrame, place: str) -> DataFrame:
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def handle_new_records(records: DataFrame, group: str, topic: str, out: str, commits: str, name: str) -> DataFrame:
    """Let a reader group handle what it has not read of a topic, then commit its new positions.

    Handling a record appends it to the table ``out``.  The run is called
    ``name``: repeated after a crash, it handles no record twice, and its
    positions follow from the records that it had handled, whatever the topic
    has got since.  Returns the records of this run.
    """
    spark = records.sparkSession
    starts = group_starts(appends.read(spark, commits, COMMIT_SCHEMA), group, topic)
    appends.append(read_from_positions(records, starts), out, name)
    handled = appends.read(spark, out, records.schema, [name])
    appends.append(new_commits(handled, group), commits, name)
    return handled


def produce_and_consume_across_runs(spark: SparkSession, location: str, cut: str = "2026-04-13T00:00:00Z",
                                    n: int = 3, topic: str = "outbound", group: str = "outbound-reader",
                                    out: str | None = None) -> DataFrame:
    """Produce and handle the messages before ``cut`` in one run, and the others in a second one.

    The second run knows the first only by what it stored under ``out``: the
    topic, the group's commits and the handled records.  Either run can stop
    anywhere and be repeated.
    """
    out = out or work_location(spark, "lasting")
    early = F.col("timestamp") < F.lit(cut).cast("timestamp")
    runs = []
    for run, chosen in ((1, early), (2, ~early)):
        messages = produce.outbound(spark, location, lambda m, chosen=chosen: routing.partition_by_key(
            m.where(chosen), n, ["message_id"]))
        records = produce.append_messages(messages, topic, f"{out}/topic", f"run-{run}")
        handled = handle_new_records(records, group, topic, f"{out}/handled", f"{out}/commits", f"run-{run}")
        runs.append(handled.withColumn("run", F.lit(run)))
    return runs[0].union(runs[1]).select("message_id", "run", "key", "value", "partition", "offset", "timestamp")


def move_topic_with_groups(spark: SparkSession, location: str, topic: str = "free-text", n: int = 12,
                           out: str | None = None) -> DataFrame:
    """Move a topic to ``n`` partitions and give every reader group its place there.

    A group starts at the first record of each new partition that it had not
    read, so it misses none, and reads again only what lies behind that.
    Records with a null key go to partition 0.

    New offsets do not follow the old ones, so what a group has read is spread
    over all new partitions.  The positions of all groups cut an old partition
    into a few ranges; per range and new partition, the number of records and the
    lowest new offset answer for every group.
    """
    out = out or work_location(spark, "moved-topic")
    old = read_table(spark, location, "text_records").where(F.col("topic") == topic)
    appends.append(routing.reroute(old, topic, n, null_partition=0), f"{out}/topic", "moved",
                   ["topic", "partition"])
    moved = appends.read(spark, f"{out}/topic", "topic string, partition int, offset bigint, "
                                                "source_partition int, source_offset bigint")
    commits = read_table(spark, location, "offset_commits").where(F.col("topic") == topic)
    positions = latest_positions(commits).select("group_id", F.col("partition").alias("source_partition"),
                                                 "next_offset")
    cuts = positions.groupBy("source_partition").agg(F.array_sort(F.collect_set("next_offset")).alias("cuts"))
    passed = lambda place: F.size(F.filter("cuts", lambda cut: cut <= place))
    ranges = moved.join(small_side(cuts), "source_partition", "left").groupBy(
        "partition", "source_partition", F.coalesce(passed(F.col("source_offset")), F.lit(0)).alias("range")).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first"))
    ranges = _stored(ranges, work_location(spark, "ranges"))
    groups = positions.select("group_id").distinct()
    old_partitions = ranges.select(F.collect_set("source_partition")).scalar()
    # a group without a position in an old partition has read nothing there
    unread_from = groups.select("group_id", F.explode(old_partitions).alias("source_partition")).join(
        positions.join(cuts, "source_partition").select(
            "group_id", "source_partition", passed(F.col("next_offset")).alias("unread_from")),
        ["group_id", "source_partition"], "left").fillna(0)
    unread = (ranges.join(small_side(unread_from), "source_partition").where("range >= unread_from")
              .groupBy("group_id", "partition").agg(F.sum("records").alias("unread"), F.min("first").alias("first")))
    ends = ranges.groupBy("partition").agg(F.sum("records").alias("end"))
    next_offset = F.coalesce("first", "end", F.lit(0))
    places = groups.select("group_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("partition")).join(
        ends, "partition", "left").join(unread, ["group_id", "partition"], "left").select(
        "group_id", "partition", next_offset.alias("next_offset"), F.coalesce("unread", F.lit(0)).alias("unread"),
        # offsets are dense, and everything unread lies behind the place
        (F.coalesce("end", F.lit(0)) - next_offset - F.coalesce("unread", F.lit(0))).alias("reread"))
    places = _stored(places, work_location(spark, "places"))
    appends.append(places.select("group_id", F.lit(topic).alias("topic"), "partition", "next_offset",
                                 F.current_timestamp().alias("committed_at")), f"{out}/commits", "moved")
    return places
