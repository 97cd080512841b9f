"""Tables and topics that outlast a run, and runs that stop at any of their writes."""

import pytest
from pyspark.sql import functions as F

from keyedlog.plans import lasting, produce
from keyedlog.sources import appends
from keyedlog.streaming.commits import committed_positions

CUT = "2026-04-13T00:00:00Z"


class Stopped(Exception):
    """A made-up crash."""


@pytest.fixture
def stop_at(monkeypatch):
    """Let the n-th step of storing fail, writes after half of their rows."""
    write, commit = appends._write, appends._commit

    def arm(n):
        steps = iter(range(100))

        def half(rows, place, partition_by):
            if next(steps) == n:
                write(rows.sample(0.5, 1), place, partition_by)
                raise Stopped
            write(rows, place, partition_by)

        def no_commit(*args):
            if next(steps) == n:
                raise Stopped
            commit(*args)

        monkeypatch.setattr(appends, "_write", half)
        monkeypatch.setattr(appends, "_commit", no_commit)

    return arm


def check_laws(rows, messages):
    """Every message once, in the run of its time; offsets dense, those of the first run first."""
    rows = rows.collect()
    assert sorted((r.message_id, r.run, r.key, r.value) for r in rows) == messages
    by_partition = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        by_partition.setdefault(r.partition, []).append(r)
    for part in by_partition.values():
        assert [r.offset for r in part] == list(range(len(part)))
        assert [(r.run, r.timestamp, r.message_id) for r in part] == sorted(
            (r.run, r.timestamp, r.message_id) for r in part)


@pytest.fixture(scope="module")
def messages(spark, odd):
    run = F.when(F.col("created_at") < F.lit(CUT).cast("timestamp"), 1).otherwise(2)
    table = spark.read.parquet(f"{odd}/outbound_messages.parquet").dropDuplicates(["message_id"])
    return sorted(tuple(r) for r in table.select("message_id", run, "key", "body").collect())


@pytest.mark.parametrize("step", [None, *range(12)])
def test_two_runs_handle_every_message_once(spark, odd, tmp_path, stop_at, messages, step):
    out = str(tmp_path / "out")
    if step is not None:
        stop_at(step)
        with pytest.raises(Stopped):
            lasting.produce_and_consume_across_runs(spark, odd, out=out)
        stop_at(None)
    for _ in range(2 if step is None else 1):
        check_laws(lasting.produce_and_consume_across_runs(spark, odd, out=out), messages)


def test_appending_to_a_topic_twice(spark, odd, tmp_path):
    out = str(tmp_path / "topic")
    first = produce.append_to_topic(spark, odd, out=out)
    n = first.count()
    both = produce.append_to_topic(spark, odd, out=out)
    ends = {r.partition: r.end for r in spark.read.parquet(f"{odd}/text_records.parquet").where(
        "topic = 'alerts-text'").groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    assert both.count() == 2 * n
    for r in both.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"),
                                           F.count_distinct("offset").alias("n")).collect():
        assert (r.low, r.high) == (ends[r.partition], ends[r.partition] + r.n - 1)


def test_versions_replace_each_other(spark, tmp_path, stop_at):
    folder, read = str(tmp_path / "table"), lambda **k: [
        r.id for r in appends.current(spark, folder, "id long", **k).orderBy("id").collect()]
    assert read() == []
    appends.replace(spark.range(2), folder)
    appends.replace(spark.range(4), folder)
    assert (read(), read(before=1)) == ([0, 1, 2, 3], [0, 1])
    for step in (0, 1):
        stop_at(step)
        with pytest.raises(Stopped):
            appends.replace(spark.range(9), folder)
    assert read() == [0, 1, 2, 3]
    stop_at(None)
    appends.replace(spark.range(1), folder)
    appends.replace(spark.range(7), folder, version=2)
    assert read() == [0]


def test_half_written_commit_logs_count_as_empty(spark, tmp_path):
    (tmp_path / "log" / "_temporary" / "0").mkdir(parents=True)
    assert committed_positions(spark, str(tmp_path / "log")).collect() == []
    assert committed_positions(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("n", [2, 12, 60])
def test_groups_keep_their_place_in_a_moved_topic(spark, odd, tmp_path, n):
    """Read, unread and reread records counted one by one for every group."""
    out = str(tmp_path / "moved")
    found = {(r.group_id, r.partition): (r.next_offset, r.unread, r.reread)
             for r in lasting.move_topic_with_groups(spark, odd, n=n, out=out).collect()}
    moved = appends.read(spark, f"{out}/topic", "key string, partition int, offset long, source_partition int, "
                                                "source_offset long").collect()
    assert {r.partition for r in moved if r.key is None} == {0}
    commits = spark.read.parquet(f"{odd}/offset_commits.parquet").where("topic = 'free-text'").collect()
    places = {}
    for c in sorted(commits, key=lambda c: (c.committed_at, c.next_offset)):
        places[c.group_id, c.partition] = c.next_offset
    expected = {}
    for group in {g for g, _ in places}:
        for p in range(n):
            records = sorted((r.offset, r.source_offset < places.get((group, r.source_partition), 0))
                             for r in moved if r.partition == p)
            unread = [offset for offset, read in records if not read]
            start = min(unread, default=len(records))
            expected[group, p] = start, len(unread), sum(read for offset, read in records if offset >= start)
    assert found == expected
    saved = appends.read(spark, f"{out}/commits", "group_id string, partition int, next_offset long").collect()
    assert {(r.group_id, r.partition): r.next_offset for r in saved} == {k: v[0] for k, v in expected.items()}
