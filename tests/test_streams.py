"""Streaming jobs: equal to their batch forms, over many micro-batches and restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from keyedlog.operators.payloads import SCHEMA_ID
from keyedlog.plans import logs, payloads, streams, users
from keyedlog.streaming import copy, counts
from keyedlog.streaming import tables as stream_tables
from keyedlog.streaming.sinks import write_batch


def split_table(src_location, name, dest, pieces):
    """Copy a log table into ``pieces`` files by offset range, oldest file first."""
    df = pd.read_parquet(f"{src_location}/{name}.parquet")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    order = "offset" if "offset" in df.columns else df.columns[0]
    bounds = pd.qcut(df[order].rank(method="first"), pieces, labels=False)
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        df[bounds == i].sort_values(order).to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


def same(a, b):
    cols, got = spark_rows(a)
    _, want = spark_rows(b.select(*cols))
    assert got == want


def test_uppercase_stream_equals_batch(spark, odd):
    got = streams.uppercase_text_stream(spark, odd)
    src = logs.read_topic(spark, odd, "free-text")
    want = src.select("key", F.upper("value").alias("value"), F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"), "timestamp")
    same(got, want)
    assert got.where(F.col("value") != F.upper("value")).count() == 0


def test_changelog_counts_equal_batch(spark, odd):
    same(streams.heavy_users_changelog(spark, odd, threshold=2), users.heavy_users(spark, odd, threshold=2))


def test_exact_late_stream_over_many_batches(spark, odd, tmp_path):
    loc = split_table(odd, "user_operations", str(tmp_path), 7)
    out, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    counts.exact_late_changelog(spark, loc, "user_operations", out, ck, max_files_per_trigger=1)
    got = counts.exact_late_totals(spark, out, threshold=1)
    same(got, users.heavy_users_exact_late(spark, odd, threshold=1))


def test_exact_late_stream_small_log(spark, tmp_path):
    # one partition in arrival order: a@0 a@19 a@20 | b@86400 | a@1 | a@2 a@21 (seconds)
    batches = [[("a", 0), ("a", 19), ("a", 20)], [("b", 86400)], [("a", 1)], [("a", 2), ("a", 21)]]
    folder = tmp_path / "ops.parquet"
    folder.mkdir()
    off = 0
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame({"key": "op", "value": [u for u, _ in rows], "topic": "t",
                            "partition": 0, "offset": range(off, off + len(rows)),
                            "timestamp": pd.to_datetime([s * 1000 for _, s in rows], unit="ms", utc=True)})
        off += len(rows)
        pdf["partition"] = pdf["partition"].astype("int32")
        path = folder / f"part-{i}.parquet"
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    counts.exact_late_changelog(spark, str(tmp_path), "ops", out, ck, max_files_per_trigger=1)
    got = {(r.user, r.window_start.timestamp()): r.operations
           for r in counts.exact_late_totals(spark, out, threshold=0).collect()}
    assert got == {("a", 0.0): 2, ("a", 20.0): 2, ("b", 86400.0): 1}


def test_latest_readings_changelog_equals_table(spark, odd):
    same(streams.latest_readings_changelog(spark, odd), payloads.city_readings(spark, odd))


def test_ingest_stream_equals_batch_after_restart(spark, odd, tmp_path):
    loc = split_table(odd, "weather_responses", str(tmp_path), 4)
    shutil_src = f"{odd}/registered_schemas.parquet"
    reg = payloads.registry(spark, odd)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    calls = {"n": 0}

    def flaky(batch, batch_id):
        calls["n"] += 1
        if calls["n"] == 2:
            write_batch(batch.limit(1).select("fetch_id"), f"{out}/partial", batch_id)
            raise RuntimeError("stopped mid-batch")  # made-up failure for the test

    with pytest.raises(Exception):
        from keyedlog.streaming.sinks import run_available
        from keyedlog.sources.logs import read_table_stream
        run_available(read_table_stream(spark, loc, "weather_responses", 1), flaky, ck)
    stream_tables.ingest_responses_stream(spark, loc, "weather_responses", reg, SCHEMA_ID, 101,
                                          out, ck, max_files_per_trigger=1)
    got = stream_tables.ingested(spark, out)
    assert os.path.exists(shutil_src)
    # the first batch was consumed by the failing run, so it is absent; the rest appear once
    want = payloads.ingest_weather_schema_id(spark, odd)
    assert got.count() == got.select("fetch_id").distinct().count()
    assert got.join(want, "fetch_id", "left_anti").count() == 0


def test_copy_resumes_after_failure_exactly_once(spark, odd, tmp_path):
    loc = split_table(odd, "text_records", str(tmp_path), 5)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    real = copy.copy_handler(out)
    calls = {"n": 0}

    def failing(batch, batch_id):
        calls["n"] += 1
        if calls["n"] == 3:
            write_batch(batch.limit(3), out, batch_id)  # partial output, then a made-up crash
            raise RuntimeError("stopped mid-batch")
        real(batch, batch_id)

    with pytest.raises(Exception):
        copy.copy_topic(spark, loc, "text_records", "alerts-text", out, ck, 1, handler=failing)
    copy.copy_topic(spark, loc, "text_records", "alerts-text", out, ck, 1)
    got = spark.read.parquet(out).drop("batch_id")
    want = logs.read_topic(spark, odd, "alerts-text")
    assert got.count() == want.count()
    same(got.select(*want.columns), want)


def test_manual_commit_reads_from_positions_and_commits_ends(spark, odd):
    got = streams.consume_with_manual_commit(spark, odd).toPandas()
    log = pd.read_parquet(f"{odd}/text_records.parquet")
    log = log[log.topic == "free-text"].drop_duplicates(["partition", "offset"])
    c = pd.read_parquet(f"{odd}/offset_commits.parquet")
    c = c[(c.group_id == "audit-reader") & (c.topic == "free-text")]
    c = c.sort_values(["committed_at", "next_offset"]).groupby("partition").tail(1)
    start = dict(zip(c.partition, c.next_offset))
    want = log[log.apply(lambda r: r.offset >= start.get(r.partition, 0), axis=1)]
    assert sorted(zip(got.partition, got.offset)) == sorted(zip(want.partition, want.offset))


def test_watermarked_stream_keeps_everything_in_one_batch(spark, odd):
    # With all input in one micro-batch the watermark has not moved yet, so
    # nothing is dropped and the result equals the batch count.
    same(streams.heavy_users_streaming(spark, odd, threshold=2), users.heavy_users(spark, odd, threshold=2))


def test_manual_commit_replays_failed_batch_and_commits_end_offsets(spark, odd, tmp_path):
    from keyedlog.sources.commits import group_starts
    from keyedlog.streaming import commits as commit_stream
    loc = split_table(odd, "text_records", str(tmp_path), 4)
    starts = group_starts(spark.read.parquet(f"{odd}/offset_commits.parquet"), "audit-reader", "free-text")
    out, log, ck = str(tmp_path / "out"), str(tmp_path / "commits"), str(tmp_path / "ck")
    real = commit_stream.commit_after_write_handler(starts, "audit-reader", out, log)
    calls = {"n": 0}

    def crash_before_commit(batch, batch_id):
        calls["n"] += 1
        if calls["n"] == 2:
            write_batch(batch.limit(2).select("partition", "offset", "key", "value"), out, batch_id)
            raise RuntimeError("stopped before the commit")  # made-up failure for the test
        real(batch, batch_id)

    with pytest.raises(Exception):
        commit_stream.consume_with_commits(spark, loc, "text_records", starts, "audit-reader",
                                           "free-text", out, log, ck, 1, handler=crash_before_commit)
    commit_stream.consume_with_commits(spark, loc, "text_records", starts, "audit-reader",
                                       "free-text", out, log, ck, 1)
    got = spark.read.parquet(out).drop("batch_id")
    assert got.count() == got.select("partition", "offset").distinct().count()
    same(got, streams.consume_with_manual_commit(spark, odd))
    ends = {r.partition: r.end for r in logs.read_topic(spark, odd, "free-text").groupBy("partition")
            .agg((F.max("offset") + 1).alias("end")).collect()}
    read = {r.partition for r in got.select("partition").distinct().collect()}
    committed = {r.partition: r.next_offset
                 for r in commit_stream.committed_positions(spark, log).collect()}
    assert {p: committed[p] for p in read} == {p: ends[p] for p in read}


def test_delta_late_stream_over_many_batches(spark, odd, tmp_path):
    from keyedlog.streaming import late
    loc = split_table(odd, "user_operations", str(tmp_path), 6)
    out, ck = str(tmp_path / "late"), str(tmp_path / "ck")
    late.exact_late_deltas(spark, loc, "user_operations", out, ck, max_files_per_trigger=1)
    same(late.totals(spark, out, threshold=1), users.heavy_users_exact_late(spark, odd, threshold=1))


def test_delta_late_stream_small_log_and_restart(spark, tmp_path):
    from keyedlog.streaming import late
    batches = [[("a", 0), ("a", 19), ("a", 20)], [("b", 86400)], [("a", 1)], [("a", 2), ("a", 21)]]
    folder = tmp_path / "ops.parquet"
    folder.mkdir()
    off = 0
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame({"key": "op", "value": [u for u, _ in rows], "topic": "t",
                            "partition": 0, "offset": range(off, off + len(rows)),
                            "timestamp": pd.to_datetime([s * 1000 for _, s in rows], unit="ms", utc=True)})
        off += len(rows)
        pdf["partition"] = pdf["partition"].astype("int32")
        path = folder / f"part-{i}.parquet"
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = str(tmp_path / "late"), str(tmp_path / "ck")
    real = late.late_rule_handler(out, "20 seconds", 86380)
    calls = {"n": 0}

    def crash_in_third(batch, batch_id):
        calls["n"] += 1
        real(batch, batch_id)
        if calls["n"] == 3:
            raise RuntimeError("stopped after writing")  # made-up failure for the test

    from keyedlog.streaming.sinks import run_available
    from keyedlog.sources.logs import read_table_stream
    with pytest.raises(Exception):
        run_available(read_table_stream(spark, str(tmp_path), "ops", 1), crash_in_third, ck)
    late.exact_late_deltas(spark, str(tmp_path), "ops", out, ck, max_files_per_trigger=1)
    got = {(r.user, r.window_start.timestamp()): r.operations
           for r in late.totals(spark, out, threshold=0).collect()}
    assert got == {("a", 0.0): 2, ("a", 20.0): 2, ("b", 86400.0): 1}


@pytest.mark.parametrize("name", ["heavy_users_changelog", "heavy_users_exact_late_stream",
                                  "copy_topic_stream", "consume_with_manual_commit"])
def test_stream_jobs_match_sql(spark, sf001, name):
    from compare import assert_same
    assert_same(getattr(streams, name)(spark, sf001), getattr(streams, name.upper() + "_SQL"), sf001)


def test_seek_end_reads_only_records_added_later(spark, odd, tmp_path):
    from keyedlog.streaming.copy import seek_stream_listing
    src = pd.read_parquet(f"{odd}/text_records.parquet")
    src = src[src.topic == "free-text"]
    early = src[src.offset < src.groupby("partition").offset.transform("median")]
    late = src.drop(early.index)
    folder = tmp_path / "text_records.parquet"
    folder.mkdir()
    early.to_parquet(folder / "part-0.parquet", index=False, coerce_timestamps="us")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    starts = {0: "beginning", 1: "end"}
    first = seek_stream_listing(spark, str(tmp_path), "text_records", "free-text", starts,
                                out=out, checkpoint=ck)
    ends = early.groupby("partition").offset.max() + 1
    assert set(first.toPandas().partition) <= {0}
    late.to_parquet(folder / "part-1.parquet", index=False, coerce_timestamps="us")
    # the job restarts from its checkpoint; 'end' was fixed when it first started
    got = seek_stream_listing(spark, str(tmp_path), "text_records", "free-text", starts,
                              out=out, checkpoint=ck).toPandas()
    allrows = src.drop_duplicates(["partition", "offset"])
    want = allrows[(allrows.partition == 0) | ((allrows.partition == 1) & (allrows.offset >= ends[1]))]
    assert sorted(zip(got.partition, got.offset)) == sorted(zip(want.partition, want.offset))


def test_watermark_stream_on_small_log(spark, tmp_path):
    # Same four micro-batches as the exact-rule test.  Spark's watermark is
    # global and moves only between batches.  The redelivery dedupe that runs
    # under the watermark drops rows whose time is behind it (a@1, a@2), which
    # is stricter than the grace rule by at most one window; a plain
    # watermarked count would have kept a@1.
    batches = [[("a", 0), ("a", 19), ("a", 20)], [("b", 86400)], [("a", 1)], [("a", 2), ("a", 21)]]
    folder = tmp_path / "ops.parquet"
    folder.mkdir()
    off = 0
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame({"key": "op", "value": [u for u, _ in rows], "topic": "t",
                            "partition": 0, "offset": range(off, off + len(rows)),
                            "timestamp": pd.to_datetime([s * 1000 for _, s in rows], unit="ms", utc=True)})
        off += len(rows)
        pdf["partition"] = pdf["partition"].astype("int32")
        path = folder / f"part-{i}.parquet"
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    counts.windowed_count_changelog(spark, str(tmp_path), "ops", out, ck, "20 seconds", 86380, 1)
    got = {(r.user, r.window_start.timestamp()): r.operations
           for r in counts.final_counts(spark, out).collect()}
    assert got == {("a", 0.0): 2, ("a", 20.0): 2, ("b", 86400.0): 1}
