from collections import Counter

import pytest

from compare import assert_same
from keyedlog.plans import users


@pytest.mark.parametrize("name", ["heavy_users", "windowed_user_counts", "operations_per_user",
                                  "daily_heavy_users_from_events", "late_operations",
                                  "heavy_users_exact_late", "operation_window_counts",
                                  "session_bursts"])
def test_user_jobs_match_sql(spark, sf001, name):
    job = getattr(users, name)
    sql = getattr(users, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql, sf001)


def test_heavy_users_at_exact_threshold(spark):
    rows = []
    # user a: 201 records in one window, b: exactly 200, c: 200 then one in the next window
    for i in range(201):
        rows.append(("op", "a", "t", 0, i, 1_000_000 + i))
    for i in range(200):
        rows.append(("op", "b", "t", 1, i, 1_000_000 + i))
    for i in range(200):
        rows.append(("op", "c", "t", 2, i, 1_000_000 + 19_999 - i % 5))
    rows.append(("op", "c", "t", 2, 200, 1_020_000))
    for i in range(201):
        rows.append(("op", None, "t", 3, i, 1_000_000 + i))
    rows.append(("op", "a", "t", 0, 5, 1_000_005))  # redelivered copy of a position
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, ms bigint")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    from keyedlog.operators.windows import heavy_users
    got = heavy_users(df).collect()
    assert [(r.user, r.operations) for r in got] == [("a", 201)]


def test_exact_late_rule_on_small_log(spark):
    from pyspark.sql import functions as F
    from keyedlog.operators.windows import late_flags, windowed_count, key_by_value
    # one partition, arrival order a@0, a@19, a@20, b@86400, a@1, a@2, a@21 (seconds)
    secs = [("a", 0), ("a", 19), ("a", 20), ("b", 86400), ("a", 1), ("a", 2), ("a", 21)]
    rows = [("op", u, "t", 0, i, s * 1000) for i, (u, s) in enumerate(secs)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, ms bigint")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    flagged = late_flags(df, "20 seconds", 86380)
    kept = flagged.where(~F.col("late")).drop("late", "window_end", "stream_time")
    counts = {(r.user, r.window_start.timestamp()): r.operations
              for r in windowed_count(key_by_value(kept), "20 seconds").collect()}
    assert counts == {("a", 0.0): 2, ("a", 20.0): 2, ("b", 86400.0): 1}


def test_bursts_across_a_window_boundary(spark):
    from pyspark.sql import functions as F
    from keyedlog.operators.sessions import user_sessions
    # seconds; windows are 20 s long, so 18..21 crosses a boundary and 41 is the last that follows 21
    at = {"a": [18, 19, 20, 21, 41, 62], "b": [5]}
    rows = [(u, "t", 0, 100 * i + n, s) for i, (u, times) in enumerate(at.items()) for n, s in enumerate(times)]
    df = spark.createDataFrame(rows + rows[:2], "value string, topic string, partition int, offset bigint, s bigint")
    got = user_sessions(df.withColumn("timestamp", F.timestamp_seconds("s")), threshold=3).select(
        "user", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "operations", "window_peak",
        "span_peak", "split_burst").collect()
    assert sorted(map(tuple, got)) == [("a", 18, 41, 5, 2, 4, True), ("a", 62, 62, 1, 1, 1, False),
                                       ("b", 5, 5, 1, 1, 1, False)]


def _second_sessions(rows, gap, size):
    """(user, first, last, records, busiest window, busiest span) of (user, second) rows, one by one."""
    sessions = []
    for user, at in sorted(rows):
        if sessions and sessions[-1][0] == user and at - sessions[-1][1][-1] <= gap:
            sessions[-1][1].append(at)
        else:
            sessions.append((user, [at]))
    return [(user, times[0], times[-1], len(times), max(Counter(t // size for t in times).values()),
             max(sum(t <= x < t + size for x in times) for t in times)) for user, times in sessions]


@pytest.mark.parametrize("gap,size", [(20, 20), (50, 20), (7, 30), (5000, 7000)])
def test_sessions_over_many_slices(spark, gap, size):
    from pyspark.sql import functions as F
    from keyedlog.operators.sessions import user_sessions
    # a is active for hours, b around the full hours, c rarely and before 1970, d in repeated instants
    times = {"a": range(3000, 15000, 6), "b": [h * 3600 + s for h in range(5) for s in (-21, -20, -1, 0, 19, 40)],
             "c": range(-9000, 9000, 1777), "d": [3599, 3599, 3600, 3600, 3600, 7199, 7220]}
    rows = [(user, at) for user, all_at in times.items() for at in all_at]
    log = [(user, "t", 0, i, at) for i, (user, at) in enumerate(rows)]
    log += log[::9] + [(None, "t", 1, 0, 5), ("e", "t", 1, 1, None)]
    df = spark.createDataFrame(log, "value string, topic string, partition int, offset bigint, s bigint")
    got = user_sessions(df.withColumn("timestamp", F.timestamp_seconds("s")), f"{gap} seconds", f"{size} seconds").select(
        "user", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "operations", "window_peak",
        "span_peak").collect()
    assert sorted(map(tuple, got)) == _second_sessions(rows, gap, size)


def test_sessions_move_records_once(spark, tmp_path):
    """The log is read once, and what is left to shuffle afterwards are sessions that cross slices."""
    from pyspark.sql import functions as F
    from keyedlog.operators.sessions import user_sessions
    place = str(tmp_path / "log")
    spark.range(1000).select(
        F.lit("a").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 100).alias("timestamp")).write.parquet(place)
    found = user_sessions(spark.read.parquet(place))
    assert not [file for file in found.inputFiles() if place in file]
    assert found.count() == 1000
