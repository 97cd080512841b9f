"""Approximate jobs against exact answers computed with pandas."""

import numpy as np
import pandas as pd

from keyedlog.plans import approx, logs


def _ops(sf001):
    df = pd.read_parquet(f"{sf001}/user_operations.parquet")
    return df.drop_duplicates(["topic", "partition", "offset"])


def test_distinct_users_per_hour(spark, sf001):
    got = approx.approx_distinct_users_per_window(spark, sf001).toPandas()
    ops = _ops(sf001)
    ops = ops[ops.value.notna()]
    hour = ops.timestamp.dt.floor("h")
    exact = ops.groupby(hour).value.nunique()
    got["window_start"] = pd.to_datetime(got.window_start).dt.tz_localize("UTC") \
        if got.window_start.dt.tz is None else got.window_start
    est = got.set_index("window_start").users_estimate
    assert len(est) == len(exact)
    for ws, n in exact.items():
        assert abs(est[ws] - n) <= 0.1 * n


def test_top_users(spark, sf001):
    got = approx.approx_top_users(spark, sf001).toPandas().set_index("user")
    ops = _ops(sf001)
    ops = ops[ops.value.notna()]
    n = len(ops)
    counts = ops.value.value_counts()
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got.index
        if c < 0.009 * n:
            assert user not in got.index
    for user, row in got.iterrows():
        assert abs(row.operations_estimate - counts[user]) <= 0.001 * n


def test_window_count_quantiles(spark, sf001):
    got = approx.approx_window_count_quantiles(spark, sf001).toPandas()
    ops = _ops(sf001)
    ops = ops[ops.value.notna()]
    w = ops.timestamp.dt.floor("20s")
    pop = np.sort(ops.groupby([ops.value, w]).size().values)
    size = len(pop)
    for r in got.itertuples():
        ranks = np.nonzero(pop == r.operations)[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - r.q * size)).min() <= 0.005 * size or (
            ranks.min() <= r.q * size <= ranks.max())


def test_distinct_keys_per_partition(spark, sf001):
    got = logs.approx_distinct_keys_per_partition(spark, sf001).toPandas()
    frames = [pd.read_parquet(f"{sf001}/{t}.parquet", columns=["key", "topic", "partition", "offset"])
              for t in ("user_operations", "text_records", "weather_payloads")]
    allr = pd.concat(frames).drop_duplicates(["topic", "partition", "offset"])
    exact = allr.groupby(["topic", "partition"]).agg(records=("offset", "size"), keys=("key", "nunique"))
    got = got.set_index(["topic", "partition"])
    assert len(got) == len(exact)
    for idx, row in exact.iterrows():
        assert got.loc[idx].records == row.records
        assert abs(got.loc[idx].keys_estimate - row["keys"]) <= 0.1 * max(row["keys"], 1)
