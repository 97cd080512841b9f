"""Routing and offset numbering, checked against plain-Python hash functions."""

import pandas as pd
import pytest

from keyedlog.functions.hashing import murmur2_partition, string_hash_partition
from keyedlog.plans import produce


def py_murmur2(data: bytes) -> int:
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    tail = data[full:]
    if tail:
        for j in range(len(tail) - 1, -1, -1):
            h ^= tail[j] << (8 * j)
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h


def py_string_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def py_default_partition(key, n):
    return (py_murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % n


def py_string_partition(key, n):
    h = py_string_hash(key)
    r = abs(h) % n
    return r


# Edge keys: empty, a re-keyed name, multi-byte UTF-8, a surrogate pair, the
# smallest 32-bit hash, padding and a long key.
EDGE_KEYS = ["", "madrid", "MADRID", "key[0]", "Cádiz", "😀", "polygenelubricants", " ",
             "a b ", "x" * 300, "ﬁ", "ß"]


def test_hashes_match_python(spark):
    df = spark.createDataFrame([(k,) for k in EDGE_KEYS] + [(None,)], "key string")
    for n in (3, 7, 12):
        got = {r.key: (r.p1, r.p2) for r in df.select(
            "key", murmur2_partition("key", n).alias("p1"),
            string_hash_partition("key", n).alias("p2")).collect()}
        assert got[None] == (None, None)
        for k in EDGE_KEYS:
            assert got[k] == (py_default_partition(k, n), py_string_partition(k, n)), k


def test_known_partitions(spark):
    df = spark.createDataFrame([("",), ("madrid",), ("key[0]",)], "key string")
    got = {r.key: (r.a, r.b) for r in df.select(
        "key", murmur2_partition("key", 3).alias("a"),
        string_hash_partition("key", 3).alias("b")).collect()}
    assert got == {"": (0, 0), "madrid": (2, 0), "key[0]": (0, 1)}


def _dense_by(pdf, group, order):
    for _, g in pdf.groupby(group):
        g = g.sort_values(order)
        assert list(g["offset"]) == list(range(len(g)))


def _messages(sf001):
    m = pd.read_parquet(f"{sf001}/outbound_messages.parquet").drop_duplicates("message_id")
    return m


def test_default_partitioner_job(spark, sf001):
    out = produce.produce_with_default_partitioner(spark, sf001).toPandas()
    msgs = _messages(sf001)
    assert len(out) == len(msgs) and out["message_id"].is_unique
    keyed = out[out["key"].notna()]
    want = keyed["key"].map(lambda k: py_default_partition(k, 3))
    assert (keyed["partition"] == want).all()
    assert out["partition"].between(0, 2).all()
    _dense_by(out, "partition", ["timestamp", "message_id"])


def test_string_hash_partitioner_job(spark, sf001):
    out = produce.produce_with_string_hash_partitioner(spark, sf001).toPandas()
    msgs = _messages(sf001)
    assert len(out) == msgs["key"].notna().sum()
    assert (out["partition"] == out["key"].map(lambda k: py_string_partition(k, 3))).all()
    _dense_by(out, "partition", ["timestamp", "message_id"])


def test_compare_partitioners(spark, sf001):
    got = produce.compare_partitioners(spark, sf001, 5).toPandas()
    msgs = _messages(sf001)
    msgs = msgs[msgs["key"].notna()]
    assert len(got) == 10
    for name, fn in (("murmur2", py_default_partition), ("string_hash", py_string_partition)):
        parts = msgs["key"].map(lambda k: fn(k, 5))
        for p in range(5):
            row = got[(got.partitioner == name) & (got.partition == p)].iloc[0]
            sel = msgs[parts == p]
            assert row.messages == len(sel)
            assert row["keys"] == sel["key"].nunique()
            assert row.share == pytest.approx(len(sel) / len(msgs))


def test_reroute_keeps_key_order(spark, sf001):
    out = produce.reroute_by_key(spark, sf001).toPandas()
    src = pd.read_parquet(f"{sf001}/user_operations.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    assert len(out) == len(src)
    keyed = out[out["key"].notna()]
    assert (keyed["partition"] == keyed["key"].map(lambda k: py_default_partition(k, 12))).all()
    _dense_by(out, "partition", ["timestamp", "source_partition", "source_offset"])


def test_append_continues_offsets(spark, sf001):
    out = produce.append_to_topic(spark, sf001).toPandas()
    log = pd.read_parquet(f"{sf001}/text_records.parquet")
    log = log[log.topic == "alerts-text"]
    parts = sorted(log["partition"].unique())
    ends = log.groupby("partition")["offset"].max() + 1
    assert len(out) == len(_messages(sf001))
    keyed = out[out["key"].notna()]
    want = keyed["key"].map(lambda k: parts[py_default_partition(k, len(parts))])
    assert (keyed["partition"] == want).all()
    for p, g in out.groupby("partition"):
        g = g.sort_values(["timestamp", "message_id"])
        assert list(g["offset"]) == list(range(ends[p], ends[p] + len(g)))


def test_events_to_log(spark, sf001):
    out = produce.events_to_log(spark, sf001).toPandas()
    ev = pd.read_parquet(f"{sf001}/events.parquet")
    assert len(out) == len(ev)
    keyed = out[out["key"].notna()]
    assert (keyed["partition"] == keyed["key"].map(lambda k: py_default_partition(k, 3))).all()
    for _, g in out.groupby("partition"):
        g = g.sort_values("offset")
        assert list(g["offset"]) == list(range(len(g)))
        assert g["event_id"].is_monotonic_increasing


def test_string_hash_matches_the_jvm(spark):
    from keyedlog.functions.hashing import string_hash
    df = spark.createDataFrame([(k,) for k in EDGE_KEYS], "key string")
    got = {r.key: r.h for r in df.select("key", string_hash("key").alias("h")).collect()}
    for k in EDGE_KEYS:
        assert got[k] == spark._jvm.java.util.Objects.hashCode(k), k
