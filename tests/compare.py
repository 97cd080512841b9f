"""Compare a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["user_operations", "text_records", "weather_payloads", "outbound_messages",
          "weather_responses", "registered_schemas", "offset_commits", "events"]


def duckdb_frame(sql: str, location: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(frame_rows, columns):
    out = []
    for r in frame_rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict(recursive=False) for r in df.collect()], cols)


def sql_rows(sql, location, columns):
    pdf = duckdb_frame(sql, location)
    pdf.columns = [c for c in pdf.columns]
    recs = pdf.to_dict("records")
    return rows(recs, columns)


def assert_same(df, sql, location):
    cols, got = spark_rows(df)
    want = sql_rows(sql, location, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
