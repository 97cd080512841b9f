"""The chained weather streams against the landed responses, over batches, stops and restarts."""

import pytest
from keyedlog.plans import payloads, streams, weather
from keyedlog.sources import appends
from keyedlog.sources.responses import read_response_files, write_response_files


class Stopped(Exception):
    """A made-up crash."""


def test_bodies_land_unchanged(spark, odd, tmp_path):
    responses = spark.read.parquet(f"{odd}/weather_responses.parquet").select("fetch_id", "city", "fetched_at", "body")
    write_response_files(responses, str(tmp_path / "landed"))
    landed = read_response_files(spark, str(tmp_path / "landed"))
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, responses.collect()))


def test_cities_reuse_decoded_records(spark, odd, tmp_path, monkeypatch):
    """The table of cities is made from the cached batch that the topics were written from."""
    reg, landed, replace, cached = payloads.registry(spark, odd), str(tmp_path / "landed"), appends.replace, []

    def seen(rows, *args, **kwargs):
        cached.append("InMemoryRelation" in rows._jdf.queryExecution().withCachedData().toString())
        replace(rows, *args, **kwargs)

    monkeypatch.setattr(appends, "replace", seen)
    write_response_files(spark.read.parquet(f"{odd}/weather_responses.parquet"), landed)
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    streams.responses_to_cities(spark, landed, str(tmp_path / "out"), reg)
    assert cached and all(cached)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
