"""Jobs that are run again carry on where the last run stopped; parsing and casing rules."""

import json

import pytest
from pyspark.sql import functions as F
from keyedlog.operators.weather import to_observations
from keyedlog.plans import approx, logs, produce
from keyedlog.sources.commits import latest_positions
from keyedlog.streaming.commits import commit_after_write_handler


def test_second_produce_continues_the_offsets(spark, data_root, tmp_path):
    location, out = f"{data_root}/sf0.001", str(tmp_path / "topic")
    n = produce.produce_with_default_partitioner(spark, location, out=out).count()
    both = produce.produce_with_default_partitioner(spark, location, out=out)
    assert both.count() == 2 * n == both.select("partition", "offset").distinct().count()
    ends = both.groupBy("partition").agg((F.max("offset") + 1).alias("end"), F.count("*").alias("n"))
    assert all(r.end == r.n for r in ends.collect())


def test_second_listing_has_only_new_records(spark, data_root, tmp_path):
    location, saved = f"{data_root}/sf0.001", str(tmp_path / "commits")
    assert logs.list_subscribed_records(spark, location, saved=saved).count() > 0
    assert logs.list_subscribed_records(spark, location, saved=saved).count() == 0
    logs.reset_group_positions(spark, location, saved=saved)
    now = logs.latest_committed_positions(spark, location, saved=saved).where(
        "group_id = 'listing-app' AND topic = 'free-text'").collect()
    assert now and all(r.next_offset == 0 for r in now)


def test_redelivered_records_do_not_move_a_commit_back(spark, tmp_path):
    schema = "topic string, partition int, offset long, key string, value string"
    starts = spark.createDataFrame([], "topic string, partition int, start long")
    log = str(tmp_path / "log")
    handle = commit_after_write_handler(starts, "g", str(tmp_path / "out"), log)
    handle(spark.createDataFrame([("t", 0, i, "k", "v") for i in range(10)], schema), 0)
    handle(spark.createDataFrame([("t", 0, 3, "k", "v")], schema), 1)
    assert [r.next_offset for r in latest_positions(spark.read.parquet(log)).collect()] == [10]


# made-up responses
BODY = {"id": 5, "name": "x", "weather": [],
        "main": dict.fromkeys(("temp", "pressure", "humidity", "temp_min", "temp_max"), 1)}


@pytest.mark.parametrize("value,result", [
    ("NaN", None), ("12f", None), ("0x1p3", None), ("Infinity", None), ("-3.9", -3), ("3e10", 2147483647)])
def test_only_decimal_numbers_are_numbers(spark, value, result):
    body = json.dumps(BODY | {"main": BODY["main"] | {"temp": value}})
    row = to_observations(spark.createDataFrame([(body,)], "body string")).first()
    assert row.error == (None if result is not None else "bad_number")
    assert result is None or row.observation.readings.temp == result


def test_ids_are_truncated_and_bodies_must_be_one_object(spark):
    text = json.dumps(BODY)
    bodies = [json.dumps(BODY | {"id": "122.9999999"}), text + "<html>", f"{text} {text}",
              text.replace('"', "'"), f"{text}]<html>", text + "]{}", f"{text}],[{text}",
              json.dumps(BODY | {"name": 'L\'Aquila "x" ]}'}), f"\n {text} \r\n"]
    rows = to_observations(spark.createDataFrame(list(enumerate(bodies)), "i int, body string"))
    rows = {r.i: r for r in rows.collect()}
    assert rows[0].observation.id == 122
    assert [rows[i].error for i in range(1, 9)] == ["not_json"] * 6 + [None] * 2


def test_small_shares_keep_all_top_users(spark, tmp_path):
    rows = spark.range(120_000).select(
        F.concat(F.lit("u"), F.col("id") % 1500).alias("value"), F.lit("k").alias("key"),
        F.lit("user-ops").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"))
    rows.write.parquet(f"{tmp_path}/user_operations.parquet")
    assert approx.approx_top_users(spark, str(tmp_path), share=0.0005).count() == 1500
    with pytest.raises(ValueError):
        approx.approx_top_users(spark, str(tmp_path), share=0.00001)
