"""Plan shape: stateless jobs do not shuffle, built-in jobs run no Python, filters reach the scan."""
from keyedlog.operators.payloads import SCHEMA_ID, encode_frames
from keyedlog.operators.routing import partition_by_key
from keyedlog.operators.weather import to_observations
from keyedlog.plans import logs, payloads
from keyedlog.sources.logs import read_table


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_hashing_parsing_and_encoding_stay_in_the_jvm(spark, sf001):
    routed = partition_by_key(read_table(spark, sf001, "outbound_messages").select(
        "message_id", "key"), 3, ["message_id"])
    parsed = to_observations(read_table(spark, sf001, "weather_responses"))
    reg = payloads.registry(spark, sf001)
    encoded = parsed.select(encode_frames("observation", reg, SCHEMA_ID, 101).alias("v"))
    for df in (routed, parsed, encoded):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_seek_filters_reach_the_scan(spark, sf001):
    text = plan(logs.list_from_seek_positions(spark, sf001))
    assert "GreaterThanOrEqual(offset,500)" in text


def test_only_needed_columns_are_read(spark, sf001):
    from keyedlog.plans import users
    text = plan(users.heavy_users(spark, sf001))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text
