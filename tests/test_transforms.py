"""Small record transforms, Kafka option building and the fail mode of parsing."""

import json

import pytest
from pyspark.sql import functions as F

from keyedlog.operators import tables, transforms
from keyedlog.operators.weather import to_observations
from keyedlog.sources import kafka


def test_map_transforms_keep_or_rekey(spark):
    df = spark.createDataFrame([("madrid", "String 2"), ("madrid", "Gießen"), ("x", ""), ("y", None)],
                               "key string, value string")
    up = transforms.map_values(df, F.upper).collect()
    assert [(r.key, r.value) for r in up] == [("madrid", "STRING 2"), ("madrid", "GIESSEN"),
                                             ("x", ""), ("y", None)]
    rekeyed = transforms.key_by_value(df).collect()
    assert [r.key for r in rekeyed] == ["String 2", "Gießen", "", None]


def test_update_field_and_map_records(spark):
    df = spark.createDataFrame([("k", ("Cádiz", 289))], "key string, value struct<name:string,temp:int>")
    upd = transforms.update_field(df, "name", F.upper).first()
    assert upd.value.name == "CÁDIZ" and upd.value.temp == 289
    both = transforms.map_records(df, F.upper("value.name"), F.col("value.temp")).first()
    assert (both.key, both.value) == ("CÁDIZ", 289)


def test_latest_value_table_with_deletes(spark):
    # offset, key, temp, timestamp seconds: a later offset wins despite an older time
    rows = [(0, "MADRID", 289, 10), (1, "BILBAO", 284, 11), (2, "MADRID", 291, 5),
            (3, "BILBAO", None, 12), (4, None, 300, 13)]
    df = spark.createDataFrame(rows, "offset long, key string, value int, ts long")
    snap = tables.to_table(df, "key", ["value"], ["offset"]).collect()
    assert [(r.key, r.value) for r in snap] == [("MADRID", 291)]
    filtered = tables.filter_table(tables.to_table(df, "key", ["value"], ["offset"]),
                                   F.col("value") < 290)
    assert filtered.count() == 0


def test_kafka_options():
    opts = kafka.source_options("b:9092", assign={"t": [1, 0]},
                                starts={"t": {0: "beginning", 1: 500}})
    assert json.loads(opts["assign"]) == {"t": [0, 1]}
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": -2, "1": 500}}
    with pytest.raises(ValueError):
        kafka.source_options("b:9092", topics=["t"], starts={"t": {1: "end"}})
    assert kafka.source_options("b:9092", topics=["a", "b"], streaming=True)["subscribe"] == "a,b"


def test_fail_mode_stops_on_bad_body(spark):
    df = spark.createDataFrame([(1, '{"id": 1}')], "fetch_id long, body string")
    with pytest.raises(Exception):
        to_observations(df, on_error="fail").collect()


def test_landed_responses_and_fan_out(spark, tmp_path):
    from keyedlog.operators.weather import to_observations
    from keyedlog.sources.responses import read_responses
    from keyedlog.streaming.sinks import fan_out_handler
    landed = tmp_path / "landed"
    landed.mkdir()
    # made-up response bodies for the test, one pretty-printed over several lines
    (landed / "a.json").write_text(json.dumps({"id": 1, "name": "A", "main": {
        "temp": 1, "pressure": 2, "humidity": 3, "temp_min": 4, "temp_max": 5}, "weather": []}, indent=2))
    (landed / "b.json").write_text("<html>502</html>")
    bodies = read_responses(spark, str(landed))
    parsed = {r.source_file.rsplit("/", 1)[-1]: r.error for r in to_observations(bodies).collect()}
    assert parsed == {"a.json": None, "b.json": "not_json"}
    out = str(tmp_path / "out")
    handle = fan_out_handler({"ok": lambda b, _: b.where("error is null").select("source_file"),
                              "bad": lambda b, _: b.where("error is not null").select("source_file")}, out)
    handle(to_observations(bodies), 0)
    handle(to_observations(bodies), 0)  # a replayed batch replaces its output
    assert spark.read.parquet(f"{out}/ok").count() == 1
    assert spark.read.parquet(f"{out}/bad").count() == 1


def test_public_payload_and_table_helpers(spark, sf001):
    from keyedlog.functions.avro import encode_string
    from keyedlog.operators import payloads as pl
    from keyedlog.operators.tables import changelog_filter
    from keyedlog.operators.windows import drop_late
    from keyedlog.sources.kafka import to_kafka_rows
    reg = pl.Registry.from_table(spark.read.parquet(f"{sf001}/registered_schemas.parquet"))
    # an observation made up for the test
    obs = spark.createDataFrame(
        [("madrid", (7, "Gießen", (1, 2, 3, 4, 5), [(9, "m", "d", "i")]))],
        "key string, value struct<id:bigint,name:string,readings:struct<temp:int,pressure:int,"
        "humidity:int,temp_min:int,temp_max:int>,conditions:array<struct<id:bigint,main:string,"
        "description:string,icon:string>>>")
    for enc, dec in ((pl.encode_avro, pl.decode_avro),
                     (pl.encode_with_schema_id, pl.decode_with_schema_id)):
        back = dec(enc(obs, reg, 101), reg, 101).first()
        assert back.status == "ok" and back.record.name == "Gießen" and back.record.conditions[0].id == 9
    assert bytes(spark.range(1).select(encode_string("'é'").alias("b")).first().b) == b"\x04\xc3\xa9"
    changes = spark.createDataFrame([("a", 289), ("b", 300)], "key string, temp int")
    got = {r.key: r.temp for r in changelog_filter(changes, transforms_pred(), ["temp"]).collect()}
    assert got == {"a": 289, "b": None}
    kafka = to_kafka_rows(spark.createDataFrame([("k", "v", 1)], "key string, value string, partition int"), "t")
    assert kafka.columns == ["key", "value", "topic", "partition"]
    assert dict(kafka.dtypes)["key"] == "binary"
    rows = [("op", "a", "t", 0, 0, 0), ("op", "a", "t", 0, 1, 86_400_000), ("op", "a", "t", 0, 2, 1_000)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, ms long")
    df = df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
    kept = sorted(r.offset for r in drop_late(df, "20 seconds", 86380).collect())
    assert kept == [0, 1]
    assert transforms.filter_records(df, F.col("offset") > 0).count() == 2


def transforms_pred():
    return F.col("temp") < 290
