"""Avro framing and decoding, checked against the Java Avro library shipped with Spark."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedlog.functions import avro
from keyedlog.operators.payloads import SCHEMA_ID, SINGLE_OBJECT, Registry, decode_frames, encode_frames
from keyedlog.plans import payloads


@pytest.fixture(scope="module")
def schemas(sf001):
    return pd.read_parquet(f"{sf001}/registered_schemas.parquet")


def test_fingerprints_and_canonical_form_match_java(spark, schemas):
    jvm = spark._jvm
    for text in schemas["schema"]:
        js = jvm.org.apache.avro.Schema.Parser().parse(text)
        assert avro.canonical_form(text) == jvm.org.apache.avro.SchemaNormalization.toParsingForm(js)
        want = jvm.org.apache.avro.SchemaNormalization.parsingFingerprint64(js) & ((1 << 64) - 1)
        assert int.from_bytes(avro.schema_fingerprint(text), "little") == want


# An observation made up for the tests, and its expected Avro body.
OBSERVATION_ROW = (3117735, "Madrid", (289, 1018, 72, 288, 291), [(500, "Rain", "light rain", "10d")])
KNOWN_BODY = "cecafc020c4d6164726964c204f40f9001c004c60402e807085261696e146c69676874207261696e0631306400"
OBS_TYPE = ("struct<id:bigint,name:string,readings:struct<temp:int,pressure:int,humidity:int,"
            "temp_min:int,temp_max:int>,conditions:array<struct<id:bigint,main:string,"
            "description:string,icon:string>>>")


def test_encoding_matches_known_bytes(spark, schemas):
    reg = Registry({int(r.schema_id): (r.subject, int(r.version), r.schema) for r in schemas.itertuples()})
    df = spark.createDataFrame([(OBSERVATION_ROW,)], f"r {OBS_TYPE}")
    got = df.select(encode_frames("r", reg, SINGLE_OBJECT, 101).alias("v"),
                    encode_frames("r", reg, SCHEMA_ID, 101).alias("w")).first()
    assert bytes(got.v).hex() == "c301a28adb0cbce9286a" + KNOWN_BODY
    assert bytes(got.w).hex() == "0000000065" + KNOWN_BODY


def test_varints_at_edges(spark):
    values = [0, -1, 1, 63, -64, 64, 2**31 - 1, -2**31, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [bytes(r.b) for r in df.select(avro.zigzag_varint("n").alias("b")).collect()]
    for v, b in zip(values, got):
        assert avro._read_long(b, 0) == (v, len(b))


def _java_decode(spark, schema_text, body: bytes):
    jvm = spark._jvm
    js = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(js)
    dec = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    return json.loads(reader.read(None, dec).toString())


def test_decoded_observations_match_java(spark, odd, schemas):
    got = payloads.list_decoded_registry_weather(spark, odd).toPandas()
    raw = pd.read_parquet(f"{odd}/weather_payloads.parquet")
    raw = raw[raw.topic == "weather-obs-registry"].drop_duplicates(["partition", "offset"])
    merged = got.merge(raw, on=["partition", "offset"])
    texts = dict(zip(schemas.schema_id, schemas.schema))
    assert len(merged) > 0
    for r in merged.itertuples():
        java = _java_decode(spark, texts[r.schema_id], bytes(r.value)[5:])
        assert java["id"] == r.id and java["name"] == r.name
        assert java["readings"]["temp"] == r.temp and java["readings"]["temp_max"] == r.temp_max
        assert [c["description"] for c in java["conditions"]] == [c["description"] for c in r.conditions]


def test_status_covers_every_record(spark, odd):
    usage = payloads.payload_schema_usage(spark, odd).toPandas()
    raw = pd.read_parquet(f"{odd}/weather_payloads.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    assert usage.records.sum() == len(raw)
    bad = payloads.undecodable_payloads(spark, odd).toPandas()
    assert len(bad) == usage[~usage.status.isin(["ok", "null"])].records.sum()


def test_single_object_listing_is_compact_json(spark, odd):
    got = payloads.list_decoded_weather(spark, odd).toPandas()
    for rec in got.record:
        obj = json.loads(rec)
        assert list(obj) == ["id", "name", "readings", "conditions"]
        assert json.dumps(obj, separators=(",", ":"), ensure_ascii=False) == rec


def test_reframed_payloads_decode_to_same_observation(spark, odd):
    reframed = payloads.reframe_payloads(spark, odd)
    reg = payloads.registry(spark, odd)
    back = decode_frames(reframed.withColumn("topic", F.lit("x")), reg, SINGLE_OBJECT, 101)
    assert back.where(F.col("status") != "ok").count() == 0
    orig = payloads.list_decoded_registry_weather(spark, odd)
    joined = back.join(orig, ["partition", "offset"])
    assert joined.count() == orig.count()
    assert joined.where(F.col("record.name") != F.col("name")).count() == 0


def test_ingest_bodies_agree_and_decode(spark, odd, schemas):
    single = payloads.ingest_weather_single_object(spark, odd).toPandas()
    by_id = payloads.ingest_weather_schema_id(spark, odd).toPandas()
    obs = payloads.parsed_responses(spark, odd).where("error is null").toPandas()
    assert len(single) == len(by_id) == len(obs)
    m = single.merge(by_id, on="fetch_id")
    assert all(bytes(a)[10:] == bytes(b)[5:] for a, b in zip(m.value_x, m.value_y))
    text = dict(zip(schemas.schema_id, schemas.schema))[101]
    o = obs.set_index("fetch_id")
    for r in single.head(50).itertuples():
        java = _java_decode(spark, text, bytes(r.value)[10:])
        assert java["id"] == o.loc[r.fetch_id].observation["id"]
        assert java["name"] == o.loc[r.fetch_id].observation["name"]


def test_normalized_names_are_upper_case(spark, odd, schemas):
    out = payloads.normalize_city_names(spark, odd).toPandas()
    text = dict(zip(schemas.schema_id, schemas.schema))[130]
    for r in out.head(50).itertuples():
        assert bytes(r.value)[:5] == b"\x00\x00\x00\x00\x82"
        name = _java_decode(spark, text, bytes(r.value)[5:])["name"]
        assert name == name.upper()


def test_latest_readings_laws(spark, odd):
    latest = payloads.city_readings(spark, odd).toPandas()
    readings = payloads.readings_by_city(spark, odd).toPandas()
    assert latest.city.is_unique and set(latest.city) == set(readings.key)
    for r in latest.itertuples():
        rows = readings[readings.key == r.city].sort_values(
            ["timestamp", "source_partition", "source_offset"])
        last = rows.iloc[-1]
        assert (last.source_partition, last.source_offset, last.temp) == (r.partition, r.offset, r.temp)
    filtered = payloads.filtered_latest_readings(spark, odd).toPandas()
    assert set(filtered.city) == set(latest[latest.temp < 290].city)


def test_daily_weather_equals_plain_python(spark, odd):
    from collections import Counter, defaultdict

    reg = payloads.registry(spark, odd)
    days = defaultdict(list)
    for topic in payloads.FRAMING:
        for r in payloads.decoded_topic(spark, odd, topic, reg).where("status = 'ok'").collect():
            days[r.record.name.upper(), r.timestamp.date()].append(r.record)
    got = payloads.daily_city_weather(spark, odd).collect()
    assert len(got) == len(days) > 0
    for r in got:
        seen = days[r.city, r.day]
        mean = lambda field: sum(o.readings[field] for o in seen) / len(seen)
        mains = Counter(m for o in seen for m in {c.main for c in o.conditions or ()})
        assert (r.observations, r.lowest_temp, r.highest_temp) == (
            len(seen), min(o.readings.temp_min for o in seen), max(o.readings.temp_max for o in seen))
        assert [r.mean_temp, r.mean_pressure, r.mean_humidity] == pytest.approx(
            [mean("temp"), mean("pressure"), mean("humidity")])
        assert r.main_condition == min(mains, key=lambda m: (-mains[m], m), default=None)


def test_archive_of_mixed_topics(spark, odd, tmp_path):
    """One pass gives each topic what its own decoding gives, and keeps bytes that no decoder reads."""
    weather = spark.read.parquet(f"{odd}/weather_payloads.parquet").withColumn("key", F.encode("key", "UTF-8"))
    text = spark.read.parquet(f"{odd}/text_records.parquet").select(
        *[F.encode(c, "UTF-8").alias(c) for c in ("key", "value")], "topic", "partition", "offset", "timestamp")
    reg = payloads.registry(spark, odd)
    got = payloads.archive_topics(text.unionByName(weather), reg, payloads.FRAMING, str(tmp_path / "archive"))
    rows = {(r.topic, r.partition, r.offset): r for r in got.collect()}
    assert got.count() == len(rows)
    plain = spark.read.parquet(f"{odd}/text_records.parquet").distinct().collect()
    for r in plain:
        row = rows[r.topic, r.partition, r.offset]
        assert (row.key, row.text, row.status, row.raw) == (r.key, r.value, "null" if r.value is None else "ok", None)
    listed = {(r.partition, r.offset): r.record for r in payloads.list_decoded_weather(spark, odd).collect()}
    assert {k[1:]: r.text for k, r in rows.items() if k[0] == "weather-obs" and r.status == "ok"} == listed
    usage = {}
    for k, r in rows.items():
        if k[0] in payloads.FRAMING:
            usage[k[0], r.status] = usage.get((k[0], r.status), 0) + 1
            assert (r.raw is not None) == (r.status not in ("ok", "null"))
    counts = payloads.payload_schema_usage(spark, odd).groupBy("topic", "status").agg(F.sum("records").alias("n"))
    assert usage == {(r.topic, r.status): r.n for r in counts.collect()}
    assert len(rows) == len(plain) + sum(usage.values())
