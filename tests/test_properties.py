"""Random inputs: key hashes and Avro encoding against independent implementations."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedlog.functions import avro
from keyedlog.functions.hashing import murmur2_partition, string_hash
from test_routing import py_default_partition

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.text(max_size=40), min_size=1, max_size=60)


@SETTINGS
@given(keys)
def test_hashes_on_random_keys(spark, batch):
    # surrogate code points cannot be encoded; the JVM would see replacement chars
    batch = [k for k in batch if not any(0xD800 <= ord(c) <= 0xDFFF for c in k)]
    if not batch:
        return
    df = spark.createDataFrame([(k,) for k in batch], "key string")
    rows = df.select("key", murmur2_partition("key", 7).alias("p"),
                     string_hash("key").alias("h")).collect()
    for r in rows:
        assert r.p == py_default_partition(r.key, 7)
        assert r.h == spark._jvm.java.util.Objects.hashCode(r.key)


int32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
int64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)
condition = st.tuples(int64, st.text(max_size=12), st.text(max_size=30), st.text(max_size=4))
observation = st.tuples(int64, st.text(max_size=20), st.tuples(int32, int32, int32, int32, int32),
                        st.lists(condition, max_size=3))
OBS_TYPE = ("struct<id:bigint,name:string,readings:struct<temp:int,pressure:int,humidity:int,"
            "temp_min:int,temp_max:int>,conditions:array<struct<id:bigint,main:string,"
            "description:string,icon:string>>>")


def _clean(text):
    return "".join(c for c in text if not 0xD800 <= ord(c) <= 0xDFFF)


@SETTINGS
@given(st.lists(observation, min_size=1, max_size=20))
def test_native_encoding_decodes_in_java(spark, sf001, records):
    records = [(i, _clean(n), r, [(c0, _clean(c1), _clean(c2), _clean(c3)) for c0, c1, c2, c3 in cs])
               for i, n, r, cs in records]
    schema_text = spark.read.parquet(f"{sf001}/registered_schemas.parquet").where(
        "schema_id = 101").first().schema
    df = spark.createDataFrame([(r,) for r in records], f"r {OBS_TYPE}")
    encoded = df.select("r", avro.encode_body("r", schema_text).alias("b")).collect()
    jvm = spark._jvm
    js = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(js)
    parsed = json.loads(schema_text)
    for row in encoded:
        body = bytes(row.b)
        dec = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
        java = json.loads(reader.read(None, dec).toString())
        want = row.r.asDict(recursive=True)
        assert java["id"] == want["id"] and java["name"] == want["name"]
        assert java["readings"] == want["readings"]
        assert java["conditions"] == want["conditions"]
        assert avro.decode_exact(body, parsed) == want
