"""Framed Avro payloads in record logs: classify, decode, encode.

Two framings are in use.  Single-object framing is ``C3 01``, the 8-byte
little-endian fingerprint of the writer schema, then the body.  Schema-id
framing is byte ``00``, the 4-byte big-endian id of the writer schema in a
registry, then the body.  Header checks and registry lookups are native
expressions (the registry becomes literal maps, so there is no join); only
the body decoder runs in Python, one Arrow batch at a time.

Every record gets a ``status``, the first that applies of ``null``,
``bad_marker``, ``short_header``, ``unknown_schema``, ``wrong_schema``,
``bad_body`` and ``ok``, and ``writer_id``, the registered schema found.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions import avro

SINGLE_OBJECT = "single_object"
SCHEMA_ID = "schema_id"
OBSERVATION = "weather.Observation"
READINGS = "weather.Readings"

# A registry is reference data, not record data; it is loaded whole only
# below this many schemas.
MAX_REGISTRY_ROWS = 10_000


@dataclass(frozen=True)
class Registry:
    """Registered schemas: id -> (subject, version, schema text)."""

    schemas: dict[int, tuple[str, int, str]]

    @classmethod
    def from_table(cls, table: DataFrame, max_rows: int = MAX_REGISTRY_ROWS) -> "Registry":
        """Load a registry table (``schema_id, subject, version, schema``) of bounded size."""
        rows = table.select("schema_id", "subject", "version", "schema").limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"registry has more than {max_rows} schemas")
        return cls({int(r.schema_id): (r.subject, int(r.version), r.schema) for r in rows})

    def schema(self, schema_id: int) -> str:
        return self.schemas[int(schema_id)][2]

    def fullname(self, schema_id: int) -> str | None:
        return avro.schema_fullname(self.schema(schema_id))

    def ids_named(self, name: str) -> list[int]:
        return sorted(i for i in self.schemas if self.fullname(i) == name)

    def by_fingerprint(self) -> dict[str, int]:
        """Hex fingerprint -> smallest id whose canonical form has it."""
        out: dict[str, int] = {}
        for i in sorted(self.schemas):
            out.setdefault(avro.schema_fingerprint(self.schema(i)).hex().upper(), i)
        return out

    def latest(self, subject: str) -> int:
        """Id of the highest version registered under ``subject``."""
        versions = [(v, i) for i, (s, v, _) in self.schemas.items() if s == subject]
        return max(versions)[1]

    def id_for(self, subject: str, version: int) -> int:
        return next(i for i, (s, v, _) in self.schemas.items() if s == subject and v == version)

    def texts(self) -> dict[int, str]:
        return {i: v[2] for i, v in self.schemas.items()}


def _literal_map(pairs: dict) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,int>")
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(int(v))]
    return F.create_map(*args)


def classify(value: Column, registry: Registry, framing: str,
             expected: str = OBSERVATION) -> tuple[Column, Column, Column]:
    """Header status (null while the body is still to be checked), writer id and body."""
    if framing == SINGLE_OBJECT:
        marker_ok = F.substring(value, 1, 2) == F.lit(b"\xc3\x01")
        header = 10
        found = F.try_element_at(_literal_map(registry.by_fingerprint()),
                                 F.hex(F.substring(value, 3, 8)))
    elif framing == SCHEMA_ID:
        marker_ok = F.substring(value, 1, 1) == F.lit(b"\x00")
        header = 5
        frame_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
        known = [F.lit(i) for i in sorted(registry.schemas)]
        found = F.when(frame_id.isin(known), frame_id.cast("int"))
    else:
        raise ValueError(f"unknown framing {framing!r}")
    short = F.octet_length(value) < header
    wanted = [F.lit(i) for i in registry.ids_named(expected)] or [F.lit(None).cast("int")]
    status = (F.when(value.isNull(), F.lit("null"))
              .when(~marker_ok, F.lit("bad_marker"))
              .when(short, F.lit("short_header"))
              .when(found.isNull(), F.lit("unknown_schema"))
              .when(~found.isin(wanted), F.lit("wrong_schema")))
    writer = F.when(value.isNotNull() & marker_ok & ~short, found)
    body = F.substr(value, F.lit(header + 1))
    return status, writer, body


def decode_frames(df: DataFrame, registry: Registry, framing: str | dict[str, str], reader_id: int,
                  expected: str = OBSERVATION) -> DataFrame:
    """Add ``status``, ``writer_id`` and ``record`` (resolved to the reader schema).

    ``framing`` is that of all values, or one for each topic in ``df``; values of
    other topics get no status.  ``record`` is null unless ``status`` is ``ok``.
    The body decoder only sees rows whose header passed, whatever their topic.
    """
    if isinstance(framing, str):
        framed, parts = F.lit(True), classify(F.col("value"), registry, framing, expected)
    else:
        framed, parts = F.col("topic").isin(*framing), [F.lit(None)] * 3
        for topic, kind in framing.items():
            found = classify(F.col("value"), registry, kind, expected)
            parts = [F.when(F.col("topic") == topic, new).otherwise(old)
                     for new, old in zip(found, parts, strict=True)]
    status, writer, body = parts
    staged = df.withColumn("_status", status).withColumn("writer_id", writer)
    decoder = avro.body_decoder(registry.texts(), registry.schema(reader_id))
    to_check = framed & F.col("_status").isNull()
    decoded = staged.withColumn("_decoded", decoder(F.when(to_check, body), F.when(to_check, F.col("writer_id"))))
    final = F.coalesce(F.col("_status"), F.when(F.col("_decoded.ok"), F.lit("ok"))
                       .when(framed, F.lit("bad_body")))
    out = decoded.withColumn("status", final)
    out = out.withColumn("record", F.when(F.col("status") == "ok", F.col("_decoded.record")))
    return out.drop("_status", "_decoded")


def encode_frames(record: str, registry: Registry, framing: str, schema_id: int) -> Column:
    """A framed payload for a struct (column name or SQL expression) under schema ``schema_id``."""
    text = registry.schema(schema_id)
    body = avro.encode_body(record, text)
    if framing == SINGLE_OBJECT:
        return avro.single_object_frame(body, text)
    return avro.schema_id_frame(body, schema_id)


def observation_fields(record: str = "record") -> list[Column]:
    """A decoded observation as flat columns."""
    r = F.col(record)
    return [r["id"].alias("id"), r["name"].alias("name"),
            *[r["readings"][f].alias(f) for f in ("temp", "pressure", "humidity", "temp_min",
                                                   "temp_max")],
            r["conditions"].alias("conditions")]


def schema_json(registry: Registry, schema_id: int) -> dict:
    return json.loads(registry.schema(schema_id))


def encode_avro(df: DataFrame, registry: Registry, schema_id: int) -> DataFrame:
    """Replace a struct ``value`` with its single-object framed Avro payload."""
    return df.withColumn("value", encode_frames("value", registry, SINGLE_OBJECT, schema_id))


def decode_avro(df: DataFrame, registry: Registry, reader_id: int,
                expected: str = OBSERVATION) -> DataFrame:
    """Decode single-object framed payloads: adds ``status``, ``writer_id``, ``record``."""
    return decode_frames(df, registry, SINGLE_OBJECT, reader_id, expected)


def encode_with_schema_id(df: DataFrame, registry: Registry, schema_id: int) -> DataFrame:
    """Replace a struct ``value`` with its schema-id framed Avro payload."""
    return df.withColumn("value", encode_frames("value", registry, SCHEMA_ID, schema_id))


def decode_with_schema_id(df: DataFrame, registry: Registry, reader_id: int,
                          expected: str = OBSERVATION) -> DataFrame:
    """Decode schema-id framed payloads, resolving each writer to the reader schema."""
    return decode_frames(df, registry, SCHEMA_ID, reader_id, expected)
