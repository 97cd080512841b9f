"""Avro payloads for the weather records: schema fingerprints, body encoding, decoding.

Encoding is written as native column expressions: zig-zag variable-length
integers are built with higher-order functions and joined with ``concat`` on
binary, so producing payloads never leaves the JVM.  Decoding a body needs a
moving cursor over bytes, which column expressions cannot express, so it runs
in an Arrow-batched pandas UDF; the decoder below covers what the weather
schemas use (records, arrays, null unions, int, long, string, plus boolean,
float, double and bytes) and resolves a writer's record to a reader's record.

Schema identity follows the Avro specification: the Parsing Canonical Form of
a schema and its 64-bit Rabin fingerprint (CRC-64-AVRO).
"""

from __future__ import annotations

import json
import struct as _struct
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Parsing Canonical Form and fingerprint

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
# Attribute order of the canonical form (all other attributes are dropped).
CANONICAL_ORDER = ["name", "type", "fields", "symbols", "items", "values", "size"]
# CRC-64-AVRO initial value (the fingerprint of the empty input).
RABIN_EMPTY = 0xC15D213AA4D7A795


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _canonical(schema, namespace: str | None, seen: set[str]):
    if isinstance(schema, str):
        if schema in PRIMITIVES:
            return schema
        return _fullname(schema, namespace)
    if isinstance(schema, list):
        return [_canonical(s, namespace, seen) for s in schema]
    kind = schema["type"]
    if kind in PRIMITIVES and len([k for k in schema if k == "type"]) == 1 and "name" not in schema:
        return kind
    out = {}
    if kind in ("record", "error", "enum", "fixed"):
        name = _fullname(schema["name"], schema.get("namespace", namespace))
        ns = name.rsplit(".", 1)[0] if "." in name else None
        seen.add(name)
        out["name"] = name
        out["type"] = kind
        if kind in ("record", "error"):
            out["fields"] = [{"name": f["name"], "type": _canonical(f["type"], ns, seen)}
                             for f in schema["fields"]]
        elif kind == "enum":
            out["symbols"] = schema["symbols"]
        else:
            out["size"] = int(schema["size"])
        return out
    out["type"] = kind
    if kind == "array":
        out["items"] = _canonical(schema["items"], namespace, seen)
    elif kind == "map":
        out["values"] = _canonical(schema["values"], namespace, seen)
    return out


def canonical_form(schema_json: str) -> str:
    """Parsing Canonical Form of an Avro schema given as JSON text."""
    canon = _canonical(json.loads(schema_json), None, set())
    return json.dumps(canon, separators=(",", ":"), ensure_ascii=False)


def _rabin_table() -> list[int]:
    table = []
    for i in range(256):
        fp = i
        for _ in range(8):
            fp = (fp >> 1) ^ (RABIN_EMPTY & -(fp & 1))
        table.append(fp)
    return table


_RABIN = _rabin_table()


def fingerprint64(data: bytes) -> int:
    """CRC-64-AVRO (Rabin) fingerprint of ``data`` as an unsigned 64-bit int."""
    fp = RABIN_EMPTY
    for b in data:
        fp = (fp >> 8) ^ _RABIN[(fp ^ b) & 0xFF]
    return fp


def schema_fingerprint(schema_json: str) -> bytes:
    """The 8 little-endian fingerprint bytes that follow ``C3 01`` in a single-object frame."""
    return fingerprint64(canonical_form(schema_json).encode("utf-8")).to_bytes(8, "little")


def schema_fullname(schema_json: str) -> str | None:
    s = json.loads(schema_json)
    if isinstance(s, dict) and "name" in s:
        return _fullname(s["name"], s.get("namespace"))
    return None


# ---------------------------------------------------------------------------
# Spark types for Avro schemas

def spark_type(schema, names: dict | None = None) -> T.DataType:
    """Spark type of an Avro schema (records become structs, null unions nullable)."""
    names = {} if names is None else names
    if isinstance(schema, str):
        simple = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
                  "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
                  "string": T.StringType(), "null": T.NullType()}
        if schema in simple:
            return simple[schema]
        return names[schema]
    if isinstance(schema, list):
        branches = [b for b in schema if b != "null"]
        if len(branches) != 1:
            raise ValueError("only unions of null and one type are supported")
        return spark_type(branches[0], names)
    kind = schema["type"]
    if kind in ("record", "error"):
        st = T.StructType([T.StructField(f["name"], spark_type(f["type"], names))
                           for f in schema["fields"]])
        names[schema["name"]] = st
        names[schema["name"].rsplit(".", 1)[-1]] = st
        return st
    if kind == "array":
        return T.ArrayType(spark_type(schema["items"], names))
    return spark_type(kind, names)


# ---------------------------------------------------------------------------
# Native encoding

# The encoder is generated as SQL text and handed to Spark in one ``expr``
# call: a body encoder is a large expression, and building it call by call
# from Python costs far more than Spark's parser does.

def _varint_sql(value: str) -> str:
    """SQL for the hex text of the Avro int/long encoding of ``value``.

    Zig-zag maps the signed value to an unsigned one (bound once as ``z``);
    it is then written 7 bits per byte, low bits first, with the high bit set
    on every byte but the last.
    """
    zig = f"(shiftleft(CAST({value} AS BIGINT), 1) ^ shiftright(CAST({value} AS BIGINT), 63))"
    last = "size(filter(sequence(1, 9), j -> shiftrightunsigned(z, 7 * j) != 0))"
    byte = ("lpad(hex((shiftrightunsigned(z, 7 * i) & 127) | "
            "IF(i < 9 AND shiftrightunsigned(z, 7 * (i + 1)) != 0, 128, 0)), 2, '0')")
    return (f"element_at(transform(array({zig}), z -> "
            f"array_join(transform(sequence(0, {last}), i -> {byte}), '')), 1)")


def _string_sql(value: str) -> str:
    data = f"encode({value}, 'UTF-8')"
    return (f"element_at(transform(array({data}), d -> "
            f"concat({_varint_sql('octet_length(d)')}, hex(d))), 1)")


def _value_sql(value: str, schema, names: dict) -> str:
    if isinstance(schema, str):
        if schema in ("int", "long"):
            return _varint_sql(value)
        if schema == "string":
            return _string_sql(value)
        if schema == "bytes":
            return f"concat({_varint_sql(f'octet_length({value})')}, hex({value}))"
        if schema == "boolean":
            return f"IF({value}, '01', '00')"
        if schema == "null":
            return "''"
        return _value_sql(value, names[schema], names)
    if isinstance(schema, list):
        null_at = schema.index("null")
        other_at = 1 - null_at
        branch = _value_sql(value, schema[other_at], names)
        return (f"IF({value} IS NULL, {_varint_sql(str(null_at))}, "
                f"concat({_varint_sql(str(other_at))}, {branch}))")
    kind = schema["type"]
    if kind in ("record", "error"):
        names[schema["name"]] = schema
        names[schema["name"].rsplit(".", 1)[-1]] = schema
        parts = [_value_sql(f"{value}.`{f['name']}`", f["type"], names) for f in schema["fields"]]
        return f"concat({', '.join(parts)})" if parts else "''"
    if kind == "array":
        depth = len(names.setdefault("__lambdas__", []))
        names["__lambdas__"].append(1)
        item = f"item{depth}"
        body = f"array_join(transform({value}, {item} -> {_value_sql(item, schema['items'], names)}), '')"
        # One block holding every item, then the zero that ends the array.
        return (f"IF(size({value}) = 0, '00', "
                f"concat({_varint_sql(f'size({value})')}, {body}, '00'))")
    return _value_sql(value, kind, names)


def encode_sql(value: str, schema) -> str:
    """SQL text of the Avro binary encoding of the SQL expression ``value``."""
    return f"unhex({_value_sql(value, schema, {})})"


def zigzag_varint(n: str) -> Column:
    """Avro int/long encoding of ``n`` (a column name or SQL expression) as bytes."""
    return F.expr(f"unhex({_varint_sql(n)})")


def encode_string(s: str) -> Column:
    """Avro string encoding (byte length, then UTF-8 bytes) of a column name or SQL expression."""
    return F.expr(f"unhex({_string_sql(s)})")


def encode_value(value: str, schema) -> Column:
    """Avro binary encoding of the SQL expression ``value`` under ``schema``."""
    return F.expr(encode_sql(value, schema))


def encode_body(value: str, schema_json: str) -> Column:
    """Avro binary body of a struct (column name or SQL expression) under a schema text."""
    return encode_value(value, json.loads(schema_json))


def single_object_frame(body: Column, schema_json: str) -> Column:
    """``C3 01``, the schema's 8-byte fingerprint, then the body."""
    header = b"\xc3\x01" + schema_fingerprint(schema_json)
    return F.concat(F.lit(header), body)


def schema_id_frame(body: Column, schema_id: int) -> Column:
    """Byte ``00``, the 4-byte big-endian schema id, then the body."""
    return F.concat(F.lit(b"\x00" + int(schema_id).to_bytes(4, "big")), body)


# ---------------------------------------------------------------------------
# Decoding (runs inside tasks, one Arrow batch at a time)

class BadBody(Exception):
    """The bytes are not exactly one body of the writer schema."""


def _read_long(buf: bytes, pos: int, bits: int = 64) -> tuple[int, int]:
    n, shift = 0, 0
    while True:
        if pos >= len(buf):
            raise BadBody("truncated integer")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift >= bits + 7:
            raise BadBody("integer too long")
    value = (n >> 1) ^ -(n & 1)
    if not -(1 << (bits - 1)) <= value < (1 << (bits - 1)):
        raise BadBody("integer out of range")
    return value, pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise BadBody("bad length")
    return buf[pos:pos + size], pos + size


def _read(schema, buf: bytes, pos: int, names: dict):
    if isinstance(schema, str):
        if schema == "null":
            return None, pos
        if schema == "int":
            return _read_long(buf, pos, 32)
        if schema == "long":
            return _read_long(buf, pos, 64)
        if schema == "string":
            raw, pos = _read_bytes(buf, pos)
            try:
                return raw.decode("utf-8"), pos
            except UnicodeDecodeError as exc:
                raise BadBody("invalid UTF-8") from exc
        if schema == "bytes":
            return _read_bytes(buf, pos)
        if schema == "boolean":
            if pos >= len(buf) or buf[pos] > 1:
                raise BadBody("bad boolean")
            return buf[pos] == 1, pos + 1
        if schema in ("float", "double"):
            width = 4 if schema == "float" else 8
            if pos + width > len(buf):
                raise BadBody("truncated number")
            return _struct.unpack("<f" if width == 4 else "<d", buf[pos:pos + width])[0], pos + width
        return _read(names[schema], buf, pos, names)
    if isinstance(schema, list):
        branch, pos = _read_long(buf, pos)
        if not 0 <= branch < len(schema):
            raise BadBody("bad union branch")
        return _read(schema[branch], buf, pos, names)
    kind = schema["type"]
    if kind in ("record", "error"):
        names[schema["name"]] = schema
        names[schema["name"].rsplit(".", 1)[-1]] = schema
        rec = {}
        for f in schema["fields"]:
            rec[f["name"]], pos = _read(f["type"], buf, pos, names)
        return rec, pos
    if kind == "array":
        items = []
        while True:
            count, pos = _read_long(buf, pos)
            if count == 0:
                break
            if count < 0:
                count = -count
                _, pos = _read_long(buf, pos)
            if count > len(buf):
                raise BadBody("bad block count")
            for _ in range(count):
                item, pos = _read(schema["items"], buf, pos, names)
                items.append(item)
        return items, pos
    return _read(kind, buf, pos, names)


def _resolve(value, reader):
    """Project a decoded writer value onto the reader schema (defaults for missing fields)."""
    if isinstance(reader, list):
        branches = [b for b in reader if b != "null"]
        return None if value is None else _resolve(value, branches[0])
    if isinstance(reader, dict) and reader["type"] in ("record", "error"):
        out = {}
        for f in reader["fields"]:
            if f["name"] in value:
                out[f["name"]] = _resolve(value[f["name"]], f["type"])
            else:
                out[f["name"]] = f.get("default")
        return out
    if isinstance(reader, dict) and reader["type"] == "array":
        return [_resolve(v, reader["items"]) for v in value]
    return value


def decode_exact(body: bytes, writer) -> dict:
    """Decode one body; the bytes must hold exactly one value of ``writer``."""
    value, pos = _read(writer, body, 0, {})
    if pos != len(body):
        raise BadBody("trailing bytes")
    return value


def body_decoder(schemas: dict[int, str], reader_json: str):
    """A pandas UDF ``(body binary, writer_id int) -> struct<ok, record>``.

    ``schemas`` maps writer ids to schema texts (a registry of bounded size
    shipped with the function).  ``ok`` is false when the body is not exactly
    one value of the writer schema; ``record`` is the value resolved to the
    reader schema.
    """
    # Ship this module's decoder with the function, so executors need not
    # have the package installed.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reader = json.loads(reader_json)
    record_type = spark_type(reader)
    out_type = T.StructType([T.StructField("ok", T.BooleanType()),
                             T.StructField("record", record_type)])
    parsed = {int(k): json.loads(v) for k, v in schemas.items()}

    @F.pandas_udf(out_type)
    def decode(body: pd.Series, writer_id: pd.Series) -> pd.DataFrame:
        oks, recs = [], []
        for b, w in zip(body, writer_id):
            if b is None or w is None or pd.isna(w):
                oks.append(None)
                recs.append(None)
                continue
            try:
                value = decode_exact(bytes(b), parsed[int(w)])
                recs.append(_resolve(value, reader))
                oks.append(True)
            except (BadBody, KeyError, IndexError, RecursionError):
                oks.append(False)
                recs.append(None)
        return pd.DataFrame({"ok": oks, "record": recs})

    # A deterministic function would be copied into filters on its result and run twice.
    return decode.asNondeterministic()
