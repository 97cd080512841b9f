"""Landed weather responses parsed into typed observations, or flagged.

A response body is parsed once with ``from_json`` under an explicit schema
whose leaves are strings, so a number written as ``12.5``, ``"12.5"`` or
``3e10`` arrives as text and is converted with the same rule:
truncation toward zero, saturating at the int range.  Bodies that cannot be
parsed, lack a needed field or hold a non-number are flagged with the first
reason that applies, and all of this stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.operators.ordered import evaluate_once

READING_FIELDS = ["temp", "pressure", "humidity", "temp_min", "temp_max"]
CONDITION_FIELDS = ["id", "main", "description", "icon"]

# The parts of a current-weather body the observation needs, all leaves as text.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("main", T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])),
    T.StructField("weather", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in CONDITION_FIELDS]))),
    T.StructField("_corrupt", T.StringType()),
])

CONDITION_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("icon", T.StringType())]))

OBSERVATION_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("readings", T.StructType([T.StructField(f, T.IntegerType()) for f in READING_FIELDS])),
    T.StructField("conditions", CONDITION_TYPE),
])

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def parse_responses(body: Column) -> Column:
    """The body parsed as a struct of text leaves.

    A field whose JSON type does not fit (an object where a list belongs) comes
    back null and so counts as missing; the body as a whole is checked with
    ``json_object_keys``, which is null unless the text is one JSON object.
    """
    return F.from_json(body, RESPONSE_SCHEMA, {"mode": "PERMISSIVE",
                                               "columnNameOfCorruptRecord": "_corrupt"})


# A decimal number; words such as NaN, type suffixes and hexadecimal digits are not numbers.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(F.regexp_like(t, F.lit(DECIMAL)), t.try_cast(T.DoubleType()))


def to_int(text: Column) -> Column:
    """A decimal number as text to int: truncated toward zero, saturated."""
    d = _number(text)
    return (F.when(d.isNull(), F.lit(None).cast("int"))
            .when(d >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
            .when(d <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
            .otherwise(d.cast("int")))


def to_long(text: Column) -> Column:
    """A decimal number as text to bigint, exact for integral values beyond 2^53."""
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    exact = whole.try_cast(T.LongType())
    d = _number(t)
    approx = (F.when(d >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
              .when(d <= F.lit(float(LONG_MIN)), F.lit(LONG_MIN))
              .otherwise(d.cast("bigint")))
    return F.coalesce(exact, F.when(d.isNotNull(), approx))


def extract_readings(parsed: Column) -> Column:
    """The five readings of ``main`` as ints."""
    return F.struct(*[to_int(parsed["main"][f]).alias(f) for f in READING_FIELDS])


def extract_conditions(parsed: Column) -> Column:
    """Each ``weather`` element as (id, main, description, icon), in array order."""
    return F.transform(parsed["weather"], lambda c: F.struct(
        to_long(c["id"]).alias("id"), c["main"].alias("main"),
        c["description"].alias("description"), c["icon"].alias("icon")))


def _missing(parsed: Column) -> Column:
    needed = [parsed["id"], parsed["name"], parsed["main"], parsed["weather"]]
    needed += [parsed["main"][f] for f in READING_FIELDS]
    any_null = F.lit(False)
    for c in needed:
        any_null = any_null | c.isNull()
    bad_item = F.exists(parsed["weather"], lambda c: c.isNull() | c["id"].isNull() | c["main"].isNull()
                        | c["description"].isNull() | c["icon"].isNull())
    return any_null | F.coalesce(bad_item, F.lit(False))


def _bad_number(parsed: Column) -> Column:
    bad = _number(parsed["id"]).isNull()
    for f in READING_FIELDS:
        bad = bad | _number(parsed["main"][f]).isNull()
    bad_item = F.exists(parsed["weather"], lambda c: _number(c["id"]).isNull())
    return bad | F.coalesce(bad_item, F.lit(False))


def _one_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    Spark's JSON functions stop after the first value and accept single quotes.
    More text after the object could end a list around it or an object around it,
    but not both.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    unquoted = F.regexp_replace(body, r'"(?:[^"\\]++|\\.)*+"', "")
    return F.coalesce(F.json_object_keys(body).isNotNull() & in_list & in_object
                      & ~F.contains(unquoted, F.lit("'")), F.lit(False))


def parse_error(body: Column, parsed: Column) -> Column:
    """First reason a body cannot become an observation, or null."""
    return (F.when(body.isNull(), F.lit("null_body"))
            .when(~_one_object(body), F.lit("not_json"))
            .when(_missing(parsed), F.lit("missing_field"))
            .when(_bad_number(parsed), F.lit("bad_number")))


def to_observations(responses: DataFrame, body: str = "body", on_error: str = "flag") -> DataFrame:
    """Add ``observation`` (struct, null on failure) and ``error`` to a table of bodies.

    With ``on_error="fail"`` the job stops at the first body that cannot be
    parsed, naming the reason; the default flags it and goes on.
    """
    parsed = responses.withColumn("_parsed", parse_responses(F.col(body)))
    p = F.col("_parsed")
    err = parse_error(F.col(body), p)
    obs = F.struct(to_long(p["id"]).alias("id"), p["name"].alias("name"),
                   extract_readings(p).alias("readings"),
                   extract_conditions(p).alias("conditions"))
    once = F.struct(err.alias("error"), obs.alias("_obs"))
    out = evaluate_once(parsed, once).drop("_parsed")
    out = out.withColumn("observation", F.when(F.col("error").isNull(), F.col("_obs"))).drop("_obs")
    if on_error == "fail":
        out = out.withColumn("observation", F.when(
            F.col("error").isNull(), F.col("observation")).otherwise(
            F.raise_error(F.concat(F.lit("weather response cannot be parsed: "), F.col("error")))))
    return out


def flatten_observation(obs: str = "observation") -> list[Column]:
    """Observation struct as flat columns id, name, five readings, conditions."""
    o = F.col(obs)
    return [o["id"].alias("id"), o["name"].alias("name"),
            *[o["readings"][f].alias(f) for f in READING_FIELDS],
            o["conditions"].alias("conditions")]
