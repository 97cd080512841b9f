"""Jobs over landed weather responses: observations, rejects, conditions, latest per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators import tables
from keyedlog.operators.weather import flatten_observation, to_observations
from keyedlog.session import work_location
from keyedlog.sources.logs import read_table, spread_rows

RESPONSES = "weather_responses"


def parsed_responses(spark: SparkSession, location: str) -> DataFrame:
    """Every landed response with ``observation`` and ``error``."""
    return to_observations(spread_rows(read_table(spark, location, RESPONSES)))


def weather_observations(spark: SparkSession, location: str) -> DataFrame:
    """One typed observation per response, or the reason it cannot be parsed."""
    parsed = parsed_responses(spark, location)
    return parsed.select("fetch_id", "city", *flatten_observation(), "error")


def weather_response_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Responses that cannot become observations, written to a quarantine table."""
    rejects = parsed_responses(spark, location).where(F.col("error").isNotNull()).select(
        "fetch_id", "city", "fetched_at", F.col("error").alias("reason"))
    out = work_location(spark, "response-rejects")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def observation_conditions(spark: SparkSession, location: str) -> DataFrame:
    """One row per weather condition of every parsed observation, with its position."""
    ok = parsed_responses(spark, location).where(F.col("error").isNull())
    flat = ok.select("fetch_id", "city", F.posexplode("observation.conditions").alias("position", "c"))
    return flat.select("fetch_id", "city", F.col("position").cast("int"),
                       F.col("c.id").alias("condition_id"), "c.main", "c.description", "c.icon")


def latest_observation_per_city(spark: SparkSession, location: str) -> DataFrame:
    """The most recent parsed observation per requested city (exact string)."""
    ok = parsed_responses(spark, location).where(F.col("error").isNull())
    ok = ok.select(F.col("city"), "fetch_id", "fetched_at", *flatten_observation())
    ok = ok.withColumn("conditions", F.size("conditions"))
    values = ["id", "name", "temp", "pressure", "humidity", "temp_min", "temp_max", "conditions"]
    latest = tables.latest_per_key(ok, ["city"], ["fetched_at", "fetch_id"], values)
    return latest.select("city", "fetch_id", "fetched_at", *values)


# The same parsing rules written for DuckDB's JSON functions.
_OBSERVATIONS_CTE = r"""
WITH r AS (
  SELECT fetch_id, city, fetched_at, body,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT'
              ELSE false END AS is_obj
  FROM weather_responses),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(body, '$.id') END AS id_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.name') END AS name_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.main.temp') END AS temp_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.main.pressure') END AS pressure_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.main.humidity') END AS humidity_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.main.temp_min') END AS temp_min_t,
    CASE WHEN is_obj THEN json_extract_string(body, '$.main.temp_max') END AS temp_max_t,
    CASE WHEN is_obj AND json_type(body, '$.weather') = 'ARRAY'
         THEN CAST(json_extract(body, '$.weather') AS JSON[]) END AS items
  FROM r),
c AS (
  SELECT *,
    list_transform(items, lambda x: {'id': json_extract_string(x, '$.id'),
                                'main': json_extract_string(x, '$.main'),
                                'description': json_extract_string(x, '$.description'),
                                'icon': json_extract_string(x, '$.icon')}) AS conds_t
  FROM t),
e AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT is_obj THEN 'not_json'
         WHEN id_t IS NULL OR name_t IS NULL OR temp_t IS NULL OR pressure_t IS NULL
              OR humidity_t IS NULL OR temp_min_t IS NULL OR temp_max_t IS NULL OR items IS NULL
              OR len(list_filter(conds_t, lambda x: x.id IS NULL OR x.main IS NULL
                     OR x.description IS NULL OR x.icon IS NULL)) > 0 THEN 'missing_field'
         WHEN NOT regexp_matches(trim(id_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR NOT regexp_matches(trim(temp_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR NOT regexp_matches(trim(pressure_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR NOT regexp_matches(trim(humidity_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR NOT regexp_matches(trim(temp_min_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR NOT regexp_matches(trim(temp_max_t), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR len(list_filter(conds_t, lambda x: NOT regexp_matches(trim(x.id), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) > 0
           THEN 'bad_number' END AS error
  FROM c),
o AS (
  SELECT fetch_id, city, fetched_at, error,
    CASE WHEN error IS NULL THEN coalesce(
      TRY_CAST(regexp_extract(trim(id_t), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT),
      CAST(trunc(TRY_CAST(trim(id_t) AS DOUBLE)) AS BIGINT)) END AS id,
    CASE WHEN error IS NULL THEN name_t END AS name,
    CASE WHEN error IS NULL THEN CAST(trunc(greatest(least(TRY_CAST(trim(temp_t) AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS temp,
    CASE WHEN error IS NULL THEN CAST(trunc(greatest(least(TRY_CAST(trim(pressure_t) AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS pressure,
    CASE WHEN error IS NULL THEN CAST(trunc(greatest(least(TRY_CAST(trim(humidity_t) AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS humidity,
    CASE WHEN error IS NULL THEN CAST(trunc(greatest(least(TRY_CAST(trim(temp_min_t) AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS temp_min,
    CASE WHEN error IS NULL THEN CAST(trunc(greatest(least(TRY_CAST(trim(temp_max_t) AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) END AS temp_max,
    CASE WHEN error IS NULL THEN list_transform(conds_t, lambda x: {
      'id': coalesce(TRY_CAST(regexp_extract(trim(x.id), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT),
                     CAST(trunc(TRY_CAST(trim(x.id) AS DOUBLE)) AS BIGINT)),
      'main': x.main, 'description': x.description, 'icon': x.icon}) END AS conditions
  FROM e)
"""

WEATHER_OBSERVATIONS_SQL = _OBSERVATIONS_CTE + """
SELECT fetch_id, city, id, name, temp, pressure, humidity, temp_min, temp_max, conditions, error
FROM o
"""

WEATHER_RESPONSE_REJECTS_SQL = _OBSERVATIONS_CTE + """
SELECT fetch_id, city, fetched_at, error AS reason FROM o WHERE error IS NOT NULL
"""

OBSERVATION_CONDITIONS_SQL = _OBSERVATIONS_CTE + """
SELECT fetch_id, city, CAST(generate_subscripts(conditions, 1) - 1 AS INTEGER) AS position,
       unnest(conditions).id AS condition_id, unnest(conditions).main AS main,
       unnest(conditions).description AS description, unnest(conditions).icon AS icon
FROM o WHERE error IS NULL
"""

LATEST_OBSERVATION_PER_CITY_SQL = _OBSERVATIONS_CTE + """
SELECT city, fetch_id, fetched_at, id, name, temp, pressure, humidity, temp_min, temp_max,
       CAST(len(conditions) AS INTEGER) AS conditions
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM o WHERE error IS NULL)
WHERE rn = 1
"""
