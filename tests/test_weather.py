import json

import pytest

from compare import assert_same
from keyedlog.operators.weather import to_observations
from keyedlog.plans import weather


@pytest.mark.parametrize("name", ["weather_observations", "weather_response_rejects",
                                  "observation_conditions", "latest_observation_per_city"])
def test_weather_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(weather, name)(spark, sf001), getattr(weather, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["weather_observations", "latest_observation_per_city"])
def test_weather_jobs_on_odd_rows(spark, odd, name):
    assert_same(getattr(weather, name)(spark, odd), getattr(weather, name.upper() + "_SQL"), odd)


# A weather response body made up for the tests.
BASE = {"id": 3117735, "name": "Madrid", "ignored": True,
        "main": {"temp": 289.99, "pressure": 1018, "humidity": 72, "temp_min": 288.15,
                 "temp_max": 291.48},
        "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}]}


def _variant(**main):
    body = json.loads(json.dumps(BASE))
    body["main"].update(main)
    return json.dumps(body)


def test_number_rules(spark):
    bodies = [
        (1, json.dumps(BASE)),
        (2, _variant(temp=-3.7)),
        (3, _variant(temp="12.5")),
        (4, _variant(temp=3e10)),
        (5, _variant(temp="warm")),
        (6, json.dumps(BASE)[:40]),
        (7, None),
        (8, json.dumps({k: v for k, v in BASE.items() if k != "name"})),
        (9, json.dumps({**BASE, "id": 9007199254740993})),
        (10, json.dumps({**BASE, "id": "123.0", "weather": []})),
        (11, json.dumps(BASE, indent=2)),
    ]
    df = spark.createDataFrame(bodies, "fetch_id long, body string")
    got = {r.fetch_id: r for r in to_observations(df).collect()}
    assert got[1].observation.readings.asDict() == {
        "temp": 289, "pressure": 1018, "humidity": 72, "temp_min": 288, "temp_max": 291}
    assert got[1].observation.conditions[0].asDict() == {
        "id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}
    assert got[2].observation.readings.temp == -3
    assert got[3].observation.readings.temp == 12
    assert got[4].observation.readings.temp == 2147483647
    assert (got[5].error, got[5].observation) == ("bad_number", None)
    assert got[6].error == "not_json"
    assert got[7].error == "null_body"
    assert got[8].error == "missing_field"
    assert got[9].observation.id == 9007199254740993
    assert got[10].observation.id == 123 and got[10].observation.conditions == []
    assert got[11].error is None
