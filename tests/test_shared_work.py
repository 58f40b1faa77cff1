"""Costly steps run once: few shuffles, one decoding, and merges that read stored files (rows made up for the test)."""

import datetime as dt
from wattline.schemas import GRID_RAW, WEATHER_PAYLOADS
from wattline.sources import payloads

T0 = dt.datetime(2024, 1, 5)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _grid(spark, *values):
    return spark.createDataFrame([(n, n % 2, "n", "DE", "hour", T0, v, T0) for n, v in enumerate(values, 1)], GRID_RAW)


def test_weather_bodies_are_parsed_once(spark):
    plan = payloads.decode_weather(spark.createDataFrame([], WEATHER_PAYLOADS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
