"""A hand-built day of Bronze rows through Silver, Gold, metrics and questions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.plans import analyses, semantic
from wattline.plans.layers import build_silver, build_gold
from wattline.schemas import GRID_RAW, WEATHER_RAW


def _t(h):
    return dt.datetime(2024, 1, 1, h)


GEN = [
    (0, "Wind Onshore", 6000.0), (0, "Wind Offshore", 1000.0), (0, "Photovoltaik", 0.0), (0, "Biomasse", 500.0),
    (0, "Braunkohle", 1500.0), (0, "Erdgas", 750.0), (0, "Pumpspeicher", 250.0),
    (1, "Wind Onshore", 4000.0), (1, "Erdgas", 4000.0), (1, "Steinkohle", -5.0), (1, "Kernenergie", None),
    (2, "Photovoltaik", 2000.0), (2, "Braunkohle", 6000.0), (3, "Wasserkraft", 5000.0), (4, "Erdgas", 1000.0),
    (5, "Photovoltaik", 0.0),
]
LOAD = [(0, "Stromverbrauch Gesamt", 12001.0), (1, "Stromverbrauch Gesamt", 10000.0), (2, "Stromverbrauch Gesamt", 8000.0),
        (3, "Stromverbrauch Gesamt", 3000.0), (4, "Stromverbrauch Gesamt", 0.0), (4, "Residuallast", 700.0),
        (5, "Stromverbrauch Gesamt", 500.0), (6, "Stromverbrauch Gesamt", 9000.0)]
WEATHER = [(0, "Berlin", 2.0, 10.0, 0.0, 80.0, 0.0), (0, "Hamburg", 4.0, 20.0, 0.0, None, 1.0),
           (0, "München", None, 30.0, 0.0, 10.0, 0.0), (1, "Berlin", 1.0, None, 0.0, 0.0, 0.0),
           (1, "Hamburg", 1.0, -1.0, 0.0, 0.0, 0.0), (2, "München", -3.0, 0.0, 100.0, 50.0, 0.0)]


@pytest.fixture(scope="module")
def gold(spark):
    now = dt.datetime(2024, 1, 2)
    gen = spark.createDataFrame(
        [(i, 1, n, "DE", "hour", _t(h), v, now) for i, (h, n, v) in enumerate(GEN)], GRID_RAW
    )
    load = spark.createDataFrame(
        [(i, 410, n, "DE", "hour", _t(h), v, now) for i, (h, n, v) in enumerate(LOAD)], GRID_RAW
    )
    weather = spark.createDataFrame(
        [(i, p, 0.0, 0.0, _t(h), t, w, 0.0, r, c, pr, now) for i, (h, p, t, w, r, c, pr) in enumerate(WEATHER)],
        WEATHER_RAW,
    )
    silver = build_silver(gen, load, weather)
    assert (silver.generation_clean.count(), silver.load_clean.count(), silver.weather_clean.count()) == (14, 7, 3)
    return build_gold(silver).cache()


def test_gold_rows(gold):
    rows = {r.timestamp_utc.hour: r for r in gold.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]  # hour 06 has load only
    expect = {
        0: (10000, 7500, 2500, 12001, 75.0, -2001, "Critical"),
        1: (8000, 4000, 4000, 10000, 50.0, -2000, "Tight"),
        2: (8000, 2000, 6000, 8000, 25.0, 0, "Balanced"),
        3: (5000, 5000, 0, 3000, 100.0, 2000, "Surplus"),
        4: (1000, 0, 1000, None, 0.0, None, "Surplus"),
        5: (0, 0, 0, 500, None, -500, "Tight"),
    }
    for h, (total, ren, conv, load, share, delta, status) in expect.items():
        r = rows[h]
        got = (r.total_generation_mwh, r.renewable_mwh, r.conventional_mwh, r.total_load_mwh,
               r.renewable_share_pct, r.generation_load_delta_mwh, r.grid_status)
        assert got == (total, ren, conv, load, share, delta, status), h
    assert (rows[0].avg_temperature, rows[0].avg_wind_speed, rows[0].avg_cloud_cover) == (3.0, 15.0, 80.0)
    assert rows[0].avg_precipitation == 0.5
    assert rows[1].avg_temperature is None
    assert rows[2].avg_solar_radiation == 100.0


def test_metrics_are_ratios_of_sums(gold):
    view = semantic.semantic_view(gold)
    total = semantic.semantic_query(view, grain=None).first()
    assert total.renewable_share_pct == pytest.approx(57.8125)
    assert total.generation_load_delta_mwh == pytest.approx(-1501.0)


def test_questions(gold):
    assert analyses.avg_wind_by_status(gold).first().avg_wind_speed == 15.0
    dist = {r.grid_status: r.hours for r in analyses.grid_status_distribution(gold).collect()}
    assert dist == {"Critical": 1, "Tight": 2, "Balanced": 1, "Surplus": 2}


def test_renewable_plus_conventional_is_total(gold):
    bad = gold.filter(F.abs(F.col("renewable_mwh") + F.col("conventional_mwh") - F.col("total_generation_mwh")) > 1e-9)
    assert bad.count() == 0
