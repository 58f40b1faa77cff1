"""Rebuild from landed responses, tracing rows to fetches, repair of duplicates and the load forecast."""

import datetime as dt
import itertools

import pytest
from wattline import queries as Q
from wattline.plans import models, repair
from wattline.schemas import GRID_RAW

T0 = dt.datetime(2023, 12, 31, 23)
AT = dt.datetime(2024, 1, 3)


def at(hours):
    return AT + dt.timedelta(hours=hours)


def test_missing_grid_values_give_way(spark):
    rows = [(1, 5.0, 0), (2, None, 9), (3, 4.0, 0)]
    table = spark.createDataFrame([(i, 1, "n", "DE", "hour", T0, v, at(h)) for i, v, h in rows], GRID_RAW)
    kept, removed = repair.split_duplicates(table, repair.GRID_MERGE, "value_mwh")
    assert [r.record_id for r in kept.collect()] == [3] and {(r.record_id, r.kept_record_id) for r in removed.collect()} == {(1, 3), (2, 3)}


def test_load_forecast_is_as_good_as_yesterday(spark, sf001):
    found = Q.load_forecast_day_ahead(spark, sf001).toPandas().set_index("timestamp_utc")
    loads = Q.gold_table(spark, sf001).where("total_load_mwh is not null").select("timestamp_utc", "total_load_mwh").toPandas().set_index("timestamp_utc").total_load_mwh
    assert len(found) == len(loads) - int(len(loads) * 0.8) and found.predicted_mwh.notna().all()
    before = loads.reindex(found.index - dt.timedelta(days=1)).to_numpy()
    known = ~(before != before)
    assert ((found.predicted_mwh - found.actual_mwh)[known] ** 2).mean() <= 1.1 * ((before - found.actual_mwh)[known] ** 2).mean()


def test_load_forecast_uses_no_newer_hours(spark):
    hours = [T0 + dt.timedelta(hours=i) for i in range(400) if i % 37]
    rows = [(t, float(t.hour * 10 + i % 7)) for i, t in enumerate(hours)]
    schema = "timestamp_utc timestamp_ntz, total_load_mwh double"
    run = lambda r: {x.timestamp_utc: x.predicted_mwh for x in models.load_forecast_day_ahead(spark.createDataFrame(r, schema)).collect()}
    last = hours[-1]
    changed = [(t, v + (1e6 if t > last - dt.timedelta(hours=24) else 0)) for t, v in rows]
    first, second = run(rows), run(changed)
    assert first.keys() == second.keys() and all(abs(first[t] - second[t]) < 1e-6 for t in first)
    assert len(run(list(itertools.islice(rows, 2)))) == 1
