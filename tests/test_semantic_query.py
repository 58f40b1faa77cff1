"""The semantic query API: grains, dimensions, filters, ordering, limits and name checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.plans.semantic import FACTS, semantic_query

BASE = dt.datetime(2024, 1, 29)


@pytest.fixture(scope="module")
def view(spark):
    rows = []
    for h in range(24 * 10):  # ten days spanning a week and a month boundary
        t = BASE + dt.timedelta(hours=h)
        status = "Critical" if h % 5 == 0 else "Surplus"
        rows.append((t, status, 100.0, float(h % 4) * 10, 80.0 if h % 3 else None, 5.0))
    cols = "timestamp_utc timestamp_ntz, grid_status string, total_generation_mwh double, renewable_mwh double, " \
           "total_load_mwh double, avg_wind_speed double"
    df = spark.createDataFrame(rows, cols)
    for fact in FACTS:
        if fact not in df.columns:
            df = df.withColumn(fact, F.lit(0.0))
    return df.cache()


def test_week_grain_by_status_with_filter_order_and_limit(view):
    out = semantic_query(
        view,
        metrics=["renewable_share_pct", "generation_load_delta_mwh"],
        facts=[("avg_wind_speed", "avg")],
        by=["grid_status"],
        grain="week",
        where=F.col("grid_status") == "Surplus",
        order_by=["period"],
        limit=1,
    ).collect()
    assert len(out) == 1
    r = out[0]
    assert r.period == dt.datetime(2024, 1, 29) and r.grid_status == "Surplus" and r.avg_avg_wind_speed == 5.0
    hours = [h for h in range(24 * 7) if h % 5 != 0]
    total = 100.0 * len(hours)
    assert r.renewable_share_pct == pytest.approx(sum((h % 4) * 10 for h in hours) / total * 100)
    assert r.generation_load_delta_mwh == pytest.approx(total - 80.0 * sum(1 for h in hours if h % 3))


def test_month_grain_splits_at_the_month_boundary(view):
    periods = sorted(r.period for r in semantic_query(view, grain="month").collect())
    assert periods == [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]


@pytest.mark.parametrize("kwargs", [
    {"metrics": ["no_such_metric"]},
    {"facts": [("avg_wind_speed", "median")]},
    {"by": ["region"]},
    {"grain": "fortnight"},
])
def test_unknown_names_are_rejected(view, kwargs):
    with pytest.raises(ValueError):
        semantic_query(view, **kwargs)
