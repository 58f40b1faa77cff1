"""Hand-built edge cases for staging limits, coverage gaps, exact decimals and the trailing-week share."""

import datetime as dt
import decimal

import pytest

from wattline.operators.hourly import exact_decimal_generation_hourly
from wattline.plans import analyses


def test_coverage_gaps_include_empty_months(spark):
    hours = [dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 0, 15), dt.datetime(2024, 3, 1, 5)]
    gold = spark.createDataFrame([(h,) for h in hours], "timestamp_utc timestamp_ntz")
    got = {r.month.month: (r.expected_hours, r.actual_rows, r.missing_hours)
           for r in analyses.coverage_gaps(gold).collect()}
    assert got == {1: (744, 2, 743), 2: (696, 0, 696), 3: (744, 1, 743)}


def test_exact_decimal_sums_do_not_drift(spark):
    rows = [(dt.datetime(2024, 1, 1), "Wind Onshore", 0.1, "Renewable")] * 10 + [
        (dt.datetime(2024, 1, 1), "Erdgas", 0.00005, "Conventional")]
    clean = spark.createDataFrame(rows, "timestamp_utc timestamp_ntz, filter_name string, value_mwh double, energy_class string")
    r = exact_decimal_generation_hourly(clean).first()
    assert r.wind_onshore_mwh == decimal.Decimal("1.0000")
    assert r.gas_mwh == decimal.Decimal("0.0001")  # half away from zero on conversion
    assert r.total_generation_mwh == decimal.Decimal("1.0001")


def test_trailing_week_share_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up hours with gaps, an off-hour row and a zero-generation hour.
    offsets = [0, 1, 5, 100, 167, 168, 169, 300, 335, 336, 337.25, 500, 700]
    rows = [(base + dt.timedelta(hours=h), float(i % 3), float(i % 3) + float(i % 4)) for i, h in enumerate(offsets)]
    gold = spark.createDataFrame(rows, "timestamp_utc timestamp_ntz, renewable_mwh double, total_generation_mwh double")
    got = {r.timestamp_utc: (r.window_rows, r.rolling_share_pct) for r in analyses.renewable_share_rolling_week(gold).collect()}
    for t, _, _ in rows:
        window = [(r, tot) for u, r, tot in rows if t - dt.timedelta(hours=168) < u <= t]
        total = sum(tot for _, tot in window)
        share = None if total == 0 else sum(r for r, _ in window) / total * 100
        n, pct = got[t]
        assert n == len(window)
        assert (pct is None and share is None) or pct == pytest.approx(share)
