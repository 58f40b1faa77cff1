"""Calendar logic is zone-free: results do not move with the session time zone."""

import pytest

from wattline import queries as Q

NAMES = ["decode_grid_series", "decode_weather", "metric_renewable_share", "critical_hour_streaks", "renewable_last_week"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_any_session_zone(spark, sf001, name):
    results = []
    try:
        for zone in ("UTC", "Europe/Berlin", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(str, getattr(Q, name)(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
