"""Loads that stop halfway: a stream batch is applied again in full, and a failing run changes nothing."""

import datetime as dt
import tempfile

import pytest
from wattline.operators.quality import series_completeness
from wattline.schemas import GRID_RAW


def test_nothing_is_expected_of_a_series_without_whole_hours(spark):
    at = dt.datetime(2024, 1, 1, 0, 15)
    off = spark.createDataFrame([(1, 1, "Wind Onshore", "DE", "hour", at, 1.0, at)], GRID_RAW)
    row = series_completeness(off, off.limit(0)).first()
    assert (row.expected_hours, row.present_hours, row.missing_hours) == (0, 0, 0)
