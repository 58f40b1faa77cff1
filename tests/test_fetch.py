"""Retry, skip and abort policies of the fetcher, with a scripted transport (responses made up for the test)."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from wattline.sources import requests as RQ

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCRIPT = {
    "weather-ok-third": [503, 503, 200],
    "weather-down": [503, 503, 503],
    "index-ok": [200],
    "chunk-down": [500],
}


def scripted(row):
    """Answer the n-th call for a request with the n-th scripted status (counted per task)."""
    calls = scripted.calls.setdefault(row["request"], 0)
    scripted.calls[row["request"]] = calls + 1
    status = SCRIPT[row["request"]][min(calls, len(SCRIPT[row["request"]]) - 1)]
    return status, ('{"ok": true}' if status == 200 else None)


scripted.calls = {}


def _requests(spark, names):
    rows = [(n.split("-")[0], None, None, None, n) for n in names]
    return spark.createDataFrame(rows, RQ.REQUEST_COLUMNS)


def test_weather_retries_then_lands_or_skips(spark):
    out = RQ.fetch_with_retry(
        _requests(spark, ["weather-ok-third", "weather-down", "index-ok"]), scripted, concurrency=1, sleep=lambda s: None
    )
    got = {r.request: (r.attempts, r.outcome, r.http_status) for r in out.collect()}
    assert got == {
        "weather-ok-third": (3, "landed", 200),
        "weather-down": (3, "skipped", 503),
        "index-ok": (1, "landed", 200),
    }


def test_failed_grid_request_aborts_the_run(spark):
    with pytest.raises(PySparkException):
        RQ.fetch_with_retry(_requests(spark, ["chunk-down"]), scripted, concurrency=1, sleep=lambda s: None).collect()
    out = RQ.fetch_with_retry(
        _requests(spark, ["chunk-down"]), scripted, concurrency=1, sleep=lambda s: None, raise_on_abort=False
    )
    assert [(r.outcome, r.attempts) for r in out.collect()] == [("aborted", 1)]
