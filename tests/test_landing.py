"""From requests over landed responses to Bronze, with a scripted provider (all responses made up for the test)."""

import datetime as dt
import io
import json
import sys
import tempfile
import urllib.error
from collections import Counter

from pyspark import cloudpickle

from tests.compare import duck
from wattline import queries as Q
from wattline.sources import requests as R

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _answers(data_dir, name, keys):
    """The newest landed response of each key, as plain Python rows."""
    rows = duck(f"SELECT * FROM {name} ORDER BY fetched_at, fetch_id", data_dir).to_dict("records")
    return {tuple(r[k] for k in keys): (r["http_status"], r["body"] if isinstance(r["body"], str) else None) for r in rows}


def _list(answer):
    try:
        found = json.loads(answer[1]) if answer[0] == 200 and answer[1] else {}
    except ValueError:
        return []
    return found.get("timestamps") or []


def test_fetch_queries_ask_for_what_the_indexes_name(spark, odd_dir):
    index = _answers(odd_dir, "grid_index_payloads", ["filter_id"])
    chunks = _answers(odd_dir, "grid_chunk_payloads", ["filter_id", "chunk_ms"])
    weather = _answers(odd_dir, "weather_payloads", ["location_name", "latitude", "longitude"])
    series, places = duck("FROM grid_series", odd_dir), duck("FROM weather_locations", odd_dir)
    none = (404, None)
    expected = Counter()
    history = Counter()
    for fid, region in zip(series.filter_id, series.region, strict=True):
        answer = index.get((fid,), none)
        expected["grid_index_payloads", fid, region, None, *answer] += 1
        listed = _list(answer)
        for chunk in [listed[-1]] if listed and listed[-1] else []:
            expected["grid_chunk_payloads", fid, region, chunk, *chunks.get((fid, chunk), none)] += 1
        for chunk in {c for c in listed if c and c >= 1704067200000}:
            history["grid_chunk_payloads", fid, region, chunk, *chunks.get((fid, chunk), none)] += 1
    history += Counter({k: n for k, n in expected.items() if k[0] == "grid_index_payloads"})
    for place in zip(places.location_name, places.latitude, places.longitude, strict=True):
        status, body = weather.get(place, none)
        expected["weather_payloads", *place, 1 if status == 200 else 3, status, body] += 1
    grid = lambda r: (r.source, r.filter_id, r.region, r.chunk_ms, r.http_status, r.body)
    place = lambda r: (r.source, r.location_name, r.latitude, r.longitude, r.attempts, r.http_status, r.body)
    found = Q.fetch_hourly_responses(spark, odd_dir).collect()
    assert Counter(place(r) if r.source == "weather_payloads" else grid(r) for r in found) == expected
    assert Counter(map(grid, Q.fetch_backfill_responses(spark, odd_dir).collect())) == history


def test_http_transport_builds_addresses_and_reports_errors():
    seen = []

    class Response(io.BytesIO):
        status = 200

    def opener(request, timeout):
        seen.append((request.full_url, timeout))
        if "bad" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 503, "down", {}, None)
        return Response("{\"ü\": 1}".encode())

    http = R.HttpTransport("https://grid.example/data", "https://weather.example/v1", 7.0, opener=opener)
    assert http({"kind": "index", "request": "1/DE/index_hour.json"}) == (200, '{"ü": 1}')
    assert http({"kind": "weather", "request": "latitude=1"}) == (200, '{"ü": 1}')
    assert http({"kind": "chunk", "request": "bad"}) == (503, None)
    assert seen[:2] == [("https://grid.example/data/1/DE/index_hour.json", 7.0), ("https://weather.example/v1?latitude=1", 7.0)]
