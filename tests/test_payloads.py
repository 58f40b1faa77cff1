"""Decoding landed responses, including malformed ones (bodies here are made up for the test)."""

import datetime as dt

from wattline.schemas import CHUNK_PAYLOADS, INDEX_PAYLOADS, WEATHER_PAYLOADS
from wattline.sources import payloads as P

AT = dt.datetime(2024, 1, 10)


def _index(spark, bodies):
    return spark.createDataFrame(
        [(i, AT + dt.timedelta(hours=i), 7, "DE", "hour", 200, b) for i, b in enumerate(bodies)], INDEX_PAYLOADS
    )


def test_latest_chunk_is_last_not_largest(spark):
    df = _index(spark, ['{"timestamps": [30, 90, 50]}', '{"timestamps": []}', '{"timestamps": [0]}', "{}", '{"timestamps": [1, 2'])
    rows = P.latest_chunk(df).collect()
    assert [(r.fetch_id, r.latest_chunk_ms) for r in rows] == [(0, 50)]


def test_chunks_since_skips_straddling_chunk(spark):
    df = _index(spark, ['{"timestamps": [1704063600000, 1704668400000]}'])
    assert [r.chunk_ms for r in P.chunks_since(df).collect()] == [1704668400000]
    straddling = P.cutoff_straddling_chunks(df, spark.createDataFrame([], CHUNK_PAYLOADS)).collect()
    assert [(r.chunk_ms, r.lost_points) for r in straddling] == [(1704063600000, None)]


def test_decode_points_drops_nulls_and_truncates_ms(spark):
    body = '{"series": [[1704067200000, 1.5], [1704070800000, null], [1704074400999, 0]]}'
    df = spark.createDataFrame(
        [(1, AT, 7, "DE", "hour", 1704067200000, 200, body), (1, AT, 7, "DE", "hour", 1704067200000, 200, body)],
        CHUNK_PAYLOADS,
    )
    rows = sorted((r.timestamp_utc, r.value_mwh) for r in P.decode_grid_series(df).collect())
    assert rows == [(dt.datetime(2024, 1, 1, 0), 1.5), (dt.datetime(2024, 1, 1, 2), 0.0)]


def test_quarantine_reasons(spark):
    series = spark.createDataFrame([(7, "Wind Onshore", "Generation", "MWh", "DE")], "filter_id long, filter_name string, category string, unit string, region string")
    chunks = spark.createDataFrame(
        [
            (1, AT, 7, "DE", "hour", 0, 500, None),
            (2, AT, 7, "DE", "hour", 0, 200, '{"series": [[1, 2], [3'),
            (3, AT, 7, "DE", "hour", 0, 200, '{"meta_data": {}}'),
            (4, AT, 8, "DE", "hour", 0, 200, '{"series": [[1, 2]]}'),
            (5, AT, 7, "DE", "hour", 0, 200, '{"series": [[1, "a"]]}'),
            (6, AT, 7, "DE", "hour", 0, 200, '{"series": [[1, 2.5], [2, null]]}'),
        ],
        CHUNK_PAYLOADS,
    )
    weather = spark.createDataFrame(
        [
            (10, AT, "X", 1.0, 2.0, 3, 0, None),
            (11, AT, "X", 1.0, 2.0, 1, 200, '{"hourly": {"time": ["2026-03-01T05:00"], "temperature_2m": [null]}}'),
            (12, AT, "X", 1.0, 2.0, 1, 200, '{"latitude": 1}'),
        ],
        WEATHER_PAYLOADS,
    )
    q = P.payload_quarantine(spark.createDataFrame([], INDEX_PAYLOADS), chunks, weather, series)
    got = {(r.source, r.fetch_id): r.reason for r in q.collect()}
    assert got == {
        ("grid_chunk_payloads", 1): "http_error",
        ("grid_chunk_payloads", 2): "bad_json",
        ("grid_chunk_payloads", 3): "missing_key",
        ("grid_chunk_payloads", 4): "unknown_series",
        ("grid_chunk_payloads", 5): "bad_point",
        ("weather_payloads", 10): "http_error",
        ("weather_payloads", 11): "uneven_arrays",
        ("weather_payloads", 12): "missing_key",
    }


def test_weather_keeps_null_measures(spark):
    arrays = ", ".join(f'"{m}": [null]' for m in
                       ("temperature_2m", "wind_speed_10m", "wind_direction_10m", "shortwave_radiation", "cloud_cover", "precipitation"))
    body = '{"latitude": 9, "hourly": {"time": ["2026-03-01T05:00"], ' + arrays + "}}"
    df = spark.createDataFrame([(1, AT, "X", 1.0, 2.0, 1, 200, body)], WEATHER_PAYLOADS)
    rows = P.decode_weather(df).collect()
    assert len(rows) == 1
    assert rows[0].timestamp_utc == dt.datetime(2026, 3, 1, 5) and rows[0].temperature_2m is None
    assert rows[0].latitude == 1.0
