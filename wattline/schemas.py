"""Fixed schemas of the stored tables and of the JSON payload bodies.

Tables are always read with these schemas, never inferred, so that a missing
table can be read as an empty one and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

GRID_RAW = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("filter_id", T.LongType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("timestamp_utc", NTZ),
    T.StructField("value_mwh", T.DoubleType()),
    T.StructField("ingested_at", NTZ),
])

WEATHER_MEASURES = (
    "temperature_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
)

WEATHER_RAW = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp_utc", NTZ),
    ]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
    + [T.StructField("ingested_at", NTZ)]
)

GRID_SERIES = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("region", T.StringType()),
])

WEATHER_LOCATIONS = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

INDEX_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("filter_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CHUNK_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("filter_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("chunk_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("location_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Staging schemas: what a loader hands to the merge (no id, no audit time).
WEATHER_STAGE = T.StructType([f for f in WEATHER_RAW.fields if f.name not in ("record_id", "ingested_at")])

QUALITY_HISTORY = T.StructType([
    T.StructField("measured_at", NTZ),
    T.StructField("table_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.LongType()),
])

TABLE_SCHEMAS = {
    "grid_generation_raw": GRID_RAW,
    "grid_load_raw": GRID_RAW,
    "weather_raw": WEATHER_RAW,
    "grid_series": GRID_SERIES,
    "weather_locations": WEATHER_LOCATIONS,
    "grid_index_payloads": INDEX_PAYLOADS,
    "grid_chunk_payloads": CHUNK_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "quality_history": QUALITY_HISTORY,
}
