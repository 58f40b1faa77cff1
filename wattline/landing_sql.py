"""Reference SQL (DuckDB dialect) for the queries over landed responses, quality checks and audits.

Like ``reference_sql``, these state results plainly over the tables registered
as views under their own names; the tests compare the Spark queries with
them.  Where the Spark job counts hours arithmetically, the statement here
enumerates them one by one.
"""

from __future__ import annotations

from wattline.reference_sql import _RENEWABLE, GOLD_SQL

CUTOFF_MS = 1704067200000
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_NUM_OR_NULL = "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"
_MEASURES = ("temperature_2m", "wind_speed_10m", "wind_direction_10m", "shortwave_radiation", "cloud_cover",
             "precipitation")


def _distinct(table: str) -> str:
    """One row per fetch_id (repeated landing rows are exact copies)."""
    return f"(SELECT * FROM {table} QUALIFY ROW_NUMBER() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1)"


def _valid_point(p: str) -> str:
    return (f"COALESCE(json_array_length({p}) = 2 AND json_type({p}, '$[0]') IN {_NUM} "
            f"AND json_type({p}, '$[1]') IN {_NUM_OR_NULL}, false)")


_INDEX_PARSED = f"""
index_parsed AS (
  SELECT fetch_id, fetched_at, filter_id, http_status, body,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM {_distinct('grid_index_payloads')}
),
index_lists AS (
  SELECT *, TRY_CAST(json_extract(j, '$.timestamps') AS BIGINT[]) AS ts FROM index_parsed
),
latest_usable AS (
  SELECT * FROM index_lists WHERE http_status = 200 AND ts IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY filter_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

_CHUNK_POINTS = f"""
chunk_parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {_distinct('grid_chunk_payloads')}
),
chunk_points AS (
  SELECT fetch_id, fetched_at, filter_id, region, resolution, chunk_ms,
         unnest(CAST(json_extract(j, '$.series') AS JSON[])) AS p
  FROM chunk_parsed WHERE http_status = 200 AND json_type(j, '$.series') = 'ARRAY'
),
points AS (
  SELECT fetch_id, fetched_at, filter_id, region, resolution, chunk_ms,
         CAST(json_extract(p, '$[0]') AS BIGINT) AS ms,
         date_trunc('second', epoch_ms(CAST(json_extract(p, '$[0]') AS BIGINT))) AS timestamp_utc,
         CAST(json_extract(p, '$[1]') AS DOUBLE) AS value_mwh
  FROM chunk_points WHERE {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL'
)"""

_WEATHER_ROWS = f"""
weather_rows_parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {_distinct('weather_payloads')}
),
weather_arrays AS (
  SELECT fetch_id, fetched_at, location_name, latitude, longitude,
         TRY_CAST(json_extract(j, '$.hourly.time') AS VARCHAR[]) AS t,
         {", ".join(f"TRY_CAST(json_extract(j, '$.hourly.{m}') AS DOUBLE[]) AS a_{m}" for m in _MEASURES)}
  FROM weather_rows_parsed WHERE http_status = 200 AND json_type(j, '$.hourly.time') = 'ARRAY'
),
weather_even AS (
  SELECT *, unnest(range(1, len(t) + 1)) AS i FROM weather_arrays
  WHERE {" AND ".join(f"COALESCE(len(a_{m}) = len(t), false)" for m in _MEASURES)}
),
weather_rows AS (
  SELECT fetch_id, fetched_at, location_name, latitude, longitude,
         try_strptime(t[i], '%Y-%m-%dT%H:%M') AS timestamp_utc,
         {", ".join(f"a_{m}[i] AS {m}" for m in _MEASURES)}
  FROM weather_even
)"""

SERIES_CATALOG_SQL = f"""
SELECT filter_id, filter_name, category, unit, region,
       CASE WHEN category = 'Generation' THEN
         CASE WHEN filter_name IN {_RENEWABLE} THEN 'Renewable' ELSE 'Conventional' END END AS energy_class
FROM grid_series
"""

LATEST_CHUNK_SQL = f"""WITH {_INDEX_PARSED}
SELECT fetch_id, filter_id, fetched_at, ts[len(ts)] AS latest_chunk_ms
FROM index_lists WHERE http_status = 200 AND ts IS NOT NULL AND len(ts) > 0 AND ts[len(ts)] <> 0
"""

CHUNKS_SINCE_SQL = f"""WITH {_INDEX_PARSED}
SELECT DISTINCT filter_id, c AS chunk_ms FROM (SELECT filter_id, unnest(ts) AS c FROM latest_usable)
WHERE c >= {CUTOFF_MS} AND c <> 0
"""

DECODE_GRID_SERIES_SQL = f"""WITH {_CHUNK_POINTS}
SELECT fetch_id, filter_id, region, resolution, chunk_ms, timestamp_utc, value_mwh FROM points
"""

DECODE_GRID_HISTORY_SQL = f"""WITH {_INDEX_PARSED},
chunks AS (
  SELECT DISTINCT filter_id, c AS chunk_ms FROM (SELECT filter_id, unnest(ts) AS c FROM latest_usable)
  WHERE c >= {CUTOFF_MS} AND c <> 0
),
latest_fetch AS (
  SELECT p.* FROM grid_chunk_payloads p JOIN chunks USING (filter_id, chunk_ms)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.filter_id, p.chunk_ms ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM latest_fetch),
raw_points AS (
  SELECT filter_id, chunk_ms, region, resolution, unnest(CAST(json_extract(j, '$.series') AS JSON[])) AS p
  FROM parsed WHERE http_status = 200 AND json_type(j, '$.series') = 'ARRAY'
)
SELECT filter_id, chunk_ms, region, resolution,
       date_trunc('second', epoch_ms(CAST(json_extract(p, '$[0]') AS BIGINT))) AS timestamp_utc,
       CAST(json_extract(p, '$[1]') AS DOUBLE) AS value_mwh
FROM raw_points
WHERE {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL' AND CAST(json_extract(p, '$[0]') AS BIGINT) >= {CUTOFF_MS}
"""

DECODE_WEATHER_SQL = f"""WITH {_WEATHER_ROWS}
SELECT * FROM weather_rows
"""

STAGE_WEATHER_SQL = f"""WITH {_WEATHER_ROWS}
SELECT fetch_id, location_name, latitude, longitude, timestamp_utc, {", ".join(_MEASURES)} FROM weather_rows
"""

STAGE_CONFORM_SQL = f"""WITH {_CHUNK_POINTS}
SELECT CASE s.category WHEN 'Generation' THEN 'generation' WHEN 'Load' THEN 'load' END AS target,
       p.fetch_id, p.filter_id, s.filter_name, p.region, p.resolution, p.timestamp_utc, p.value_mwh
FROM points p JOIN grid_series s ON p.filter_id = s.filter_id
"""

_QUARANTINE = f"""
{_INDEX_PARSED},
{_CHUNK_POINTS.strip()},
weather_parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {_distinct('weather_payloads')}
),
reasons AS (
  SELECT 'grid_index_payloads' AS source, fetch_id, fetched_at, http_status, filter_id,
         CAST(NULL AS VARCHAR) AS location_name, 1 AS attempts,
         CASE WHEN http_status <> 200 THEN 'http_error' WHEN j IS NULL THEN 'bad_json'
              WHEN ts IS NULL THEN 'missing_key'
              WHEN filter_id NOT IN (SELECT filter_id FROM grid_series) THEN 'unknown_series' END AS reason
  FROM index_lists
  UNION ALL
  SELECT 'grid_chunk_payloads', fetch_id, fetched_at, http_status, filter_id, NULL, 1,
         CASE WHEN http_status <> 200 THEN 'http_error' WHEN j IS NULL THEN 'bad_json'
              WHEN COALESCE(json_type(j, '$.series') <> 'ARRAY', true) THEN 'missing_key'
              WHEN filter_id NOT IN (SELECT filter_id FROM grid_series) THEN 'unknown_series'
              WHEN COALESCE(list_bool_or(list_transform(CAST(json_extract(j, '$.series') AS JSON[]),
                   lambda p: NOT {_valid_point('p')})), false) THEN 'bad_point' END
  FROM chunk_parsed
  UNION ALL
  SELECT 'weather_payloads', fetch_id, fetched_at, http_status, NULL, location_name, attempts,
         CASE WHEN http_status <> 200 THEN 'http_error' WHEN j IS NULL THEN 'bad_json'
              WHEN COALESCE(json_type(j, '$.hourly.time') <> 'ARRAY', true) THEN 'missing_key'
              WHEN NOT ({" AND ".join(
                  f"COALESCE(len(TRY_CAST(json_extract(j, '$.hourly.{m}') AS DOUBLE[])) = "
                  f"len(TRY_CAST(json_extract(j, '$.hourly.time') AS VARCHAR[])), false)" for m in _MEASURES)})
              THEN 'uneven_arrays' END
  FROM weather_parsed
)"""

PAYLOAD_QUARANTINE_SQL = f"""WITH {_QUARANTINE}
SELECT source, fetch_id, fetched_at, reason FROM reasons WHERE reason IS NOT NULL
"""

FETCH_RELIABILITY_SQL = f"""WITH {_QUARANTINE},
copies AS (
  SELECT 'grid_index_payloads' AS source, fetch_id, COUNT(*) AS n FROM grid_index_payloads GROUP BY 2
  UNION ALL SELECT 'grid_chunk_payloads', fetch_id, COUNT(*) FROM grid_chunk_payloads GROUP BY 2
  UNION ALL SELECT 'weather_payloads', fetch_id, COUNT(*) FROM weather_payloads GROUP BY 2
)
SELECT r.source, r.filter_id, r.location_name, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
       COUNT(*) FILTER (WHERE http_status = 200 AND reason IS NOT NULL AND reason <> 'unknown_series') AS malformed,
       COUNT(*) FILTER (WHERE r.source = 'weather_payloads' AND attempts > 1) AS retried,
       SUM(c.n) - COUNT(*) AS repeated_rows
FROM reasons r JOIN copies c ON r.source = c.source AND r.fetch_id = c.fetch_id
GROUP BY 1, 2, 3
"""

CUTOFF_STRADDLING_CHUNKS_SQL = f"""WITH {_INDEX_PARSED},
straddling AS (
  SELECT DISTINCT filter_id, c AS chunk_ms FROM (SELECT filter_id, unnest(ts) AS c FROM latest_usable)
  WHERE c > 0 AND c < {CUTOFF_MS} AND c + 604800000 > {CUTOFF_MS}
),
latest_fetch AS (
  SELECT p.* FROM grid_chunk_payloads p JOIN straddling USING (filter_id, chunk_ms)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.filter_id, p.chunk_ms ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM latest_fetch),
counted AS (
  SELECT filter_id, chunk_ms,
         CASE WHEN http_status = 200 AND j IS NOT NULL THEN COALESCE(len(list_filter(
           CAST(json_extract(j, '$.series') AS JSON[]),
           lambda p: {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL'
                     AND CAST(json_extract(p, '$[0]') AS BIGINT) >= {CUTOFF_MS})), 0) END AS lost_points
  FROM parsed
)
SELECT s.filter_id, s.chunk_ms, CAST(c.lost_points AS BIGINT) AS lost_points
FROM straddling s LEFT JOIN counted c USING (filter_id, chunk_ms)
"""

LATE_POINTS_SQL = f"""WITH {_CHUNK_POINTS},
seen AS (SELECT filter_id, timestamp_utc, MIN(fetched_at) AS first_seen FROM points GROUP BY 1, 2)
SELECT filter_id, COUNT(*) AS points,
       COUNT(*) FILTER (WHERE date_diff('microseconds', timestamp_utc, first_seen) > 168 * 3600000000) AS late_points,
       CAST(MAX(floor(date_diff('microseconds', timestamp_utc, first_seen) / 3600000000.0)) AS BIGINT)
         AS max_delay_hours
FROM seen GROUP BY 1
"""

SERIES_REVISION_AUDIT_SQL = f"""WITH {_CHUNK_POINTS},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY filter_id, timestamp_utc ORDER BY fetched_at, fetch_id) AS up,
         ROW_NUMBER() OVER (PARTITION BY filter_id, timestamp_utc ORDER BY fetched_at DESC, fetch_id DESC) AS down
  FROM points
)
SELECT filter_id, timestamp_utc, COUNT(DISTINCT fetch_id) AS fetches, COUNT(DISTINCT value_mwh) AS distinct_values,
       MAX(CASE WHEN up = 1 THEN value_mwh END) AS first_value, MAX(CASE WHEN up = 1 THEN fetched_at END) AS first_seen,
       MAX(CASE WHEN down = 1 THEN value_mwh END) AS last_value, MAX(CASE WHEN down = 1 THEN fetched_at END) AS last_seen
FROM ranked GROUP BY 1, 2 HAVING COUNT(DISTINCT value_mwh) >= 2
"""

WEATHER_FORECAST_ERROR_SQL = f"""WITH {_WEATHER_ROWS},
rows AS (SELECT * FROM weather_rows WHERE timestamp_utc IS NOT NULL),
ref AS (
  SELECT * FROM rows
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location_name, timestamp_utc ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
pairs AS (
  SELECT CAST(ceil(date_diff('microseconds', f.fetched_at, f.timestamp_utc) / 86400000000.0) AS INTEGER) AS lead_day,
         abs(f.temperature_2m - r.temperature_2m) AS temp_err,
         abs(f.wind_speed_10m - r.wind_speed_10m) AS wind_err
  FROM rows f JOIN ref r ON f.location_name = r.location_name AND f.timestamp_utc = r.timestamp_utc
  WHERE r.fetched_at >= r.timestamp_utc AND f.fetched_at < f.timestamp_utc AND f.fetch_id <> r.fetch_id
    AND f.temperature_2m IS NOT NULL AND r.temperature_2m IS NOT NULL
)
SELECT lead_day, COUNT(*) AS pairs, AVG(temp_err) AS mae_temperature, AVG(wind_err) AS mae_wind_speed
FROM pairs GROUP BY 1
"""

MERGE_KEY_DUPLICATES_SQL = """
SELECT 'grid_generation_raw' AS source, filter_id, CAST(NULL AS VARCHAR) AS location_name, timestamp_utc,
       COUNT(*) AS row_count,
       COUNT(DISTINCT value_mwh) > 1 OR (COUNT(value_mwh) > 0 AND COUNT(value_mwh) < COUNT(*)) AS values_differ
FROM grid_generation_raw WHERE timestamp_utc IS NOT NULL GROUP BY filter_id, timestamp_utc HAVING COUNT(*) > 1
UNION ALL
SELECT 'grid_load_raw', filter_id, NULL, timestamp_utc, COUNT(*),
       COUNT(DISTINCT value_mwh) > 1 OR (COUNT(value_mwh) > 0 AND COUNT(value_mwh) < COUNT(*))
FROM grid_load_raw WHERE timestamp_utc IS NOT NULL GROUP BY filter_id, timestamp_utc HAVING COUNT(*) > 1
UNION ALL
SELECT 'weather_raw', NULL, location_name, timestamp_utc, COUNT(*),
       """ + " OR ".join(
    f"COUNT(DISTINCT {m}) > 1 OR (COUNT({m}) > 0 AND COUNT({m}) < COUNT(*))" for m in _MEASURES
) + """
FROM weather_raw WHERE timestamp_utc IS NOT NULL GROUP BY location_name, timestamp_utc HAVING COUNT(*) > 1
"""

SERIES_COMPLETENESS_SQL = """
WITH r AS (
  SELECT 'grid_generation_raw' AS source, * FROM grid_generation_raw WHERE timestamp_utc IS NOT NULL
  UNION ALL SELECT 'grid_load_raw', * FROM grid_load_raw WHERE timestamp_utc IS NOT NULL
),
whole AS (SELECT * FROM r WHERE timestamp_utc = date_trunc('hour', timestamp_utc)),
bounds AS (SELECT source, filter_id, MIN(timestamp_utc) AS f, MAX(timestamp_utc) AS l FROM whole GROUP BY 1, 2),
hours AS (SELECT source, filter_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS h FROM bounds),
expected AS (SELECT source, filter_id, date_trunc('month', h) AS m, COUNT(*) AS n FROM hours GROUP BY 1, 2, 3),
present AS (
  SELECT source, filter_id, date_trunc('month', timestamp_utc) AS m, COUNT(DISTINCT timestamp_utc) AS n
  FROM whole WHERE value_mwh IS NOT NULL GROUP BY 1, 2, 3
),
dups AS (
  SELECT source, filter_id, m, COUNT(*) AS n FROM (
    SELECT source, filter_id, date_trunc('month', timestamp_utc) AS m, timestamp_utc FROM r
    GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1) GROUP BY 1, 2, 3
),
base AS (
  SELECT source, filter_id, date_trunc('month', timestamp_utc) AS m,
         COUNT(*) FILTER (WHERE value_mwh IS NULL) AS null_values,
         COUNT(*) FILTER (WHERE value_mwh < 0) AS negative_values
  FROM r GROUP BY 1, 2, 3
)
SELECT b.source, b.filter_id, b.m AS month, COALESCE(e.n, 0) AS expected_hours, COALESCE(p.n, 0) AS present_hours,
       COALESCE(e.n, 0) - COALESCE(p.n, 0) AS missing_hours, b.null_values, b.negative_values,
       COALESCE(d.n, 0) AS duplicate_keys
FROM base b
LEFT JOIN expected e ON e.source = b.source AND e.filter_id = b.filter_id AND e.m = b.m
LEFT JOIN present p ON p.source = b.source AND p.filter_id = b.filter_id AND p.m = b.m
LEFT JOIN dups d ON d.source = b.source AND d.filter_id = b.filter_id AND d.m = b.m
"""

WEATHER_COMPLETENESS_SQL = """
SELECT location_name, date_trunc('month', timestamp_utc) AS month, COUNT(*) AS row_count,
       COUNT(DISTINCT timestamp_utc) AS distinct_hours,
       COUNT(*) FILTER (WHERE temperature_2m IS NULL) AS null_temperature,
       COUNT(*) FILTER (WHERE wind_speed_10m IS NULL OR wind_speed_10m < 0) AS bad_wind,
       COUNT(*) FILTER (WHERE timestamp_utc > ingested_at) AS forecast_rows
FROM weather_raw WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_SERIES_SQL = """
SELECT source, filter_id, COUNT(*) AS row_count FROM (
  SELECT 'grid_generation_raw' AS source, filter_id FROM grid_generation_raw
  UNION ALL SELECT 'grid_load_raw', filter_id FROM grid_load_raw
  UNION ALL SELECT 'grid_index_payloads', filter_id FROM grid_index_payloads
  UNION ALL SELECT 'grid_chunk_payloads', filter_id FROM grid_chunk_payloads
) WHERE filter_id NOT IN (SELECT filter_id FROM grid_series) GROUP BY 1, 2
"""

LOCATION_NAME_COLLISIONS_SQL = """
WITH places AS (
  SELECT location_name, COUNT(DISTINCT (latitude, longitude)) AS places FROM weather_locations
  GROUP BY 1 HAVING COUNT(DISTINCT (latitude, longitude)) >= 2
)
SELECT p.location_name, p.places, COUNT(w.location_name) AS weather_rows,
       COUNT(DISTINCT CASE WHEN w.location_name IS NOT NULL THEN (w.latitude, w.longitude) END)
         AS coordinate_pairs_in_bronze
FROM places p LEFT JOIN weather_raw w ON w.location_name = p.location_name GROUP BY 1, 2
"""

SERIES_FRESHNESS_SQL = """
WITH a AS (SELECT MAX(fetched_at) AS as_of FROM grid_chunk_payloads),
loaded AS (
  SELECT 'Generation' AS category, filter_id, timestamp_utc FROM grid_generation_raw WHERE value_mwh IS NOT NULL
  UNION ALL SELECT 'Load', filter_id, timestamp_utc FROM grid_load_raw WHERE value_mwh IS NOT NULL
),
latest AS (
  SELECT category, filter_id, MAX(timestamp_utc) AS latest_loaded FROM loaded, a
  WHERE timestamp_utc <= a.as_of GROUP BY 1, 2
)
SELECT s.filter_id, s.category, l.latest_loaded,
       CAST(floor(date_diff('microseconds', l.latest_loaded, a.as_of) / 3600000000.0) AS BIGINT) AS lag_hours
FROM grid_series s CROSS JOIN a LEFT JOIN latest l ON l.filter_id = s.filter_id AND l.category = s.category
"""

DQ_MONITOR_SQL = """
SELECT TIMESTAMP '2026-04-01 00:00:00' AS measured_at, table_name, metric, column_name, value FROM (
  SELECT 'grid_generation_raw' AS table_name, 'ROW_COUNT' AS metric, CAST(NULL AS VARCHAR) AS column_name,
         COUNT(*) AS value FROM grid_generation_raw
  UNION ALL SELECT 'grid_generation_raw', 'NULL_COUNT', 'value_mwh', COUNT(*) - COUNT(value_mwh) FROM grid_generation_raw
  UNION ALL SELECT 'grid_load_raw', 'ROW_COUNT', NULL, COUNT(*) FROM grid_load_raw
  UNION ALL SELECT 'grid_load_raw', 'NULL_COUNT', 'value_mwh', COUNT(*) - COUNT(value_mwh) FROM grid_load_raw
  UNION ALL SELECT 'weather_raw', 'ROW_COUNT', NULL, COUNT(*) FROM weather_raw
  UNION ALL SELECT 'weather_raw', 'NULL_COUNT', 'temperature_2m', COUNT(*) - COUNT(temperature_2m) FROM weather_raw
)
"""

REFETCH_PLAN_SQL = f"""WITH {_INDEX_PARSED},
rows AS (
  SELECT g.filter_id, g.timestamp_utc, g.value_mwh FROM grid_generation_raw g
  JOIN grid_series s ON s.filter_id = g.filter_id AND s.category = 'Generation'
  UNION ALL
  SELECT l.filter_id, l.timestamp_utc, l.value_mwh FROM grid_load_raw l
  JOIN grid_series s ON s.filter_id = l.filter_id AND s.category = 'Load'
),
whole AS (SELECT * FROM rows WHERE timestamp_utc = date_trunc('hour', timestamp_utc)),
bounds AS (SELECT filter_id, MIN(timestamp_utc) AS f, MAX(timestamp_utc) AS l FROM whole GROUP BY 1),
hours AS (SELECT filter_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS h FROM bounds),
missing AS (
  SELECT h.filter_id, h.h FROM hours h
  WHERE NOT EXISTS (SELECT 1 FROM whole w WHERE w.filter_id = h.filter_id AND w.timestamp_utc = h.h
                    AND w.value_mwh IS NOT NULL)
),
chunks AS (
  SELECT DISTINCT filter_id, c AS chunk_ms FROM (SELECT filter_id, unnest(ts) AS c FROM latest_usable)
  WHERE c > 0 AND filter_id IN (SELECT filter_id FROM grid_series)
)
SELECT c.filter_id, c.chunk_ms, COUNT(*) AS missing_hours
FROM chunks c JOIN missing m ON m.filter_id = c.filter_id
  AND m.h >= epoch_ms(c.chunk_ms) AND m.h < epoch_ms(c.chunk_ms + 604800000)
GROUP BY 1, 2
"""

# --- end states of loads -------------------------------------------------------------

_USABLE_CHUNK_POINTS = f"""{_QUARANTINE},
usable_points AS (
  SELECT p.* FROM points p
  WHERE p.fetch_id IN (SELECT fetch_id FROM reasons WHERE source = 'grid_chunk_payloads' AND reason IS NULL)
),
staged AS (
  SELECT CASE s.category WHEN 'Generation' THEN 'generation' WHEN 'Load' THEN 'load' END AS target,
         p.fetch_id, p.fetched_at, p.filter_id, s.filter_name, p.region, p.resolution, p.timestamp_utc, p.value_mwh
  FROM usable_points p JOIN grid_series s ON s.filter_id = p.filter_id
),
latest AS (
  SELECT * FROM staged
  QUALIFY ROW_NUMBER() OVER (PARTITION BY timestamp_utc, filter_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def _grid_end_state(target: str, table: str) -> str:
    return f"""
{target}_final AS (
  SELECT t.record_id, t.filter_id, t.filter_name, t.region, t.resolution, t.timestamp_utc,
         CASE WHEN l.filter_id IS NULL THEN t.value_mwh ELSE l.value_mwh END AS value_mwh,
         CASE WHEN l.filter_id IS NULL THEN t.ingested_at ELSE TIMESTAMP '2026-04-01 00:00:00' END AS ingested_at
  FROM {table} t LEFT JOIN latest l
    ON l.target = '{target}' AND l.timestamp_utc = t.timestamp_utc AND l.filter_id = t.filter_id
  UNION ALL
  SELECT (SELECT COALESCE(MAX(record_id), 0) FROM {table})
           + ROW_NUMBER() OVER (ORDER BY l.timestamp_utc NULLS LAST, l.filter_id, l.fetched_at, l.fetch_id),
         l.filter_id, l.filter_name, l.region, l.resolution, l.timestamp_utc, l.value_mwh,
         TIMESTAMP '2026-04-01 00:00:00'
  FROM latest l
  WHERE l.target = '{target}' AND NOT EXISTS (
    SELECT 1 FROM {table} t WHERE t.timestamp_utc = l.timestamp_utc AND t.filter_id = l.filter_id)
)"""


_GRID_END = f"""{_USABLE_CHUNK_POINTS},
{_grid_end_state('generation', 'grid_generation_raw').strip()},
{_grid_end_state('load', 'grid_load_raw').strip()}"""

STREAM_INGEST_UPSERT_SQL = f"""WITH {_GRID_END}
SELECT 'generation' AS target, * FROM generation_final
UNION ALL SELECT 'load', * FROM load_final
"""

_WEATHER_END = f"""{_WEATHER_ROWS},
weather_usable AS (
  SELECT * FROM weather_rows WHERE fetch_id IN (
    SELECT fetch_id FROM (SELECT fetch_id, http_status, CASE WHEN json_valid(body) THEN body::JSON END AS j
                          FROM {_distinct('weather_payloads')})
    WHERE http_status = 200 AND json_type(j, '$.hourly.time') = 'ARRAY')
),
weather_latest AS (
  SELECT * REPLACE (FIRST_VALUE(latitude) OVER places AS latitude, FIRST_VALUE(longitude) OVER places AS longitude)
  FROM weather_usable WHERE timestamp_utc IS NOT NULL
  WINDOW places AS (PARTITION BY timestamp_utc, location_name ORDER BY fetched_at, fetch_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY timestamp_utc, location_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
weather_final AS (
  SELECT t.record_id, t.location_name, t.latitude, t.longitude, t.timestamp_utc,
         {", ".join(f"CASE WHEN l.fetch_id IS NULL THEN t.{m} ELSE l.{m} END AS {m}" for m in _MEASURES)},
         CASE WHEN l.fetch_id IS NULL THEN t.ingested_at ELSE l.fetched_at END AS ingested_at
  FROM weather_raw t LEFT JOIN weather_latest l
    ON l.timestamp_utc = t.timestamp_utc AND l.location_name = t.location_name
  UNION ALL
  SELECT (SELECT COALESCE(MAX(record_id), 0) FROM weather_raw)
           + ROW_NUMBER() OVER (ORDER BY l.timestamp_utc NULLS LAST, l.location_name NULLS LAST, l.fetched_at, l.fetch_id),
         l.location_name, l.latitude, l.longitude, l.timestamp_utc, {", ".join(f"l.{m}" for m in _MEASURES)},
         l.fetched_at
  FROM weather_latest l
  WHERE NOT EXISTS (SELECT 1 FROM weather_raw t
                    WHERE t.timestamp_utc = l.timestamp_utc AND t.location_name = l.location_name)
)"""

STREAM_WEATHER_UPSERT_SQL = f"""WITH {_WEATHER_END}
SELECT * FROM weather_final
"""

STREAM_LATEST_CHUNK_SQL = f"""WITH {_INDEX_PARSED}
SELECT filter_id, ts[len(ts)] AS latest_chunk_ms, fetched_at, fetch_id FROM latest_usable
WHERE len(ts) > 0 AND ts[len(ts)] <> 0
"""


def _stream_gold() -> str:
    gold = (
        GOLD_SQL.replace("grid_generation_raw", "generation_final")
        .replace("grid_load_raw", "load_final")
        .replace("weather_raw", "weather_final")
    )
    return f"WITH {_GRID_END},\n{_WEATHER_END.strip()}\n{gold}"


STREAM_GOLD_REFRESH_SQL = _stream_gold()

_HISTORY = f"""{_INDEX_PARSED},
chunks AS (
  SELECT DISTINCT filter_id, c AS chunk_ms FROM (SELECT filter_id, unnest(ts) AS c FROM latest_usable)
  WHERE c >= {CUTOFF_MS} AND c <> 0
),
latest_fetch AS (
  SELECT p.* FROM grid_chunk_payloads p JOIN chunks USING (filter_id, chunk_ms)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.filter_id, p.chunk_ms ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM latest_fetch),
raw_points AS (
  SELECT filter_id, chunk_ms, region, resolution, unnest(CAST(json_extract(j, '$.series') AS JSON[])) AS p
  FROM parsed WHERE http_status = 200 AND json_type(j, '$.series') = 'ARRAY'
),
history AS (
  SELECT r.filter_id, r.chunk_ms, s.filter_name, r.region, r.resolution,
         date_trunc('second', epoch_ms(CAST(json_extract(p, '$[0]') AS BIGINT))) AS timestamp_utc,
         CAST(json_extract(p, '$[1]') AS DOUBLE) AS value_mwh, s.category
  FROM raw_points r JOIN grid_series s ON s.filter_id = r.filter_id
  WHERE {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL' AND CAST(json_extract(p, '$[0]') AS BIGINT) >= {CUTOFF_MS}
)"""

UPSERT_BACKFILL_SQL = f"""WITH {_HISTORY},
h AS (
  SELECT * FROM history WHERE category = 'Generation'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY timestamp_utc, filter_id ORDER BY chunk_ms DESC) = 1
)
SELECT t.record_id, t.filter_id, t.filter_name, t.region, t.resolution, t.timestamp_utc,
       CASE WHEN h.filter_id IS NULL THEN t.value_mwh ELSE h.value_mwh END AS value_mwh,
       CASE WHEN h.filter_id IS NULL THEN t.ingested_at ELSE TIMESTAMP '2026-04-01 00:00:00' END AS ingested_at
FROM grid_generation_raw t LEFT JOIN h ON h.timestamp_utc = t.timestamp_utc AND h.filter_id = t.filter_id
UNION ALL
SELECT (SELECT MAX(record_id) FROM grid_generation_raw)
         + ROW_NUMBER() OVER (ORDER BY h.timestamp_utc, h.filter_id, h.chunk_ms),
       h.filter_id, h.filter_name, h.region, h.resolution, h.timestamp_utc, h.value_mwh,
       TIMESTAMP '2026-04-01 00:00:00'
FROM h WHERE NOT EXISTS (
  SELECT 1 FROM grid_generation_raw t WHERE t.timestamp_utc = h.timestamp_utc AND t.filter_id = h.filter_id)
"""

REQUEST_PLAN_SQL = f"""WITH {_INDEX_PARSED}
SELECT 'index' AS kind, filter_id, CAST(NULL AS BIGINT) AS chunk_ms, CAST(NULL AS VARCHAR) AS location_name,
       CAST(filter_id AS VARCHAR) || '/' || region || '/index_hour.json' AS request
FROM grid_series
UNION ALL
SELECT 'chunk', s.filter_id, u.ts[len(u.ts)], NULL,
       CAST(s.filter_id AS VARCHAR) || '/' || s.region || '/' || CAST(s.filter_id AS VARCHAR) || '_' || s.region
         || '_hour_' || CAST(u.ts[len(u.ts)] AS VARCHAR) || '.json'
FROM grid_series s JOIN latest_usable u ON u.filter_id = s.filter_id
WHERE len(u.ts) > 0 AND u.ts[len(u.ts)] <> 0
UNION ALL
SELECT 'weather', NULL, NULL, location_name,
       'latitude=' || regexp_replace(CAST(CAST(latitude AS DECIMAL(20, 10)) AS VARCHAR), '\\.?0+$', '')
       || '&longitude=' || regexp_replace(CAST(CAST(longitude AS DECIMAL(20, 10)) AS VARCHAR), '\\.?0+$', '')
       || '&hourly={",".join(_MEASURES)}&timezone=UTC&past_days=2&forecast_days=1'
FROM weather_locations
"""

HISTORICAL_BACKFILL_SQL = f"""WITH
index_parsed AS (
  SELECT i.fetch_id, i.fetched_at, i.filter_id, i.http_status,
         CASE WHEN json_valid(i.body) THEN i.body::JSON END AS j
  FROM {_distinct('grid_index_payloads')} i WHERE i.filter_id IN (SELECT filter_id FROM grid_series)
),
latest_index AS (
  SELECT *, TRY_CAST(json_extract(j, '$.timestamps') AS BIGINT[]) AS ts FROM index_parsed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY filter_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
chunks AS (
  SELECT DISTINCT filter_id, c AS chunk_ms FROM (
    SELECT filter_id, unnest(ts) AS c FROM latest_index WHERE http_status = 200 AND j IS NOT NULL AND ts IS NOT NULL)
  WHERE c >= {CUTOFF_MS} AND c <> 0
),
latest_fetch AS (
  SELECT c.filter_id, c.chunk_ms, p.fetch_id, p.http_status, p.region, p.resolution,
         CASE WHEN json_valid(p.body) THEN p.body::JSON END AS j
  FROM chunks c LEFT JOIN (
    SELECT * FROM grid_chunk_payloads
    QUALIFY ROW_NUMBER() OVER (PARTITION BY filter_id, chunk_ms ORDER BY fetched_at DESC, fetch_id DESC) = 1
  ) p ON p.filter_id = c.filter_id AND p.chunk_ms = c.chunk_ms
),
judged AS (
  SELECT *, CASE WHEN fetch_id IS NULL THEN 'missing' WHEN http_status <> 200 THEN 'http_error'
                 WHEN j IS NULL THEN 'bad_json' WHEN COALESCE(json_type(j, '$.series') <> 'ARRAY', true)
                 THEN 'missing_key' END AS reason
  FROM latest_fetch
),
raw_points AS (
  SELECT filter_id, chunk_ms, region, resolution, unnest(CAST(json_extract(j, '$.series') AS JSON[])) AS p
  FROM judged WHERE reason IS NULL
),
staged AS (
  SELECT CASE s.category WHEN 'Generation' THEN 'generation' WHEN 'Load' THEN 'load' END AS target,
         r.filter_id, date_trunc('second', epoch_ms(CAST(json_extract(p, '$[0]') AS BIGINT))) AS timestamp_utc
  FROM raw_points r JOIN grid_series s ON s.filter_id = r.filter_id
  WHERE {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL' AND CAST(json_extract(p, '$[0]') AS BIGINT) >= {CUTOFF_MS}
),
keys AS (SELECT DISTINCT target, filter_id, timestamp_utc FROM staged),
existing AS (
  SELECT 'generation' AS target, filter_id, timestamp_utc FROM grid_generation_raw
  UNION ALL SELECT 'load', filter_id, timestamp_utc FROM grid_load_raw
),
targets(target) AS (VALUES ('generation'), ('load'))
SELECT t.target,
       (SELECT COUNT(*) FROM staged s WHERE s.target = t.target) AS batch_rows,
       (SELECT COUNT(*) FROM keys k WHERE k.target = t.target AND NOT EXISTS (
          SELECT 1 FROM existing e WHERE e.target = k.target AND e.filter_id = k.filter_id
            AND e.timestamp_utc = k.timestamp_utc)) AS inserted,
       (SELECT COUNT(*) FROM existing e WHERE e.target = t.target AND EXISTS (
          SELECT 1 FROM keys k WHERE k.target = e.target AND k.filter_id = e.filter_id
            AND k.timestamp_utc = e.timestamp_utc)) AS updated,
       (SELECT COUNT(*) FROM judged j JOIN grid_series s ON s.filter_id = j.filter_id
        WHERE j.reason IS NOT NULL
          AND CASE s.category WHEN 'Generation' THEN 'generation' WHEN 'Load' THEN 'load' END = t.target)
         AS rejected_chunks
FROM targets t
"""

WEATHER_GRID_DRIFT_SQL = f"""
WITH cells AS (
  SELECT location_name, latitude, longitude,
         TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS cell_latitude,
         TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS cell_longitude
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {_distinct('weather_payloads')})
  WHERE http_status = 200
)
SELECT location_name, latitude, longitude, COUNT(*) AS fetches,
       COUNT(DISTINCT (cell_latitude, cell_longitude)) AS distinct_cells,
       MAX(greatest(abs(cell_latitude - latitude), abs(cell_longitude - longitude))) AS max_drift_degrees
FROM cells WHERE cell_latitude IS NOT NULL AND cell_longitude IS NOT NULL GROUP BY 1, 2, 3
"""

FORECAST_REVISION_AUDIT_SQL = f"""WITH {_WEATHER_ROWS},
f AS (
  SELECT *, LAG(temperature_2m) OVER w AS previous, ROW_NUMBER() OVER w AS position,
         COUNT(*) OVER (PARTITION BY location_name, latitude, longitude, timestamp_utc) AS n
  FROM weather_rows WHERE timestamp_utc IS NOT NULL AND fetched_at < timestamp_utc
  WINDOW w AS (PARTITION BY location_name, latitude, longitude, timestamp_utc ORDER BY fetched_at, fetch_id)
)
SELECT location_name, latitude, longitude, timestamp_utc, COUNT(*) AS forecasts,
       COUNT(*) FILTER (WHERE position > 1 AND temperature_2m IS DISTINCT FROM previous) AS changes,
       MAX(CASE WHEN position = 1 THEN temperature_2m END) AS first_temperature,
       MAX(CASE WHEN position = n THEN temperature_2m END) AS last_temperature,
       MAX(abs(temperature_2m - previous)) AS max_step
FROM f GROUP BY 1, 2, 3, 4
"""

ENERGY_BY_KNOWN_FORECAST_SQL = f"""WITH {_WEATHER_ROWS},
known AS (
  SELECT * FROM weather_rows WHERE fetched_at <= timestamp_utc - INTERVAL 6 HOUR
  QUALIFY ROW_NUMBER() OVER (PARTITION BY location_name, latitude, longitude, timestamp_utc ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT g.timestamp_utc, ANY_VALUE(g.wind_onshore_mwh + g.wind_offshore_mwh) AS wind_mwh, ANY_VALUE(g.solar_mwh) AS solar_mwh,
       COUNT(*) AS places, AVG(temperature_2m) AS forecast_temperature, AVG(wind_speed_10m) AS forecast_wind_speed,
       AVG(shortwave_radiation) AS forecast_solar_radiation
FROM ({GOLD_SQL}) g JOIN known k ON g.timestamp_utc = k.timestamp_utc GROUP BY g.timestamp_utc
"""

_VERSIONS = f"""
placed AS (
  SELECT fetch_id, fetched_at, filter_id, unnest(CAST(json_extract(j, '$.series') AS JSON[])) AS p,
         generate_subscripts(CAST(json_extract(j, '$.series') AS JSON[]), 1) AS pos
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {_distinct('grid_chunk_payloads')})
  WHERE http_status = 200 AND json_type(j, '$.series') = 'ARRAY'
),
readings AS (
  SELECT filter_id, date_trunc('second', epoch_ms(CAST(json_extract(p, '$[0]') AS BIGINT))) AS timestamp_utc, fetched_at,
         CAST(json_extract(p, '$[1]') AS DOUBLE) AS value_mwh
  FROM placed WHERE {_valid_point('p')} AND json_type(p, '$[1]') <> 'NULL'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY filter_id, timestamp_utc, fetched_at ORDER BY fetch_id DESC, pos DESC) = 1
),
changes AS (
  SELECT *, LAG(value_mwh) OVER w IS DISTINCT FROM value_mwh AS starts
  FROM readings WINDOW w AS (PARTITION BY filter_id, timestamp_utc ORDER BY fetched_at)
),
numbered AS (
  SELECT *, SUM(starts::INT) OVER (PARTITION BY filter_id, timestamp_utc ORDER BY fetched_at) AS run FROM changes
),
runs AS (
  SELECT filter_id, timestamp_utc, ANY_VALUE(value_mwh) AS value_mwh, MIN(fetched_at) AS valid_from, COUNT(*) AS fetches
  FROM numbered GROUP BY filter_id, timestamp_utc, run
),
versions AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY filter_id, timestamp_utc ORDER BY valid_from) AS valid_to FROM runs
)"""

GRID_VALUE_HISTORY_SQL = f"WITH {_VERSIONS} SELECT * FROM versions"

MONTHLY_RESTATEMENTS_SQL = f"""WITH {_VERSIONS},
dated AS (
  SELECT v.* REPLACE (greatest(v.value_mwh, 0) AS value_mwh), s.filter_name, CAST(date_trunc('month', timestamp_utc) AS TIMESTAMP) AS month,
         date_trunc('month', timestamp_utc) + INTERVAL 1 MONTH + INTERVAL 168 HOUR AS report
  FROM versions v JOIN grid_series s ON v.filter_id = s.filter_id WHERE s.category = 'Generation'
),
current_values AS (SELECT * FROM dated WHERE valid_to IS NULL),
reported AS (SELECT * FROM dated WHERE valid_from <= report AND (valid_to IS NULL OR valid_to > report))
SELECT c.month, c.filter_name, COALESCE(SUM(r.value_mwh), 0) AS reported_mwh, COALESCE(SUM(c.value_mwh - r.value_mwh), 0) AS revised_mwh,
       COALESCE(SUM(CASE WHEN r.value_mwh IS NULL THEN c.value_mwh END), 0) AS added_mwh, SUM(c.value_mwh) AS current_mwh
FROM current_values c LEFT JOIN reported r ON c.filter_id = r.filter_id AND c.timestamp_utc = r.timestamp_utc
GROUP BY 1, 2
"""
