"""Reference SQL (DuckDB dialect) stating what the queries in ``wattline.queries`` return.

The tables are registered as views under their own names.  These statements
are the plain, single-machine definition of each result; the test suite runs
them with DuckDB and compares the Spark results row for row.  They are not
used by the Spark jobs.
"""

from __future__ import annotations

# Renewable generation series names, as an SQL list.
_RENEWABLE = "('Wind Onshore', 'Wind Offshore', 'Photovoltaik', 'Biomasse', 'Wasserkraft', 'Sonstige Erneuerbare')"

CLEAN_GENERATION_SQL = f"""
SELECT *, CASE WHEN filter_name IN {_RENEWABLE} THEN 'Renewable' ELSE 'Conventional' END AS energy_class
FROM grid_generation_raw WHERE timestamp_utc IS NOT NULL AND value_mwh >= 0
"""

CLEAN_LOAD_SQL = "SELECT * FROM grid_load_raw WHERE timestamp_utc IS NOT NULL AND value_mwh > 0"

CLEAN_WEATHER_SQL = """
SELECT * FROM weather_raw
WHERE timestamp_utc IS NOT NULL AND temperature_2m IS NOT NULL AND wind_speed_10m >= 0
"""

_GENERATION_SUMS = """
  SUM(value_mwh) AS total_generation_mwh,
  SUM(CASE WHEN energy_class = 'Renewable' THEN value_mwh ELSE 0 END) AS renewable_mwh,
  SUM(CASE WHEN energy_class = 'Renewable' THEN 0 ELSE value_mwh END) AS conventional_mwh,
  SUM(CASE WHEN filter_name = 'Wind Onshore' THEN value_mwh ELSE 0 END) AS wind_onshore_mwh,
  SUM(CASE WHEN filter_name = 'Wind Offshore' THEN value_mwh ELSE 0 END) AS wind_offshore_mwh,
  SUM(CASE WHEN filter_name = 'Photovoltaik' THEN value_mwh ELSE 0 END) AS solar_mwh,
  SUM(CASE WHEN filter_name = 'Braunkohle' THEN value_mwh ELSE 0 END) AS lignite_mwh,
  SUM(CASE WHEN filter_name = 'Erdgas' THEN value_mwh ELSE 0 END) AS gas_mwh
"""

GENERATION_HOURLY_SQL = f"SELECT timestamp_utc, {_GENERATION_SUMS} FROM ({CLEAN_GENERATION_SQL}) GROUP BY timestamp_utc"

EXACT_DECIMAL_ENERGY_SQL = f"""
SELECT timestamp_utc, {_GENERATION_SUMS.replace('value_mwh', 'CAST(value_mwh AS DECIMAL(18,4))').replace('ELSE 0 END', 'ELSE CAST(0 AS DECIMAL(18,4)) END').replace('THEN 0 ELSE', 'THEN CAST(0 AS DECIMAL(18,4)) ELSE')}
FROM ({CLEAN_GENERATION_SQL}) GROUP BY timestamp_utc
"""

LOAD_HOURLY_SQL = f"""
SELECT timestamp_utc, MAX(CASE WHEN filter_name = 'Stromverbrauch Gesamt' THEN value_mwh END) AS total_load_mwh
FROM ({CLEAN_LOAD_SQL}) GROUP BY timestamp_utc
"""

WEATHER_HOURLY_AVG_SQL = f"""
SELECT timestamp_utc, AVG(temperature_2m) AS avg_temperature, AVG(wind_speed_10m) AS avg_wind_speed,
       AVG(shortwave_radiation) AS avg_solar_radiation, AVG(cloud_cover) AS avg_cloud_cover,
       AVG(precipitation) AS avg_precipitation
FROM ({CLEAN_WEATHER_SQL}) GROUP BY timestamp_utc
"""

_STATUS = """CASE WHEN d < -2000 THEN 'Critical' WHEN d < 0 THEN 'Tight' WHEN d < 2000 THEN 'Balanced'
ELSE 'Surplus' END"""


def _gold(join: str) -> str:
    return f"""
SELECT timestamp_utc, total_generation_mwh, renewable_mwh, conventional_mwh, wind_onshore_mwh, wind_offshore_mwh,
       solar_mwh, lignite_mwh, gas_mwh, total_load_mwh,
       renewable_mwh / NULLIF(total_generation_mwh, 0) * 100 AS renewable_share_pct,
       d AS generation_load_delta_mwh, avg_temperature, avg_wind_speed, avg_solar_radiation, avg_cloud_cover,
       avg_precipitation, {_STATUS} AS grid_status
FROM (
  SELECT gh.*, lh.total_load_mwh, gh.total_generation_mwh - NULLIF(lh.total_load_mwh, 0) AS d,
         wh.avg_temperature, wh.avg_wind_speed, wh.avg_solar_radiation, wh.avg_cloud_cover, wh.avg_precipitation
  FROM ({GENERATION_HOURLY_SQL}) gh
  {join} JOIN ({LOAD_HOURLY_SQL}) lh ON gh.timestamp_utc = lh.timestamp_utc
  {join} JOIN ({WEATHER_HOURLY_AVG_SQL}) wh ON gh.timestamp_utc = wh.timestamp_utc
)
"""


GOLD_SQL = _gold("LEFT")
GOLD_INNER_JOIN_SQL = _gold("INNER")
_WITH_GOLD = f"WITH g AS ({GOLD_SQL})"

SILVER_DROP_REPORT_SQL = """
WITH r AS (
  SELECT 'grid_generation_raw' AS table_name,
         CASE WHEN timestamp_utc IS NULL THEN 'null_timestamp' WHEN value_mwh IS NULL THEN 'null_value'
              WHEN value_mwh < 0 THEN 'negative_value' END AS reason FROM grid_generation_raw
  UNION ALL
  SELECT 'grid_load_raw',
         CASE WHEN timestamp_utc IS NULL THEN 'null_timestamp' WHEN value_mwh IS NULL THEN 'null_value'
              WHEN value_mwh <= 0 THEN 'non_positive_value' END FROM grid_load_raw
  UNION ALL
  SELECT 'weather_raw',
         CASE WHEN timestamp_utc IS NULL THEN 'null_timestamp' WHEN temperature_2m IS NULL THEN 'null_temperature'
              WHEN wind_speed_10m IS NULL OR wind_speed_10m < 0 THEN 'bad_wind' END FROM weather_raw
), reasons(table_name, reason) AS (VALUES
  ('grid_generation_raw', 'null_timestamp'), ('grid_generation_raw', 'null_value'),
  ('grid_generation_raw', 'negative_value'), ('grid_load_raw', 'null_timestamp'), ('grid_load_raw', 'null_value'),
  ('grid_load_raw', 'non_positive_value'), ('weather_raw', 'null_timestamp'), ('weather_raw', 'null_temperature'),
  ('weather_raw', 'bad_wind'))
SELECT reasons.table_name, reasons.reason, COUNT(r.reason) AS row_count
FROM reasons LEFT JOIN r ON r.table_name = reasons.table_name AND r.reason = reasons.reason
GROUP BY 1, 2
"""

REFERENTIAL_CHECK_SQL = f"""
WITH gt AS (SELECT timestamp_utc FROM ({GENERATION_HOURLY_SQL})),
     lt AS (SELECT timestamp_utc FROM ({LOAD_HOURLY_SQL})),
     wt AS (SELECT timestamp_utc FROM ({WEATHER_HOURLY_AVG_SQL}))
SELECT timestamp_utc, 'load' AS missing_from FROM gt WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM lt)
UNION ALL
SELECT timestamp_utc, 'weather' FROM gt WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM wt)
UNION ALL
SELECT timestamp_utc, 'generation' FROM (SELECT timestamp_utc FROM lt UNION SELECT timestamp_utc FROM wt)
WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM gt)
"""

SEMANTIC_VIEW_SQL = f"""{_WITH_GOLD}
SELECT timestamp_utc, grid_status, total_generation_mwh, renewable_mwh, conventional_mwh, wind_onshore_mwh,
       wind_offshore_mwh, solar_mwh, lignite_mwh, gas_mwh, total_load_mwh, avg_temperature, avg_wind_speed,
       avg_solar_radiation FROM g
"""

METRIC_RENEWABLE_SHARE_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS month,
       SUM(renewable_mwh) / NULLIF(SUM(total_generation_mwh), 0) * 100 AS renewable_share_pct
FROM g GROUP BY 1
"""

METRIC_GENERATION_LOAD_DELTA_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS month,
       SUM(total_generation_mwh) - SUM(total_load_mwh) AS generation_load_delta_mwh
FROM g GROUP BY 1
"""

RENEWABLE_LAST_WEEK_SQL = f"""{_WITH_GOLD},
w AS (SELECT CAST(date_trunc('week', MAX(timestamp_utc)) - INTERVAL 7 DAY AS TIMESTAMP) AS ws FROM g)
SELECT w.ws AS week_start, SUM(g.renewable_mwh) AS renewable_mwh, COUNT(g.timestamp_utc) AS hours
FROM w LEFT JOIN g ON g.timestamp_utc >= w.ws AND g.timestamp_utc < w.ws + INTERVAL 7 DAY
GROUP BY w.ws
"""

TOP_RENEWABLE_MONTH_SQL = f"""
SELECT month, renewable_share_pct FROM ({METRIC_RENEWABLE_SHARE_SQL})
WHERE year(month) = 2025 AND renewable_share_pct IS NOT NULL
ORDER BY renewable_share_pct DESC, month LIMIT 1
"""

AVG_WIND_BY_STATUS_SQL = f"""{_WITH_GOLD}
SELECT 'Critical' AS grid_status, COUNT(*) AS hours, COUNT(avg_wind_speed) AS hours_with_weather,
       AVG(avg_wind_speed) AS avg_wind_speed
FROM g WHERE grid_status = 'Critical'
"""

GRID_STATUS_DISTRIBUTION_SQL = f"{_WITH_GOLD} SELECT grid_status, COUNT(*) AS hours FROM g GROUP BY 1"

RENEWABLE_TREND_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS period, SUM(renewable_mwh) AS renewable_mwh,
       SUM(total_generation_mwh) AS total_generation_mwh
FROM g GROUP BY 1 ORDER BY 1
"""

MONTHLY_COVERAGE_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS month, COUNT(*) AS hours FROM g GROUP BY 1 ORDER BY 1
"""

COVERAGE_GAPS_SQL = f"""{_WITH_GOLD},
m AS (SELECT date_trunc('month', timestamp_utc) AS month, COUNT(*) AS actual_rows,
             COUNT(DISTINCT CASE WHEN timestamp_utc = date_trunc('hour', timestamp_utc) THEN timestamp_utc END) AS wh
      FROM g GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month FROM m)
SELECT spine.month, CAST(day(last_day(spine.month)) * 24 AS BIGINT) AS expected_hours,
       COALESCE(m.actual_rows, 0) AS actual_rows,
       CAST(day(last_day(spine.month)) * 24 - COALESCE(m.wh, 0) AS BIGINT) AS missing_hours
FROM spine LEFT JOIN m ON spine.month = m.month
"""

CRITICAL_HOUR_STREAKS_SQL = f"""{_WITH_GOLD},
c AS (SELECT timestamp_utc, generation_load_delta_mwh AS d,
             date_diff('hour', TIMESTAMP '1970-01-01', timestamp_utc)
               - ROW_NUMBER() OVER (ORDER BY timestamp_utc) AS grp
      FROM g WHERE grid_status = 'Critical' AND timestamp_utc = date_trunc('hour', timestamp_utc))
SELECT MIN(timestamp_utc) AS start_utc, MAX(timestamp_utc) AS end_utc, COUNT(*) AS hours, MIN(d) AS min_delta_mwh
FROM c GROUP BY grp
"""

DAILY_ENERGY_SUMMARY_SQL = f"""{_WITH_GOLD}
SELECT CAST(timestamp_utc AS DATE) AS day, COUNT(*) AS hours, SUM(total_generation_mwh) AS total_generation_mwh,
       SUM(renewable_mwh) AS renewable_mwh,
       SUM(renewable_mwh) / NULLIF(SUM(total_generation_mwh), 0) * 100 AS renewable_share_pct,
       MAX(total_load_mwh) AS peak_load_mwh, MIN(generation_load_delta_mwh) AS min_delta_mwh
FROM g GROUP BY 1
"""

MONTHLY_ENERGY_REPORT_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS month, COUNT(*) AS hours,
       SUM(total_generation_mwh) AS total_generation_mwh, SUM(renewable_mwh) AS renewable_mwh,
       SUM(renewable_mwh) / NULLIF(SUM(total_generation_mwh), 0) * 100 AS renewable_share_pct,
       SUM(total_generation_mwh) - SUM(total_load_mwh) AS generation_load_delta_mwh,
       AVG(avg_temperature) AS avg_temperature,
       COUNT(*) FILTER (WHERE grid_status = 'Critical') AS critical_hours,
       COUNT(*) FILTER (WHERE grid_status = 'Tight') AS tight_hours,
       COUNT(*) FILTER (WHERE grid_status = 'Balanced') AS balanced_hours,
       COUNT(*) FILTER (WHERE grid_status = 'Surplus') AS surplus_hours
FROM g GROUP BY 1
"""

RENEWABLE_SHARE_BY_HOUR_OF_DAY_SQL = f"""{_WITH_GOLD}
SELECT CAST(hour(timestamp_utc) AS INTEGER) AS hour_of_day, COUNT(*) AS row_count,
       SUM(renewable_mwh) / NULLIF(SUM(total_generation_mwh), 0) * 100 AS renewable_share_pct,
       AVG(solar_mwh) AS avg_solar_mwh
FROM g GROUP BY 1
"""

PEAK_LOAD_HOURS_SQL = f"""{_WITH_GOLD}
SELECT month, CAST(load_rank AS INTEGER) AS load_rank, timestamp_utc, total_load_mwh, renewable_share_pct, grid_status
FROM (SELECT *, date_trunc('month', timestamp_utc) AS month,
             ROW_NUMBER() OVER (PARTITION BY date_trunc('month', timestamp_utc)
                                ORDER BY total_load_mwh DESC, timestamp_utc) AS load_rank
      FROM g WHERE total_load_mwh IS NOT NULL)
WHERE load_rank <= 3
"""

RENEWABLE_SHARE_ROLLING_WEEK_SQL = f"""{_WITH_GOLD}
SELECT a.timestamp_utc, COUNT(*) AS window_rows,
       SUM(b.renewable_mwh) / NULLIF(SUM(b.total_generation_mwh), 0) * 100 AS rolling_share_pct
FROM g a JOIN g b ON b.timestamp_utc > a.timestamp_utc - INTERVAL 168 HOUR AND b.timestamp_utc <= a.timestamp_utc
GROUP BY a.timestamp_utc
"""

LOAD_TEMPERATURE_CORRELATION_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS month, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 3 AND var_pop(total_load_mwh) > 0 AND var_pop(avg_temperature) > 0
            THEN greatest(-1.0, least(1.0, corr(total_load_mwh, avg_temperature))) END AS correlation
FROM g WHERE total_load_mwh IS NOT NULL AND avg_temperature IS NOT NULL GROUP BY 1
"""

AREA_HOURLY_BALANCE_SQL = f"""
WITH gen AS (SELECT region, timestamp_utc, SUM(value_mwh) AS generation_mwh FROM ({CLEAN_GENERATION_SQL})
             WHERE region IS NOT NULL GROUP BY 1, 2),
ld AS (SELECT region, timestamp_utc,
              MAX(CASE WHEN filter_name = 'Stromverbrauch Gesamt' THEN value_mwh END) AS load_mwh
       FROM ({CLEAN_LOAD_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT gen.region, gen.timestamp_utc, generation_mwh, load_mwh, d AS delta_mwh, {_STATUS} AS grid_status
FROM (SELECT gen.*, ld.load_mwh, gen.generation_mwh - NULLIF(ld.load_mwh, 0) AS d
      FROM gen LEFT JOIN ld ON gen.region = ld.region AND gen.timestamp_utc = ld.timestamp_utc) gen
"""

GENERATION_BY_REGION_MONTH_SQL = f"""
SELECT region, date_trunc('month', timestamp_utc) AS month, SUM(value_mwh) AS total_generation_mwh,
       SUM(CASE WHEN energy_class = 'Renewable' THEN value_mwh ELSE 0 END) AS renewable_mwh,
       SUM(CASE WHEN energy_class = 'Renewable' THEN value_mwh ELSE 0 END) / NULLIF(SUM(value_mwh), 0) * 100
         AS renewable_share_pct,
       COUNT(DISTINCT timestamp_utc) AS hours
FROM ({CLEAN_GENERATION_SQL}) GROUP BY 1, 2
"""

SOURCE_MIX_MONTHLY_SQL = f"""
WITH n AS (SELECT date_trunc('month', timestamp_utc) AS month, filter_name, ANY_VALUE(energy_class) AS energy_class,
                  SUM(value_mwh) AS generation_mwh
           FROM ({CLEAN_GENERATION_SQL}) GROUP BY 1, 2)
SELECT month, filter_name, energy_class, generation_mwh,
       generation_mwh / NULLIF(SUM(generation_mwh) OVER (PARTITION BY month), 0) * 100 AS share_pct
FROM n
"""

SEMANTIC_QUERY_SQL = f"""{_WITH_GOLD}
SELECT date_trunc('month', timestamp_utc) AS period, grid_status,
       SUM(renewable_mwh) / NULLIF(SUM(total_generation_mwh), 0) * 100 AS renewable_share_pct,
       SUM(total_generation_mwh) - SUM(total_load_mwh) AS generation_load_delta_mwh,
       AVG(avg_wind_speed) AS avg_avg_wind_speed, SUM(total_load_mwh) AS sum_total_load_mwh
FROM g GROUP BY 1, 2 ORDER BY 1, 2
"""

LOAD_PROFILE_BY_WEEKDAY_SQL = f"""{_WITH_GOLD}
SELECT CAST(dayofweek(timestamp_utc) + 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp_utc) AS INTEGER) AS hour_of_day,
       COUNT(*) AS hours, AVG(total_load_mwh) AS avg_load_mwh, MAX(total_load_mwh) AS max_load_mwh
FROM g WHERE total_load_mwh IS NOT NULL GROUP BY 1, 2
"""

AREA_ENERGY_WEATHER_SQL = f"""
SELECT b.region, b.timestamp_utc, b.generation_mwh, b.load_mwh,
       (SELECT COALESCE(SUM(value_mwh), 0) FROM ({CLEAN_GENERATION_SQL}) c WHERE c.region = b.region
        AND c.timestamp_utc = b.timestamp_utc AND filter_name IN ('Wind Onshore', 'Wind Offshore')) AS wind_mwh,
       (SELECT COALESCE(SUM(value_mwh), 0) FROM ({CLEAN_GENERATION_SQL}) c WHERE c.region = b.region
        AND c.timestamp_utc = b.timestamp_utc AND filter_name = 'Photovoltaik') AS solar_mwh,
       w.avg_temperature, w.avg_wind_speed, w.avg_solar_radiation
FROM ({AREA_HOURLY_BALANCE_SQL}) b
LEFT JOIN (
  SELECT l.region, r.timestamp_utc, AVG(temperature_2m) AS avg_temperature, AVG(wind_speed_10m) AS avg_wind_speed,
         AVG(shortwave_radiation) AS avg_solar_radiation
  FROM ({CLEAN_WEATHER_SQL}) r JOIN weather_locations l
    ON r.location_name = l.location_name AND r.latitude = l.latitude AND r.longitude = l.longitude
  GROUP BY ALL
) w ON b.region = w.region AND b.timestamp_utc = w.timestamp_utc
"""
