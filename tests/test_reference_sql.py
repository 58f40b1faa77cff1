"""Every query with a reference statement returns the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from wattline import queries as Q
from wattline import reference_sql as R

CASES = [
    ("clean_generation", Q.clean_generation, R.CLEAN_GENERATION_SQL),
    ("clean_load", Q.clean_load, R.CLEAN_LOAD_SQL),
    ("clean_weather", Q.clean_weather, R.CLEAN_WEATHER_SQL),
    ("generation_hourly", Q.generation_hourly, R.GENERATION_HOURLY_SQL),
    ("load_hourly", Q.load_hourly, R.LOAD_HOURLY_SQL),
    ("weather_hourly_avg", Q.weather_hourly_avg, R.WEATHER_HOURLY_AVG_SQL),
    ("exact_decimal_energy", Q.exact_decimal_energy, R.EXACT_DECIMAL_ENERGY_SQL),
    ("silver_drop_report", Q.silver_drop_report, R.SILVER_DROP_REPORT_SQL),
    ("gold", Q.gold_table, R.GOLD_SQL),
    ("gold_inner_join", Q.gold_inner_join, R.GOLD_INNER_JOIN_SQL),
    ("referential_check", Q.referential_check, R.REFERENTIAL_CHECK_SQL),
    ("semantic_view", Q.semantic_view, R.SEMANTIC_VIEW_SQL),
    ("metric_renewable_share", Q.metric_renewable_share, R.METRIC_RENEWABLE_SHARE_SQL),
    ("metric_generation_load_delta", Q.metric_generation_load_delta, R.METRIC_GENERATION_LOAD_DELTA_SQL),
    ("renewable_last_week", Q.renewable_last_week, R.RENEWABLE_LAST_WEEK_SQL),
    ("top_renewable_month", Q.top_renewable_month, R.TOP_RENEWABLE_MONTH_SQL),
    ("avg_wind_by_status", Q.avg_wind_by_status, R.AVG_WIND_BY_STATUS_SQL),
    ("grid_status_distribution", Q.grid_status_distribution, R.GRID_STATUS_DISTRIBUTION_SQL),
    ("renewable_trend", Q.renewable_trend, R.RENEWABLE_TREND_SQL),
    ("monthly_coverage", Q.monthly_coverage, R.MONTHLY_COVERAGE_SQL),
    ("coverage_gaps", Q.coverage_gaps, R.COVERAGE_GAPS_SQL),
    ("critical_hour_streaks", Q.critical_hour_streaks, R.CRITICAL_HOUR_STREAKS_SQL),
    ("daily_energy_summary", Q.daily_energy_summary, R.DAILY_ENERGY_SUMMARY_SQL),
    ("monthly_energy_report", Q.monthly_energy_report, R.MONTHLY_ENERGY_REPORT_SQL),
    ("renewable_share_by_hour_of_day", Q.renewable_share_by_hour_of_day, R.RENEWABLE_SHARE_BY_HOUR_OF_DAY_SQL),
    ("peak_load_hours", Q.peak_load_hours, R.PEAK_LOAD_HOURS_SQL),
    ("renewable_share_rolling_week", Q.renewable_share_rolling_week, R.RENEWABLE_SHARE_ROLLING_WEEK_SQL),
    ("load_temperature_correlation", Q.load_temperature_correlation, R.LOAD_TEMPERATURE_CORRELATION_SQL),
    ("semantic_query", Q.semantic_query, R.SEMANTIC_QUERY_SQL),
    ("load_profile_by_weekday", Q.load_profile_by_weekday, R.LOAD_PROFILE_BY_WEEKDAY_SQL),
    ("area_hourly_balance", Q.area_hourly_balance, R.AREA_HOURLY_BALANCE_SQL),
    ("generation_by_region_month", Q.generation_by_region_month, R.GENERATION_BY_REGION_MONTH_SQL),
    ("source_mix_monthly", Q.source_mix_monthly, R.SOURCE_MIX_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, query, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data_dir), duck(sql, data_dir))
