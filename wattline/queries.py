"""Ready-to-run queries over a folder of stored tables.

Each function takes a SparkSession and the folder that holds the tables
(``grid_generation_raw``, ``grid_load_raw``, ``weather_raw``, ``grid_series``,
``weather_locations`` and the three landing tables) and returns a lazy
DataFrame.  Parameters keep the defaults a scheduled run would use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import clean, gold, hourly, quality
from wattline.plans import (
    analyses,
    feed,
    history,
    layers,
    lineage,
    local_weather,
    models,
    monitoring,
    readings,
    rebuild,
    repair,
    restatements,
    semantic,
)
from wattline.plans import landing as fetching
from wattline.schemas import GRID_RAW, WEATHER_RAW
from wattline.streaming import versions
from wattline.session import new_work_dir
from wattline.sources import payloads, requests
from wattline.sources.tables import bronze_tables, read_table

# Audit time stamped on rows written by the registered jobs, so reruns compare equal.
SCHEDULED_AT = dt.datetime(2026, 4, 1, 0, 0, 0)


def _bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    b = bronze_tables(spark, data_dir)
    return b["grid_generation_raw"], b["grid_load_raw"], b["weather_raw"]


def silver(spark: SparkSession, data_dir: str) -> layers.Silver:
    return layers.build_silver(*_bronze(spark, data_dir))


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly energy-weather table, computed from the Bronze tables in ``data_dir``."""
    return layers.build_gold(silver(spark, data_dir))


# Silver -------------------------------------------------------------------

def clean_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_generation(read_table(spark, data_dir, "grid_generation_raw"))


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_load(read_table(spark, data_dir, "grid_load_raw"))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_weather(read_table(spark, data_dir, "weather_raw"))


def generation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.generation_hourly(clean_generation(spark, data_dir))


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.load_hourly(clean_load(spark, data_dir))


def weather_hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.weather_hourly_avg(clean_weather(spark, data_dir))


def exact_decimal_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.exact_decimal_generation_hourly(clean_generation(spark, data_dir))


def silver_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.silver_drop_report(*_bronze(spark, data_dir))


# Gold ---------------------------------------------------------------------

def gold_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return gold.gold_inner_join(s.generation_hourly, s.load_hourly, s.weather_hourly_avg)


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return gold.referential_check(s.generation_hourly, s.load_hourly, s.weather_hourly_avg)


# Semantic layer -----------------------------------------------------------

def semantic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return semantic.semantic_view(gold_table(spark, data_dir))


def metric_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return semantic.metric_renewable_share(semantic_view(spark, data_dir))


def metric_generation_load_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return semantic.metric_generation_load_delta(semantic_view(spark, data_dir))


def semantic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share and delta per grid status, with mean wind and summed load, in period order."""
    return semantic.semantic_query(
        semantic_view(spark, data_dir),
        metrics=("renewable_share_pct", "generation_load_delta_mwh"),
        facts=(("avg_wind_speed", "avg"), ("total_load_mwh", "sum")),
        by=("grid_status",),
        grain="month",
        order_by=("period", "grid_status"),
    )


# Analyses -----------------------------------------------------------------

def renewable_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.renewable_last_week(gold_table(spark, data_dir))


def top_renewable_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_renewable_month(gold_table(spark, data_dir), year=2025)


def avg_wind_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.avg_wind_by_status(gold_table(spark, data_dir), status="Critical")


def grid_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.grid_status_distribution(gold_table(spark, data_dir))


def renewable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.renewable_trend(gold_table(spark, data_dir), grain="month")


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_coverage(gold_table(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.coverage_gaps(gold_table(spark, data_dir))


def critical_hour_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.critical_hour_streaks(gold_table(spark, data_dir))


def daily_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_energy_summary(gold_table(spark, data_dir))


def monthly_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_energy_report(gold_table(spark, data_dir))


def renewable_share_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.renewable_share_by_hour_of_day(gold_table(spark, data_dir))


def peak_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.peak_load_hours(gold_table(spark, data_dir))


def renewable_share_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.renewable_share_rolling_week(gold_table(spark, data_dir))


def load_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.load_temperature_correlation(gold_table(spark, data_dir))


def approx_load_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.approx_load_quantiles_monthly(gold_table(spark, data_dir))


# Landed responses ---------------------------------------------------------

def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(
        read_table(spark, data_dir, n)
        for n in ("grid_index_payloads", "grid_chunk_payloads", "weather_payloads", "grid_series")
    )


def latest_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.latest_chunk(read_table(spark, data_dir, "grid_index_payloads"))


def chunks_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.chunks_since(read_table(spark, data_dir, "grid_index_payloads"), payloads.DEFAULT_CUTOFF_MS)


def cutoff_straddling_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    index, chunks, _, _ = _landing(spark, data_dir)
    return payloads.cutoff_straddling_chunks(index, chunks, payloads.DEFAULT_CUTOFF_MS)


def decode_grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_grid_series(read_table(spark, data_dir, "grid_chunk_payloads"))


def decode_grid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points a backfill loads; the chunks it rejects are written beside them with their reasons."""
    index, chunks, _, _ = _landing(spark, data_dir)
    points, rejects = payloads.decode_grid_history(index, chunks, payloads.DEFAULT_CUTOFF_MS)
    rejects.write.parquet(f"{new_work_dir(spark, 'decode-history')}/rejected_chunks")
    return points


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather rows; responses that cannot be decoded are written beside them with their reasons.

    Each body is parsed once: its arrays are stored with the reason, and both results come from there.
    """
    folder = new_work_dir(spark, "decode-weather")
    checked = payloads.weather_reasons(read_table(spark, data_dir, "weather_payloads")).drop("body")
    checked.write.parquet(f"{folder}/checked_responses")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked_responses")
    report = checked.filter(F.col("reason").isNotNull()).select("fetch_id", "fetched_at", "location_name", "reason")
    report.write.parquet(f"{folder}/unreadable_responses")
    return payloads.weather_points(checked.filter(F.col("reason").isNull()))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses that cannot be decoded apart from the valid ones, and list them."""
    return payloads.write_quarantine(*_landing(spark, data_dir), new_work_dir(spark, "quarantine"))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.fetch_reliability(*_landing(spark, data_dir))


def late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_points(read_table(spark, data_dir, "grid_chunk_payloads"))


def series_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.series_revision_audit(read_table(spark, data_dir, "grid_chunk_payloads"))


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weather_forecast_error(read_table(spark, data_dir, "weather_payloads"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    g, ld, _ = _bronze(spark, data_dir)
    return history.refetch_plan(
        read_table(spark, data_dir, "grid_series"), read_table(spark, data_dir, "grid_index_payloads"), g, ld
    )


# Quality checks -----------------------------------------------------------

def merge_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.merge_key_duplicates(*_bronze(spark, data_dir))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    g, ld, _ = _bronze(spark, data_dir)
    return quality.series_completeness(g, ld)


def weather_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_completeness(read_table(spark, data_dir, "weather_raw"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_keys(*_bronze(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return quality.approx_value_quantiles(s.generation_clean, s.load_clean)


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    g, ld, _ = _bronze(spark, data_dir)
    index, chunks, _, series = _landing(spark, data_dir)
    return quality.orphan_series(
        series,
        {
            "grid_generation_raw": g,
            "grid_load_raw": ld,
            "grid_index_payloads": index,
            "grid_chunk_payloads": chunks,
        },
    )


def location_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.location_name_collisions(
        read_table(spark, data_dir, "weather_locations"), read_table(spark, data_dir, "weather_raw")
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of every catalogued series behind the latest landed chunk fetch."""
    g, ld, _ = _bronze(spark, data_dir)
    chunks = read_table(spark, data_dir, "grid_chunk_payloads")
    as_of = chunks.select(F.max("fetched_at")).scalar()
    return quality.series_freshness(read_table(spark, data_dir, "grid_series"), g, ld, as_of)


def dq_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six quality measurements, stamped with a fixed measurement time."""
    return quality.dq_measurements(*_bronze(spark, data_dir), measured_at=SCHEDULED_AT)


# Jobs that write ------------------------------------------------------------


def dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the six measurements and append them to a quality history table; returns the history."""
    path = new_work_dir(spark, "quality") + "/quality_history"
    return monitoring.record_quality(spark, *_bronze(spark, data_dir), SCHEDULED_AT, path)


# Streams ----------------------------------------------------------------------


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Area and source breakdowns -------------------------------------------------------

def area_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return analyses.area_hourly_balance(s.generation_clean, s.load_clean)


def generation_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.generation_by_region_month(clean_generation(spark, data_dir))


def source_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.source_mix_monthly(clean_generation(spark, data_dir))


# Models -------------------------------------------------------------------------

def wind_generation_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.wind_generation_regression(gold_table(spark, data_dir))


def grid_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.grid_status_classifier(gold_table(spark, data_dir))


# Requests -----------------------------------------------------------------------

def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_plan(
        read_table(spark, data_dir, "grid_series"),
        read_table(spark, data_dir, "grid_index_payloads"),
        read_table(spark, data_dir, "weather_locations"),
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's requests answered by replaying landed responses, with the default policies.

    An aborting failure is reported in the ``outcome`` column instead of
    failing, so the table shows which request would stop a live run.
    """
    plan = request_plan(spark, data_dir)
    index, chunks, weather, _ = _landing(spark, data_dir)
    replay = requests.landed_replay_requests(plan, index, chunks, weather)
    return requests.fetch_with_retry(
        replay, requests.replay_transport, concurrency=4, sleep=lambda s: None, raise_on_abort=False
    )


def _replay(spark: SparkSession, data_dir: str):
    """Answers requests with the responses already landed in ``data_dir``."""
    index, chunks, weather, _ = _landing(spark, data_dir)
    return lambda plan: requests.landed_replay_requests(plan, index, chunks, weather)


def fetch_hourly_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land what an hourly run needs, with landed responses standing in for the providers."""
    return fetching.land_newest(
        spark, data_dir, requests.replay_transport, landing_root=new_work_dir(spark, "hourly-responses"),
        attach=_replay(spark, data_dir), sleep=lambda s: None,
    )


def fetch_backfill_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land the grid history since 2024, with landed responses standing in for the providers."""
    return fetching.land_history(
        spark, data_dir, requests.replay_transport, landing_root=new_work_dir(spark, "backfill-responses"),
        attach=_replay(spark, data_dir), sleep=lambda s: None,
    )


# Added reports ------------------------------------------------------------------

def load_profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.load_profile_by_weekday(gold_table(spark, data_dir))


def weather_grid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.weather_grid_drift(read_table(spark, data_dir, "weather_payloads"))


def forecast_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_revision_audit(read_table(spark, data_dir, "weather_payloads"))


# Recovery and repair ------------------------------------------------------------


def trace_bronze_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed fetch behind every Bronze row, whether they agree, and how many newer fetches there are."""
    chunks, weather = read_table(spark, data_dir, "grid_chunk_payloads"), read_table(spark, data_dir, "weather_payloads")
    return lineage.trace_bronze_to_fetch(*_bronze(spark, data_dir), chunks, weather)


def repair_bronze_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze tables with one row per merge key, archive the other rows, and list those."""
    return repair.repair_duplicates(spark, *_bronze(spark, data_dir), new_work_dir(spark, "repair-duplicates"))


def load_forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total load of the latest fifth of the hours, forecast from loads at least a day older."""
    return models.load_forecast_day_ahead(gold_table(spark, data_dir))


def restore_series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grid tables with the catalogue's source names and areas, and list the corrected rows."""
    generation, load, _ = _bronze(spark, data_dir)
    return repair.restore_labels(spark, generation, load, read_table(spark, data_dir, "grid_series"), new_work_dir(spark, "restore-labels"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation readings far outside the range of the hours around them."""
    return readings.implausible_readings(clean_generation(spark, data_dir))


def fill_generation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of every generation series, missing ones estimated, with hourly totals stored beside it."""
    return readings.store_filled_generation(spark, clean_generation(spark, data_dir), new_work_dir(spark, "filled-generation"))


# Published values over time -------------------------------------------------------


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's generation by source has moved since it was first reported."""
    chunks = read_table(spark, data_dir, "grid_chunk_payloads")
    published = versions.value_versions(versions.point_readings(chunks))
    return restatements.monthly_restatements(published, read_table(spark, data_dir, "grid_series"))


# Energy and weather -----------------------------------------------------------------

def energy_by_known_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind and solar output beside the forecast known six hours before."""
    return local_weather.energy_by_known_forecast(gold_table(spark, data_dir), read_table(spark, data_dir, "weather_payloads"))


def area_energy_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly energy per grid area beside the weather of its own places."""
    s = silver(spark, data_dir)
    return local_weather.area_energy_weather(s.generation_clean, s.load_clean, s.weather_clean, read_table(spark, data_dir, "weather_locations"))
