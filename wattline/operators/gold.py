"""Gold: the hourly energy-weather table.

Generation drives the table: every generation hour gets a row, load and
weather are attached on the exact timestamp when present.  All three inputs
are already aggregated to one row per timestamp, so both joins are
one-to-one and cannot fan out; each input arrives hash-partitioned on
``timestamp_utc`` by its own aggregation, which the sort-merge join reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import generation_load_delta, grid_status, renewable_share
from wattline.operators.hourly import GENERATION_HOURLY_COLUMNS, WEATHER_AVERAGES

GOLD_COLUMNS = (
    *GENERATION_HOURLY_COLUMNS,
    "total_load_mwh",
    "renewable_share_pct",
    "generation_load_delta_mwh",
    *[out for out, _ in WEATHER_AVERAGES],
    "grid_status",
)


def _derive(joined: DataFrame) -> DataFrame:
    delta = generation_load_delta("total_generation_mwh", "total_load_mwh")
    return joined.select(
        *GENERATION_HOURLY_COLUMNS,
        "total_load_mwh",
        renewable_share("renewable_mwh", "total_generation_mwh").alias("renewable_share_pct"),
        delta.alias("generation_load_delta_mwh"),
        *[out for out, _ in WEATHER_AVERAGES],
        grid_status(delta).alias("grid_status"),
    )


def gold_energy_weather(generation_hourly: DataFrame, load_hourly: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Generation left-joined to load and weather on the exact timestamp, plus share, delta and status."""
    joined = generation_hourly.join(load_hourly, "timestamp_utc", "left").join(weather_hourly, "timestamp_utc", "left")
    return _derive(joined)


def gold_inner_join(generation_hourly: DataFrame, load_hourly: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Gold restricted to hours present in all three hourly tables.

    A load row whose total is null still counts as present; such an hour reads Surplus.
    """
    joined = generation_hourly.join(load_hourly, "timestamp_utc", "inner").join(weather_hourly, "timestamp_utc", "inner")
    return _derive(joined)


def referential_check(generation_hourly: DataFrame, load_hourly: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Hours one hourly source has and another lacks: the precondition for the inner join.

    ``missing_from`` is 'load' or 'weather' for generation hours without them,
    and 'generation' for load or weather hours without generation.
    """
    g = generation_hourly.select("timestamp_utc")
    lt = load_hourly.select("timestamp_utc")
    w = weather_hourly.select("timestamp_utc")
    lacking_load = g.join(lt, "timestamp_utc", "left_anti").withColumn("missing_from", F.lit("load"))
    lacking_weather = g.join(w, "timestamp_utc", "left_anti").withColumn("missing_from", F.lit("weather"))
    lacking_generation = (
        lt.unionByName(w).distinct().join(g, "timestamp_utc", "left_anti").withColumn("missing_from", F.lit("generation"))
    )
    return lacking_load.unionByName(lacking_weather).unionByName(lacking_generation)
