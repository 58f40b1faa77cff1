"""Pure builders of the Silver and Gold layers from Bronze DataFrames.

These return lazy DataFrames; nothing is stored.  Catalyst fuses the cleaning
filters into the Parquet scans (pushed filters, pruned columns) and each
hourly aggregate costs one shuffle on ``timestamp_utc``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattline.operators.clean import clean_generation, clean_load, clean_weather
from wattline.operators.gold import gold_energy_weather
from wattline.operators.hourly import generation_hourly, load_hourly, weather_hourly_avg


@dataclass(frozen=True)
class Silver:
    generation_clean: DataFrame
    load_clean: DataFrame
    weather_clean: DataFrame
    generation_hourly: DataFrame
    load_hourly: DataFrame
    weather_hourly_avg: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {
            "grid_generation_clean": self.generation_clean,
            "grid_load_clean": self.load_clean,
            "weather_clean": self.weather_clean,
            "generation_hourly": self.generation_hourly,
            "load_hourly": self.load_hourly,
            "weather_hourly_avg": self.weather_hourly_avg,
        }


def build_silver(generation_raw: DataFrame, load_raw: DataFrame, weather_raw: DataFrame) -> Silver:
    g = clean_generation(generation_raw)
    ld = clean_load(load_raw)
    w = clean_weather(weather_raw)
    return Silver(g, ld, w, generation_hourly(g), load_hourly(ld), weather_hourly_avg(w))


def build_gold(silver: Silver) -> DataFrame:
    return gold_energy_weather(silver.generation_hourly, silver.load_hourly, silver.weather_hourly_avg)


def gold_from_bronze(generation_raw: DataFrame, load_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """The hourly energy-weather table computed straight from the three Bronze tables."""
    return build_gold(build_silver(generation_raw, load_raw, weather_raw))
