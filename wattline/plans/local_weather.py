"""Energy beside the weather that belongs to it: of the same area, or as forecast hours before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import add_hours
from wattline.plans.analyses import area_hourly_balance
from wattline.sources import payloads as P

TS = "timestamp_utc"
PLACE = ["location_name", "latitude", "longitude"]


def energy_by_known_forecast(gold: DataFrame, weather_payloads: DataFrame, lead_hours: int = 6) -> DataFrame:
    """Wind and solar output of each hour, beside the mean forecast known ``lead_hours`` before it.

    Each place gives its latest forecast fetched by then, nulls included; a later fetch never changes a row.
    Hours for which no place has one are left out.
    """
    measures = {"temperature_2m": "forecast_temperature", "wind_speed_10m": "forecast_wind_speed", "shortwave_radiation": "forecast_solar_radiation"}
    in_time = F.col("fetched_at") <= add_hours(TS, -lead_hours)
    latest = F.max_by(F.struct(*measures), F.struct("fetched_at", "fetch_id")).alias("known")
    places = P.decode_weather(weather_payloads).filter(in_time).groupBy(*PLACE, TS).agg(latest)
    means = [F.avg(f"known.{measure}").alias(name) for measure, name in measures.items()]
    forecasts = places.groupBy(TS).agg(F.count("*").alias("places"), *means)
    wind = (F.col("wind_onshore_mwh") + F.col("wind_offshore_mwh")).alias("wind_mwh")
    return gold.select(TS, wind, "solar_mwh").join(forecasts, TS)


def area_energy_weather(generation_clean: DataFrame, load_clean: DataFrame, weather_clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Hourly energy of each grid area beside the mean weather of the places listed for it.

    A place listed for several areas counts in each, one that isn't listed in none.  Missing weather removes no hour.
    """
    total = lambda *names: F.sum(F.when(F.col("filter_name").isin(*names), F.col("value_mwh")).otherwise(0.0))
    sources = generation_clean.groupBy("region", TS).agg(
        total("Wind Onshore", "Wind Offshore").alias("wind_mwh"), total("Photovoltaik").alias("solar_mwh")
    )
    measures = {"temperature_2m": "avg_temperature", "wind_speed_10m": "avg_wind_speed", "shortwave_radiation": "avg_solar_radiation"}
    placed = weather_clean.join(locations.select("region", *PLACE), PLACE)
    weather = placed.groupBy("region", TS).agg(*[F.avg(measure).alias(name) for measure, name in measures.items()])
    balance = area_hourly_balance(generation_clean, load_clean).select("region", TS, "generation_mwh", "load_mwh")
    joined = balance.join(sources, ["region", TS]).join(weather, ["region", TS], "left")
    return joined.select("region", TS, "generation_mwh", "wind_mwh", "solar_mwh", "load_mwh", *measures.values())
