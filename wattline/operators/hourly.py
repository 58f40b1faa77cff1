"""Hourly Silver aggregates: one row per exact timestamp.

"Hourly" means the stored timestamp as it is; nothing truncates, so a :15
row forms its own hour.  Each aggregate is a single hash aggregation with a
map-side partial step, so a timestamp shared by very many rows (all areas,
all series) is combined before the shuffle and never skews a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import NAMED_SOURCES, TOTAL_LOAD_SERIES

GENERATION_HOURLY_COLUMNS = (
    "timestamp_utc",
    "total_generation_mwh",
    "renewable_mwh",
    "conventional_mwh",
    "wind_onshore_mwh",
    "wind_offshore_mwh",
    "solar_mwh",
    "lignite_mwh",
    "gas_mwh",
)
WEATHER_AVERAGES = (
    ("avg_temperature", "temperature_2m"),
    ("avg_wind_speed", "wind_speed_10m"),
    ("avg_solar_radiation", "shortwave_radiation"),
    ("avg_cloud_cover", "cloud_cover"),
    ("avg_precipitation", "precipitation"),
)


def _generation_sums(value: Column, zero: Column) -> list[Column]:
    renewable = F.col("energy_class") == F.lit("Renewable")
    name = F.col("filter_name")

    def part(cond: Column) -> Column:
        return F.sum(F.when(cond, value).otherwise(zero))

    sums = [
        F.sum(value).alias("total_generation_mwh"),
        part(renewable).alias("renewable_mwh"),
        part(~renewable).alias("conventional_mwh"),
    ]
    sums += [part(name == F.lit(series)).alias(column) for column, series in NAMED_SOURCES]
    return sums


def generation_hourly(clean: DataFrame) -> DataFrame:
    """Per timestamp: total, renewable, conventional and five named sources; absent sources give 0."""
    return clean.groupBy("timestamp_utc").agg(*_generation_sums(F.col("value_mwh"), F.lit(0.0)))


def exact_decimal_generation_hourly(clean: DataFrame) -> DataFrame:
    """generation_hourly in exact decimal(18,4) inputs; sums are decimal(28,4) and order-free."""
    value = F.col("value_mwh").cast(T.DecimalType(18, 4))
    zero = F.lit(0).cast(T.DecimalType(18, 4))
    out = clean.groupBy("timestamp_utc").agg(*_generation_sums(value, zero))
    return out.select(
        "timestamp_utc", *[F.col(c).cast(T.DecimalType(28, 4)).alias(c) for c in GENERATION_HOURLY_COLUMNS[1:]]
    )


def load_hourly(clean: DataFrame) -> DataFrame:
    """Per timestamp: the maximum total-consumption value; null when only other series report."""
    total = F.when(F.col("filter_name") == F.lit(TOTAL_LOAD_SERIES), F.col("value_mwh"))
    return clean.groupBy("timestamp_utc").agg(F.max(total).alias("total_load_mwh"))


def weather_hourly_avg(clean: DataFrame) -> DataFrame:
    """Per timestamp: unweighted means across locations; each mean skips its own nulls."""
    return clean.groupBy("timestamp_utc").agg(*[F.avg(src).alias(out) for out, src in WEATHER_AVERAGES])
