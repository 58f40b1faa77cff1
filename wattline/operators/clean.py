"""Silver cleaning rules: row filters on the Bronze tables.

The rules only filter; they never deduplicate or repair.  Repeated keys and
repeated rows pass through, so the hourly sums see every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import energy_class


def _ts():
    return F.col("timestamp_utc")


def _value():
    return F.col("value_mwh")


def clean_generation(raw: DataFrame) -> DataFrame:
    """Generation rows with a time and a value >= 0 (zero stays), labelled by energy class."""
    return raw.filter(_ts().isNotNull() & (_value() >= 0)).withColumn("energy_class", energy_class(F.col("filter_name")))


def clean_load(raw: DataFrame) -> DataFrame:
    """Load rows with a time and a value > 0; zero, negative and null values go."""
    return raw.filter(_ts().isNotNull() & (_value() > 0))


def clean_weather(raw: DataFrame) -> DataFrame:
    """Weather rows with a time, a temperature and a wind speed >= 0.

    The filter is by row: a null temperature removes that row's other readings too.
    """
    return raw.filter(_ts().isNotNull() & F.col("temperature_2m").isNotNull() & (F.col("wind_speed_10m") >= 0))


def drop_rules(table_name: str):
    """Drop reasons of one table, in the order they are tested; the first that holds names the drop."""
    return _drop_rules()[table_name]


def _drop_rules():
    return {
    "grid_generation_raw": (
        ("null_timestamp", _ts().isNull()),
        ("null_value", _value().isNull()),
        ("negative_value", _value() < 0),
    ),
    "grid_load_raw": (
        ("null_timestamp", _ts().isNull()),
        ("null_value", _value().isNull()),
        ("non_positive_value", _value() <= 0),
    ),
    "weather_raw": (
        ("null_timestamp", _ts().isNull()),
        ("null_temperature", F.col("temperature_2m").isNull()),
        ("bad_wind", F.col("wind_speed_10m").isNull() | (F.col("wind_speed_10m") < 0)),
    ),
    }


def drop_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows removed by each cleaning rule of one table, in one scan; every reason appears."""
    rules = drop_rules(table_name)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    counts = raw.agg(*[F.count_if(reason == F.lit(name)).alias(name) for name, _ in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(rules)}, {stack}) AS (reason, row_count)"
    )


def silver_drop_report(generation: DataFrame, load: DataFrame, weather: DataFrame) -> DataFrame:
    """Nine rows: per Bronze table and cleaning reason, how many rows the rule removes."""
    return (
        drop_counts(generation, "grid_generation_raw")
        .unionByName(drop_counts(load, "grid_load_raw"))
        .unionByName(drop_counts(weather, "weather_raw"))
    )
