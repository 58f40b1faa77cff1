"""Data-quality measurements on Bronze and on the landing tables.

Each check is one aggregation (map-side partial aggregation first, so a hot
series or place never lands whole in one task).  Catalogue lookups are plain
joins: Spark broadcasts the catalogue only when its measured size is under
the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import add_hours, is_whole_hour, month_start
from wattline.schemas import WEATHER_MEASURES

GRID_TABLES = ("grid_generation_raw", "grid_load_raw")


def _ts() -> Column:
    return F.col("timestamp_utc")


def measure_table(table: DataFrame, table_name: str, null_column: str) -> DataFrame:
    """Row count and null count of one column, taken in a single scan, as two metric rows."""
    counts = table.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(null_column).isNull()).alias("null_count")
    )
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack(2, 'ROW_COUNT', CAST(NULL AS STRING), row_count, 'NULL_COUNT', '{null_column}', null_count)"
        " AS (metric, column_name, value)",
    )


def dq_measurements(
    generation_raw: DataFrame, load_raw: DataFrame, weather_raw: DataFrame, measured_at: dt.datetime | str
) -> DataFrame:
    """The six scheduled measurements: row and null counts of the three Bronze tables."""
    stamp = measured_at.isoformat(sep=" ") if isinstance(measured_at, dt.datetime) else measured_at
    parts = (
        measure_table(generation_raw, "grid_generation_raw", "value_mwh")
        .unionByName(measure_table(load_raw, "grid_load_raw", "value_mwh"))
        .unionByName(measure_table(weather_raw, "weather_raw", "temperature_2m"))
    )
    return parts.select(
        F.lit(stamp).cast("timestamp_ntz").alias("measured_at"),
        "table_name",
        "metric",
        "column_name",
        F.col("value").cast("long").alias("value"),
    )


def merge_key_duplicates(generation_raw: DataFrame, load_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Intended keys held by more than one Bronze row, and whether those rows disagree.

    Rows disagree when a compared measure has two distinct values, or is null
    in some rows and set in others.
    """

    def disagree(col: str) -> Column:
        n = F.count(F.lit(1))
        return F.coalesce(F.min(col) != F.max(col), F.lit(False)) | ((F.count(col) > 0) & (F.count(col) < n))

    grid = [
        raw.filter(_ts().isNotNull())
        .groupBy("filter_id", "timestamp_utc")
        .agg(F.count(F.lit(1)).alias("row_count"), disagree("value_mwh").alias("values_differ"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(name).alias("source"),
            "filter_id",
            F.lit(None).cast("string").alias("location_name"),
            "timestamp_utc",
            "row_count",
            "values_differ",
        )
        for name, raw in (("grid_generation_raw", generation_raw), ("grid_load_raw", load_raw))
    ]
    any_differs = None
    for m in WEATHER_MEASURES:
        any_differs = disagree(m) if any_differs is None else any_differs | disagree(m)
    weather = (
        weather_raw.filter(_ts().isNotNull())
        .groupBy("location_name", "timestamp_utc")
        .agg(F.count(F.lit(1)).alias("row_count"), any_differs.alias("values_differ"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit("weather_raw").alias("source"),
            F.lit(None).cast("long").alias("filter_id"),
            "location_name",
            "timestamp_utc",
            "row_count",
            "values_differ",
        )
    )
    return grid[0].unionByName(grid[1]).unionByName(weather)


def series_completeness(generation_raw: DataFrame, load_raw: DataFrame) -> DataFrame:
    """Per grid series and month: expected, present, missing, null, negative and duplicated hours.

    Expected hours are the month's whole hours within the series' first and
    last whole hour; they are counted arithmetically, never enumerated.
    """
    tagged = generation_raw.withColumn("source", F.lit("grid_generation_raw")).unionByName(
        load_raw.withColumn("source", F.lit("grid_load_raw"))
    )
    per_ts = (
        tagged.filter(_ts().isNotNull())
        .groupBy("source", "filter_id", "timestamp_utc")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("value_mwh").alias("set_values"),
            F.count_if(F.col("value_mwh").isNull()).alias("nulls"),
            F.count_if(F.col("value_mwh") < 0).alias("negatives"),
        )
        .withColumn("whole", is_whole_hour("timestamp_utc"))
    )
    bounds = (
        per_ts.filter("whole")
        .groupBy("source", "filter_id")
        .agg(F.min("timestamp_utc").alias("first"), F.max("timestamp_utc").alias("last"))
    )
    monthly = per_ts.groupBy("source", "filter_id", month_start("timestamp_utc").alias("month")).agg(
        F.count_if(F.col("whole") & (F.col("set_values") > 0)).alias("present_hours"),
        F.sum("nulls").alias("null_values"),
        F.sum("negatives").alias("negative_values"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    )
    lo = F.greatest(F.col("month"), F.col("first"))
    hi = F.least(add_months_minus_hour(F.col("month")), F.col("last"))
    # A series without any whole hour has no span, so nothing is expected of it.
    expected = F.when(F.col("first").isNotNull() & (hi >= lo), F.timestamp_diff("HOUR", lo, hi) + 1).otherwise(F.lit(0))
    return monthly.join(bounds, ["source", "filter_id"], "left").select(
        "source",
        "filter_id",
        "month",
        F.coalesce(expected, F.lit(0)).cast("long").alias("expected_hours"),
        F.col("present_hours").cast("long"),
        (F.coalesce(expected, F.lit(0)) - F.col("present_hours")).cast("long").alias("missing_hours"),
        F.col("null_values").cast("long"),
        F.col("negative_values").cast("long"),
        F.col("duplicate_keys").cast("long"),
    )


def add_months_minus_hour(month: Column) -> Column:
    """The last whole hour of the month that starts at ``month``."""
    return add_hours(F.add_months(month.cast("date"), 1).cast("timestamp_ntz"), -1)


def weather_completeness(weather_raw: DataFrame) -> DataFrame:
    """Per place name and month: rows, distinct hours, unusable readings and stored forecasts."""
    return (
        weather_raw.filter(_ts().isNotNull())
        .groupBy("location_name", month_start("timestamp_utc").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("timestamp_utc").alias("distinct_hours"),
            F.count_if(F.col("temperature_2m").isNull()).alias("null_temperature"),
            F.count_if(F.col("wind_speed_10m").isNull() | (F.col("wind_speed_10m") < 0)).alias("bad_wind"),
            F.count_if(F.col("timestamp_utc") > F.col("ingested_at")).alias("forecast_rows"),
        )
    )


def approx_distinct_keys(
    generation_raw: DataFrame, load_raw: DataFrame, weather_raw: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Exact row counts with HyperLogLog estimates of distinct keys and subjects per Bronze table."""

    def one(df: DataFrame, name: str, subject: str) -> DataFrame:
        key = F.when(_ts().isNotNull(), F.struct("timestamp_utc", subject))
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct(key, rsd).alias("distinct_keys"),
            F.approx_count_distinct(subject, rsd).alias("distinct_subjects"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "distinct_subjects")

    return (
        one(generation_raw, "grid_generation_raw", "filter_id")
        .unionByName(one(load_raw, "grid_load_raw", "filter_id"))
        .unionByName(one(weather_raw, "weather_raw", "location_name"))
    )


def orphan_series(series: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Series ids used in a table but absent from the catalogue, with the table's row count for each."""
    known = series.select("filter_id").distinct()
    out = None
    for name, df in tables.items():
        counts = (
            df.groupBy("filter_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .join(known, "filter_id", "left_anti")
            .select(F.lit(name).alias("source"), "filter_id", "row_count")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def location_name_collisions(locations: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Place names shared by different coordinates, which collide on the weather merge key."""
    places = (
        locations.groupBy("location_name")
        .agg(F.count_distinct("latitude", "longitude").alias("places"))
        .filter(F.col("places") >= 2)
    )
    stored = weather_raw.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        F.count_distinct("latitude", "longitude").alias("coordinate_pairs_in_bronze"),
    )
    return places.join(stored, "location_name", "left").select(
        "location_name",
        "places",
        F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"),
        F.coalesce("coordinate_pairs_in_bronze", F.lit(0)).alias("coordinate_pairs_in_bronze"),
    )


def series_freshness(
    series: DataFrame, generation_raw: DataFrame, load_raw: DataFrame, as_of: Column
) -> DataFrame:
    """How many whole hours each catalogued series' latest loaded value lags behind ``as_of``."""
    loaded = (
        generation_raw.withColumn("category", F.lit("Generation"))
        .unionByName(load_raw.withColumn("category", F.lit("Load")))
        .filter(F.col("value_mwh").isNotNull() & _ts().isNotNull() & (_ts() <= as_of))
        .groupBy("filter_id", "category")
        .agg(F.max("timestamp_utc").alias("latest_loaded"))
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("latest_loaded"), as_of)
    return series.select("filter_id", "category").join(loaded, ["filter_id", "category"], "left").select(
        "filter_id",
        "category",
        "latest_loaded",
        F.floor(lag_us / F.lit(3_600_000_000)).cast("long").alias("lag_hours"),
    )


def approx_value_quantiles(generation_clean: DataFrame, load_clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of values per kind and exact source name."""
    rows = generation_clean.select(F.lit("generation").alias("kind"), "filter_name", "value_mwh").unionByName(
        load_clean.select(F.lit("load").alias("kind"), "filter_name", "value_mwh")
    )
    q = F.percentile_approx("value_mwh", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("kind", "filter_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "kind", "filter_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
