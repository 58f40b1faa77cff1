"""Where stored rows come from: each Bronze row and the landed fetch behind it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.schemas import WEATHER_MEASURES
from wattline.sources import payloads as P


def trace_to_fetches(rows: DataFrame, points: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """(source, record_id, fetch_id, fetched_at, agrees, newer_fetches) of every row.

    ``rows`` has source, record_id, ingested_at, the keys and the values; ``points`` has fetch_id,
    fetched_at, the keys and the values.  A row's origin is the latest point of its key
    fetched at or before its ingested_at.  ``agrees`` tells whether the row holds the values of the origin,
    or one of them where a fetch gives a key several times; newer_fetches counts later fetches.

    Rows and points of a key are sorted into one time line, and each row looks at the point before it.  So a
    key with very many fetches costs one pass over them, not one copy of the row for each.
    Rows with a null key have no points and skip the sort.
    """
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    known = points.filter(present).groupBy(*keys, "fetch_id", "fetched_at").agg(F.collect_set(F.struct(*values)).alias("given"))
    fetches = known.select(*keys, F.col("fetched_at").alias("at"), F.struct("fetch_id", "fetched_at", "given").alias("fetch"))
    stored = rows.filter(present).select(*keys, F.col("ingested_at").alias("at"), F.struct("source", "record_id", *values).alias("row"))
    line = fetches.unionByName(stored, allowMissingColumns=True)
    # Of equal times, fetches come before rows, since a row can be written the moment it is fetched.
    order = Window.partitionBy(*keys).orderBy("at", F.col("row").isNotNull(), "fetch.fetch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = line.select(
        "row",
        F.last("fetch", ignorenulls=True).over(order).alias("origin"),
        (F.count("fetch").over(Window.partitionBy(*keys)) - F.count("fetch").over(order)).alias("newer_fetches"),
    ).filter(F.col("row").isNotNull())

    def equal(given: Column) -> Column:
        same = F.lit(True)
        for value in values:
            same = same & given[value].eqNullSafe(F.col(f"row.{value}"))
        return same

    found = traced.select("row.source", "row.record_id", "origin.fetch_id", "origin.fetched_at", F.exists("origin.given", equal).alias("agrees"), "newer_fetches")
    apart = rows.filter(~present).select("source", "record_id").withColumn("newer_fetches", F.lit(0).cast("long"))
    return found.unionByName(apart, allowMissingColumns=True)


def trace_bronze_to_fetch(generation: DataFrame, load: DataFrame, weather: DataFrame, chunks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Trace all rows of the three Bronze tables to the chunk and weather responses behind them."""
    named = {"grid_generation_raw": generation, "grid_load_raw": load, "weather_raw": weather}
    generation, load, weather = (table.withColumn("source", F.lit(name)) for name, table in named.items())
    grid = trace_to_fetches(generation.unionByName(load), P.decoded_chunk_points(chunks), ["filter_id", "timestamp_utc"], ["value_mwh"])
    places = trace_to_fetches(weather, P.decode_weather(forecasts), ["location_name", "timestamp_utc"], WEATHER_MEASURES)
    return grid.unionByName(places)
