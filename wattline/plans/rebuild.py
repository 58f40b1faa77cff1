"""Point-in-time rebuild of all tables from landed responses alone.

Every response that was known at the given instant is folded into final rows in one
aggregation per table, so neither stored Bronze tables nor a stream's ledger are needed.  The
result is what the streams would hold if they had started from empty tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.upsert import GRID_MERGE, WEATHER_MERGE, fold_points, number_inserts
from wattline.plans.bronze import read_bronze, store_table
from wattline.plans.ingest import BRONZE, Landing, stage_conform
from wattline.plans.refresh import full_gold_refresh
from wattline.schemas import TABLE_SCHEMAS
from wattline.session import stored
from wattline.sources import payloads as P

ORDER = ["fetched_at", "fetch_id"]


def latest_fetch_time(landing: Landing) -> dt.datetime | None:
    """When the newest chunk or weather response was fetched."""
    times = landing.chunks.select("fetched_at").unionByName(landing.weather.select("fetched_at"))
    return times.agg(F.max("fetched_at")).first()[0]


def decoded_landing(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Labelled grid points and weather rows of all landed responses, with the fetches they come from."""
    return stage_conform(P.decoded_chunk_points(landing.chunks), landing.series).drop("chunk_ms"), P.decode_weather(landing.weather)


def known_rows(points: DataFrame, weather: DataFrame, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The rows of the three Bronze tables as known at ``as_of``, without record ids and audit times.

    Each key has one row: its latest value known by then, under the region or coordinates of
    its first fetch.
    """
    known = F.lit(True) if as_of is None else F.col("fetched_at") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    tables = {}
    for target, name in BRONZE.items():
        spec, rows = (WEATHER_MERGE, weather) if target == "weather" else (GRID_MERGE, points.filter(F.col("target") == target).drop("target"))
        tables[name] = fold_points(rows.filter(known), spec, ORDER)
    return tables


def bronze_from_landing(landing: Landing, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The three Bronze tables as known at ``as_of``, by default with every landed response.

    The audit time of a row is that of the fetch that set its value.
    """
    specs = {name: WEATHER_MERGE if target == "weather" else GRID_MERGE for target, name in BRONZE.items()}
    start = F.lit(0).cast("long")
    # All tables and their numbering read the decoded rows, so responses are decoded once.
    points, weather = (stored(rows, "decoded") for rows in decoded_landing(landing))
    return {name: number_inserts(rows, specs[name], start, "fetched_at") for name, rows in known_rows(points, weather, as_of).items()}


def gold_from_landing(spark: SparkSession, landing: Landing, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild Bronze, Silver and Gold under ``root``, a new folder, and return the stored Gold table.

    Responses fetched after ``as_of`` change nothing, whenever they land.
    """
    stored = []
    for name, table in bronze_from_landing(landing, as_of).items():
        store_table(table, f"{root}/{name}")
        stored.append(read_bronze(spark, f"{root}/{name}", TABLE_SCHEMAS[name]))
    return full_gold_refresh(spark, *stored, root)
