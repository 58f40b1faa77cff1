"""Fetching into the landing tables that the loaders read.

A run asks for the series indexes first and then for the chunks these name, so a newly opened
chunk lands in the same run.  Every response is written to the landing tables before anything
reads it: no later step repeats a request.  Failed responses land too, with their status (0 if
there was no answer), and stop no other request; the loaders decide what a failure means.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.sequence import consecutive_ids
from wattline.schemas import TABLE_SCHEMAS
from wattline.session import new_work_dir
from wattline.sources import payloads as P
from wattline.sources import requests as R
from wattline.sources.tables import read_table

#: Bits of a fetch_id that number the responses of one run; the others hold the run's start in milliseconds.
RUN_BITS = 22
LANDED_COLUMNS = (
    "source string, fetch_id bigint, fetched_at timestamp_ntz, filter_id bigint, region string, resolution string, "
    "chunk_ms bigint, location_name string, latitude double, longitude double, attempts int, http_status int, body string"
)
Attach = Callable[[DataFrame], DataFrame]


def _land(requests: DataFrame, carried: tuple[str, ...], name: str, root: str, transport: R.Transport, attach: Attach | None, fetching: dict) -> DataFrame:
    """Fetch each request once, add the responses to a landing table and return the added rows.

    The rows go to new files in the folder ``root``/<name>, beside whatever the table already has.
    Their ids follow from the start of the run, so the stored ids need not be read.
    """
    spark = requests.sparkSession
    started = int(time.time() * 1000) << RUN_BITS
    path = f"{new_work_dir(spark, 'responses')}/{name}"
    found = R.fetch_with_retry(attach(requests) if attach else requests, transport, raise_on_abort=False, carried=carried, **fetching)
    found.write.parquet(path)
    responses = spark.read.schema(found.schema).parquet(path).withColumn("http_status", F.coalesce("http_status", F.lit(0)))
    order = [F.col("fetched_at"), F.col("request"), *map(F.col, carried)]
    numbered = consecutive_ids(responses, order, F.lit(started), "fetch_id").withColumn("resolution", F.lit("hour"))
    rows = numbered.select(*[f.name for f in TABLE_SCHEMAS[name].fields]).checkpoint()
    rows.write.mode("append").parquet(f"{root}/{name}")
    return rows


def _listed(rows: dict[str, DataFrame]) -> DataFrame:
    """All landed rows in one table, with nulls in columns that their own table lacks."""
    listed = None
    for name, table in rows.items():
        part = table.withColumn("source", F.lit(name))
        listed = part if listed is None else listed.unionByName(part, allowMissingColumns=True)
    columns = [c.strip().split(" ")[0] for c in LANDED_COLUMNS.split(",")]
    return listed.select(*[c for c in columns if c in listed.columns])


def _with_region(requests: DataFrame, series: DataFrame) -> DataFrame:
    return requests.join(series.select("filter_id", "region"), "filter_id")


def land_newest(
    spark: SparkSession,
    root: str,
    transport: R.Transport,
    policies: dict[str, R.RetryPolicy] = R.DEFAULT_POLICIES,
    landing_root: str | None = None,
    attach: Attach | None = None,
    **fetching,
) -> DataFrame:
    """Land what an hourly run needs: all indexes, the weather of all places, and each series' newest chunk.

    ``root`` holds grid_series and weather_locations, and the landing tables unless ``landing_root`` does.
    A series has a chunk request if its index answers with a list that ends in a chunk; that one is
    asked for, not the largest.  The chunks come last, so an hourly run as of the last chunk response sees
    everything.  ``attach`` can add columns to the requests for a transport that needs them; ``fetching`` goes to
    ``fetch_with_retry``.  Returns the landed rows of all three tables, with their table in ``source``.
    """
    fetching = {**fetching, "policies": policies}
    series, places = read_table(spark, root, "grid_series"), read_table(spark, root, "weather_locations")
    land = lambda requests, carried, name: _land(requests, carried, name, landing_root or root, transport, attach, fetching)
    index = land(_with_region(R.index_requests(series), series), ("region",), "grid_index_payloads")
    asked = R.weather_requests(places, keep_place=True)
    weather = land(asked, ("latitude", "longitude"), "weather_payloads")
    chunks = R.chunk_requests(series, R.newest_chunks(index))
    chunks = land(_with_region(chunks, series), ("region",), "grid_chunk_payloads")
    return _listed({"grid_index_payloads": index, "weather_payloads": weather, "grid_chunk_payloads": chunks})


def land_history(
    spark: SparkSession,
    root: str,
    transport: R.Transport,
    cutoff_ms: int = P.DEFAULT_CUTOFF_MS,
    policies: dict[str, R.RetryPolicy] = R.HISTORY_POLICIES,
    landing_root: str | None = None,
    attach: Attach | None = None,
    **fetching,
) -> DataFrame:
    """Land what a historical backfill needs: all indexes, and every listed chunk that starts at or after the cutoff.

    The parameters and the result are those of ``land_newest``.  Chunk requests that failed are also
    added to the list in ``failed_chunks`` beside the landing tables.
    """
    fetching = {**fetching, "policies": policies}
    series = read_table(spark, root, "grid_series")
    land = lambda requests, name: _land(_with_region(requests, series), ("region",), name, landing_root or root, transport, attach, fetching)
    index = land(R.index_requests(series), "grid_index_payloads")
    chunks = land(R.chunk_requests(series, P.chunks_since(index, cutoff_ms)), "grid_chunk_payloads")
    failed = chunks.filter("http_status <> 200").select("filter_id", "chunk_ms", "fetched_at", "http_status")
    failed.write.mode("append").parquet(f"{landing_root or root}/failed_chunks")
    return _listed({"grid_index_payloads": index, "grid_chunk_payloads": chunks})
