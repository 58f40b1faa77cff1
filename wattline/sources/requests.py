"""Planning the requests of an ingest run, and fetching them with per-kind retry policies.

Fetching is the one step that needs Python on the executors: requests are
spread over ``concurrency`` partitions (which bounds parallel connections to
the providers) and each partition runs its requests through ``mapInPandas``
with the policy of their kind.  The transport is injected, so runs can replay
landed responses offline or talk to the real feeds.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.schemas import WEATHER_MEASURES
from wattline.sources import payloads as P

# Weather request parameters: UTC times, two past days and one forecast day.
WEATHER_PAST_DAYS = 2
WEATHER_FORECAST_DAYS = 1

REQUEST_COLUMNS = "kind string, filter_id bigint, chunk_ms bigint, location_name string, request string"


def _plain(x: Column) -> Column:
    """Shortest plain decimal text of a coordinate: 52.5 (not 52.50), 10 (not 10.0)."""
    return F.regexp_replace(x.cast("decimal(20,10)").cast("string"), r"\.?0+$", "")


def weather_request(latitude: str, longitude: str) -> Column:
    """The forecast request for a place: its coordinates and the six hourly measures, in UTC."""
    return F.concat(
        F.lit("latitude="), _plain(F.col(latitude)),
        F.lit("&longitude="), _plain(F.col(longitude)),
        F.lit("&hourly=" + ",".join(WEATHER_MEASURES)),
        F.lit(f"&timezone=UTC&past_days={WEATHER_PAST_DAYS}&forecast_days={WEATHER_FORECAST_DAYS}"),
    )


def index_requests(series: DataFrame) -> DataFrame:
    """One request per series for the list of its chunks."""
    return series.select(
        F.lit("index").alias("kind"),
        "filter_id",
        F.lit(None).cast("long").alias("chunk_ms"),
        F.lit(None).cast("string").alias("location_name"),
        F.concat_ws("/", F.col("filter_id").cast("string"), F.col("region"), F.lit("index_hour.json")).alias("request"),
    )


def newest_chunks(index_payloads: DataFrame) -> DataFrame:
    """(filter_id, chunk_ms): the last chunk that each series' latest usable index names."""
    return P.latest_index_list(index_payloads).select(
        "filter_id", F.try_element_at(F.col("chunk_list"), F.lit(-1)).alias("chunk_ms")
    ).filter(F.col("chunk_ms").isNotNull() & (F.col("chunk_ms") != 0))


def chunk_requests(series: DataFrame, chunks: DataFrame) -> DataFrame:
    """One request per chunk of ``chunks`` (filter_id, chunk_ms) whose series is known."""
    fid = F.col("filter_id").cast("string")
    return series.join(chunks, "filter_id").select(
        F.lit("chunk").alias("kind"),
        "filter_id",
        "chunk_ms",
        F.lit(None).cast("string").alias("location_name"),
        F.concat(
            fid, F.lit("/"), F.col("region"), F.lit("/"), fid, F.lit("_"), F.col("region"), F.lit("_hour_"),
            F.col("chunk_ms").cast("string"), F.lit(".json"),
        ).alias("request"),
    )


def weather_requests(locations: DataFrame, keep_place: bool = False) -> DataFrame:
    """One forecast request per place, with its coordinates in columns of their own if asked for."""
    return locations.select(
        F.lit("weather").alias("kind"),
        F.lit(None).cast("long").alias("filter_id"),
        F.lit(None).cast("long").alias("chunk_ms"),
        "location_name",
        weather_request("latitude", "longitude").alias("request"),
        *(["latitude", "longitude"] if keep_place else []),
    )


def request_plan(series: DataFrame, index_payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Index requests per series, newest-chunk requests per series with a usable index, weather per place."""
    chunks = chunk_requests(series, newest_chunks(index_payloads))
    return index_requests(series).unionByName(chunks).unionByName(weather_requests(locations))


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int
    pause_seconds: float
    on_failure: str  # "abort" fails the run, "skip" drops the request
    spacing_seconds: float = 0.0  # rest after each request, whatever its outcome


# Grid index and chunk requests are tried once and a failure aborts the run;
# weather requests get three attempts five seconds apart and a failure skips the place.
# Connections rest half a second after each grid request.
DEFAULT_POLICIES = {
    "index": RetryPolicy(1, 0.0, "abort", spacing_seconds=0.5),
    "chunk": RetryPolicy(1, 0.0, "abort", spacing_seconds=0.5),
    "weather": RetryPolicy(3, 5.0, "skip"),
}
# A history load asks for many chunks and goes on without those that fail.
HISTORY_POLICIES = {**DEFAULT_POLICIES, "chunk": RetryPolicy(1, 0.0, "skip", spacing_seconds=0.3)}

RESPONSE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("filter_id", T.LongType()),
    T.StructField("chunk_ms", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
])


class FetchAborted(RuntimeError):
    """A request whose policy is 'abort' failed."""


Transport = Callable[[dict], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Answers grid requests from below ``grid_base`` and weather requests from ``weather_base``."""

    grid_base: str
    weather_base: str
    timeout_seconds: float = 30.0
    user_agent: str = "wattline"
    opener: Callable = urllib.request.urlopen

    def __call__(self, row: dict) -> tuple[int, str | None]:
        address = f"{self.weather_base}?{row['request']}" if row["kind"] == "weather" else f"{self.grid_base}/{row['request']}"
        request = urllib.request.Request(address, headers={"User-Agent": self.user_agent})
        try:
            with self.opener(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, None


def fetch_with_retry(
    requests: DataFrame,
    transport: Transport,
    concurrency: int = 4,
    policies: dict[str, RetryPolicy] | None = None,
    sleep: Callable[[float], None] = time.sleep,
    raise_on_abort: bool = True,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Landed responses for a request table.

    ``transport(row)`` gets the request row as a dict and returns
    ``(http_status, body)``; an exception counts as a failed attempt.  The
    outcome is 'landed', 'skipped' or 'aborted'.  With ``raise_on_abort`` an
    aborting failure fails the Spark job (and so the run).  ``carried`` names
    further request columns to return.
    """
    policies = policies or DEFAULT_POLICIES
    schema = T.StructType([*RESPONSE_SCHEMA.fields, *(requests.schema[c] for c in carried)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                policy = policies[row["kind"]]
                status, body, error, attempts = None, None, None, 0
                for attempt in range(1, policy.attempts + 1):
                    attempts = attempt
                    try:
                        status, body = transport(row)
                        error = None if status == 200 else f"http {status}"
                    except Exception as exc:
                        status, body, error = None, None, repr(exc)
                    if error is None:
                        break
                    if attempt < policy.attempts:
                        sleep(policy.pause_seconds)
                if policy.spacing_seconds:
                    sleep(policy.spacing_seconds)
                if error is None:
                    outcome = "landed"
                elif policy.on_failure == "abort":
                    outcome = "aborted"
                    if raise_on_abort:
                        raise FetchAborted(f"{row['kind']} request {row['request']} failed: {error}")
                else:
                    outcome = "skipped"
                out.append({
                    **{k: row.get(k) for k in ("kind", "filter_id", "chunk_ms", "location_name", "request", *carried)},
                    "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    "http_status": status,
                    "body": body,
                    "attempts": attempts,
                    "outcome": outcome,
                    "error": error,
                })
            yield pd.DataFrame(out, columns=schema.fieldNames())

    # Ship this module's code with the task, so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spread = requests.repartition(concurrency)
    return spread.mapInPandas(run, schema)


def landed_replay_requests(requests: DataFrame, index: DataFrame, chunks: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach to each request the latest landed response for it, for offline re-runs.

    The replay transport then answers each request from ``landed_status`` and
    ``landed_body``; a request with nothing landed answers 404.
    """
    def latest(df: DataFrame, keys: list[str]) -> DataFrame:
        answer = [F.col("http_status").alias("landed_status"), F.col("body").alias("landed_body")]
        return P.latest_fetches(df, keys).select(*keys, *answer)

    idx = requests.filter(F.col("kind") == "index").join(latest(index, ["filter_id"]), "filter_id", "left")
    chk = requests.filter(F.col("kind") == "chunk").join(
        latest(chunks, ["filter_id", "chunk_ms"]), ["filter_id", "chunk_ms"], "left"
    )
    wth = requests.filter(F.col("kind") == "weather")
    if {"latitude", "longitude"} <= set(requests.columns):
        place = ["location_name", "latitude", "longitude"]
        wth = wth.join(latest(weather, place), place, "left")
    else:
        landed_weather = weather.withColumn("request", weather_request("latitude", "longitude"))
        wth = wth.join(latest(landed_weather, ["location_name", "request"]), ["location_name", "request"], "left")
    return idx.unionByName(chk).unionByName(wth)


def replay_transport(row: dict) -> tuple[int, str | None]:
    """Answer a request from the landed response attached by :func:`landed_replay_requests`."""
    status = row.get("landed_status")
    if status is None or pd.isna(status):
        return 404, None
    body = row.get("landed_body")
    return int(status), (None if body is None or (isinstance(body, float) and pd.isna(body)) else body)
