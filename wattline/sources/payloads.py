"""Decode landed JSON responses into typed rows, and quarantine the ones that cannot be.

Three landing tables hold raw responses: series index lists, weekly series
chunks and weather forecasts.  Bodies are parsed once into a VARIANT with
``try_parse_json`` (null for broken JSON), and fields are pulled out with
``try_variant_get``, so a bad body never fails a job and every failure has a
named reason.  Exact repeated landing rows share a ``fetch_id`` and are
collapsed before decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import epoch_ms_to_ntz
from wattline.schemas import WEATHER_MEASURES

# Backfill cutoff: 2024-01-01 00:00 UTC in epoch milliseconds.
DEFAULT_CUTOFF_MS = 1704067200000
# A series chunk covers one week of hourly points.
CHUNK_SPAN_MS = 168 * 3600 * 1000


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id; rows sharing a fetch_id are exact copies (replays).

    Few fetches are repeated.  Their ids are found on the id column alone, and only their rows
    are shuffled; all other response bodies stay where they were read.
    """
    repeated = payloads.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("fetch_id")
    single = payloads.join(repeated, "fetch_id", "left_anti")
    copies = payloads.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return single.unionByName(copies).select(*payloads.columns)


def latest_fetches(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """The newest fetch (by fetched_at, then fetch_id) of each key, chosen without reading bodies."""
    newest = payloads.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("x"))
    chosen = payloads.join(newest.select(F.col("x.fetch_id").alias("fetch_id")), "fetch_id", "left_semi")
    return chosen.dropDuplicates(["fetch_id"]).select(*payloads.columns)


def _parsed() -> Column:
    return F.try_parse_json(F.col("body"))


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters and columns read but never compute again.

    Spark moves filters below a plain column and then computes it in each of them; below an
    explode it moves none.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _numeric(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _valid_point(p: Column) -> Column:
    """A point is a two-element array of a number and a number or null."""
    pair = F.try_variant_get(p, "$", "array<variant>")
    value_kind = F.schema_of_variant(F.try_variant_get(p, "$[1]", "variant"))
    return (
        (F.coalesce(F.size(pair), F.lit(0)) == 2)
        & _numeric(F.try_variant_get(p, "$[0]", "variant"))
        & (_numeric(F.try_variant_get(p, "$[1]", "variant")) | (value_kind == F.lit("VOID")))
    )


# --- index responses ---------------------------------------------------------

def with_index_list(index_payloads: DataFrame) -> DataFrame:
    """Adds ``parsed_ok`` and ``chunk_list`` (array<bigint> or null when absent)."""
    return index_payloads.withColumn("v", _parsed()).select(
        "*",
        F.col("v").isNotNull().alias("parsed_ok"),
        F.try_variant_get("v", "$.timestamps", "array<bigint>").alias("chunk_list"),
    ).drop("v")


def usable_index_lists(index_payloads: DataFrame) -> DataFrame:
    """Fetches with status 200 whose body parses and holds a timestamps array."""
    return (
        with_index_list(distinct_fetches(index_payloads.filter(F.col("http_status") == 200)))
        .filter(F.col("chunk_list").isNotNull())
    )


def latest_chunk(index_payloads: DataFrame) -> DataFrame:
    """Per usable index fetch, the chunk an hourly run fetches next: the last element by position.

    An empty list, or one that ends in 0, gives no row.
    """
    last = F.try_element_at(F.col("chunk_list"), F.lit(-1))
    return (
        usable_index_lists(index_payloads)
        .select("fetch_id", "filter_id", "fetched_at", last.alias("latest_chunk_ms"))
        .filter(F.col("latest_chunk_ms").isNotNull() & (F.col("latest_chunk_ms") != 0))
    )


def latest_index_list(index_payloads: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per series, the usable index fetch with the greatest (fetched_at, fetch_id)."""
    usable = usable_index_lists(index_payloads)
    if as_of is not None:
        usable = usable.filter(F.col("fetched_at") <= as_of)
    order = F.struct("fetched_at", "fetch_id")
    return usable.groupBy("filter_id").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "chunk_list"), order).alias("x")
    ).select("filter_id", "x.fetch_id", "x.fetched_at", "x.chunk_list")


def chunks_since(index_payloads: DataFrame, cutoff_ms: int = DEFAULT_CUTOFF_MS) -> DataFrame:
    """Chunks a backfill loads: elements of each series' latest usable list that start at or after the cutoff.

    A chunk that starts before the cutoff is skipped whole even if it covers later hours.
    """
    return (
        latest_index_list(index_payloads)
        .select("filter_id", F.explode(F.array_distinct("chunk_list")).alias("chunk_ms"))
        .filter((F.col("chunk_ms") >= F.lit(cutoff_ms)) & (F.col("chunk_ms") != 0))
    )


def cutoff_straddling_chunks(
    index_payloads: DataFrame, chunk_payloads: DataFrame, cutoff_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Chunks that start before the cutoff yet cover it, with the points a backfill loses.

    ``lost_points`` counts non-null points at or after the cutoff in the chunk's
    latest fetch; null when that fetch is missing, failed or not JSON.
    """
    straddling = (
        latest_index_list(index_payloads)
        .select("filter_id", F.explode(F.array_distinct("chunk_list")).alias("chunk_ms"))
        .filter(
            (F.col("chunk_ms") > 0)
            & (F.col("chunk_ms") < F.lit(cutoff_ms))
            & (F.col("chunk_ms") + F.lit(CHUNK_SPAN_MS) > F.lit(cutoff_ms))
        )
    )
    latest = latest_chunk_fetch(chunk_payloads.join(straddling, ["filter_id", "chunk_ms"], "left_semi"))
    points = F.try_variant_get(F.col("v"), "$.series", "array<variant>")
    counted = latest.withColumn("v", _parsed()).select(
        "filter_id",
        "chunk_ms",
        F.when(
            (F.col("http_status") == 200) & F.col("v").isNotNull(),
            F.coalesce(
                F.size(
                    F.filter(
                        points,
                        lambda p: _valid_point(p)
                        & F.try_variant_get(p, "$[1]", "double").isNotNull()
                        & (F.try_variant_get(p, "$[0]", "bigint") >= F.lit(cutoff_ms)),
                    )
                ),
                F.lit(0),
            ),
        ).cast("long").alias("lost_points"),
    )
    return straddling.join(counted, ["filter_id", "chunk_ms"], "left")


# --- chunk responses ---------------------------------------------------------

def latest_chunk_fetch(chunk_payloads: DataFrame) -> DataFrame:
    """Per (filter_id, chunk_ms), the landing row with the greatest (fetched_at, fetch_id)."""
    return latest_fetches(chunk_payloads, ["filter_id", "chunk_ms"])


def with_chunk_points(chunk_payloads: DataFrame) -> DataFrame:
    """Adds ``parsed_ok``, ``points`` (array<variant> or null) and ``all_points_valid``."""
    return (
        _with_once(_with_once(chunk_payloads, "v", _parsed()), "points", F.try_variant_get("v", "$.series", "array<variant>"))
        .withColumn("parsed_ok", F.col("v").isNotNull())
        .withColumn("all_points_valid", F.forall("points", _valid_point))
        .drop("v")
    )


def explode_points(with_points: DataFrame, keep: list[str]) -> DataFrame:
    """One row per well-formed point with a non-null value; ``ms`` is kept for cutoff tests.

    ``keep`` may name ``pos``, the place of the point in its response.
    """
    return (
        with_points.select(*[c for c in keep if c != "pos"], F.posexplode("points").alias("pos", "p"))
        .filter(_valid_point(F.col("p")))
        .select(
            *keep,
            F.try_variant_get("p", "$[0]", "bigint").alias("ms"),
            F.try_variant_get("p", "$[1]", "double").alias("value_mwh"),
        )
        .filter(F.col("value_mwh").isNotNull())
        .withColumn("timestamp_utc", epoch_ms_to_ntz(F.col("ms")))
    )


def decoded_chunk_points(chunk_payloads: DataFrame, *more: str) -> DataFrame:
    """Points of every usable chunk fetch, with fetch time and epoch ms (internal shape).

    ``more`` names columns to add, such as ``pos``.
    """
    usable = with_chunk_points(distinct_fetches(chunk_payloads.filter(F.col("http_status") == 200))).filter(
        F.col("points").isNotNull()
    )
    return explode_points(
        usable, ["fetch_id", "fetched_at", "filter_id", "region", "resolution", "chunk_ms", *more]
    )


def decode_grid_series(chunk_payloads: DataFrame) -> DataFrame:
    """One typed row per published point of every usable chunk fetch; null values are dropped."""
    return decoded_chunk_points(chunk_payloads).select(
        "fetch_id", "filter_id", "region", "resolution", "chunk_ms", "timestamp_utc", "value_mwh"
    )


def decode_grid_history(
    index_payloads: DataFrame, chunk_payloads: DataFrame, cutoff_ms: int = DEFAULT_CUTOFF_MS
) -> tuple[DataFrame, DataFrame]:
    """Points a backfill loads, and the chunks it rejects.

    Chunks are those of :func:`chunks_since`; each is decoded from its latest
    fetch.  A chunk without a fetch, or whose latest fetch failed, is not JSON
    or lacks a series array, is rejected with that reason.  Points before the
    cutoff are dropped.
    """
    chunks = chunks_since(index_payloads, cutoff_ms)
    latest = with_chunk_points(
        latest_chunk_fetch(chunk_payloads.join(chunks, ["filter_id", "chunk_ms"], "left_semi"))
    )
    located = chunks.join(latest, ["filter_id", "chunk_ms"], "left").withColumn(
        "reason",
        F.when(F.col("fetch_id").isNull(), F.lit("missing"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("parsed_ok"), F.lit("bad_json"))
        .when(F.col("points").isNull(), F.lit("missing_key")),
    )
    rejects = located.filter(F.col("reason").isNotNull()).select("filter_id", "chunk_ms", "reason")
    points = (
        explode_points(located.filter(F.col("reason").isNull()), ["filter_id", "chunk_ms", "region", "resolution"])
        .filter(F.col("ms") >= F.lit(cutoff_ms))
        .select("filter_id", "chunk_ms", "region", "resolution", "timestamp_utc", "value_mwh")
    )
    return points, rejects


# --- weather responses ---------------------------------------------------------

def with_weather_arrays(weather_payloads: DataFrame) -> DataFrame:
    """Adds ``parsed_ok``, the ``time`` array, one array per measure and ``arrays_even``."""
    df = _with_once(weather_payloads, "v", _parsed()).withColumn("parsed_ok", F.col("v").isNotNull())
    arrays = {f"a_{m}": F.try_variant_get("v", f"$.hourly.{m}", "array<double>") for m in WEATHER_MEASURES}
    arrays = {"time": F.try_variant_get("v", "$.hourly.time", "array<string>"), **arrays}
    df = _with_once(df, "_arrays", F.struct(*[values.alias(name) for name, values in arrays.items()]))
    df = df.select("*", "_arrays.*").drop("_arrays")
    even = F.lit(True)
    for m in WEATHER_MEASURES:
        even = even & F.coalesce(F.size(f"a_{m}") == F.size("time"), F.lit(False))
    return df.withColumn("arrays_even", even).drop("v")


def decode_weather_rows(weather_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded weather rows of every usable fetch, and the fetches with uneven or missing arrays."""
    parsed = with_weather_arrays(distinct_fetches(weather_payloads.filter(F.col("http_status") == 200))).filter(
        F.col("time").isNotNull()
    )
    errors = parsed.filter(~F.col("arrays_even")).select(
        "fetch_id", "fetched_at", "location_name", F.lit("uneven_arrays").alias("reason")
    )
    return weather_points(parsed.filter(F.col("arrays_even"))), errors


def weather_points(parsed: DataFrame) -> DataFrame:
    """One row per hour of responses whose arrays were found and are of equal length.

    The arrays are zipped first, so that an hour's row carries its own values and not the whole arrays.
    """
    hours = F.arrays_zip("time", *[f"a_{m}" for m in WEATHER_MEASURES])
    return parsed.select(
        "fetch_id", "fetched_at", "location_name", "latitude", "longitude", F.explode(hours).alias("h")
    ).select(
        "fetch_id",
        "fetched_at",
        "location_name",
        "latitude",
        "longitude",
        F.regexp_replace("h.time", "T", " ").try_cast("timestamp_ntz").alias("timestamp_utc"),
        *[F.col(f"h.a_{m}").alias(m) for m in WEATHER_MEASURES],
    )


def decode_weather(weather_payloads: DataFrame) -> DataFrame:
    return decode_weather_rows(weather_payloads)[0]


# --- quarantine ------------------------------------------------------------------

def _first_reason(tests: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, cond in reversed(tests):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def _known(df: DataFrame, series: DataFrame) -> DataFrame:
    ids = series.select("filter_id").distinct().withColumn("known_series", F.lit(True))
    return df.join(ids, "filter_id", "left").withColumn("known_series", F.coalesce("known_series", F.lit(False)))


def index_reasons(index_payloads: DataFrame, series: DataFrame) -> DataFrame:
    df = _known(with_index_list(distinct_fetches(index_payloads)), series)
    return df.withColumn(
        "reason",
        _first_reason([
            ("http_error", F.col("http_status") != 200),
            ("bad_json", ~F.col("parsed_ok")),
            ("missing_key", F.col("chunk_list").isNull()),
            ("unknown_series", ~F.col("known_series")),
        ]),
    )


def chunk_reasons(chunk_payloads: DataFrame, series: DataFrame) -> DataFrame:
    df = _known(with_chunk_points(distinct_fetches(chunk_payloads)), series)
    return df.withColumn(
        "reason",
        _first_reason([
            ("http_error", F.col("http_status") != 200),
            ("bad_json", ~F.col("parsed_ok")),
            ("missing_key", F.col("points").isNull()),
            ("unknown_series", ~F.col("known_series")),
            ("bad_point", ~F.col("all_points_valid")),
        ]),
    )


def weather_reasons(weather_payloads: DataFrame) -> DataFrame:
    df = with_weather_arrays(distinct_fetches(weather_payloads))
    return df.withColumn(
        "reason",
        _first_reason([
            ("http_error", F.col("http_status") != 200),
            ("bad_json", ~F.col("parsed_ok")),
            ("missing_key", F.col("time").isNull()),
            ("uneven_arrays", ~F.col("arrays_even")),
        ]),
    )


def payload_quarantine(
    index_payloads: DataFrame, chunk_payloads: DataFrame, weather_payloads: DataFrame, series: DataFrame
) -> DataFrame:
    """Every fetch of the three landing tables that cannot be decoded, with the first failing reason."""
    parts = [
        ("grid_index_payloads", index_reasons(index_payloads, series)),
        ("grid_chunk_payloads", chunk_reasons(chunk_payloads, series)),
        ("weather_payloads", weather_reasons(weather_payloads)),
    ]
    out = None
    for source, df in parts:
        rows = df.filter(F.col("reason").isNotNull()).select(
            F.lit(source).alias("source"), "fetch_id", "fetched_at", "reason"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def write_quarantine(
    index_payloads: DataFrame, chunk_payloads: DataFrame, weather_payloads: DataFrame, series: DataFrame, folder: str
) -> DataFrame:
    """Split landed responses: ``folder``/quarantine lists the bad ones, ``folder``/valid/<table> holds the others unchanged."""
    landed = {"grid_index_payloads": index_payloads, "grid_chunk_payloads": chunk_payloads, "weather_payloads": weather_payloads}
    payload_quarantine(index_payloads, chunk_payloads, weather_payloads, series).write.parquet(f"{folder}/quarantine")
    bad = index_payloads.sparkSession.read.parquet(f"{folder}/quarantine")
    for source, rows in landed.items():
        ids = bad.filter(F.col("source") == source).select("fetch_id")
        rows.join(ids, "fetch_id", "left_anti").select(*rows.columns).write.parquet(f"{folder}/valid/{source}")
    return bad



def weather_grid_drift(weather_payloads: DataFrame) -> DataFrame:
    """Per requested place, the grid cells the provider snapped it to and the largest drift in degrees.

    A place whose snapped cell changes between fetches, or drifts far from the
    request, points at a moved or mistyped location.
    """
    cells = (
        distinct_fetches(weather_payloads)
        .filter(F.col("http_status") == 200)
        .withColumn("v", _parsed())
        .select(
            "location_name",
            "latitude",
            "longitude",
            F.try_variant_get("v", "$.latitude", "double").alias("cell_latitude"),
            F.try_variant_get("v", "$.longitude", "double").alias("cell_longitude"),
        )
        .filter(F.col("cell_latitude").isNotNull() & F.col("cell_longitude").isNotNull())
    )
    drift = F.greatest(
        F.abs(F.col("cell_latitude") - F.col("latitude")), F.abs(F.col("cell_longitude") - F.col("longitude"))
    )
    return cells.groupBy("location_name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("cell_latitude", "cell_longitude").alias("distinct_cells"),
        F.max(drift).alias("max_drift_degrees"),
    )
