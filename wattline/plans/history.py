"""Audits over the history of landed responses: revisions, late publication, forecast error,
fetch reliability and chunks worth fetching again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import epoch_hours, is_whole_hour
from wattline.sources import payloads as P

HOUR_US = 3_600_000_000


def late_points(chunk_payloads: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Per series: distinct points, points first published more than a week after their hour,
    and the longest delay in whole hours."""
    first_seen = (
        P.decoded_chunk_points(chunk_payloads)
        .groupBy("filter_id", "timestamp_utc")
        .agg(F.min("fetched_at").alias("first_seen"))
        .withColumn("delay_us", F.timestamp_diff("MICROSECOND", F.col("timestamp_utc"), F.col("first_seen")))
    )
    return first_seen.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("delay_us") > F.lit(late_after_hours * HOUR_US)).alias("late_points"),
        F.max(F.floor(F.col("delay_us") / F.lit(HOUR_US))).cast("long").alias("max_delay_hours"),
    )


def series_revision_audit(chunk_payloads: DataFrame) -> DataFrame:
    """Points whose published value changed between fetches, with first and last value and time."""
    seen = F.struct("fetched_at", "fetch_id", "value_mwh")
    # A fetch publishes one value per point, so the fetches of a point are those of its values.
    values = (
        P.decoded_chunk_points(chunk_payloads)
        .groupBy("filter_id", "timestamp_utc", "value_mwh")
        .agg(F.count(F.lit(1)).alias("fetches"), F.min(seen).alias("first"), F.max(seen).alias("last"))
    )
    return (
        values.groupBy("filter_id", "timestamp_utc")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(F.col("distinct_values") >= 2)
        .select(
            "filter_id",
            "timestamp_utc",
            "fetches",
            "distinct_values",
            F.col("first.value_mwh").alias("first_value"),
            F.col("first.fetched_at").alias("first_seen"),
            F.col("last.value_mwh").alias("last_value"),
            F.col("last.fetched_at").alias("last_seen"),
        )
    )


def weather_forecast_error(weather_payloads: DataFrame) -> DataFrame:
    """Mean absolute error of stored forecasts by lead day, against the latest observed value.

    The observed value of an hour is the row from its latest fetch, when that
    fetch came at or after the hour.  Every other fetch made before the hour
    is a forecast for it, with lead day ceil((hour - fetched_at) / 24 h).
    """
    rows = P.decode_weather(weather_payloads).filter(F.col("timestamp_utc").isNotNull())
    reference = (
        rows.groupBy("location_name", "timestamp_utc")
        .agg(
            F.max_by(
                F.struct("fetch_id", "fetched_at", "temperature_2m", "wind_speed_10m"),
                F.struct("fetched_at", "fetch_id"),
            ).alias("ref")
        )
        .filter(F.col("ref.fetched_at") >= F.col("timestamp_utc"))
        .select(
            "location_name",
            "timestamp_utc",
            F.col("ref.fetch_id").alias("ref_fetch_id"),
            F.col("ref.temperature_2m").alias("ref_temperature"),
            F.col("ref.wind_speed_10m").alias("ref_wind"),
        )
    )
    forecasts = rows.filter(F.col("fetched_at") < F.col("timestamp_utc"))
    pairs = (
        forecasts.join(reference, ["location_name", "timestamp_utc"])
        .filter(
            (F.col("fetch_id") != F.col("ref_fetch_id"))
            & F.col("temperature_2m").isNotNull()
            & F.col("ref_temperature").isNotNull()
        )
        .withColumn(
            "lead_day",
            F.ceil(
                F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("timestamp_utc")) / F.lit(24 * HOUR_US)
            ).cast("int"),
        )
    )
    wind_err = F.when(
        F.col("wind_speed_10m").isNotNull() & F.col("ref_wind").isNotNull(),
        F.abs(F.col("wind_speed_10m") - F.col("ref_wind")),
    )
    return pairs.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("temperature_2m") - F.col("ref_temperature"))).alias("mae_temperature"),
        F.avg(wind_err).alias("mae_wind_speed"),
    )


def fetch_reliability(
    index_payloads: DataFrame, chunk_payloads: DataFrame, weather_payloads: DataFrame, series: DataFrame
) -> DataFrame:
    """Per landing table and subject: fetches, failures, malformed bodies, retries and replays."""

    def per_fetch(landed: DataFrame, reasons: DataFrame, subject: list[str], retried) -> DataFrame:
        copies = landed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies"))
        return reasons.join(copies, "fetch_id").select(
            *subject,
            "fetch_id",
            "copies",
            (F.col("http_status") != 200).alias("failed"),
            ((F.col("http_status") == 200) & F.col("reason").isNotNull() & (F.col("reason") != "unknown_series")).alias(
                "malformed"
            ),
            retried.alias("retried"),
        )

    def summarize(df: DataFrame, source: str, filter_id, location_name) -> DataFrame:
        keys = [k for k in ("filter_id", "location_name") if k in df.columns]
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("failed").alias("failed"),
            F.count_if("malformed").alias("malformed"),
            F.count_if("retried").alias("retried"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        ).select(
            F.lit(source).alias("source"),
            filter_id,
            location_name,
            "fetches",
            "failed",
            "malformed",
            "retried",
            F.col("repeated_rows").cast("long"),
        )

    no_name = F.lit(None).cast("string").alias("location_name")
    no_id = F.lit(None).cast("long").alias("filter_id")
    idx = per_fetch(index_payloads, P.index_reasons(index_payloads, series), ["filter_id"], F.lit(False))
    chk = per_fetch(chunk_payloads, P.chunk_reasons(chunk_payloads, series), ["filter_id"], F.lit(False))
    wth = per_fetch(
        weather_payloads, P.weather_reasons(weather_payloads), ["location_name"], F.col("attempts") > 1
    )
    return (
        summarize(idx, "grid_index_payloads", F.col("filter_id"), no_name)
        .unionByName(summarize(chk, "grid_chunk_payloads", F.col("filter_id"), no_name))
        .unionByName(summarize(wth, "weather_payloads", no_id, F.col("location_name")))
    )


def refetch_plan(
    series: DataFrame, index_payloads: DataFrame, generation_raw: DataFrame, load_raw: DataFrame
) -> DataFrame:
    """Chunks to fetch again because hours are missing inside a series' loaded history.

    A missing hour is a whole hour between the series' first and last whole
    hour with no row carrying a value.  Per chunk, missing = expected hours in
    the chunk's span within [first, last] minus hours present there; both are
    counted, never enumerated.  Points meet chunks through a week bucket (each
    chunk is offered to the bucket it starts in and the next), so every point
    is compared with at most two chunks.
    """
    routed = (
        generation_raw.withColumn("category", F.lit("Generation"))
        .unionByName(load_raw.withColumn("category", F.lit("Load")))
        .join(series.select("filter_id", "category"), ["filter_id", "category"], "left_semi")
        .filter(F.col("timestamp_utc").isNotNull() & is_whole_hour("timestamp_utc"))
    )
    per_hour = routed.groupBy("filter_id", "timestamp_utc").agg(F.count("value_mwh").alias("set_values"))
    bounds = per_hour.groupBy("filter_id").agg(
        epoch_hours(F.min("timestamp_utc")).alias("first_h"), epoch_hours(F.max("timestamp_utc")).alias("last_h")
    )
    present = per_hour.filter(F.col("set_values") > 0).select(
        "filter_id", epoch_hours("timestamp_utc").alias("h")
    ).withColumn("bucket", F.floor(F.col("h") / F.lit(168)))
    chunks = (
        P.latest_index_list(index_payloads)
        .join(series.select("filter_id").distinct(), "filter_id", "left_semi")
        .select("filter_id", F.explode(F.array_distinct("chunk_list")).alias("chunk_ms"))
        .filter(F.col("chunk_ms") > 0)
        .withColumn("start_h", F.ceil(F.col("chunk_ms") / F.lit(3_600_000)))
        .withColumn("end_h", F.floor((F.col("chunk_ms") + F.lit(P.CHUNK_SPAN_MS - 1)) / F.lit(3_600_000)))
        .join(bounds, "filter_id")
        .withColumn("lo", F.greatest("start_h", "first_h"))
        .withColumn("hi", F.least("end_h", "last_h"))
        .filter(F.col("hi") >= F.col("lo"))
    )
    offered = chunks.select(
        "filter_id", "chunk_ms", "lo", "hi", F.explode(F.array(F.floor(F.col("start_h") / 168), F.floor(F.col("start_h") / 168) + 1)).alias("bucket")
    )
    hits = (
        offered.join(present, ["filter_id", "bucket"])
        .filter((F.col("h") >= F.col("lo")) & (F.col("h") <= F.col("hi")))
        .groupBy("filter_id", "chunk_ms")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    return (
        chunks.join(hits, ["filter_id", "chunk_ms"], "left")
        .select(
            "filter_id",
            "chunk_ms",
            ((F.col("hi") - F.col("lo") + 1) - F.coalesce(F.col("present"), F.lit(0))).cast("long").alias("missing_hours"),
        )
        .filter(F.col("missing_hours") > 0)
    )


def forecast_revision_audit(weather_payloads: DataFrame) -> DataFrame:
    """Per place and hour, how often the stored temperature forecast changed before the hour arrived.

    Forecast rows are decoded rows fetched before their hour.  Successive
    forecasts of one (place, hour), in fetch order, are compared; places that share a
    name are told apart by their coordinates.  A change
    between a value and null counts.  The window is partitioned by place and
    hour, so it holds only the fetches that covered that hour.
    """
    from pyspark.sql import Window

    rows = P.decode_weather(weather_payloads).filter(
        F.col("timestamp_utc").isNotNull() & (F.col("fetched_at") < F.col("timestamp_utc"))
    )
    place = ["location_name", "latitude", "longitude"]
    w = Window.partitionBy(*place, "timestamp_utc").orderBy("fetched_at", "fetch_id")
    stepped = rows.withColumn("previous", F.lag("temperature_2m").over(w)).withColumn(
        "position", F.row_number().over(w)
    )
    changed = (F.col("position") > 1) & ~F.col("temperature_2m").eqNullSafe(F.col("previous"))
    return stepped.groupBy(*place, "timestamp_utc").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(changed).alias("changes"),
        F.min_by("temperature_2m", F.struct("fetched_at", "fetch_id")).alias("first_temperature"),
        F.max_by("temperature_2m", F.struct("fetched_at", "fetch_id")).alias("last_temperature"),
        F.max(F.abs(F.col("temperature_2m") - F.col("previous"))).alias("max_step"),
    )
