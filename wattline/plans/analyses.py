"""Questions and reports answered from the hourly energy-weather table (Gold).

Gold has one row per generation timestamp, pooled over all areas, so it grows
with the calendar rather than with the number of series.  Even so, nothing
here orders the whole table in one task: windows are partitioned by month or
by week, and cross-partition carries go through per-month summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import (
    GRID_STATUSES,
    add_hours,
    is_whole_hour,
    month_start,
    period_start,
    week_start,
)
from wattline.plans.semantic import generation_load_delta_metric, renewable_share_metric

TS = "timestamp_utc"
HOUR_MICROS = 3_600_000_000
WEEK_HOURS = 168


def _ntz_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def renewable_last_week(gold: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Renewable generation in the last complete Monday-to-Sunday week before ``as_of``.

    ``as_of`` defaults to the latest Gold timestamp (a scalar subquery, so the
    answer never depends on the wall clock).  The week is the half-open range
    [Monday before as_of's week, +7 days).  One row, even when the week is empty.
    """
    anchor = gold.select(F.max("timestamp_utc")).scalar() if as_of is None else _ntz_literal(as_of)
    start = F.date_sub(week_start(anchor).cast("date"), 7).cast("timestamp_ntz")
    end = F.date_add(start.cast("date"), 7).cast("timestamp_ntz")
    in_week = gold.filter((F.col(TS) >= start) & (F.col(TS) < end))
    return in_week.agg(
        F.sum("renewable_mwh").alias("renewable_mwh"), F.count(F.lit(1)).alias("hours")
    ).select(start.alias("week_start"), "renewable_mwh", "hours")


def monthly_renewable_share(gold: DataFrame) -> DataFrame:
    return gold.groupBy(month_start(TS).alias("month")).agg(renewable_share_metric().alias("renewable_share_pct"))


def top_renewable_month(gold: DataFrame, year: int = 2025) -> DataFrame:
    """The month of ``year`` with the highest renewable share; earliest month on a tie."""
    shares = monthly_renewable_share(gold.filter(F.year(TS) == F.lit(year)))
    return (
        shares.filter(F.col("renewable_share_pct").isNotNull())
        .orderBy(F.col("renewable_share_pct").desc(), F.col("month").asc())
        .limit(1)
    )


def avg_wind_by_status(gold: DataFrame, status: str = "Critical") -> DataFrame:
    """Mean wind speed over hours of one status; hours without weather are skipped."""
    rows = gold.filter(F.col("grid_status") == F.lit(status))
    return rows.agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("avg_wind_speed").alias("hours_with_weather"),
        F.avg("avg_wind_speed").alias("avg_wind_speed"),
    ).select(F.lit(status).alias("grid_status"), "hours", "hours_with_weather", "avg_wind_speed")


def grid_status_distribution(gold: DataFrame) -> DataFrame:
    """Hours per grid status; statuses without hours are absent."""
    return gold.groupBy("grid_status").agg(F.count(F.lit(1)).alias("hours"))


def renewable_trend(gold: DataFrame, grain: str = "month") -> DataFrame:
    """Renewable and total generation per day, week, month or year, in time order."""
    return (
        gold.groupBy(period_start(TS, grain).alias("period"))
        .agg(F.sum("renewable_mwh").alias("renewable_mwh"), F.sum("total_generation_mwh").alias("total_generation_mwh"))
        .orderBy("period")
    )


def monthly_coverage(gold: DataFrame) -> DataFrame:
    """Gold rows per calendar month, in month order; off-hour rows count too."""
    return gold.groupBy(month_start(TS).alias("month")).agg(F.count(F.lit(1)).alias("hours")).orderBy("month")


def coverage_gaps(gold: DataFrame) -> DataFrame:
    """Every month from the first to the last with rows, against the calendar's hours.

    The month spine comes from ``sequence`` over the Gold span (one row per
    calendar month), left-joined to per-month counts.
    """
    per_month = gold.groupBy(month_start(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("actual_rows"),
        # Gold holds one row per timestamp, so whole-hour rows are distinct hours.
        F.count_if(is_whole_hour(TS)).alias("whole_hours"),
    )
    spine = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    expected = (F.dayofmonth(F.last_day(F.col("month").cast("date"))) * F.lit(24)).cast("long")
    return spine.join(per_month, "month", "left").select(
        "month",
        expected.alias("expected_hours"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        (expected - F.coalesce(F.col("whole_hours"), F.lit(0))).cast("long").alias("missing_hours"),
    )


def critical_hour_streaks(gold: DataFrame, status: str = "Critical") -> DataFrame:
    """Maximal runs of consecutive whole hours with one status, with length and worst delta.

    A row starts a streak when the hour before it is not in the status (an
    anti-join on ``t - 1h``).  Streaks are numbered by a running count of
    starts: within each month by a month-partitioned window, across months by
    offsets from a per-month summary (one row per calendar month).  Rows are
    then grouped by streak number, so a streak may cross month boundaries.
    """
    hours = gold.filter(is_whole_hour(TS) & (F.col("grid_status") == F.lit(status))).select(
        "timestamp_utc", F.col("generation_load_delta_mwh").alias("delta")
    )
    followers = hours.select(add_hours(TS, 1).alias("timestamp_utc"), F.lit(True).alias("has_previous"))
    flagged = hours.join(followers, "timestamp_utc", "left").select(
        "timestamp_utc",
        "delta",
        month_start(TS).alias("month"),
        F.when(F.col("has_previous").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_start"),
    )
    in_month = Window.partitionBy("month").orderBy("timestamp_utc").rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("local_no", F.sum("is_start").over(in_month))
    month_offsets = flagged.groupBy("month").agg(F.sum("is_start").alias("starts")).withColumn(
        "offset",
        F.coalesce(
            F.sum("starts").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    numbered = local.join(F.broadcast(month_offsets.select("month", "offset")), "month").withColumn(
        "streak_no", F.col("offset") + F.col("local_no")
    )
    return numbered.groupBy("streak_no").agg(
        F.min("timestamp_utc").alias("start_utc"),
        F.max("timestamp_utc").alias("end_utc"),
        F.count(F.lit(1)).alias("hours"),
        F.min("delta").alias("min_delta_mwh"),
    ).select("start_utc", "end_utc", "hours", "min_delta_mwh")


def daily_energy_summary(gold: DataFrame) -> DataFrame:
    """Per UTC day: hours, generation sums, renewable share, peak load and tightest delta."""
    return gold.groupBy(F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_generation_mwh").alias("total_generation_mwh"),
        F.sum("renewable_mwh").alias("renewable_mwh"),
        renewable_share_metric().alias("renewable_share_pct"),
        F.max("total_load_mwh").alias("peak_load_mwh"),
        F.min("generation_load_delta_mwh").alias("min_delta_mwh"),
    )


def monthly_energy_report(gold: DataFrame) -> DataFrame:
    """One row per month: totals, share, delta, mean temperature and hours per status."""
    status = F.col("grid_status")
    return gold.groupBy(month_start(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_generation_mwh").alias("total_generation_mwh"),
        F.sum("renewable_mwh").alias("renewable_mwh"),
        renewable_share_metric().alias("renewable_share_pct"),
        generation_load_delta_metric().alias("generation_load_delta_mwh"),
        F.avg("avg_temperature").alias("avg_temperature"),
        *[F.count_if(status == F.lit(s)).alias(f"{s.lower()}_hours") for s in GRID_STATUSES],
    )


def renewable_share_by_hour_of_day(gold: DataFrame) -> DataFrame:
    """Renewable share and mean solar generation by UTC hour of day."""
    return gold.groupBy(F.hour(TS).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        renewable_share_metric().alias("renewable_share_pct"),
        F.avg("solar_mwh").alias("avg_solar_mwh"),
    )


def peak_load_hours(gold: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-load hours of each month (earlier hour first on equal load)."""
    ranked = gold.filter(F.col("total_load_mwh").isNotNull()).withColumn("month", month_start(TS))
    w = Window.partitionBy("month").orderBy(F.col("total_load_mwh").desc(), F.col(TS).asc())
    return (
        ranked.withColumn("load_rank", F.row_number().over(w))
        .filter(F.col("load_rank") <= top)
        .select("month", "load_rank", "timestamp_utc", "total_load_mwh", "renewable_share_pct", "grid_status")
    )


def renewable_share_rolling_week(gold: DataFrame, window_hours: int = WEEK_HOURS) -> DataFrame:
    """For every hour t, the renewable share over Gold rows in (t - window, t].

    Rows are bucketed into blocks as long as the window; each block also
    receives a copy of the block before it, so every frame is complete inside
    one block.  The range window is therefore partitioned by block and each
    row is copied once, however long the history.
    """
    span = window_hours * HOUR_MICROS
    base = gold.select(
        "timestamp_utc",
        "renewable_mwh",
        "total_generation_mwh",
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(TS)).alias("us"),
    ).withColumn("block", F.floor(F.col("us") / F.lit(span)))
    rows = base.withColumn("is_copy", F.lit(False)).unionByName(
        base.withColumn("block", F.col("block") + 1).withColumn("is_copy", F.lit(True))
    )
    frame = Window.partitionBy("block").orderBy("us").rangeBetween(-span + 1, 0)
    return (
        rows.select(
            "timestamp_utc",
            "is_copy",
            F.count(F.lit(1)).over(frame).alias("window_rows"),
            (
                F.sum("renewable_mwh").over(frame)
                / F.nullif(F.sum("total_generation_mwh").over(frame), F.lit(0.0))
                * F.lit(100.0)
            ).alias("rolling_share_pct"),
        )
        .filter(~F.col("is_copy"))
        .select("timestamp_utc", "window_rows", "rolling_share_pct")
    )


def load_temperature_correlation(gold: DataFrame) -> DataFrame:
    """Monthly Pearson correlation of hourly load with mean temperature."""
    pairs = gold.filter(F.col("total_load_mwh").isNotNull() & F.col("avg_temperature").isNotNull())
    stats = pairs.groupBy(month_start(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("total_load_mwh", "avg_temperature").alias("r"),
        F.var_pop("total_load_mwh").alias("vx"),
        F.var_pop("avg_temperature").alias("vy"),
    )
    usable = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan(F.col("r"))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return stats.select("month", "n", F.when(usable, clamped).alias("correlation"))


def approx_load_quantiles_monthly(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hourly total load per month."""
    q = F.percentile_approx("total_load_mwh", [0.1, 0.5, 0.9], accuracy)
    return (
        gold.filter(F.col("total_load_mwh").isNotNull())
        .groupBy(month_start(TS).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def area_hourly_balance(generation_clean: DataFrame, load_clean: DataFrame) -> DataFrame:
    """Generation, total load and status per grid area and hour, instead of pooling all areas."""
    from wattline.functions.columns import TOTAL_LOAD_SERIES, generation_load_delta, grid_status

    gen = (
        generation_clean.filter(F.col("region").isNotNull())
        .groupBy("region", "timestamp_utc")
        .agg(F.sum("value_mwh").alias("generation_mwh"))
    )
    load = (
        load_clean.filter(F.col("region").isNotNull())
        .groupBy("region", "timestamp_utc")
        .agg(F.max(F.when(F.col("filter_name") == F.lit(TOTAL_LOAD_SERIES), F.col("value_mwh"))).alias("load_mwh"))
    )
    delta = generation_load_delta("generation_mwh", "load_mwh")
    return gen.join(load, ["region", "timestamp_utc"], "left").select(
        "region", "timestamp_utc", "generation_mwh", "load_mwh", delta.alias("delta_mwh"), grid_status(delta).alias("grid_status")
    )


def generation_by_region_month(generation_clean: DataFrame) -> DataFrame:
    """Monthly generation, renewable share and distinct hours per grid area (null area is its own group)."""
    renewable = F.col("energy_class") == F.lit("Renewable")
    return generation_clean.groupBy("region", month_start(TS).alias("month")).agg(
        F.sum("value_mwh").alias("total_generation_mwh"),
        F.sum(F.when(renewable, F.col("value_mwh")).otherwise(F.lit(0.0))).alias("renewable_mwh"),
        (
            F.sum(F.when(renewable, F.col("value_mwh")).otherwise(F.lit(0.0)))
            / F.nullif(F.sum("value_mwh"), F.lit(0.0))
            * F.lit(100.0)
        ).alias("renewable_share_pct"),
        F.count_distinct(F.col(TS)).alias("hours"),
    )


def source_mix_monthly(generation_clean: DataFrame) -> DataFrame:
    """Monthly generation per exact source name, with its share of the month's total.

    Names are grouped first (partial aggregation); the month totals come from
    those per-name sums, a window over at most the names of one month.
    """
    per_name = generation_clean.groupBy(month_start(TS).alias("month"), "filter_name").agg(
        F.sum("value_mwh").alias("generation_mwh"), F.first("energy_class").alias("energy_class")
    )
    month_total = F.sum("generation_mwh").over(Window.partitionBy("month"))
    return per_name.select(
        "month",
        "filter_name",
        "energy_class",
        "generation_mwh",
        (F.col("generation_mwh") / F.nullif(month_total, F.lit(0.0)) * F.lit(100.0)).alias("share_pct"),
    )


def load_profile_by_weekday(gold: DataFrame) -> DataFrame:
    """Mean hourly total load by day of week (1 = Sunday … 7 = Saturday) and UTC hour of day.

    The demand profile against which a Tight or Critical hour can be judged.
    """
    return (
        gold.filter(F.col("total_load_mwh").isNotNull())
        .groupBy(F.dayofweek(TS).alias("day_of_week"), F.hour(TS).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("total_load_mwh").alias("avg_load_mwh"),
             F.max("total_load_mwh").alias("max_load_mwh"))
    )
