"""Semantic layer over the hourly energy-weather table.

A model is a set of named dimensions, facts and metrics.  Metrics are ratios
or differences *of sums* at the requested grain, which is why they are not
roll-ups of the hourly columns of the same name: the monthly renewable share
is sum(renewable) / sum(total), not the mean of hourly shares, and the
monthly generation-load delta counts generation from hours without load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import period_start

DIMENSIONS = ("timestamp_utc", "grid_status")
FACTS = (
    "total_generation_mwh",
    "renewable_mwh",
    "conventional_mwh",
    "wind_onshore_mwh",
    "wind_offshore_mwh",
    "solar_mwh",
    "lignite_mwh",
    "gas_mwh",
    "total_load_mwh",
    "avg_temperature",
    "avg_wind_speed",
    "avg_solar_radiation",
)


def semantic_view(gold: DataFrame) -> DataFrame:
    """The model's rows: both dimensions and the twelve facts, values unchanged."""
    return gold.select(*DIMENSIONS, *FACTS)


def renewable_share_metric() -> Column:
    """sum(renewable) / sum(total) * 100, null when the summed total is 0."""
    return F.sum("renewable_mwh") / F.nullif(F.sum("total_generation_mwh"), F.lit(0.0)) * F.lit(100.0)


def generation_load_delta_metric() -> Column:
    """sum(total generation) - sum(load); the load sum skips nulls."""
    return F.sum("total_generation_mwh") - F.sum("total_load_mwh")


METRICS = {
    "renewable_share_pct": renewable_share_metric,
    "generation_load_delta_mwh": generation_load_delta_metric,
}

FACT_AGGREGATES = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}


def metric_by(view: DataFrame, metric: str, grain: str | None = "month", by: Sequence[str] = ()) -> DataFrame:
    """One metric at a calendar grain (column ``month`` for months, else ``period``) and dimensions."""
    keys = list(by)
    frame = view
    if grain is not None:
        key = "month" if grain == "month" else "period"
        frame = frame.withColumn(key, period_start("timestamp_utc", grain))
        keys = [key, *keys]
    return frame.groupBy(*keys).agg(METRICS[metric]().alias(metric))


def metric_renewable_share(view: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    return metric_by(view, "renewable_share_pct", grain, by)


def metric_generation_load_delta(view: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    return metric_by(view, "generation_load_delta_mwh", grain, by)


def semantic_query(
    view: DataFrame,
    metrics: Sequence[str] = ("renewable_share_pct", "generation_load_delta_mwh"),
    facts: Sequence[tuple[str, str]] = (),
    by: Sequence[str] = (),
    grain: str | None = None,
    where: Column | str | None = None,
    order_by: Sequence[str | Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Any mix of metrics and aggregated facts, grouped by dimensions and a time grain.

    ``facts`` are ``(fact, aggregate)`` pairs such as ``("avg_wind_speed", "avg")``,
    named ``<aggregate>_<fact>`` in the result.  ``where`` filters hourly rows
    before grouping (so it reaches the scans); ``order_by`` and ``limit`` shape
    the answer.  With a grain, the period column is ``period``.
    """
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"unknown metric {m!r}; known: {sorted(METRICS)}")
    for fact, agg in facts:
        if fact not in FACTS or agg not in FACT_AGGREGATES:
            raise ValueError(f"unknown fact or aggregate: {fact!r}, {agg!r}")
    for d in by:
        if d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}")
    frame = view
    if where is not None:
        frame = frame.filter(where)
    keys = list(by)
    if grain is not None:
        frame = frame.withColumn("period", period_start("timestamp_utc", grain))
        keys = ["period", *keys]
    aggs = [METRICS[m]().alias(m) for m in metrics]
    aggs += [FACT_AGGREGATES[agg](fact).alias(f"{agg}_{fact}") for fact, agg in facts]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("hours")]
    out = frame.groupBy(*keys).agg(*aggs)
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out
