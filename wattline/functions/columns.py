"""Column expressions used across the pipeline.

All calendar arithmetic works on ``timestamp_ntz`` wall-clock values and never
goes through the session time zone, so results do not move with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generation series names counted as renewable; every other generation name
# (including Pumpspeicher, Kernenergie, unknown and null names) is conventional.
RENEWABLE_SOURCES = (
    "Wind Onshore",
    "Wind Offshore",
    "Photovoltaik",
    "Biomasse",
    "Wasserkraft",
    "Sonstige Erneuerbare",
)

# The load series whose hourly maximum is the national total load.
TOTAL_LOAD_SERIES = "Stromverbrauch Gesamt"

# Per-source generation columns of the hourly table and the series they sum.
NAMED_SOURCES = (
    ("wind_onshore_mwh", "Wind Onshore"),
    ("wind_offshore_mwh", "Wind Offshore"),
    ("solar_mwh", "Photovoltaik"),
    ("lignite_mwh", "Braunkohle"),
    ("gas_mwh", "Erdgas"),
)

# Grid status thresholds on generation minus load, in MWh: below -2000 is
# Critical, below 0 Tight, below 2000 Balanced, anything else (null too) Surplus.
CRITICAL_BELOW = -2000.0
TIGHT_BELOW = 0.0
BALANCED_BELOW = 2000.0
GRID_STATUSES = ("Critical", "Tight", "Balanced", "Surplus")



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as timestamp_ntz."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def energy_class(name: Column | str) -> Column:
    """'Renewable' for an exact renewable source name, else 'Conventional' (null too)."""
    return F.when(_col(name).isin(*RENEWABLE_SOURCES), F.lit("Renewable")).otherwise(F.lit("Conventional"))


def renewable_share(renewable: Column | str, total: Column | str) -> Column:
    """Percent of renewable in total; null when the total is 0.  Divides first, then scales."""
    return _col(renewable) / F.nullif(_col(total), F.lit(0.0)) * F.lit(100.0)


def generation_load_delta(total: Column | str, load: Column | str) -> Column:
    """Generation minus load; null when the load is null or 0."""
    return _col(total) - F.nullif(_col(load), F.lit(0.0))


def grid_status(delta: Column | str) -> Column:
    """Ordered thresholds; a null delta fails every test and reads as Surplus."""
    d = _col(delta)
    return (
        F.when(d < F.lit(CRITICAL_BELOW), F.lit("Critical"))
        .when(d < F.lit(TIGHT_BELOW), F.lit("Tight"))
        .when(d < F.lit(BALANCED_BELOW), F.lit("Balanced"))
        .otherwise(F.lit("Surplus"))
    )


def month_start(ts: Column | str) -> Column:
    """00:00 on day 1 of the timestamp's calendar month, as timestamp_ntz."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """00:00 on the Monday of the timestamp's week, as timestamp_ntz."""
    day = F.to_date(_col(ts))
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "year").cast("timestamp_ntz")


PERIOD_STARTS = {"day": day_start, "week": week_start, "month": month_start, "year": year_start}


def period_start(ts: Column | str, grain: str) -> Column:
    if grain not in PERIOD_STARTS:
        raise ValueError(f"grain must be one of {sorted(PERIOD_STARTS)}, got {grain!r}")
    return PERIOD_STARTS[grain](ts)


def is_whole_hour(ts: Column | str) -> Column:
    """True when minutes, seconds and fractions of a second are all zero."""
    t = _col(ts)
    return (F.minute(t) == 0) & (F.extract(F.lit("SECOND"), t) == 0)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 on the wall clock (zone-free)."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(ts))


def epoch_hours(ts: Column | str) -> Column:
    return F.timestamp_diff("HOUR", epoch_ntz(), _col(ts))


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """UTC wall-clock time of an epoch-millisecond value, truncated to whole seconds."""
    m = _col(ms).cast("long")
    whole_seconds = (m - F.pmod(m, F.lit(1000))) / F.lit(1000)
    return F.timestamp_add("SECOND", whole_seconds.cast("long"), epoch_ntz())


def ntz_to_epoch_ms(ts: Column | str) -> Column:
    return epoch_seconds(ts) * F.lit(1000)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, _col(ts))


def month_key(ts: Column | str) -> Column:
    """Integer yyyymm of the calendar month; the partition key of stored tables."""
    t = _col(ts)
    return F.year(t) * F.lit(100) + F.month(t)
