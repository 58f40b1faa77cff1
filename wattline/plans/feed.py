"""Changes of the hourly energy-weather table between two instants, for consumers that keep a copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.plans.ingest import Landing
from wattline.plans.layers import gold_from_bronze
from wattline.plans.rebuild import decoded_landing, known_rows
from wattline.session import checkpoint_root
from wattline.sources import payloads as P

TS = "timestamp_utc"


def _differs(column: T.StructField) -> Column:
    old, new = F.col(f"old.{column.name}"), F.col(f"new.{column.name}")
    if not isinstance(column.dataType, T.DoubleType):
        return ~old.eqNullSafe(new)
    # Sums in another order differ in their last digits, which is no change.
    near = F.abs(old - new) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    return ~F.coalesce(near, old.isNull() & new.isNull())


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per hour that differs: insert, delete or update, with the new row's values (null for delete)."""
    values = [c for c in new.schema.fields if c.name != TS]
    differs = F.lit(False)
    for column in values:
        differs = differs | _differs(column)
    both = old.alias("old").join(new.alias("new"), F.col(f"old.{TS}") == F.col(f"new.{TS}"), "full_outer")
    change = F.when(F.col(f"old.{TS}").isNull(), "insert").when(F.col(f"new.{TS}").isNull(), "delete").when(differs, "update")
    hour = F.coalesce(f"new.{TS}", f"old.{TS}").alias(TS)
    return both.select(hour, change.alias("change"), *[F.col(f"new.{c.name}") for c in values]).filter(F.col("change").isNotNull())


def gold_changes(landing: Landing, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Changes from the table as known at ``since`` to that known at ``until``, both derived from landed responses.

    Only hours that a response fetched in between mentions can differ, so only their points are kept, once for both tables.
    """
    checkpoint_root(landing.chunks.sparkSession)
    after, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (since, until))

    def recent(payloads: DataFrame) -> DataFrame:
        return payloads.filter((F.col("fetched_at") > after) & (F.col("fetched_at") <= last))

    new_points, new_weather = P.decoded_chunk_points(recent(landing.chunks)), P.decode_weather(recent(landing.weather))
    hours = new_points.select(TS).unionByName(new_weather.select(TS)).distinct().checkpoint(eager=True)
    rows = [part.join(hours, TS, "left_semi").checkpoint(eager=True) for part in decoded_landing(landing)]
    old, new = (gold_from_bronze(*known_rows(*rows, as_of).values()) for as_of in (since, until))
    return table_changes(old, new)


def append_changes(landing: Landing, path: str, until: dt.datetime | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Append the changes of one interval to the feed table at ``path``, and return them.

    ``until`` is by default the latest fetch of a grid chunk, ``since`` a week before.  The table is partitioned
    by both, so an interval that is written again replaces its own rows.
    """
    until = until or landing.chunks.agg(F.max("fetched_at")).first()[0] or dt.datetime(1970, 1, 8)
    since = since or until - dt.timedelta(hours=168)
    changes = gold_changes(landing, since, until).checkpoint(eager=True)
    bounds = {"changed_since": F.lit(since.isoformat()), "changed_until": F.lit(until.isoformat())}
    writer = changes.withColumns(bounds).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*bounds).parquet(path)
    return changes
