"""Repairs of stored Bronze tables: one row per merge key, and the names and areas of the series catalogue."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.upsert import GRID_MERGE, WEATHER_MERGE, MergeSpec
from wattline.plans.bronze import store_table
from wattline.session import stored
from wattline.sources.tables import write_partitioned


def marked_duplicates(table: DataFrame, spec: MergeSpec, value: str | None = None) -> DataFrame:
    """``table`` with ``kept_record_id``, the id of the row to keep for each row's key; null without a full key.

    The row written last is kept, then the one with the greater id.  With ``value``, rows where it
    is null give way to any other.  Rows move once, in ranges of the key: that brings the rows of a key
    together and leaves few months in each task, so the result can be written by month as it is.
    """
    keys = list(spec.keys)
    rank = [F.col(value).isNotNull().alias("has_value")] if value else []
    best = F.max(F.struct(*rank, spec.audit_column, spec.id_column)).over(Window.partitionBy(*keys))
    keyed = table.dropna(subset=keys).repartitionByRange(*keys).withColumn("best", best)
    keyed = keyed.select(*table.columns, F.col(f"best.{spec.id_column}").alias("kept_record_id"))
    missing = reduce(or_, (F.col(k).isNull() for k in keys))
    return keyed.unionByName(table.filter(missing), allowMissingColumns=True)


def split_duplicates(table: DataFrame, spec: MergeSpec, value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept rows, removed rows with kept_record_id); together they are the table.  Rows without a full key stay."""
    marked = stored(marked_duplicates(table, spec, value), "marked")
    stays = F.col("kept_record_id").isNull() | (F.col("kept_record_id") == F.col(spec.id_column))
    return marked.filter(stays).select(*table.columns), marked.filter(~stays).select(*table.columns, "kept_record_id")


def repair_duplicates(spark: SparkSession, generation: DataFrame, load: DataFrame, weather: DataFrame, root: str) -> DataFrame:
    """Write repaired tables under ``root``/<table> and removed rows under ``root``/removed/<table>; list the removed rows.

    A missing grid value never replaces a stored one, so grid rows without a value are kept only where all rows
    of their key lack it.  A second run over the repaired tables removes nothing.
    """
    removed_rows = None
    for name, table in {"grid_generation_raw": generation, "grid_load_raw": load, "weather_raw": weather}.items():
        spec, value = (WEATHER_MERGE, None) if name == "weather_raw" else (GRID_MERGE, "value_mwh")
        kept, removed = split_duplicates(table, spec, value)
        write_partitioned(kept, f"{root}/{name}", clustered=False)  # the rows of a month lie together already
        removed.write.parquet(f"{root}/removed/{name}")
        archived = spark.read.schema(removed.schema).parquet(f"{root}/removed/{name}")
        listed = archived.select(F.lit(name).alias("source"), "record_id", "kept_record_id")
        removed_rows = listed if removed_rows is None else removed_rows.unionByName(listed)
    return removed_rows


def restored_labels(table: DataFrame, series: DataFrame) -> DataFrame:
    """``table`` with the names and areas that ``series`` gives, and what a corrected row held before in ``old``.

    ``old`` is null where nothing was wrong: null, case and spaces make a difference.  Series missing from the
    catalogue keep their labels.
    """
    labels = series.select("filter_id", F.struct("filter_name", "region").alias("given"))
    stored = F.struct("filter_name", "region")
    joined = table.join(labels, "filter_id", "left")
    right = F.col("filter_name").eqNullSafe(F.col("given.filter_name")) & F.col("region").eqNullSafe(F.col("given.region"))
    joined = joined.withColumn("old", F.when(F.col("given").isNotNull() & ~right, stored))
    fixed = {c: F.when(F.col("old").isNotNull(), F.col(f"given.{c}")).otherwise(F.col(c)) for c in ("filter_name", "region")}
    return joined.withColumns(fixed).select(*table.columns, "old")


def restore_labels(spark: SparkSession, generation: DataFrame, load: DataFrame, series: DataFrame, root: str) -> DataFrame:
    """Write both grid tables with restored labels under ``root``, and list the corrected rows.

    No row is added, removed or moved to the other table.  A second run over the new tables corrects nothing.
    """
    listed = None
    for name, table in {"grid_generation_raw": generation, "grid_load_raw": load}.items():
        restored = restored_labels(table, series)
        store_table(restored.drop("old"), f"{root}/{name}")
        corrected = restored.filter(F.col("old").isNotNull()).select(
            F.lit(name).alias("source"), "record_id",
            F.col("old.filter_name").alias("old_filter_name"), F.col("filter_name").alias("new_filter_name"),
            F.col("old.region").alias("old_region"), F.col("region").alias("new_region"),
        )
        listed = corrected if listed is None else listed.unionByName(corrected)
    return listed


#: The rows whose labels differ from the series catalogue.
RESTORED_LABELS_SQL = """
SELECT r.source, r.record_id, r.filter_name AS old_filter_name, s.filter_name AS new_filter_name,
       r.region AS old_region, s.region AS new_region
FROM (SELECT 'grid_generation_raw' AS source, * FROM grid_generation_raw
      UNION ALL SELECT 'grid_load_raw', * FROM grid_load_raw) r
JOIN grid_series s ON r.filter_id = s.filter_id
WHERE r.filter_name IS DISTINCT FROM s.filter_name OR r.region IS DISTINCT FROM s.region
"""

#: The rows that a repair removes from the three tables.
REMOVED_DUPLICATES_SQL = """
WITH ranked AS (
    SELECT 'grid_generation_raw' AS source, record_id,
           first_value(record_id) OVER (PARTITION BY timestamp_utc, filter_id
               ORDER BY value_mwh IS NULL, ingested_at DESC, record_id DESC) AS kept_record_id
    FROM grid_generation_raw WHERE timestamp_utc IS NOT NULL
    UNION ALL
    SELECT 'grid_load_raw', record_id,
           first_value(record_id) OVER (PARTITION BY timestamp_utc, filter_id
               ORDER BY value_mwh IS NULL, ingested_at DESC, record_id DESC)
    FROM grid_load_raw WHERE timestamp_utc IS NOT NULL
    UNION ALL
    SELECT 'weather_raw', record_id,
           first_value(record_id) OVER (PARTITION BY timestamp_utc, location_name
               ORDER BY ingested_at DESC, record_id DESC)
    FROM weather_raw WHERE timestamp_utc IS NOT NULL
)
SELECT * FROM ranked WHERE record_id <> kept_record_id
"""
