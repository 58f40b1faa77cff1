"""Read and write the stored tables with their fixed schemas.

A table lives under ``<root>/<name>.parquet`` (one file or a folder) or
``<root>/<name>`` (a folder written by this library, partitioned by month).
A table that does not exist yet reads as empty, so a first run needs no setup.
A landing table can have both: files loaded earlier, and a folder to which later runs add theirs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import month_key
from wattline.schemas import TABLE_SCHEMAS

PARTITION_COLUMN = "month"
LANDING_TABLES = ("grid_index_payloads", "grid_chunk_payloads", "weather_payloads")


def _try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its fixed schema; a missing table is an empty DataFrame."""
    schema = schema or TABLE_SCHEMAS[name]
    found = None
    for path in (f"{root}/{name}.parquet", f"{root}/{name}"):
        df = _try_read(spark, path, schema)
        if df is None:
            continue
        df = df.select(*[F.col(f.name) for f in schema.fields])
        if name not in LANDING_TABLES:
            return df
        found = df if found is None else found.unionByName(df)
    return spark.createDataFrame([], schema) if found is None else found


def bronze_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three Bronze tables: grid generation, grid load and weather."""
    return {name: read_table(spark, root, name) for name in ("grid_generation_raw", "grid_load_raw", "weather_raw")}


def with_month(df: DataFrame, ts: str = "timestamp_utc") -> DataFrame:
    """Add the integer yyyymm partition column (null for a null time)."""
    return df.withColumn(PARTITION_COLUMN, month_key(F.col(ts)))


def clustered_by_month(df: DataFrame) -> DataFrame:
    """Bring rows of a month together, so that few tasks write files for each month.

    Adaptive execution splits a month, or a single hour, that is larger than a task should
    hold, and merges small ones.
    """
    return df.hint("rebalance", PARTITION_COLUMN)


def write_partitioned(
    df: DataFrame, path: str, ts: str = "timestamp_utc", replace_all: bool = True, clustered: bool = True
) -> None:
    """Store a table partitioned by calendar month.

    ``replace_all`` replaces the whole table; otherwise only the month
    partitions present in ``df`` are rewritten (dynamic partition overwrite),
    which is how incremental refreshes and upserts leave other months alone.
    ``clustered`` gathers rows by month first; tables with one row per
    timestamp are small whatever the data volume and skip it.
    """
    mode = "static" if replace_all else "dynamic"
    rows = with_month(df, ts)
    (
        (clustered_by_month(rows) if clustered else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
