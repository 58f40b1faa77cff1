"""Every published version of each grid point, kept current while responses land.

Two tables, both partitioned by month: ``readings`` holds one row per point and fetch time, and
``history`` the versions that follow from them.  A batch adds its readings and derives the
versions of the months it touches anew, so a fetch that lands late splits, joins or moves
stored versions as if it had come in time, and a batch that is applied twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.plans.storage import months_in, only_months, read_partitioned, rewrite_months
from wattline.session import checkpoint_root
from wattline.sources import payloads as P

POINT = ["filter_id", "timestamp_utc"]
READINGS = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("value_mwh", T.DoubleType()),
])
VERSIONS = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("value_mwh", T.DoubleType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("fetches", T.LongType()),
])


def point_readings(chunk_payloads: DataFrame) -> DataFrame:
    """What each fetch says about each point: one row per point and fetch time.

    Of fetches made at the same time the greatest fetch_id counts, and of several values in one
    response the last.  Null values say nothing.
    """
    last = F.max_by(F.struct("fetch_id", "value_mwh"), F.struct("fetch_id", "pos")).alias("x")
    points = P.decoded_chunk_points(chunk_payloads, "pos").filter(F.col("timestamp_utc").isNotNull())
    return points.groupBy(*POINT, "fetched_at").agg(last).select(*POINT, "fetched_at", "x.*")


def value_versions(readings: DataFrame) -> DataFrame:
    """The versions of each point: longest runs of successive readings with one value.

    ``valid_to`` is when the next version starts, null for the newest.  All windows share one
    shuffle by point, and hold only the fetches of that point.
    """
    fetches = Window.partitionBy(*POINT).orderBy("fetched_at")
    everything = Window.partitionBy(*POINT)
    before = F.lag("value_mwh").over(fetches)
    numbered = readings.select(
        *POINT, "value_mwh", F.col("fetched_at").alias("valid_from"), before.alias("before"),
        F.row_number().over(fetches).alias("n"), F.count("*").over(everything).alias("readings"),
    )
    starts = numbered.filter((F.col("n") == 1) | (F.col("before") != F.col("value_mwh")))
    versions = Window.partitionBy(*POINT).orderBy("valid_from")
    end = F.coalesce(F.lead("n").over(versions), F.col("readings") + 1)
    return starts.select(*POINT, "value_mwh", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"), (end - F.col("n")).alias("fetches"))


def apply_versions_batch(spark: SparkSession, batch: DataFrame, readings_path: str, history_path: str) -> None:
    """Add one micro-batch of chunk responses to both tables; only the months it touches are rewritten."""
    checkpoint_root(spark)
    new = point_readings(batch).checkpoint(eager=True)
    months = months_in(new)
    if not months:
        return
    stored = only_months(read_partitioned(spark, readings_path, READINGS), months).drop("month")
    latest = F.max_by("value_mwh", "fetch_id").alias("value_mwh")
    both = stored.unionByName(new).groupBy(*POINT, "fetched_at").agg(F.max("fetch_id").alias("fetch_id"), latest)
    both = both.select(*READINGS.fieldNames()).checkpoint(eager=True)
    rewrite_months(both, readings_path)
    # A stop before this line is mended by the replay, which finds its readings stored.
    rewrite_months(value_versions(both), history_path)


def start_versions_stream(
    spark: SparkSession, landing: DataFrame, readings_path: str, history_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 hour"
) -> StreamingQuery:
    """Start the chunk-response stream into the readings and the history; it restarts from ``checkpoint``."""
    writer = landing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: apply_versions_batch(spark, batch, readings_path, history_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All stored versions; empty before the first batch."""
    return read_partitioned(spark, history_path, VERSIONS).drop("month")
