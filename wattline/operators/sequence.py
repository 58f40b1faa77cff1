"""Consecutive row numbers over a total order, computed without a single-task sort.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead rows are range-partitioned on the order, sorted within each
partition and numbered locally; per-partition counts (one row per partition)
give each partition its offset.  The ranged rows are stored in the shared
checkpoint folder first, so the counts and the numbering see the same
partitioning even if a task is retried or an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import stored


def consecutive_ids(
    df: DataFrame, order: Sequence[Column], start_after: Column, id_column: str, partitions: int | None = None
) -> DataFrame:
    """Add ``id_column`` = start_after + 1, + 2, ... following ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
        "ranged",
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("_part", "_offset")
    )
    # One row per partition: a proven, configuration-bounded size.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_column, (start_after + F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    ).drop("_part", "_local", "_offset")
