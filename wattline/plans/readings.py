"""Generation series looked at hour by hour: implausible readings, and estimates for missing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import epoch_hours, epoch_ntz, is_whole_hour
from wattline.plans.storage import read_partitioned
from wattline.sources.tables import write_partitioned

SERIES = ["filter_id", "timestamp_utc"]
#: Hours of a series that one window holds; any span longer than twice the reach of a neighbour works.
BLOCK_HOURS = 24 * 28


def _micros(hours: int) -> int:
    return hours * 3_600_000_000


def implausible_readings(generation_clean: DataFrame, reach_hours: int = 3, factor: float = 3.0, least_times: int = 4) -> DataFrame:
    """Readings that lie far outside the range of the readings of their series a few hours around them.

    The neighbours of a reading have other timestamps, at most ``reach_hours`` away, of which there must be
    ``least_times``.  It is listed if it lies more than ``factor`` times their spread outside their range.

    Readings that share a timestamp are first reduced to their range.  A series is cut into blocks of four
    weeks, with the hours at a block's edges copied to the next one, so windows stay small however long it is.
    """
    at = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("timestamp_utc"))
    times = generation_clean.groupBy(*SERIES).agg(F.min("value_mwh").alias("least"), F.max("value_mwh").alias("most")).withColumn("at", at)
    reach, block = _micros(reach_hours), lambda moment: F.floor(moment / _micros(BLOCK_HOURS))
    blocks = F.array_distinct(F.array(block(F.col("at") - reach), block(F.col("at") + reach)))
    copied = times.withColumn("block", F.explode(blocks))
    line = Window.partitionBy("filter_id", "block").orderBy("at")
    before, after = line.rangeBetween(-reach, -1), line.rangeBetween(1, reach)
    judged = copied.select(
        *SERIES, "at", "block",
        (F.count("*").over(before) + F.count("*").over(after)).alias("times"),
        F.least(F.min("least").over(before), F.min("least").over(after)).alias("low"),
        F.greatest(F.max("most").over(before), F.max("most").over(after)).alias("high"),
        "least", "most",
    ).filter((F.col("block") == block(F.col("at"))) & (F.col("times") >= least_times))
    margin = factor * (F.col("high") - F.col("low"))
    outside = lambda low, high: (F.col(low) < F.col("low") - margin) | (F.col(high) > F.col("high") + margin)
    # Few timestamps are left here, so the join back to the readings moves little.
    suspects = judged.filter(outside("least", "most")).select(*SERIES, "low", "high")
    found = generation_clean.join(suspects, SERIES).filter(outside("value_mwh", "value_mwh"))
    return found.select("record_id", *SERIES, "value_mwh", "low", "high")


def fill_gaps(generation_clean: DataFrame) -> DataFrame:
    """(filter_id, timestamp_utc, value_mwh, estimated) for every whole hour from a series' first to its last.

    A missing hour takes the value that the series had at the same hour of the nearest day that has one, the
    earlier of two equally near; null if no day has one.  Of readings that share an hour the one stored last counts.
    """
    latest = F.max_by("value_mwh", F.struct("ingested_at", "record_id")).alias("value_mwh")
    known = generation_clean.filter(is_whole_hour("timestamp_utc")).groupBy(*SERIES).agg(latest)
    ends = known.groupBy("filter_id").agg(F.min("timestamp_utc").alias("first"), F.max("timestamp_utc").alias("last"))
    hours = ends.select("filter_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("timestamp_utc"))
    number = epoch_hours("timestamp_utc")
    line = hours.join(known, SERIES, "left").withColumns({"hour": F.pmod(number, F.lit(24)), "day": F.floor(number / 24)})
    seen = F.when(F.col("value_mwh").isNotNull(), F.struct("day", "value_mwh"))
    same_hour = Window.partitionBy("filter_id", "hour")
    # The next known day is the last one seen when days run backwards: such a window only ever grows.
    near = line.select(
        *SERIES, "day", "value_mwh",
        F.last(seen, ignorenulls=True).over(same_hour.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("earlier"),
        F.last(seen, ignorenulls=True).over(same_hour.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)).alias("later"),
    )
    closer = (F.col("later.day") - F.col("day")) < (F.col("day") - F.col("earlier.day"))
    estimate = F.when(F.col("earlier").isNull() | closer, F.col("later.value_mwh")).otherwise(F.col("earlier.value_mwh"))
    return near.select(*SERIES, F.coalesce("value_mwh", estimate).alias("value_mwh"), F.col("value_mwh").isNull().alias("estimated"))


def store_filled_generation(spark: SparkSession, generation_clean: DataFrame, root: str) -> DataFrame:
    """Write the filled series and their total per hour under ``root``; return the filled series."""
    filled = fill_gaps(generation_clean)
    write_partitioned(filled, f"{root}/generation_filled", replace_all=True)
    stored = read_partitioned(spark, f"{root}/generation_filled", T.StructType(filled.schema.fields)).drop("month")
    totals = stored.groupBy("timestamp_utc").agg(
        F.sum("value_mwh").alias("total_generation_mwh"), F.count_if("estimated").alias("estimated_series")
    )
    write_partitioned(totals, f"{root}/generation_filled_hourly", replace_all=True, clustered=False)
    return stored


#: Readings far outside the range of their neighbours up to three hours away.
IMPLAUSIBLE_READINGS_SQL = """
WITH c AS (SELECT * FROM grid_generation_raw WHERE timestamp_utc IS NOT NULL AND value_mwh >= 0),
near AS (
  SELECT a.record_id, a.filter_id, a.timestamp_utc, a.value_mwh, MIN(b.value_mwh) AS low, MAX(b.value_mwh) AS high
  FROM c a JOIN c b ON a.filter_id = b.filter_id AND b.timestamp_utc <> a.timestamp_utc
   AND b.timestamp_utc BETWEEN a.timestamp_utc - INTERVAL 3 HOUR AND a.timestamp_utc + INTERVAL 3 HOUR
  GROUP BY ALL HAVING COUNT(DISTINCT b.timestamp_utc) >= 4
)
SELECT * FROM near WHERE value_mwh < low - 3 * (high - low) OR value_mwh > high + 3 * (high - low)
"""

#: Every hour of every generation series, missing ones estimated from the same hour of the nearest day.
FILLED_GENERATION_SQL = """
WITH known AS (
  SELECT filter_id, timestamp_utc, value_mwh FROM grid_generation_raw
  WHERE value_mwh >= 0 AND timestamp_utc = date_trunc('hour', timestamp_utc)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY filter_id, timestamp_utc ORDER BY ingested_at DESC, record_id DESC) = 1
),
hours AS (
  SELECT filter_id, unnest(generate_series(MIN(timestamp_utc), MAX(timestamp_utc), INTERVAL 1 HOUR)) AS timestamp_utc
  FROM known GROUP BY filter_id
),
missing AS (SELECT * FROM hours ANTI JOIN known USING (filter_id, timestamp_utc)),
nearest AS (
  SELECT m.filter_id, m.timestamp_utc,
         arg_min(k.value_mwh, (abs(date_diff('hour', m.timestamp_utc, k.timestamp_utc)), k.timestamp_utc)) AS value_mwh
  FROM missing m JOIN known k ON m.filter_id = k.filter_id AND hour(m.timestamp_utc) = hour(k.timestamp_utc)
  GROUP BY ALL
)
SELECT filter_id, timestamp_utc, value_mwh, false AS estimated FROM known
UNION ALL
SELECT m.filter_id, m.timestamp_utc, n.value_mwh, true FROM missing m LEFT JOIN nearest n USING (filter_id, timestamp_utc)
"""
