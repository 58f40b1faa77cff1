"""The scheduled quality job: measure the Bronze tables and append to a history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.quality import dq_measurements
from wattline.schemas import QUALITY_HISTORY


def record_quality(
    spark: SparkSession,
    generation_raw: DataFrame,
    load_raw: DataFrame,
    weather_raw: DataFrame,
    measured_at: dt.datetime,
    history_path: str,
) -> DataFrame:
    """Append the six row and null counts, stamped ``measured_at``, and return the whole history.

    Each table is measured in a single scan.  There are no thresholds or
    alerts; readers compare measurements over time.
    """
    dq_measurements(generation_raw, load_raw, weather_raw, measured_at).write.mode("append").parquet(history_path)
    return spark.read.schema(QUALITY_HISTORY).parquet(history_path)
