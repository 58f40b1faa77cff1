"""How final reported figures are: monthly generation as first reported and as known now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import add_hours, month_start


def monthly_restatements(versions: DataFrame, series: DataFrame, report_after_hours: int = 168) -> DataFrame:
    """Reported, revised, added and current generation per month and source.

    A month is reported ``report_after_hours`` after it ends.  ``reported_mwh`` is what was known
    then; ``revised_mwh`` is how far those points have moved since, ``added_mwh`` what came
    from points not known then.  The three add up to ``current_mwh``.  Negative values count as 0.
    """
    sources = series.filter(F.col("category") == "Generation").select("filter_id", "filter_name")
    month = month_start("timestamp_utc")
    report = add_hours((month + F.expr("INTERVAL 1 MONTH")).cast("timestamp_ntz"), report_after_hours)
    value, current = F.greatest("value_mwh", F.lit(0.0)), F.col("valid_to").isNull()
    held = (F.col("valid_from") <= report) & (current | (F.col("valid_to") > report))
    # At most one version of a point is current, and at most one held at the report time.
    points = versions.join(sources, "filter_id").groupBy("filter_id", "filter_name", "timestamp_utc").agg(
        F.max(F.when(current, value)).alias("current"), F.max(F.when(held, value)).alias("reported")
    )
    known = F.col("reported").isNotNull()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    return points.groupBy(month.alias("month"), "filter_name").agg(
        total("reported").alias("reported_mwh"),
        total(F.when(known, F.col("current") - F.col("reported"))).alias("revised_mwh"),
        total(F.when(~known, F.col("current"))).alias("added_mwh"),
        total("current").alias("current_mwh"),
    )
