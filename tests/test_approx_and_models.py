"""Approximate answers within their error bounds, and models judged on held-out later hours."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from wattline import queries as Q
from wattline import reference_sql as R
from wattline.plans.models import time_split


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_key_estimates_within_three_percent(spark, data_dir):
    exact = duck(
        """
        SELECT 'grid_generation_raw' AS t, COUNT(*) AS r, COUNT(DISTINCT (timestamp_utc, filter_id))
                 FILTER (WHERE timestamp_utc IS NOT NULL) AS k, COUNT(DISTINCT filter_id) AS s FROM grid_generation_raw
        UNION ALL SELECT 'grid_load_raw', COUNT(*), COUNT(DISTINCT (timestamp_utc, filter_id))
                 FILTER (WHERE timestamp_utc IS NOT NULL), COUNT(DISTINCT filter_id) FROM grid_load_raw
        UNION ALL SELECT 'weather_raw', COUNT(*), COUNT(DISTINCT (timestamp_utc, location_name))
                 FILTER (WHERE timestamp_utc IS NOT NULL), COUNT(DISTINCT location_name) FROM weather_raw
        """,
        data_dir,
    ).set_index("t")
    for row in Q.approx_distinct_keys(spark, data_dir).collect():
        e = exact.loc[row.table_name]
        assert row.row_count == e.r
        assert abs(row.distinct_keys - e.k) <= 0.03 * e.k
        assert abs(row.distinct_subjects - e.s) <= 0.03 * e.s


def _rank_ok(values, reported, q):
    """The reported value is a group value whose rank range (ties included) is within 1% of ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    tolerance = max(1, 0.01 * n)
    below = sum(1 for v in values if v < reported)
    at_most = sum(1 for v in values if v <= reported)
    return reported in values and below + 1 - tolerance <= target <= at_most + tolerance


def test_value_quantiles_have_close_ranks(spark, data_dir):
    rows = duck(
        f"SELECT 'generation' AS kind, filter_name, value_mwh FROM ({R.CLEAN_GENERATION_SQL}) "
        f"UNION ALL SELECT 'load', filter_name, value_mwh FROM ({R.CLEAN_LOAD_SQL})",
        data_dir,
    )
    groups = {k: sorted(g["value_mwh"]) for k, g in rows.groupby(["kind", rows["filter_name"].fillna("<null name>")])}
    for r in Q.approx_value_quantiles(spark, data_dir).collect():
        values = groups[(r.kind, "<null name>" if r.filter_name is None else r.filter_name)]
        assert r.n == len(values)
        for q, reported in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, reported, q), (r.kind, r.filter_name, q)


def test_monthly_load_quantiles_have_close_ranks(spark, data_dir):
    gold = duck(f"SELECT date_trunc('month', timestamp_utc) AS m, total_load_mwh FROM ({R.GOLD_SQL}) "
                "WHERE total_load_mwh IS NOT NULL", data_dir)
    groups = {m: sorted(g["total_load_mwh"]) for m, g in gold.groupby("m")}
    for r in Q.approx_load_quantiles_monthly(spark, data_dir).collect():
        values = next(v for m, v in groups.items() if m.to_pydatetime() == r.month)
        assert r.n == len(values) and r.p10 <= r.p50 <= r.p90
        for q, reported in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, reported, q)


def test_wind_regression_beats_the_wind_speed_line(spark, sf001):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    predictions = Q.wind_generation_regression(spark, sf001)
    mse = predictions.agg(F.avg((F.col("actual_mwh") - F.col("predicted_mwh")) ** 2)).first()[0]
    rows = Q.gold_table(spark, sf001).filter("avg_wind_speed IS NOT NULL AND avg_temperature IS NOT NULL")
    rows = rows.withColumn("y", F.col("wind_onshore_mwh") + F.col("wind_offshore_mwh"))
    train, test = time_split(rows)
    assert predictions.count() == test.count()
    features = VectorAssembler(inputCols=["avg_wind_speed"], outputCol="f")
    line = LinearRegression(featuresCol="f", labelCol="y").fit(features.transform(train))
    line_mse = line.transform(features.transform(test)).agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    assert mse <= line_mse * (1 + 1e-9)


def test_status_classifier_beats_the_majority_status(spark, sf001):
    predictions = Q.grid_status_classifier(spark, sf001)
    accuracy = predictions.agg(F.avg((F.col("actual_status") == F.col("predicted_status")).cast("double"))).first()[0]
    rows = Q.gold_table(spark, sf001).filter(
        "avg_wind_speed IS NOT NULL AND avg_temperature IS NOT NULL AND avg_solar_radiation IS NOT NULL")
    train, test = time_split(rows)
    majority = train.groupBy("grid_status").count().orderBy(F.desc("count")).first()[0]
    baseline = test.agg(F.avg((F.col("grid_status") == F.lit(majority)).cast("double"))).first()[0]
    assert predictions.count() == test.count()
    assert accuracy >= baseline
