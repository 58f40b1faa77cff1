"""Physical plans: filters reach the Parquet scans, columns are pruned, and no Python runs in the SQL path."""

import pytest

from wattline import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_probe")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]


def test_gold_pushes_cleaning_filters_into_scans(spark, sf001):
    plan = _plan(spark, Q.gold_table(spark, sf001))
    assert "GreaterThanOrEqual(value_mwh,0.0)" in plan
    assert "GreaterThan(value_mwh,0.0)" in plan
    assert "GreaterThanOrEqual(wind_speed_10m,0.0)" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(spark, Q.monthly_energy_report(spark, sf001))
    assert "ReadSchema: struct<filter_name:string,timestamp_utc:timestamp_ntz,value_mwh:double>" in plan
    assert "record_id" not in plan and "ingested_at" not in plan


@pytest.mark.parametrize("name", ["renewable_share_rolling_week", "peak_load_hours"])
def test_windows_are_partitioned(spark, sf001, name):
    plan = _plan(spark, getattr(Q, name)(spark, sf001))
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_streaks_gather_only_the_month_summary(spark, sf001):
    # The only single-partition step is the running offset over one row per calendar month.
    plan = _plan(spark, Q.critical_hour_streaks(spark, sf001))
    assert plan.count("SinglePartition") == 1

