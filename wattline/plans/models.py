"""Learned models over the hourly energy-weather table, trained and scored with Spark ML.

Rows are ordered by time and split at a rank: the first 80% (rounded down)
train, the rest test, so the model is always judged on later hours than it
saw.  Ranks come from distributed consecutive numbering, never from a
single-task sort.  Each model is chosen against a simple baseline on a
validation tail of the training rows (model selection that never looks at
the test hours).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.sequence import consecutive_ids

TRAIN_FRACTION = 0.8


def time_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """First ``floor(fraction * n)`` rows by timestamp train; the rest test."""
    ranked = consecutive_ids(rows, [F.col("timestamp_utc").asc()], F.lit(0).cast("long"), "_rank")
    n = ranked.count()
    cut = int(n * fraction)
    return ranked.filter(F.col("_rank") <= cut), ranked.filter(F.col("_rank") > cut)


def _with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_of_day", F.hour("timestamp_utc").cast("double")).withColumn(
        "month_of_year", F.month("timestamp_utc").cast("double")
    ).withColumn("day_of_week", F.dayofweek("timestamp_utc").cast("double"))


def _impute(train: DataFrame, frames: list[DataFrame], column: str) -> list[DataFrame]:
    mean = train.agg(F.avg(column)).first()[0]
    fill = 0.0 if mean is None else float(mean)
    return [f.withColumn(column, F.coalesce(F.col(column), F.lit(fill))) for f in frames]


def wind_generation_regression(gold: DataFrame) -> DataFrame:
    """Predict hourly onshore + offshore wind generation from weather and calendar features.

    Features: mean wind speed, temperature and cloud cover, hour of day and
    calendar month.  A gradient-boosted tree model is kept when it beats the
    least-squares line on wind speed over a validation tail of the training
    hours; otherwise the line is used.
    """
    rows = _with_calendar(
        gold.filter(F.col("avg_wind_speed").isNotNull() & F.col("avg_temperature").isNotNull()).select(
            "timestamp_utc",
            (F.col("wind_onshore_mwh") + F.col("wind_offshore_mwh")).alias("label"),
            "avg_wind_speed",
            "avg_temperature",
            "avg_cloud_cover",
        )
    )
    train, test = time_split(rows)
    train, test = _impute(train, [train, test], "avg_cloud_cover")
    train = train.checkpoint(eager=True)
    fit_part, valid_part = time_split(train.drop("_rank"))
    features = ["avg_wind_speed", "avg_temperature", "avg_cloud_cover", "hour_of_day", "month_of_year"]
    tree = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1, seed=7),
    ])
    line = Pipeline(stages=[
        VectorAssembler(inputCols=["avg_wind_speed"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label"),
    ])
    mse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mse")
    tree_mse = mse.evaluate(tree.fit(fit_part).transform(valid_part))
    line_mse = mse.evaluate(line.fit(fit_part).transform(valid_part))
    chosen = tree if tree_mse <= line_mse else line
    model = chosen.fit(train)
    return model.transform(test).select(
        "timestamp_utc", F.col("label").alias("actual_mwh"), F.col("prediction").alias("predicted_mwh")
    )


def grid_status_classifier(gold: DataFrame) -> DataFrame:
    """Predict an hour's grid status from weather and calendar features.

    Features: mean wind speed, temperature, solar radiation and cloud cover,
    hour of day and day of week.  A random forest is kept when it is at least
    as accurate as the training set's most frequent status on a validation
    tail of the training hours; otherwise that status is predicted.
    """
    rows = _with_calendar(
        gold.filter(
            F.col("avg_wind_speed").isNotNull()
            & F.col("avg_temperature").isNotNull()
            & F.col("avg_solar_radiation").isNotNull()
        ).select(
            "timestamp_utc",
            "grid_status",
            "avg_wind_speed",
            "avg_temperature",
            "avg_solar_radiation",
            "avg_cloud_cover",
        )
    )
    train, test = time_split(rows)
    train, test = _impute(train, [train, test], "avg_cloud_cover")
    train = train.checkpoint(eager=True)
    fit_part, valid_part = time_split(train.drop("_rank"))
    features = ["avg_wind_speed", "avg_temperature", "avg_solar_radiation", "avg_cloud_cover", "hour_of_day", "day_of_week"]

    def forest(data: DataFrame):
        indexer = StringIndexer(inputCol="grid_status", outputCol="label", handleInvalid="keep").fit(data)
        pipe = Pipeline(stages=[
            indexer,
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=80, maxDepth=6, seed=7),
            IndexToString(inputCol="prediction", outputCol="predicted_status", labels=indexer.labels),
        ])
        return pipe.fit(data)

    def majority(data: DataFrame) -> str:
        return data.groupBy("grid_status").count().orderBy(F.desc("count"), F.asc("grid_status")).first()[0]

    def accuracy(pred: DataFrame) -> float:
        return pred.agg(F.avg((F.col("grid_status") == F.col("predicted_status")).cast("double"))).first()[0] or 0.0

    forest_acc = accuracy(forest(fit_part).transform(valid_part))
    base = majority(fit_part)
    base_acc = accuracy(valid_part.withColumn("predicted_status", F.lit(base)))
    if forest_acc >= base_acc:
        predicted = forest(train).transform(test)
    else:
        predicted = test.withColumn("predicted_status", F.lit(majority(train)))
    return predicted.select(
        "timestamp_utc", F.col("grid_status").alias("actual_status"), F.col("predicted_status").cast("string")
    )


def load_forecast_day_ahead(gold: DataFrame) -> DataFrame:
    """Forecast each hour's total load a day ahead, for the latest fifth of the hours.

    The load of the hour a day before is scaled by the usual change into this day of the week, the median
    ratio over the training hours.  Ratios keep the forecast right when new series shift the level of the load,
    which misleads a regression on older hours.  Where the day before is missing, the load two or seven
    days before stands in, and without these the training hours' mean for the hour of day, then their overall mean.
    """
    rows = gold.filter(F.col("total_load_mwh").isNotNull()).select("timestamp_utc", F.col("total_load_mwh").alias("actual_mwh"))
    lagged = _with_calendar(rows)
    for days in (1, 2, 7):
        later = (F.col("timestamp_utc") + F.make_dt_interval(F.lit(days))).alias("timestamp_utc")
        lagged = lagged.join(rows.select(later, F.col("actual_mwh").alias(f"before_{days}")), "timestamp_utc", "left")
    train, test = time_split(lagged)
    ratio = F.when(F.col("before_1") > 0, F.col("actual_mwh") / F.col("before_1"))
    changes = train.groupBy("day_of_week").agg(F.percentile_approx(ratio, 0.5).alias("change"))
    usual = train.groupBy("hour_of_day").agg(F.avg("actual_mwh").alias("usual"))
    overall = train.agg(F.avg("actual_mwh")).first()[0] or 0.0
    # One row per day of the week and per hour of the day.
    known = test.join(F.broadcast(changes), "day_of_week", "left").join(F.broadcast(usual), "hour_of_day", "left")
    scaled = F.col("before_1") * F.coalesce("change", F.lit(1.0))
    return known.select("timestamp_utc", "actual_mwh", F.coalesce(scaled, "before_2", "before_7", "usual", F.lit(overall)).alias("predicted_mwh"))
