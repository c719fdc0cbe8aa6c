"""Next week's actions and active posts, forecast from the weekly history of both services.

The weekly series (rows of both logs per complete week, distinct posts per
complete week) comes from the report's own metrics.  For each series a
linear trend over the week number is fitted by least squares (MLlib
``LinearRegression``, exact normal-equation solver) and extended one week.
The residual spread over the history gives a rough interval.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of
from feedlens.operators.growth import weekly_actions, weekly_active_posts


def weekly_history(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """(event_week, series, value): the two weekly series the forecast extends."""
    actions = weekly_actions(activity, as_of).select(
        "event_week", F.lit("actions").alias("series"), F.col("actions").cast("double").alias("value"))
    posts = weekly_active_posts(activity, as_of).select(
        "event_week", F.lit("posts").alias("series"), F.col("posts").cast("double").alias("value"))
    return actions.unionByName(posts)


def _fit_trend(history: DataFrame, series: str, target_index: int):
    rows = history.where(F.col("series") == series)
    data = VectorAssembler(inputCols=["week_index"], outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="value", solver="normal",
                             regParam=0.0).fit(data)
    summary = model.summary
    point = model.intercept + model.coefficients[0] * target_index
    return point, summary.rootMeanSquaredError, summary.numInstances


def weekly_actions_forecast(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Forecast of the week starting on the Monday of ``as_of``'s week, one row per series.

    Columns: forecast_week, series ('actions' or 'posts'), forecast, low,
    high (forecast -/+ 2 x residual RMSE) and weeks_used.  With less than two
    weeks of history the forecast and its bounds are null.
    """
    spark = activity.sparkSession
    target = monday_of(as_of)
    history = weekly_history(activity, as_of).withColumn(
        "week_index", (F.datediff("event_week", F.lit(target)) / 7).cast("double")).cache()
    rows = []
    for series in ("actions", "posts"):
        weeks = history.where(F.col("series") == series).limit(2).count()
        if weeks < 2:
            rows.append((target, series, None, None, None, weeks))
            continue
        point, rmse, n = _fit_trend(history, series, 0)
        rows.append((target, series, float(max(point, 0.0)), float(max(point - 2 * rmse, 0.0)),
                     float(point + 2 * rmse), int(n)))
    history.unpersist()
    schema = ("forecast_week date, series string, forecast double, low double, high double, "
              "weeks_used bigint")
    return spark.createDataFrame(rows, schema)
