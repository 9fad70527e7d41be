"""Forecasts of return volatility, learned from the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.returns import ticker_window
from barsmith.operators.metrics import LONG_WINDOW, returns_and_volatility

# Rows over which past returns are averaged: a week, a month, a quarter and a year of trading.
SPANS = [5, 21, 63, 252]
FEATURES = ["return_volatility_10d", *[f"_size_{n}" for n in SPANS]]


def volatility_rows(bars: DataFrame, ahead: int = LONG_WINDOW) -> DataFrame:
    """Per bar: its volatility, the size of past returns, and ``actual``, the volatility of the next ``ahead`` rows.

    ``actual`` is NULL where fewer rows follow.  All other columns use only the bar and those before it.
    """
    w = ticker_window()
    following = w.rowsBetween(1, ahead)
    size, own = F.abs("daily_return"), F.col("return_volatility_10d")
    return returns_and_volatility(bars).select(
        "date",
        "ticker",
        "return_volatility_10d",
        *[F.coalesce(F.avg(size).over(w.rowsBetween(1 - n, Window.currentRow)), own).alias(f"_size_{n}") for n in SPANS],
        F.when(F.count("date").over(following) == ahead, F.stddev_samp("daily_return").over(following)).alias("actual"),
    )


def default_last_day(bars: DataFrame, share: float = 0.75) -> dt.date | None:
    """The date up to which ``share`` of the distinct dates lie."""
    days = bars.select(F.unix_date("date").alias("day")).distinct()
    day = days.agg(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY day)")).first()[0]
    return None if day is None else dt.date(1970, 1, 1) + dt.timedelta(days=int(day))


def train(bars: DataFrame, folder: str) -> None:
    """Fit a linear model of the coming volatility on all of ``bars`` and save it to ``folder``.

    The loss is Huber's, so that a few wild returns don't decide the model.
    With no row to learn from, the saved model has no stage and forecasts the last volatility.
    """
    rows = volatility_rows(bars).dropna(subset=["actual", "return_volatility_10d"])
    stages = []
    if not rows.isEmpty():
        features = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
        learner = LinearRegression(featuresCol="_features", labelCol="actual", predictionCol="_forecast", loss="huber", regParam=1e-6)
        stages = [SQLTransformer(statement="SELECT * EXCEPT (_forecast) FROM __THIS__"), features, learner.fit(features.transform(rows))]
    PipelineModel(stages).write().save(folder)


def forecast(bars: DataFrame, folder: str) -> DataFrame:
    """``forecast`` of every bar's coming volatility by the model saved in ``folder``, beside ``actual``.

    It is NULL only where the bar has no volatility of its own, and never below 0.
    """
    own = F.col("return_volatility_10d")
    rows = PipelineModel.load(folder).transform(volatility_rows(bars).withColumn("_forecast", own))
    forecasts = F.when(own.isNotNull(), F.greatest("_forecast", F.lit(0.0)))
    return rows.select("date", "ticker", own, forecasts.alias("forecast"), "actual")


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast, and of taking the last volatility for it, over the same rows."""
    rows = forecasts.dropna(subset=["return_volatility_10d", "forecast", "actual"])
    return rows.select(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast"),
        F.avg(F.abs(F.col("return_volatility_10d") - F.col("actual"))).alias("last_volatility"),
    )
