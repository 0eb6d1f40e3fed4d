"""Demand model with a least-squares linear trend and additive month-of-year seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.series import lagged_value, with_future_months


def fit_trend_season(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit on months with a non-null `y`, and add `trend` and `predicted` to every month.

    A calendar month's seasonal effect is its mean residual from the trend, or 0 if it was never observed.
    Keys with fewer than two observations are dropped because no trend can be fitted.
    """
    key_window = Window.partitionBy(*keys)
    month_window = Window.partitionBy(*keys, F.col("month") % 12)
    trend = F.regr_intercept("y", "_t").over(key_window) + F.regr_slope("y", "_t").over(
        key_window
    ) * F.col("_t")
    seasonal_effect = F.coalesce(
        F.avg(F.col("y") - F.col("trend")).over(month_window), F.lit(0.0)
    )
    return (
        series.withColumn("_t", F.col("month") - F.min("month").over(key_window))
        .withColumn("trend", trend)
        .filter("trend is not null")
        .withColumn("predicted", F.col("trend") + seasonal_effect)
        .drop("_t")
    )


def forecast_trend_season(
    series: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return the fitted history and a `horizon`-month forecast for each key."""
    return fit_trend_season(with_future_months(series, keys, horizon), keys)


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int,
    origins: int,
    min_training: int,
) -> DataFrame:
    """Backtest the model and two naive baselines, returning `mae` and `rmse` per key, `model` and `horizon`.

    The model is refitted at each of the last `origins` months that leave a full horizon for evaluation,
    using only data up to that month. Series must have no gaps, and those too short to provide
    `min_training` months for every fit are excluded.
    """
    key_window = Window.partitionBy(*keys)
    history = series.withColumns(
        {
            "actual": F.col("y"),
            "last_year": lagged_value(keys, 12),
            "length": F.count("*").over(key_window),
            "last_origin": F.max("month").over(key_window) - horizon,
        }
    ).filter(F.col("length") >= min_training + origins - 1 + horizon)
    folds = (
        history.withColumn(
            "origin",
            F.explode(F.sequence(F.col("last_origin") - origins + 1, "last_origin")),
        )
        .withColumn("horizon", F.col("month") - F.col("origin"))
        .filter(F.col("horizon") <= horizon)
        .withColumn("y", F.when(F.col("horizon") <= 0, F.col("y")))
    )
    value_at_origin = F.max(F.when(F.col("horizon") == 0, F.col("y"))).over(
        Window.partitionBy(*keys, "origin")
    )
    forecasts = (
        fit_trend_season(folds, [*keys, "origin"])
        .withColumns(
            {"last_value": value_at_origin, "trend_season": F.col("predicted")}
        )
        .filter("horizon > 0")
        .unpivot(
            [*keys, "horizon", "actual"],
            ["last_value", "last_year", "trend_season"],
            "model",
            "forecast",
        )
    )
    error = F.col("forecast") - F.col("actual")
    return forecasts.groupBy(*keys, "model", "horizon").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
