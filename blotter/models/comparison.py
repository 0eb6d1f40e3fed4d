"""Forecast model comparison using rolling-origin backtests."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.models.arima import forecast_arima
from blotter.models.changepoints import forecast_changepoints
from blotter.models.seasonal import forecast_trend_season
from blotter.operators.partitions import repartition_by_key
from blotter.operators.unions import union_with_tag
from blotter.scratch import checkpoint

# Takes a monthly series, its keys and a horizon. Returns at least the future months, with a `predicted` column.
Forecaster = Callable[[DataFrame, Sequence[str], int], DataFrame]


def _arima_forecaster(
    series: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    forecasts = forecast_arima(series, keys, horizon)
    return forecasts.selectExpr(
        *keys, "month", "bigint(null) as y", "forecast as predicted", "phi", "theta"
    )


MODELS: Mapping[str, Forecaster] = {
    "trend_season": forecast_trend_season,
    "changepoints": forecast_changepoints,
    "arima": _arima_forecaster,
}


def backtest_origins(keys: Sequence[str], horizon: int, origins: int) -> Column:
    """Return an array of each key's last `origins` months that leave a full horizon for evaluation."""
    last_origin = F.max("month").over(Window.partitionBy(*keys)) - horizon
    return F.sequence(last_origin - origins + 1, last_origin)


def refit_at_origins(
    series: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, Forecaster],
    horizon: int,
    origins: Column,
) -> DataFrame:
    """Return `predicted` per key, `model`, `origin` and `horizon`, with the `actual` count where available.

    Each fit uses only data up to its origin. The origin is an extra grouping key, so all fits share one query plan.
    """
    series = checkpoint(series)
    fold_keys = [*keys, "origin"]
    training = (
        series.withColumn("origin", origins)
        .withColumn("origin", F.explode("origin"))
        .filter("month <= origin")
    )
    forecasts = {
        name: fit(repartition_by_key(training, fold_keys), fold_keys, horizon)
        for name, fit in models.items()
    }
    return (
        union_with_tag("model", forecasts)
        .filter("month > origin")
        .join(
            series.select(*keys, "month", F.col("y").alias("actual")),
            [*keys, "month"],
            "left",
        )
        .withColumn("horizon", F.col("month") - F.col("origin"))
    )


def compare_models(
    series: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, Forecaster],
    horizon: int,
    origins: int,
) -> DataFrame:
    """Return the number of evaluated `forecasts` and their `mae` and `rmse` per key, `model` and `horizon`.

    Each model is refitted at each of the `backtest_origins`. The series must have no gaps.
    """
    error = F.col("predicted") - F.col("actual")
    return (
        refit_at_origins(
            series, keys, models, horizon, backtest_origins(keys, horizon, origins)
        )
        .filter(error.isNotNull())
        .groupBy(*keys, "model", "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
        )
    )
