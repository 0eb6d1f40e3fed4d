"""Demand forecasting by station area, with a separate time series and model for each station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import month_label
from blotter.models.arima import forecast_arima
from blotter.models.changepoints import forecast_changepoints
from blotter.models.comparison import (
    MODELS,
    Forecaster,
    backtest_origins,
    refit_at_origins,
)
from blotter.models.seasonal import backtest, forecast_trend_season
from blotter.models.smoothing import fit_holt
from blotter.operators.partitions import repartition_by_key
from blotter.operators.series import (
    compute_diff_autocorrelation,
    lagged_value,
    fill_gaps,
    with_month_label,
    last_active_index,
)
from blotter.plans.fire.operations import count_daily_station_calls
from blotter.plans.forecasts.transports import (
    MONTHS_PER_QUARTER,
    is_complete_month,
    count_monthly_transports,
)
from blotter.scratch import checkpoint
from blotter.sources.datasets import FIRE_CALLS
from blotter.sources.tables import Table

STATION_KEY = ["station_area"]
SHORT_SERIES_MODEL = "changepoints"


def station_series(calls: DataFrame) -> DataFrame:
    """Count monthly hospital transports, filling gaps from each station's first month to the latest month overall."""
    counts = count_monthly_transports(
        calls.filter("station_area is not null"), STATION_KEY
    )
    return fill_gaps(
        repartition_by_key(counts, STATION_KEY),
        STATION_KEY,
        "month",
        through=last_active_index(counts, "month"),
    )


def build_differenced_series(calls: DataFrame) -> DataFrame:
    """Extend `station_series` with a time index `t` and month-over-month and year-over-year differences."""
    series = station_series(calls).select(
        *STATION_KEY,
        "month",
        (
            F.row_number().over(Window.partitionBy(STATION_KEY).orderBy("month")) - 1
        ).alias("t"),
        "y",
        (F.col("y") - lagged_value(STATION_KEY, 1)).alias("change"),
        (F.col("y") - lagged_value(STATION_KEY, 12)).alias("yearly_change"),
    )
    return with_month_label(series)


def compute_autocorrelations(calls: DataFrame, max_lag: int = 12) -> DataFrame:
    """Compute the autocorrelation of each station's monthly differences to help choose model order and seasonality."""
    return compute_diff_autocorrelation(station_series(calls), STATION_KEY, max_lag)


def run_station_forecasts(
    spark: SparkSession, source: Table, target: Table, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Overwrite `target` with each station's monthly fitted values and forecasts, and read it back."""
    target.require_apart_from(spark, source)
    calls = FIRE_CALLS.only("station_area", "unit_type", "hospital_timestamp").read(
        spark, source
    )
    fitted = with_month_label(
        forecast_trend_season(station_series(calls), STATION_KEY, horizon)
    )
    return target.publish(fitted.withColumnRenamed("y", "observed"))


def forecast_stations_arima(
    calls: DataFrame, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Forecast the next `horizon` months with a separate ARIMA(1,1,1) model per station."""
    return with_month_label(forecast_arima(station_series(calls), STATION_KEY, horizon))


def forecast_stations_changepoint(
    calls: DataFrame, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Estimate each station's piecewise trend, seasonality and intervals for its history and the next `horizon` months.

    Incomplete months are excluded from the fit and have a null `observed` count.
    """
    fitted = _restrict_to_complete_months(forecast_changepoints, calls)(
        station_series(calls), STATION_KEY, horizon
    )
    return with_month_label(fitted).withColumnRenamed("y", "observed")


def _restrict_to_complete_months(model: Forecaster, calls: DataFrame) -> Forecaster:
    masked_y = F.when(is_complete_month(calls), F.col("y"))
    return lambda series, keys, horizon: model(
        series.withColumn("y", masked_y), keys, horizon
    )


def evaluate_candidate_models(
    calls: DataFrame,
    horizon: int = MONTHS_PER_QUARTER,
    num_origins: int = 12,
    min_train_months: int = 25,
) -> DataFrame:
    """Forecast each station with every model, from its latest month and from `num_origins` backtest origins.

    The model with the lowest `mae` is marked `chosen`, with ties broken alphabetically. A series too short to
    give every backtest fit `min_train_months` months uses only its latest origin and falls back to the model
    that needs the least history.
    """
    station_window = Window.partitionBy(STATION_KEY)
    series = station_series(calls).withColumns(
        {
            "length": F.count("*").over(station_window),
            "last_month": F.max("month").over(station_window),
        }
    )
    can_backtest = F.col("length") >= min_train_months + num_origins - 1 + horizon
    past_origins = F.when(
        can_backtest, backtest_origins(STATION_KEY, horizon, num_origins)
    ).otherwise(F.array())
    models = {
        **MODELS,
        "changepoints": _restrict_to_complete_months(forecast_changepoints, calls),
    }
    all_origins = F.array_append(past_origins, F.col("last_month"))
    forecasts = refit_at_origins(
        series.filter("length > 1"), STATION_KEY, models, horizon, all_origins
    )
    mae = F.avg(F.abs(F.col("predicted") - F.col("actual"))).over(
        Window.partitionBy(*STATION_KEY, "model")
    )
    best_model = F.min(F.when(F.col("mae").isNotNull(), F.struct("mae", "model"))).over(
        station_window
    )["model"]
    return forecasts.withColumn("mae", mae).select(
        *STATION_KEY,
        "model",
        month_label("origin").alias("origin"),
        "horizon",
        month_label("month").alias("month_year"),
        F.col("predicted").alias("forecast"),
        "phi",
        "theta",
        "actual",
        "mae",
        (F.col("model") == F.coalesce(best_model, F.lit(SHORT_SERIES_MODEL))).alias(
            "chosen"
        ),
    )


def run_model_selection(
    spark: SparkSession, source: Table, target: Table, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Overwrite `target` with each station's selected model and `horizon`-month forecast; return all evaluations."""
    target.require_apart_from(spark, source)
    projected_dataset = FIRE_CALLS.only(
        "station_area", "unit_type", "hospital_timestamp", "received_timestamp"
    )
    evaluations = checkpoint(
        evaluate_candidate_models(projected_dataset.read(spark, source), horizon)
    )
    target.replace(
        evaluations.filter("chosen and actual is null").select(
            *STATION_KEY, "model", "month_year", "forecast"
        )
    )
    return evaluations


def compute_backtest_scores(
    calls: DataFrame,
    horizon: int = MONTHS_PER_QUARTER,
    num_origins: int = 12,
    min_train_months: int = 25,
) -> DataFrame:
    """Compute backtest errors for the demand model and two naive baselines, per station and horizon."""
    return backtest(
        station_series(calls), STATION_KEY, horizon, num_origins, min_train_months
    )


def smooth_daily_calls(
    calls: DataFrame, level_weight: float = 0.1, trend_weight: float = 0.02
) -> DataFrame:
    """Estimate the level and trend of each station's daily calls with Holt's method, as of the latest day overall."""
    counts = count_daily_station_calls(calls)
    series = fill_gaps(
        repartition_by_key(counts, STATION_KEY),
        STATION_KEY,
        "day",
        through=last_active_index(counts, "day"),
    )
    return fit_holt(series, STATION_KEY, level_weight, trend_weight)
