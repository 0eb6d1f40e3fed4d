"""Entry points for building demand time series and forecasts from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.forecasts import stations, transports, volumes
from blotter.plans.loads.daily import IncrementalLoad
from blotter.plans.loads.feeds import CALL_FEED
from blotter.scratch import new_scratch_path
from blotter.sources.datasets import FIRE_CALLS, SERVICE_REQUESTS, WAREHOUSE_CALLS
from blotter.sources.tables import Table


def hospital_transport_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly model job and return the stored hospital transport forecast with historical values."""
    target = Table(new_scratch_path(spark, "transport_forecast"))
    return transports.run_transport_forecast(
        spark, FIRE_CALLS.table(data_dir), target
    ).drop("predicted")


def hospital_transport_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's hospital transports with ARIMA(1,1,1)."""
    return transports.forecast_city_arima(FIRE_CALLS.load(spark, data_dir))


def hospital_transport_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast citywide hospital transports from complete months, with changepoints, seasonality and 80% intervals."""
    return transports.forecast_city_changepoint(FIRE_CALLS.load(spark, data_dir))


def transport_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA against an additive model on the last year of citywide transports."""
    return transports.compute_model_scores(FIRE_CALLS.load(spark, data_dir))


def trimmed_transport_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hospital transports for charting, excluding early months and incomplete trailing months."""
    return transports.build_chart_series(FIRE_CALLS.load(spark, data_dir))


def retrain_forecast_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, load new fire calls, retrain, and compare both forecasts with actuals."""
    store_dir = new_scratch_path(spark, "retrained_forecast")
    load = IncrementalLoad(spark, CALL_FEED, WAREHOUSE_CALLS.table(data_dir), store_dir)
    load.seed(FIRE_CALLS.table(data_dir))
    history = transports.ForecastHistory(spark, f"{store_dir}/forecast")
    history.retrain(FIRE_CALLS.table(store_dir))
    load.run()
    history.retrain(FIRE_CALLS.table(store_dir))
    return history.against_actuals()


def station_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly hospital transport series per station, with first and seasonal differences."""
    return stations.build_differenced_series(FIRE_CALLS.load(spark, data_dir))


def station_change_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each station's monthly differences at lags of 1 to 12 months."""
    return stations.compute_autocorrelations(FIRE_CALLS.load(spark, data_dir))


def station_seasonal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each station's fitted values and next-quarter forecast from a trend and seasonality model."""
    target = Table(new_scratch_path(spark, "station_forecasts"))
    return stations.run_station_forecasts(spark, FIRE_CALLS.table(data_dir), target)


def station_arima_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next quarter with a separate ARIMA(1,1,1) model per station."""
    return stations.forecast_stations_arima(FIRE_CALLS.load(spark, data_dir))


def demand_trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's demand with automatic changepoint detection, yearly seasonality and 80% intervals."""
    return stations.forecast_stations_changepoint(FIRE_CALLS.load(spark, data_dir))


def select_and_publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's model by backtest error, publish its next-quarter forecast, and return all evaluations."""
    target = Table(new_scratch_path(spark, "chosen_forecasts"))
    return stations.run_model_selection(spark, FIRE_CALLS.table(data_dir), target).drop(
        "month_year"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand model against two naive baselines on past quarters, per station and horizon."""
    return stations.compute_backtest_scores(FIRE_CALLS.load(spark, data_dir))


def smoothed_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current level and trend of each station's daily calls using exponential smoothing."""
    return stations.smooth_daily_calls(FIRE_CALLS.load(spark, data_dir))


def call_type_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each call type's monthly volume into trend, seasonal and residual components."""
    return volumes.decompose_call_type_volumes(FIRE_CALLS.load(spark, data_dir))


def request_volume_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-ahead forecasts with 80% intervals for each request category, alongside 2022 actuals."""
    return volumes.forecast_holdout_requests(
        SERVICE_REQUESTS.load(spark, data_dir), year=2022
    )
