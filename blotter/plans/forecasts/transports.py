"""Forecast citywide demand for ambulance transports to hospital. Stored rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import month_index
from blotter.models.arima import forecast_arima
from blotter.models.changepoints import forecast_changepoints
from blotter.models.comparison import MODELS, Forecaster, compare_models
from blotter.models.seasonal import forecast_trend_season
from blotter.operators.series import (
    fill_gaps,
    with_month_label,
    monthly_counts,
    trim_series,
)
from blotter.plans.records import is_ambulance
from blotter.scratch import checkpoint
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import FIRE_CALLS
from blotter.sources.tables import Table

# Default forecast horizon, and the number of leading and trailing months excluded from the chart.
MONTHS_PER_QUARTER = 3
CHART_HEAD = 50
CHART_TAIL = 2


def count_monthly_transports(calls: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count transports by month of hospital arrival. Months with no transports are omitted."""
    return monthly_counts(calls.filter(is_ambulance()), keys, "hospital_timestamp")


def is_complete_month(calls: DataFrame) -> Column:
    """Return whether `month` is fully covered, i.e. strictly between the first and last months in `calls`."""
    month = month_index("received_timestamp")
    first_month, last_month = calls.agg(F.min(month), F.max(month)).first()
    return (
        F.lit(False)
        if first_month is None
        else (F.col("month") > first_month) & (F.col("month") < last_month)
    )


def complete_months(calls: DataFrame) -> DataFrame:
    """Return the gap-filled citywide transport series for the months fully covered by `calls`."""
    last_month = calls.agg(F.max(month_index("received_timestamp"))).scalar()
    return fill_gaps(
        count_monthly_transports(calls), [], "month", through=last_month
    ).filter(is_complete_month(calls))


def build_chart_series(
    calls: DataFrame, head: int = CHART_HEAD, tail: int = CHART_TAIL
) -> DataFrame:
    """Return the citywide series, excluding the first `head` months and the incomplete last `tail` months."""
    trimmed = with_month_label(
        trim_series(count_monthly_transports(calls), [], head, tail)
    )
    return trimmed.select("month_year", "position", F.col("y").alias("count")).orderBy(
        "position"
    )


def forecast_city_arima(
    calls: DataFrame, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Return an ARIMA(1,1,1) forecast for the next `horizon` months, with the fitted coefficients."""
    return with_month_label(
        forecast_arima(count_monthly_transports(calls), [], horizon)
    )


def forecast_city_changepoint(
    calls: DataFrame, horizon: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Return the piecewise trend, seasonality and intervals for complete months and the next `horizon` months."""
    fitted = forecast_changepoints(complete_months(calls), [], horizon)
    return with_month_label(fitted).withColumnRenamed("y", "observed")


def compute_model_scores(
    calls: DataFrame, horizon: int = MONTHS_PER_QUARTER, num_origins: int = 12
) -> DataFrame:
    """Backtest ARIMA and the additive models on the latest complete months and return errors per horizon."""
    return compare_models(complete_months(calls), [], MODELS, horizon, num_origins)


def run_transport_forecast(
    spark: SparkSession,
    source: Table,
    target: Table,
    horizon: int = MONTHS_PER_QUARTER,
    model: Forecaster = forecast_trend_season,
    only_complete_months: bool = False,
) -> DataFrame:
    """Run the weekly retraining job and overwrite `target` with fitted values and a `horizon`-month forecast.

    The table contains `month_year` and an integer `count`. It is read back and returned along with
    the `observed` count and the unrounded `predicted` value.
    """
    target.require_apart_from(spark, source)
    required_columns = ["unit_type", "hospital_timestamp"]
    if only_complete_months:
        series = complete_months(
            FIRE_CALLS.only(*required_columns, "received_timestamp").read(spark, source)
        )
    else:
        series = count_monthly_transports(
            FIRE_CALLS.only(*required_columns).read(spark, source)
        )
    fitted = checkpoint(with_month_label(model(series, [], horizon)))
    # Round before casting so that floating-point error does not truncate an exact 5 to 4.
    forecast = fitted.select(
        "month_year", F.round("predicted", 6).cast("bigint").alias("count")
    )
    target.replace(forecast)
    stored = target.read(spark, forecast.schema).join(fitted, "month_year")
    return stored.select(
        "month_year", F.col("y").alias("observed"), "count", "predicted"
    ).orderBy("month_year")


class ForecastHistory:
    """Stores the current forecast and every trained version for comparison with actuals."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.current = Table(f"{path}/current")
        self.versions = BatchTable(
            spark,
            f"{path}/versions",
            "month_year string, observed bigint, predicted double",
        )

    def retrain(self, source: Table, horizon: int = MONTHS_PER_QUARTER) -> None:
        """Overwrite the current forecast and append the new one to the version history."""
        self.versions.append(
            run_transport_forecast(self.spark, source, self.current, horizon)
        )

    def against_actuals(self) -> DataFrame:
        """Join each version's forecast months to the actual counts observed in the latest version."""
        forecasts = self.versions.read().filter("observed is null")
        actuals = self.versions.read_last().select(
            "month_year", F.col("observed").alias("actual")
        )
        return forecasts.join(actuals, "month_year", "left").select(
            F.col("batch").alias("version"),
            "month_year",
            F.col("predicted").alias("forecast"),
            "actual",
        )
