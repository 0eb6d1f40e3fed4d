"""Quarter-ahead forecasts of monthly volumes, retrained at the start of every calendar quarter."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_divide

LEVEL_QUARTERS = 4
SEASON_YEARS = 8
ERROR_QUARTERS = 8
# Pseudocounts that shrink the seasonal and growth factors towards 1 to stabilise low-volume series.
SEASON_PRIOR_EVENTS = 20
GROWTH_PRIOR_EVENTS = 1000
# Added to the Poisson variance so that a zero forecast still has a non-zero prediction interval.
MIN_EXPECTED_EVENTS = 0.1


def rolling_forecasts(
    series: DataFrame, keys: Sequence[str], coverage: float = 0.8
) -> DataFrame:
    """Add `forecast`, `lower` and `upper` to each month of a gap-free series, using only earlier quarters.

    The forecast is level * growth * seasonality, where level is the trailing one-year mean. Growth is
    the ratio of actuals to levels over the last year. Seasonality is that ratio for the same month in
    earlier years, normalised by all months of those years so that past growth is not extrapolated.
    Intervals assume Poisson variance, scaled up by any overdispersion in the model's recent errors.
    """
    by_quarter = Window.partitionBy(*keys).orderBy(floor_divide("month", 3))
    last_year = by_quarter.rangeBetween(-LEVEL_QUARTERS, -1)
    error_window = by_quarter.rangeBetween(-ERROR_QUARTERS, -1)
    same_months = (
        Window.partitionBy(*keys, F.col("month") % 12)
        .orderBy("month")
        .rowsBetween(-SEASON_YEARS, -1)
    )
    y = F.col("y")
    level = F.col("_level")
    forecast = F.col("forecast")

    def ratio_to_level(window: WindowSpec, prior_events: int) -> Column:
        actual = F.sum(F.when(level.isNotNull(), y)).over(window)
        expected = F.sum(level).over(window)
        return F.coalesce(
            (actual + prior_events) / (expected + prior_events), F.lit(1.0)
        )

    all_months = by_quarter.rangeBetween(-4 * SEASON_YEARS, -1)
    seasonality = ratio_to_level(same_months, SEASON_PRIOR_EVENTS) / ratio_to_level(
        all_months, 12 * SEASON_PRIOR_EVENTS
    )
    growth = ratio_to_level(last_year, GROWTH_PRIOR_EVENTS)
    poisson_variance = forecast + MIN_EXPECTED_EVENTS
    dispersion = F.try_divide(
        F.sum((y - forecast) ** 2).over(error_window),
        F.sum(poisson_variance).over(error_window),
    )
    stddev = F.sqrt(F.greatest(dispersion, F.lit(1.0)) * poisson_variance)
    return (
        series.withColumn("_level", F.avg(y).over(last_year))
        .withColumn("forecast", F.coalesce(level * growth * seasonality, F.lit(0.0)))
        .withColumn("_margin", stddev * NormalDist().inv_cdf(0.5 + coverage / 2))
        .withColumn("lower", F.greatest(forecast - F.col("_margin"), F.lit(0.0)))
        .withColumn("upper", forecast + F.col("_margin"))
        .drop("_level", "_margin")
    )
