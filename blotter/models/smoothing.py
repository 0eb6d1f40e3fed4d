"""Holt's linear exponential smoothing of daily series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.operators.series import collect_ordered_values


def fit_holt(
    series: DataFrame, keys: Sequence[str], level_weight: float, trend_weight: float
) -> DataFrame:
    """Fit each key's gap-free series and return `days`, the final `level` and `trend`, and the one-day-ahead `mae`.

    The level is initialised to the first day's value and the trend to zero.
    """

    def update_state(state: Column, y: Column) -> Column:
        prediction = state["level"] + state["trend"]
        error = y - prediction
        return named_struct(
            level=prediction + error * level_weight,
            trend=state["trend"] + error * (level_weight * trend_weight),
            errors=state["errors"] + F.abs(error),
        )

    initial_state = named_struct(
        level=F.col("counts")[0].cast("double"), trend=F.lit(0.0), errors=F.lit(0.0)
    )
    smoothed = (
        series.groupBy(*keys)
        .agg(
            collect_ordered_values("day").alias("counts"),
            F.count("*").cast("int").alias("days"),
        )
        .withColumn(
            "last",
            F.aggregate(
                F.slice("counts", 2, F.col("days")), initial_state, update_state
            ),
        )
    )
    mae = F.try_divide("last.errors", F.col("days") - 1)
    return smoothed.select(*keys, "days", "last.level", "last.trend", mae.alias("mae"))
