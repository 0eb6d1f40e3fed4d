"""Monthly volumes by call type and request category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.models.quarterly import rolling_forecasts
from blotter.operators.series import (
    decompose,
    fill_gaps,
    with_month_label,
    monthly_counts,
)
from blotter.plans.records import get_dated_requests


def decompose_call_type_volumes(calls: DataFrame) -> DataFrame:
    """Decompose monthly distinct call counts per call type into trend, seasonality and residual."""
    keys = ["call_type"]
    counts = monthly_counts(
        calls.filter("call_type is not null"),
        keys,
        "received_timestamp",
        distinct="call_number",
    )
    return with_month_label(
        decompose(fill_gaps(counts, keys, "month"), keys)
    ).withColumnRenamed("y", "calls")


def forecast_holdout_requests(
    requests: DataFrame, year: int, min_months: int = 24
) -> DataFrame:
    """Return actual monthly volumes per category for `year`, with the forecasts made before each quarter.

    Only categories with requests in at least `min_months` months before that year are forecast.
    """
    keys, january = ["category"], year * 12
    december = january + 11
    counts = monthly_counts(
        get_dated_requests(requests).filter("category is not null"), keys, "created"
    )
    eligible_counts = (
        counts.filter(F.col("month") <= december)
        .withColumn(
            "active_months",
            F.count_if(F.col("month") < january).over(Window.partitionBy(keys)),
        )
        .filter(F.col("active_months") >= min_months)
        .drop("active_months")
    )
    forecasts = rolling_forecasts(
        fill_gaps(eligible_counts, keys, "month", through=F.lit(december)), keys
    )
    return with_month_label(
        forecasts.filter(F.col("month") >= january)
    ).withColumnRenamed("y", "actual")
