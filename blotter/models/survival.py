"""Kaplan-Meier survival curves, which account for both ended and ongoing (right-censored) cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def estimate_survival_curves(
    cases: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Return `at_risk`, `ended` and the survival probability `surviving` per key and duration at which cases ended.

    `duration_col` is the case's age when it ended or was censored, in whole days or a similar unit.
    Cases are pre-aggregated by duration, so window size is bounded by the date range.
    """
    counts = cases.groupBy(*keys, duration_col).agg(
        F.count("*").alias("cases"), F.count_if(event_col).alias("ended")
    )
    key_window = Window.partitionBy(*keys)
    risk_table = counts.withColumn(
        "at_risk", F.sum("cases").over(key_window.orderBy(F.desc(duration_col)))
    ).filter("ended > 0")
    survival_probability = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        key_window.orderBy(duration_col)
    )
    return risk_table.select(
        *keys, duration_col, "at_risk", "ended", survival_probability.alias("surviving")
    )
