"""Event sessionization based on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import time_bucket


def aggregate_by_time_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate events per key and time slot of length `gap` into `started`, `ended` and `agg_exprs`.

    Events in the same slot are less than `gap` apart, so they always share a session. The number of
    output rows per key is bounded by the time range regardless of event volume.
    """
    grouped = events.groupBy(*keys, time_bucket(time_col, gap).alias("_slot"))
    return grouped.agg(
        F.min(time_col).alias("started"), F.max(time_col).alias("ended"), *agg_exprs
    ).drop("_slot")


def assign_session_ids(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a `session` ID shared by a key's intervals that overlap or are at most `gap` apart.

    Intervals run from `started` to `ended` and can be `aggregate_by_time_slot` rows or existing sessions.
    """
    time_window = Window.partitionBy(*keys).orderBy("started")
    max_prior_end = F.max("ended").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "_after_gap", F.col("started") > max_prior_end + gap
    )
    return flagged_df.withColumn(
        "session", F.count_if("_after_gap").over(time_window)
    ).drop("_after_gap")
