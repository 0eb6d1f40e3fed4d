"""Watermark helpers for time-based incremental loads."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import timestamp_literal

Watermark = date | datetime | str | None


def get_high_water_mark(df: DataFrame, time_col: Column) -> Watermark:
    """Return the maximum value of `time_col`, or None if there is none."""
    return df.agg(F.max(time_col)).first()[0]


def is_after(time_col: Column, watermark: Watermark) -> Column:
    """Check that `time_col` is strictly after `watermark`, or just non-null if there is no watermark.

    The watermark is a literal, so the predicate can be pushed down to the source scan.
    """
    if watermark is None:
        return time_col.isNotNull()
    return time_col > (
        timestamp_literal(watermark)
        if isinstance(watermark, datetime)
        else F.lit(watermark)
    )


def get_batch_cutoff(
    candidates: DataFrame, time_col: Column, batch_size: int
) -> Watermark:
    """Return the time of the `batch_size`-th oldest row, the latest time if there are fewer, or None if empty.

    Loading up to and including the cutoff keeps rows with equal times in one batch, so the next run's watermark
    skips nothing. Rows are pre-aggregated by time, so at most `batch_size` rows reach the unpartitioned window.
    """
    oldest_counts = (
        candidates.groupBy(time_col.alias("time"))
        .count()
        .orderBy("time")
        .limit(batch_size)
    )
    rows_before = F.sum("count").over(Window.orderBy("time")) - F.col("count")
    return get_high_water_mark(
        oldest_counts.withColumn("before", rows_before).filter(
            F.col("before") < batch_size
        ),
        F.col("time"),
    )
