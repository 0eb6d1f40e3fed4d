"""Daily concurrency and coverage of half-open [start, end) intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import MICROSECOND, day_of, elapsed, start_of_day
from blotter.operators.series import fill_gaps


def daily_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximum concurrency (`peak`) and when it is first reached (`peak_at`) per key and `day`.

    A sweep line reduces each day independently to one row, counting from zero. Intervals still open from
    earlier days are added afterwards, since they affect the value of the peak but not its time.
    """
    endpoints = F.stack(
        F.lit(2), F.col(start_col), F.lit(1), F.col(end_col), F.lit(-1)
    ).alias("at", "change")
    # Pre-aggregate so that the sweep gets only one row per timestamp, even for a hot key.
    deltas = (
        intervals.filter(F.col(start_col) < F.col(end_col))
        .select(*keys, endpoints)
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    days = fill_gaps(_sweep_days(deltas, keys), keys, "day")
    carried_over = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("day")
    ) - F.col("change")
    return days.select(
        *keys,
        "day",
        (carried_over + F.col("rise")).alias("peak"),
        (start_of_day("day") + F.col("rise_micros") * MICROSECOND).alias("peak_at"),
    ).filter("peak > 0")


def _sweep_days(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the net `change` and the maximum `rise` above the previous day's closing count, per key and `day`.

    The maximum is first reached `rise_micros` after midnight. All three are zero for a day with no changes.
    """
    # Repartition by the expression to avoid shuffling an extra day column.
    by_day = deltas.repartition(*keys, day_of("at")).withColumn("day", day_of("at"))
    running_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = by_day.withColumn("rise", F.sum("change").over(running_window))
    # Without a change at midnight, the day starts with a rise of zero, which is the peak unless later exceeded.
    peaks_at_midnight = (F.min("at") > start_of_day("day")) & (F.max("rise") <= 0)
    peak_time = F.min_by("at", F.struct(-F.col("rise"), "at"))
    return running_totals.groupBy(*keys, "day").agg(
        F.sum("change").alias("change"),
        F.when(peaks_at_midnight, 0).otherwise(F.max("rise")).alias("rise"),
        F.when(peaks_at_midnight, 0)
        .otherwise(elapsed(start_of_day("day"), peak_time))
        .alias("rise_micros"),
    )


def daily_coverage(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the microseconds `covered` by at least one interval, per key and `day`.

    Intervals are split at midnight. Among segments with the same start time, only the longest is shuffled.
    """
    days = F.explode(
        F.sequence(day_of(start_col), day_of(F.col(end_col) - MICROSECOND))
    )
    segments = (
        intervals.filter(F.col(start_col) < F.col(end_col))
        .withColumn("day", days)
        .groupBy(
            *keys, "day", F.greatest(start_col, start_of_day("day")).alias("opens")
        )
        .agg(F.max(F.least(end_col, start_of_day(F.col("day") + 1))).alias("closes"))
    )
    preceding_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_from = F.greatest("opens", F.max("closes").over(preceding_window))
    added_coverage = segments.withColumn(
        "gain", F.greatest(elapsed(uncovered_from, "closes"), F.lit(0))
    )
    return added_coverage.groupBy(*keys, "day").agg(F.sum("gain").alias("covered"))
