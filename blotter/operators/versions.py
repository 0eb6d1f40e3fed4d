"""Deduplication and change history for duplicated or versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName
from blotter.operators.skew import is_hot_key, with_time_slice


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given sort order.

    Spark also applies this rank filter before the shuffle, so even a hot key shuffles only one
    row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate to one row per key, keeping the row with the highest `version_col`."""
    return get_first_row_per_key(df, keys, F.desc(version_col))


def get_latest_with_counts(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest row per key, with counts of distinct `versions` and `input_rows`. Keys must be non-null.

    Regular keys use a single window. Hot keys are partially aggregated and deduplicated before shuffling.
    """
    is_hot = is_hot_key(df, keys)
    version_window = Window.partitionBy(*keys).orderBy(version_col)
    numbered_df = df.filter(~is_hot).withColumns(
        {
            "versions": F.dense_rank().over(version_window),
            "input_rows": F.row_number().over(version_window),
            "_is_last": F.lead(F.lit(False), default=True).over(version_window),
        }
    )
    hot_df = df.filter(is_hot)
    hot_counts = hot_df.groupBy(*keys).agg(
        F.count_distinct(version_col).alias("versions"),
        F.count("*").alias("input_rows"),
    )
    hot_latest_df = get_latest_versions(hot_df, keys, version_col).join(
        hot_counts, list(keys)
    )
    return numbered_df.filter("_is_last").drop("_is_last").unionByName(hot_latest_df)


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str], priority_col: str
) -> DataFrame:
    """Build an SCD Type 2 history of `value_cols` per key, with `period`, `valid_from` and `valid_to`.

    Key and timestamp must be non-null. Among rows that share both, the one with the highest `priority_col` is kept.
    """
    is_hot = is_hot_key(df, [key])
    states = df.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.struct(*value_cols).alias("state"),
        priority_col,
    )
    regular_key_periods = _build_periods_single_window(
        states.filter(~is_hot), key, priority_col
    )
    return regular_key_periods.unionByName(
        _build_periods_by_slice(states.filter(is_hot), key, priority_col)
    )


def _build_periods_single_window(
    states: DataFrame, key: str, priority_col: str
) -> DataFrame:
    """Deduplicate, detect changes and build periods using one shuffle and one sort of each key's history."""
    history_window = Window.partitionBy(key).orderBy("valid_from", F.desc(priority_col))

    def filter_changed(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "same", F.col(column).eqNullSafe(F.lag(column).over(history_window))
        ).filter("not same")

    return filter_changed(filter_changed(states, "valid_from"), "state").select(
        key,
        F.row_number().over(history_window).alias("period"),
        "state.*",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
    )


def _build_periods_by_slice(
    states: DataFrame, key: str, priority_col: str
) -> DataFrame:
    """Build periods by detecting changes within time slices, then linking slices through one summary row each."""
    versions = get_latest_versions(
        with_time_slice(states, "valid_from"), [key, "valid_from"], priority_col
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("valid_from")
    flagged_df = versions.withColumn(
        "differs", F.col("state") != F.lag("state").over(slice_window)
    )
    period_starts = flagged_df.join(
        _link_slices(flagged_df, key), [key, "slice"]
    ).filter(F.coalesce("differs", "first_differs"))
    return period_starts.select(
        key,
        (F.col("periods_before") + F.row_number().over(slice_window))
        .cast("int")
        .alias("period"),
        "state.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(slice_window), "next_start").alias(
            "valid_to"
        ),
    )


def _link_slices(flagged_df: DataFrame, key: str) -> DataFrame:
    """Compute each slice's boundary change flag, prior period count and next period start from its key's other slices."""
    slices = flagged_df.groupBy(key, "slice").agg(
        F.min("valid_from").alias("first_time"),
        F.min_by("state", "valid_from").alias("first_state"),
        F.max_by("state", "valid_from").alias("last_state"),
        F.count_if("differs").alias("changes"),
        F.min(F.when(F.col("differs"), F.col("valid_from"))).alias("first_change"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = slices.withColumn(
        "first_differs",
        ~F.col("first_state").eqNullSafe(F.lag("last_state").over(key_window)),
    )
    period_count = F.col("changes") + F.col("first_differs").cast("int")
    first_start = F.when(F.col("first_differs"), F.col("first_time")).otherwise(
        F.col("first_change")
    )
    return slices.select(
        key,
        "slice",
        "first_differs",
        F.coalesce(F.sum(period_count).over(preceding_window), F.lit(0)).alias(
            "periods_before"
        ),
        F.min(first_start).over(following_window).alias("next_start"),
    )
