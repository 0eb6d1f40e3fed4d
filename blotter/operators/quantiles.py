"""Exact quantiles per group, without shuffling a whole group to one task.

Values are counted in narrow logarithmic bins, and the counts identify the few bins that contain the
target ranks. Those bins are split into slices, so each sort covers only one slice's distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import widen_integer, floor_divide
from blotter.operators.joins import join_lookup

# Each bin is about 1% wide, and about 8,000 bins cover the full 64-bit integer range.
BINS_PER_DOUBLING = 64


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    interpolate: bool,
) -> DataFrame:
    """Compute the row count `rows`, non-null count `n`, `mean` and named percentiles per group.

    `value_col` must be an integer column. With `interpolate`, percentile p is at position 1 + p(n - 1) of
    the sorted values; otherwise it is the smallest value whose cumulative share is at least p (nearest rank).
    """
    n = F.col("n")
    ranks, percentile_exprs = {}, {}
    for name, percentile in percentiles.items():
        if interpolate:
            rank = floor_divide((n - 1) * percentile, 100) + 1
            ranks |= {name: rank, f"{name}_next": F.least(rank + 1, n)}
            percentile_exprs[name] = F.col(name) + (
                F.col(f"{name}_next") - F.col(name)
            ) * ((n - 1) * percentile % 100 / 100)
        else:
            ranks[name] = floor_divide(n * percentile + 99, 100)
            percentile_exprs[name] = F.col(name)
    rank_values = _values_at_ranks(df, keys, value_col, ranks)
    return rank_values.select(
        *keys,
        "rows",
        "n",
        "mean",
        *[expr.alias(name) for name, expr in percentile_exprs.items()],
    )


def _values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: dict[str, Column]
) -> DataFrame:
    """Return each group's values at the given 1-based ranks, which are expressions over `n`."""
    magnitude = F.abs(F.col("value").cast("double"))
    value_counts = (
        df.groupBy(*keys, F.col(value_col).alias("value"))
        .count()
        .withColumn(
            "bin",
            F.floor(F.signum("value") * F.log2(magnitude + 1) * BINS_PER_DOUBLING),
        )
    )
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("size")),
    )
    target_bins = _cumulative_bin_counts(value_counts, keys).filter(
        contains_rank | (F.col("n") == 0)
    )

    # A slice width of sqrt(bin width) bounds both the distinct values per slice and the number of slices.
    bin_width = F.pow(2.0, F.abs("bin") / BINS_PER_DOUBLING) / BINS_PER_DOUBLING
    sliced_df = join_lookup(value_counts, target_bins, [*keys, "bin"]).withColumn(
        "slice", F.call_function("div", F.col("value"), F.ceil(F.sqrt(bin_width)))
    )
    slice_counts = sliced_df.groupBy(*keys, "bin", "slice").agg(
        F.sum("count").alias("count")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("slice")
    slice_window = Window.partitionBy(*keys, "bin", "slice")
    offsets = slice_counts.select(
        *keys,
        "bin",
        "slice",
        (F.sum("count").over(bin_window) - F.col("count")).alias("offset"),
    )
    ranked_df = join_lookup(sliced_df, offsets, [*keys, "bin", "slice"]).withColumn(
        "last_rank",
        F.col("below")
        + F.col("offset")
        + F.sum("count").over(slice_window.orderBy("value")),
    )
    return ranked_df.groupBy(*keys, "rows", "n", "mean").agg(
        *[
            F.min(F.when(F.col("last_rank") >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        ]
    )


def _cumulative_bin_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bin's `size`, the number of values `below` it, and its group's totals."""
    bins = value_counts.groupBy(*keys, "bin").agg(
        F.sum("count").alias("rows"),
        F.sum(widen_integer("value") * F.col("count")).alias("sum"),
    )
    bin_size = F.when(F.col("bin").isNotNull(), F.col("rows")).otherwise(0)
    group_window = Window.partitionBy(*keys)
    return bins.select(
        *keys,
        "bin",
        bin_size.alias("size"),
        (F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size).alias("below"),
        F.sum("rows").over(group_window).alias("rows"),
        F.sum(bin_size).over(group_window).alias("n"),
        F.try_divide(
            F.sum("sum").over(group_window).cast("double"),
            F.sum(bin_size).over(group_window),
        ).alias("mean"),
    )
