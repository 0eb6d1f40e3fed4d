"""Approximate aggregations using mergeable, bounded-size sketches built map-side."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The KLL parameter k: about 100 KB, with a rank error below 0.1%.
QUANTILE_PRECISION = 4096
# Counters per frequent-items sketch: the count error is below 0.03% of all rows.
MAX_ITEMS_TRACKED = 10_000
# For a smaller minimum share s, the sketch grows to this factor / s counters. Spark allows up to a million.
TRACKED_ITEMS_FACTOR = 5
MIN_SUPPORTED_SHARE = TRACKED_ITEMS_FACTOR / 999_999
# Frequent-items sketches are pre-merged in this many buckets, so no task receives one from every input task.
MERGE_PARTITIONS = 256


def build_hll_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `row_count` and a HyperLogLog sketch (`summary`) of `value_col` per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_col, DISTINCT_PRECISION).alias("summary"),
    )


def estimate_distinct_cube(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `row_count` and the estimated `distinct` count over a cube of `keys`. Null keys mark totals."""
    return sketches.cube(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("distinct"),
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    period_col: str,
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate an integer column's named quantiles, with `row_count`, per group and period (null for all periods)."""
    sketches = df.groupBy(group_col, period_col).agg(
        F.kll_sketch_agg_bigint(value_col, QUANTILE_PRECISION).alias("summary")
    )
    merged_sketches = sketches.groupingSets(
        [[group_col, period_col], [group_col]], group_col, period_col
    ).agg(F.kll_merge_agg_bigint("summary", QUANTILE_PRECISION).alias("summary"))
    quantiles = [
        F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).alias(name)
        for name, p in probabilities.items()
    ]
    return merged_sketches.select(
        group_col,
        period_col,
        F.kll_sketch_get_n_bigint("summary").alias("row_count"),
        *quantiles,
    )


def estimate_frequent_items(
    df: DataFrame, keys: Sequence[str], item_col: str, min_share: float
) -> DataFrame:
    """Return items estimated to make up at least `min_share` of their group, with `estimated_rows` and `total_rows`."""
    max_tracked = F.lit(
        max(MAX_ITEMS_TRACKED, math.ceil(TRACKED_ITEMS_FACTOR / min_share))
    )
    partial_sketches = df.groupBy(
        *keys, (F.spark_partition_id() % MERGE_PARTITIONS).alias("part")
    ).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", F.col(item_col), max_tracked).alias(
            "summary"
        ),
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would do on an empty partition.
    merged_sketches = partial_sketches.groupBy(*keys, F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("summary"), max_tracked).alias(
            "summary"
        ),
    )
    # At most 1 / min_share items can reach the threshold; fetch twice as many to allow for overestimates.
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(math.ceil(2 / min_share))
    )
    return merged_sketches.select(
        *keys, F.inline(top_items).alias(item_col, "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
