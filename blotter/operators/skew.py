"""Hot key detection for skewed data, so that only hot keys incur the cost of being split across tasks."""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import epoch_micros
from blotter.operators.sketches import MIN_SUPPORTED_SHARE, estimate_frequent_items

# A key is hot if it reaches both HOT_KEY_SHARE and BUSY_ROWS, or has more rows than one task should sort (TASK_ROWS).
HOT_KEY_SHARE = 0.0005
BUSY_ROWS = 20_000
TASK_ROWS = 20_000_000
SLICES_PER_CORE = 8


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate on `keys` that matches keys with too many rows to sort in one task.

    Triggers a count and one scan of the key columns, which shuffles only sketches. Detection is approximate,
    so callers must produce the same result for a key whether or not it is classified as hot.
    """
    key_hash = F.xxhash64(*keys)
    min_share = max(
        min(HOT_KEY_SHARE, TASK_ROWS / max(rows.count(), 1)), MIN_SUPPORTED_SHARE
    )
    frequent_keys = estimate_frequent_items(
        rows.select(key_hash.alias("key")), [], "key", min_share
    )
    return key_hash.isin(
        [
            row.key
            for row in frequent_keys.filter(
                F.col("estimated_rows") >= BUSY_ROWS
            ).collect()
        ]
    )


def with_time_slice(rows: DataFrame, time: str) -> DataFrame:
    """Add a `slice` index that buckets `time` into consecutive ranges with roughly equal row counts.

    Unlike partitioning by day, this also splits short bursts of rows. Requires one pass over `rows`.
    """
    if rows.isEmpty():
        return rows.withColumn("slice", F.lit(0.0))
    num_slices = SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.25 / num_slices,
        inputCol="_micros",
        outputCol="slice",
    )
    micros_df = rows.withColumn("_micros", epoch_micros(time).cast("double"))
    return discretizer.fit(micros_df).transform(micros_df).drop("_micros")
