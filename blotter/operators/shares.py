"""Counts and percentages of rows that match named conditions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName
from blotter.functions.numbers import percent


def count_by_condition(
    df: DataFrame, keys: Sequence[ColumnOrName], conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute `total_count` and each condition's `<name>_count` per group. Empty input returns no rows."""
    count_exprs = [
        F.count_if(condition).alias(f"{name}_count")
        for name, condition in conditions.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(*count_exprs, F.count("*").alias("total_count"))
        .filter("total_count > 0")
    )


def count_sum_exprs(names: Iterable[str]) -> list[Column]:
    """Return the sum expressions that roll up `count_by_condition` rows."""
    return [F.sum(f"{name}_count").alias(f"{name}_count") for name in [*names, "total"]]


def with_percentages(counts: DataFrame, names: Iterable[str]) -> DataFrame:
    return counts.withColumns(
        {f"{name}_pct": percent(f"{name}_count", "total_count") for name in names}
    )


def compute_conditional_shares(
    df: DataFrame, keys: Sequence[ColumnOrName], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the `count_by_condition` result with each count's percentage of the total as `<name>_pct`."""
    return with_percentages(count_by_condition(df, keys, conditions), conditions)
