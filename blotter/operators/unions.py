"""Helpers for unioning DataFrames."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_all`, adding each one's name in a leading `tag_col` column."""
    return union_all(
        *[
            df.select(F.lit(name).alias(tag_col), "*")
            for name, df in dfs_by_name.items()
        ]
    )
