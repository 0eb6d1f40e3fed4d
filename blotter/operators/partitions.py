"""Repartitioning to use every core for small but compute-heavy inputs, since Spark sizes tasks by bytes alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key into one partition per core. Intended for time series, whose size is bounded by the date range."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if keys
        else df
    )


def repartition_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan that has too few input splits to use every core. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, id_col)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )
