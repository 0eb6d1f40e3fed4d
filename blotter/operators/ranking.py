"""Most frequent items per group. Null counts as an item; ties are broken in ascending order, nulls last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import percent


def get_most_frequent_item(
    counts: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Return each group's most frequent item, with `count`, `total_count` and `percentage`.

    `counts` must have one row per group and item, with a `count` column. The top item and the total
    come from a single aggregation, which avoids a table sort and a join.
    """
    top_item = F.min(F.struct(-F.col("count"), F.col(item_col).isNull(), item_col))
    top_items = counts.groupBy(*keys).agg(
        top_item[item_col].alias(item_col),
        F.max("count").alias("count"),
        F.sum("count").alias("total_count"),
    )
    return top_items.withColumn("percentage", percent("count", "total_count"))


def get_top_items(
    df: DataFrame, keys: Sequence[str], item_col: str, n: int
) -> DataFrame:
    """Return each group's `n` most frequent items, with `position`, `count` and the group's `total_count`.

    The total is computed as an extra row that ranks first. This leaves a plain rank filter, which
    Spark also applies before the shuffle, so no task receives all of a group's items.
    """
    counts = df.groupingSets([[*keys, item_col], list(keys)], *keys, item_col).agg(
        F.grouping(item_col).alias("is_total"), F.count("*").alias("count")
    )
    group_window = Window.partitionBy(*keys)
    rank_window = group_window.orderBy(
        F.desc("is_total"), F.desc("count"), F.asc_nulls_last(item_col)
    )
    top_df = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n + 1
    )
    return top_df.select(
        *keys,
        (F.col("place") - 1).alias("position"),
        item_col,
        "count",
        F.max("count").over(group_window).alias("total_count"),
    ).filter("position > 0")


def collect_ranked_items(item_col: str) -> Column:
    """Return an aggregate that collects a group's `get_top_items` rows into an (item, count) array in rank order."""
    ranked_items = F.sort_array(F.collect_list(F.struct("position", item_col, "count")))
    return F.transform(ranked_items, lambda entry: entry.dropFields("position"))
