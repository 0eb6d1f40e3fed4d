"""Item co-occurrence for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.scratch import checkpoint


def compute_co_occurrence(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return `together`, `baskets_a`, `baskets_b` and `lift` for each item pair `a` < `b` that shares a basket.

    `item_col` must have low cardinality, such as a category. To avoid a row-level self-join, each
    basket is reduced to its itemset before the shuffle, identical itemsets are counted, and only
    the distinct itemsets are exploded into pairs.
    """
    baskets = (
        df.filter(F.col(item_col).isNotNull())
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("kinds"))
    )
    itemsets = checkpoint(baskets.groupBy("kinds").count())
    items = itemsets.select("kinds", "count", F.explode("kinds").alias("a"))
    item_counts = items.groupBy("a").agg(F.sum("count"))
    pair_counts = (
        items.withColumn(
            "b", F.explode(F.filter("kinds", lambda item: item > F.col("a")))
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )
    total_baskets = itemsets.agg(F.sum("count")).scalar()
    lift = (
        F.col("together").cast("double")
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pair_counts.join(item_counts.toDF("a", "baskets_a"), "a")
        .join(item_counts.toDF("b", "baskets_b"), "b")
        .select("a", "b", "together", "baskets_a", "baskets_b", lift.alias("lift"))
    )
