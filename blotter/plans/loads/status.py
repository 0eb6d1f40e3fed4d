"""Read-only reports on how far the stores lag behind their sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import percent
from blotter.functions.times import day_of, timestamp_literal
from blotter.operators.joins import filter_new_records
from blotter.plans.loads.feeds import CALL_FEED, Feed
from blotter.plans.records import RESPONSE_KEY


def summarize_pending_load(
    feed: Feed, source: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return one row with the store's high-water mark and the count and time range of pending rows."""
    high_water_mark = feed.mark(stored)
    return feed.pending(source, stored, high_water_mark).agg(
        F.lit(feed.store.name).alias("dataset"),
        timestamp_literal(high_water_mark).alias("mark"),
        F.count("*").alias("pending_rows"),
        F.min(feed.stored_time()).alias("oldest_pending"),
        F.max(feed.stored_time()).alias("newest_pending"),
    )


def count_missed_calls_by_lookback(
    warehouse: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count missing responses at or before the high-water mark, by the minimum lookback needed to load them.

    `recovered` is the cumulative count loaded by a lookback of `look_back_days`, which helps size the window.
    """
    last_loaded_date = day_of(timestamp_literal(CALL_FEED.mark(stored)))
    missed = filter_new_records(
        warehouse.filter(F.col("call_date") <= last_loaded_date), stored, RESPONSE_KEY
    )
    lookback_days = (F.datediff(last_loaded_date, "call_date") + 1).alias(
        "look_back_days"
    )
    counts = missed.groupBy(lookback_days).agg(F.count("*").alias("responses"))
    # Unpartitioned windows are safe here: the aggregate has at most one row per day.
    recovered = F.sum("responses").over(Window.orderBy("look_back_days"))
    total_missed = F.sum("responses").over(Window.partitionBy())
    return counts.withColumns(
        {"recovered": recovered, "recovered_pct": percent(recovered, total_missed)}
    )
