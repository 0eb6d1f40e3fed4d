"""Group service requests about the same issue using sessionization and duplicate links."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import is_non_empty
from blotter.functions.times import DAY
from blotter.operators.graphs import find_roots
from blotter.operators.joins import join_lookup
from blotter.operators.sessions import aggregate_by_time_slot, assign_session_ids
from blotter.plans.records import get_latest_requests, get_dated_requests


def sessionize_requests(requests: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Group requests into sessions by address and category, with at most `gap` between consecutive requests."""
    keys = ["address", "category"]
    valid_requests = get_dated_requests(requests).filter(
        is_non_empty("address") & is_non_empty("category")
    )
    first_request = F.min(F.struct("created", "unique_key")).alias("first")
    slots = aggregate_by_time_slot(
        valid_requests,
        keys,
        "created",
        gap,
        first_request,
        F.count("*").alias("requests"),
    )
    return (
        assign_session_ids(slots, keys, gap)
        .groupBy(*keys, "session")
        .agg(
            F.min_by("first.unique_key", "started").alias("first_key"),
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
        )
        .select("first_key", *keys, "started", "ended", "requests")
    )


def resolve_duplicate_roots(requests: DataFrame) -> DataFrame:
    """Follow `duplicate_of` links to each request's root and count the requests that share that root."""
    roots = find_roots(get_latest_requests(requests), "unique_key", "duplicate_of")
    duplicate_counts = (
        roots.filter("depth > 0").groupBy("root").agg(F.count("*").alias("duplicates"))
    )
    group_size = F.when(
        F.col("root").isNotNull(), F.coalesce("duplicates", F.lit(0)) + 1
    )
    return join_lookup(roots, duplicate_counts, ["root"], "left").select(
        "unique_key",
        F.col("root").alias("root_key"),
        F.col("depth").cast("int"),
        group_size.alias("group_size"),
    )
