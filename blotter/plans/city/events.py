"""Police, fire and service request records in a common event schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import is_non_empty
from blotter.functions.times import month_index, month_label, parse_time
from blotter.operators.sketches import (
    estimate_distinct_cube,
    build_hll_sketches,
    estimate_frequent_items,
)
from blotter.operators.unions import union_with_tag
from blotter.operators.versions import get_first_row_per_key
from blotter.plans.records import get_latest_requests, offences

LOCATION_COLUMNS = ("address", "neighborhood")


def union_city_records(
    incidents: DataFrame,
    calls: DataFrame,
    requests: DataFrame,
    police_id: str = "offence_id",
    place: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Union all rows of the three tables as `dataset`, `event_id`, `event_ts`, `kind` and the `place` columns."""
    dfs_by_dataset = {
        "police": incidents.select(police_id, "incident_ts", "category", *place),
        "fire": calls.select("call_number", "received_timestamp", "call_type", *place),
        "request": requests.select(
            "unique_key", parse_time("created_date"), "category", *place
        ),
    }
    columns = ("event_id", "event_ts", "kind", *place)
    return union_with_tag(
        "dataset", {name: df.toDF(*columns) for name, df in dfs_by_dataset.items()}
    )


def build_city_events(
    incidents: DataFrame,
    calls: DataFrame,
    requests: DataFrame,
    place: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Return the latest version of each offence, call and request in the `union_city_records` schema."""
    return union_city_records(
        offences(incidents, "incident_ts", "category", *place),
        get_first_row_per_key(
            calls, ["call_number"], F.desc("updated_timestamp"), "unit_id"
        ),
        get_latest_requests(requests),
        place=place,
    )


def compute_monthly_demand(
    incidents: DataFrame, calls: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count distinct incidents, calls and requests per neighborhood and month."""
    datasets = {"incidents": "police", "calls": "fire", "requests": "request"}
    return (
        union_city_records(incidents, calls, requests, police_id="incident_number")
        .filter("neighborhood is not null and event_ts is not null")
        .select(
            "dataset",
            "event_id",
            "neighborhood",
            month_index("event_ts").alias("month"),
        )
        .distinct()
        .groupBy("neighborhood", "month")
        .agg(
            *[
                F.count_if(F.col("dataset") == dataset).alias(name)
                for name, dataset in datasets.items()
            ]
        )
        .select("neighborhood", month_label("month").alias("month_year"), *datasets)
    )


def build_address_sketches(records: DataFrame) -> DataFrame:
    """Build storable, mergeable HLL sketches of the addresses in `union_city_records` per dataset and year."""
    valid_df = records.filter(is_non_empty("address") & F.col("event_ts").isNotNull())
    return build_hll_sketches(
        valid_df.withColumn("year", F.year("event_ts")), ["dataset", "year"], "address"
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per dataset and year. Totals use dataset 'all' and a null year."""
    estimates = estimate_distinct_cube(sketches, ["dataset", "year"])
    return estimates.fillna({"dataset": "all"}).withColumnRenamed(
        "distinct", "addresses"
    )


def estimate_frequent_addresses(
    records: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Return addresses estimated to make up at least `min_share` of a dataset's `union_city_records` rows."""
    return estimate_frequent_items(
        records.filter(is_non_empty("address")), ["dataset"], "address", min_share
    )
