"""Store audits: column profiling and reconciliation against the warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import day_of, parse_date, parse_time
from blotter.operators.joins import prune_history
from blotter.operators.profiling import profile_columns
from blotter.operators.unions import union_with_tag, union_all
from blotter.plans.records import REQUEST_KEY, RESPONSE_KEY
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    Dataset,
)

# The columns that the weekly reports depend on.
REPORT_COLUMNS = {
    POLICE_INCIDENTS: ("category", "descript", "incident_ts", "address"),
    FIRE_CALLS: ("call_date", "call_type", "hospital_timestamp", "unit_type"),
    SERVICE_REQUESTS: ("created_date", "category"),
}


def build_report_column_profiles(stores: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Profile nulls, blanks, cardinality and the most frequent value for each report column."""
    profiles = {
        dataset.name: profile_columns(df, REPORT_COLUMNS[dataset])
        for dataset, df in stores.items()
    }
    return union_with_tag("table_name", profiles)


def reconcile_calls(stored: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return responses that are 'missing', 'outdated' or 'ahead' in the store, or 'withdrawn' from the warehouse."""
    return _reconcile(
        stored, warehouse, RESPONSE_KEY, "updated_timestamp", "call_date", parse_date
    )


def reconcile_requests(stored: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconcile service requests against the warehouse, with the same finding types as `reconcile_calls`."""
    return _reconcile(
        stored, warehouse, REQUEST_KEY, "updated_date", "created_date", parse_time
    )


def filter_to_reconciliation_scope(
    stored: DataFrame, warehouse: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return all stored versions of keys that exist in the warehouse or have a version from its earliest date onward.

    No other key can produce a finding, so older history is excluded from the shuffle.
    """
    min_date = warehouse.agg(day_of(F.min(time_col)).cast("string")).first()[0]
    # Valid date strings sort chronologically, and comparing strings allows predicate pushdown.
    recent = stored.filter(F.col(time_col) >= F.lit(min_date))
    return prune_history(
        stored, warehouse.select(*keys).union(recent.select(*keys)), keys
    )


def _reconcile(
    stored: DataFrame,
    warehouse: DataFrame,
    keys: Sequence[str],
    version_col: str,
    time_col: str,
    time_parser: Callable[[str], Column],
) -> DataFrame:
    """Compare the store and warehouse in a single aggregation that also selects the latest stored version.

    The warehouse retains only recent records, so a stored record can be 'withdrawn' only if it is dated
    at or after the warehouse's earliest `time_col` value.
    """
    stored = filter_to_reconciliation_scope(stored, warehouse, keys, time_col)
    combined = union_all(
        stored.select(
            *keys,
            F.col(version_col).alias("ours"),
            time_parser(time_col).alias(time_col)
        ),
        warehouse.select(*keys, F.col(version_col).alias("theirs")),
    )
    latest_versions = combined.groupBy(*keys).agg(
        F.max("ours").alias("store_updated"),
        F.max("theirs").alias("warehouse_updated"),
        F.max_by(time_col, "ours").alias(time_col),
    )
    store_updated = F.col("store_updated")
    warehouse_updated = F.col("warehouse_updated")
    finding = (
        F.when(store_updated.isNull(), "missing")
        .when(store_updated < warehouse_updated, "outdated")
        .when(store_updated > warehouse_updated, "ahead")
        .when(
            warehouse_updated.isNull()
            & (F.col(time_col) >= warehouse.agg(F.min(time_col)).scalar()),
            "withdrawn",
        )
    )
    return latest_versions.select(
        *keys, finding.alias("finding"), store_updated, warehouse_updated
    ).filter("finding is not null")
