"""Entry points for running the service request reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.requests import categories, handling, problems
from blotter.scratch import new_scratch_path
from blotter.sources.datasets import SERVICE_REQUESTS, WAREHOUSE_REQUESTS
from blotter.sources.tables import Table


def yearly_top_request_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly request job and return its stored report of the most frequent category per year."""
    target = Table(new_scratch_path(spark, "top_request_category"))
    return categories.run_category_report(
        spark, SERVICE_REQUESTS.table(data_dir), target
    )


def weekly_report_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the request report for two consecutive Fridays, rerun the second, and return the history."""
    source = WAREHOUSE_REQUESTS.table(data_dir)
    history = Table(new_scratch_path(spark, "request_report_history"))
    categories.snapshot_category_report(spark, source, history, date(2024, 3, 1))
    categories.snapshot_category_report(spark, source, history, date(2024, 3, 8))
    return categories.snapshot_category_report(spark, source, history, date(2024, 3, 8))


def neighborhood_top_request_categories(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top five request categories per neighborhood and year."""
    return categories.get_top_categories_by_neighborhood(
        SERVICE_REQUESTS.load(spark, data_dir)
    )


def request_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly request count, moving average and year-over-year change."""
    return categories.compute_monthly_trends(SERVICE_REQUESTS.load(spark, data_dir))


def request_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolution time statistics per agency and request category."""
    return handling.compute_resolution_times(SERVICE_REQUESTS.load(spark, data_dir))


def request_closing_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-close survival curves per category, treating open requests as right-censored."""
    return handling.closing_curves(SERVICE_REQUESTS.load(spark, data_dir))


def daily_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open requests per agency at the end of each day."""
    return handling.compute_daily_backlog(SERVICE_REQUESTS.load(spark, data_dir))


def request_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each request's status, agency and category."""
    store_df = SERVICE_REQUESTS.load(spark, data_dir)
    warehouse_df = WAREHOUSE_REQUESTS.load(spark, data_dir)
    return handling.build_state_history(store_df, warehouse_df)


def request_closing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours to close for requests from 2021 onwards, training on earlier requests."""
    requests = SERVICE_REQUESTS.load(spark, data_dir)
    return handling.closing_time_predictions(requests, train_before=date(2021, 1, 1))


def request_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated requests with the same address and category into sessions."""
    return problems.sessionize_requests(SERVICE_REQUESTS.load(spark, data_dir))


def duplicate_request_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its root request by following duplicate links."""
    return problems.resolve_duplicate_roots(SERVICE_REQUESTS.load(spark, data_dir))
