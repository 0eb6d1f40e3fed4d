"""Entry points for running the data quality jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.partitions import repartition_if_small
from blotter.operators.profiling import profile_documents
from blotter.plans.quality import audits, screening
from blotter.scratch import new_scratch_path
from blotter.sources.datasets import (
    FIRE_CALLS,
    INCIDENT_DOCUMENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    WAREHOUSE_REQUESTS,
)
from blotter.sources.tables import Table


def parse_incident_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incident documents into clean and quarantine partitions and return each document's validation result."""
    target = Table(new_scratch_path(spark, "screened_documents"))
    return screening.screen_documents(
        spark, INCIDENT_DOCUMENTS.table(data_dir), target
    ).select(
        "doc_id",
        "verdict",
        "offence_id",
        "incident_ts",
        "category",
        "descript",
        "address",
        "latitude",
        "longitude",
    )


def validate_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fire calls into clean and quarantine partitions and return each row's validation result."""
    target = Table(new_scratch_path(spark, "screened_calls"))
    return screening.screen_calls(spark, FIRE_CALLS.table(data_dir), target).select(
        "call_number",
        "unit_id",
        "updated_timestamp",
        "call_date",
        "call_day",
        "verdict",
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and data types present in the incident documents."""
    return profile_documents(
        repartition_if_small(INCIDENT_DOCUMENTS.load(spark, data_dir), "doc_id"), "body"
    )


def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns used by the reports: nulls, blanks, cardinality and most frequent values."""
    dfs_by_dataset = {
        dataset: dataset.load(spark, data_dir) for dataset in audits.REPORT_COLUMNS
    }
    return audits.build_report_column_profiles(dfs_by_dataset)


def reconcile_store_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fire responses that differ between the store and the warehouse."""
    return audits.reconcile_calls(
        FIRE_CALLS.load(spark, data_dir), WAREHOUSE_CALLS.load(spark, data_dir)
    )


def reconcile_requests_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service requests that differ between the store and the warehouse."""
    return audits.reconcile_requests(
        SERVICE_REQUESTS.load(spark, data_dir), WAREHOUSE_REQUESTS.load(spark, data_dir)
    )
