"""Reports that are updated incrementally as records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.shares import count_sum_exprs, with_percentages
from blotter.plans.crime.car_crime import compute_monthly_shares
from blotter.plans.fire.call_types import (
    REPORT_SCHEMA,
    count_monthly_call_types,
    get_top_call_types,
)
from blotter.plans.loads.merging import RequestStateTable
from blotter.plans.quality.screening import (
    OK,
    REJECTED_DOCUMENT_SCHEMA,
    validate_documents,
)
from blotter.plans.records import CAR_CRIME_PHRASES, REQUEST_KEY
from blotter.scratch import checkpoint
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import FIRE_CALLS, INCIDENT_DOCUMENTS, SERVICE_REQUESTS
from blotter.streaming.job import StreamJob


class LiveReport(StreamJob):
    """Base class for small reports. Each micro-batch writes a full snapshot, which readers see atomically."""

    report_schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.editions = BatchTable(spark, f"{path}/report", self.report_schema)

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.editions]

    def result(self) -> DataFrame:
        return self.editions.read_last()


class CrimeSharesReport(LiveReport):
    """Computes monthly car-crime shares directly from raw documents. Invalid documents are quarantined."""

    inputs = (INCIDENT_DOCUMENTS,)
    report_schema = """
        year int, month int, stolen_count bigint, theft_count bigint, total_count bigint,
        stolen_pct double, theft_pct double"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", REJECTED_DOCUMENT_SCHEMA
        )

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.editions, self.quarantine]

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        required_cols = [
            "doc_id",
            "verdict",
            "body",
            "incident_ts",
            "category",
            "descript",
        ]
        validated_df = validate_documents(batch_df).select(required_cols).persist()
        try:
            self.quarantine.extend(
                batch_number, validated_df.filter(F.col("verdict") != OK)
            )
            batch_shares_df = compute_monthly_shares(
                validated_df.filter(F.col("verdict") == OK)
            )
            combined_df = batch_shares_df.unionByName(
                self.editions.read_last(before=batch_number)
            )
            counts_df = combined_df.groupBy("year", "month").agg(
                *count_sum_exprs(CAR_CRIME_PHRASES)
            )
            self.editions.write(
                batch_number, with_percentages(counts_df, CAR_CRIME_PHRASES)
            )
        finally:
            validated_df.unpersist()


class TopCallTypeReport(LiveReport):
    """Computes the most frequent call type per month. The state store holds one count per month and type."""

    inputs = (FIRE_CALLS.only("call_date", "call_type"),)
    report_schema = REPORT_SCHEMA
    output_mode = "complete"
    # Every micro-batch commits one state store per shuffle partition, and this small state needs only a few.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return count_monthly_call_types(calls_df)

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        # Materialize the batch even if its snapshot already exists; otherwise Spark would not commit its state.
        self.editions.write(batch_number, checkpoint(get_top_call_types(batch_df)))


class OpenRequestsReport(LiveReport):
    """Counts open requests per agency and category.

    A narrow table of each request's latest state is used for change detection. Open requests are also
    stored in a separate table, so recounting scans only those, regardless of the size of the history.
    """

    inputs = (
        SERVICE_REQUESTS.only(
            "unique_key", "updated_date", "closed_date", "agency_name", "category"
        ),
    )
    report_schema = "agency_name string, category string, open_requests bigint, oldest_update timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "unique_key bigint, updated_date timestamp_ntz, agency_name string, category string, is_open boolean"
        self.states = RequestStateTable(spark, f"{path}/states", schema)
        self.open = KeyedTable(spark, f"{path}/open", schema, REQUEST_KEY)

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.editions, self.states.table, self.open]

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        is_open = F.col("closed_date").isNull().alias("is_open")
        return requests_df.select(
            "unique_key", "updated_date", "agency_name", "category", is_open
        )

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.states.merge(batch_df, batch_number)
        changes_df = self.states.changed_by(batch_number).filter(
            "is_open or action = 'updated'"
        )
        self.open.merge(
            batch_number, changes_df.withColumn("removed", ~F.col("is_open"))
        )
        grouped = self.open.read().groupBy("agency_name", "category")
        counts_df = grouped.agg(
            F.count("*").alias("open_requests"),
            F.min("updated_date").alias("oldest_update"),
        )
        self.editions.write(batch_number, counts_df)
