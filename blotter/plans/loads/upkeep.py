"""Store maintenance: deduplication, yearly archiving and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import get_latest_with_counts
from blotter.plans.records import RESPONSE_KEY
from blotter.scratch import new_scratch_path
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import FIRE_CALLS, POLICE_INCIDENTS, merge_schemas
from blotter.sources.tables import Table


def rewrite_latest_responses(
    spark: SparkSession, source: Table, target: Table
) -> DataFrame:
    """Write each response's latest version to `target` with `versions` and `input_rows` counts, then read it back."""
    target.require_apart_from(spark, source)
    deduplicated = get_latest_with_counts(
        FIRE_CALLS.read(spark, source), RESPONSE_KEY, "updated_timestamp"
    )
    target.replace(deduplicated)
    return target.read(spark, deduplicated.schema)


class IncidentArchive:
    """Police incidents partitioned by year, with a separate partition for null timestamps."""

    def __init__(self, spark: SparkSession, table: Table):
        self.spark = spark
        self.table = table

    def write(self, incidents: DataFrame) -> int:
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        by_year = incidents.withColumn("year", F.year("incident_ts")).hint(
            "rebalance", "year"
        )
        return self.table.replace(by_year, partition_by=["year"])

    def read(self) -> DataFrame:
        return self.table.read(self.spark, f"{POLICE_INCIDENTS.schema}, year int")

    def remove_repeats(self, year: int) -> int:
        """Drop duplicate rows from one year's partition without reading or modifying the others.

        The result is staged in the shared scratch directory first, so it survives a failed overwrite.
        """
        deduplicated = self.read().filter(F.col("year") == year).distinct()
        staging = Table(new_scratch_path(self.spark, f"incidents_{year}"))
        staging.replace(deduplicated)
        return self.table.replace_partitions(
            staging.read(self.spark, deduplicated.schema), ["year"]
        )

    def monthly_contents(self) -> DataFrame:
        """Return the row count, distinct offence count and time range for each archived month."""
        by_month = self.read().groupBy("year", F.month("incident_ts").alias("month"))
        return by_month.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("offence_id").alias("offences"),
            F.min("incident_ts").alias("first_ts"),
            F.max("incident_ts").alias("last_ts"),
        )


class SchemaEvolvingStore:
    """A store that accepts deliveries with added, dropped or reordered columns, e.g. from a schemaless collection."""

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = BatchTable(spark, path)

    def append(self, delivery: DataFrame) -> int:
        """Append a delivery, rejecting it if it changes the type of an existing column."""
        merge_schemas(self.read().schema, delivery.schema)
        return self.deliveries.append(delivery)

    def read(self) -> DataFrame:
        """Read all rows with their `delivery` ID. Columns missing from a delivery are null."""
        return self.deliveries.read().withColumnRenamed("batch", "delivery")
