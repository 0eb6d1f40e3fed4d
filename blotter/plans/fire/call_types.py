"""Monthly top call type report, with full or incremental refresh. Rows are counted without deduplication."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_date
from blotter.operators.ranking import get_most_frequent_item
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import FIRE_CALLS
from blotter.sources.tables import Table

# Report start date (inclusive).
REPORT_START = date(2018, 1, 1)
MONTH_KEY = ["year", "month"]
REPORT_SCHEMA = """
    year int, month int, top_call_type string, top_call_type_count bigint, total_calls bigint, percentage double"""


def count_monthly_call_types(calls: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Return the `count` of rows with a valid date per month and call type."""
    # Valid ISO dates sort lexicographically, and a string comparison can be pushed down to the scan.
    recent_calls = calls.filter(F.col("call_date") >= since.isoformat()).withColumn(
        "day", parse_date("call_date")
    )
    return (
        recent_calls.filter("day is not null")
        .groupBy(
            F.year("day").alias("year"), F.month("day").alias("month"), "call_type"
        )
        .count()
    )


def get_top_call_types(counts: DataFrame) -> DataFrame:
    """Return each month's most frequent call type and its share, given the output of `count_monthly_call_types`."""
    column_mapping = {
        "call_type": "top_call_type",
        "count": "top_call_type_count",
        "total_count": "total_calls",
    }
    return get_most_frequent_item(counts, MONTH_KEY, "call_type").withColumnsRenamed(
        column_mapping
    )


def run_call_type_report(
    spark: SparkSession, source: Table, target: Table, since: date = REPORT_START
) -> DataFrame:
    """Run the weekly fire call job: overwrite `target` with the report and read it back in chronological order."""
    target.require_apart_from(spark, source)
    calls = FIRE_CALLS.only("call_date", "call_type").read(spark, source)
    return target.publish(
        get_top_call_types(count_monthly_call_types(calls, since)).drop("total_calls")
    ).orderBy(MONTH_KEY)


class IncrementalCallTypeReport:
    """Call type report, partitioned by month and refreshed incrementally without rereading older calls.

    Counts are stored by increment number, so reapplying an increment is idempotent, and retrying
    an interrupted run completes it.
    """

    def __init__(self, spark: SparkSession, path: str, since: date = REPORT_START):
        self.spark = spark
        self.since = since
        self.counts = BatchTable(
            spark,
            f"{path}/counts",
            "year int, month int, call_type string, count bigint",
        )
        self.report = Table(f"{path}/report")

    def apply(self, increment: int, calls: DataFrame) -> int:
        """Add the counts from `calls`, overwrite the affected month partitions and return how many were rewritten."""
        self.counts.extend(increment, count_monthly_call_types(calls, self.since))
        affected_counts = self.counts.read().join(
            self.counts.read([increment]), MONTH_KEY, "left_semi"
        )
        totals = affected_counts.groupBy(*MONTH_KEY, "call_type").agg(
            F.sum("count").alias("count")
        )
        latest_increments = affected_counts.groupBy(MONTH_KEY).agg(
            F.max("batch").alias("increment")
        )
        return self.report.replace_partitions(
            get_top_call_types(totals).join(latest_increments, MONTH_KEY), MONTH_KEY
        )

    def read(self) -> DataFrame:
        """Read the report, including the latest `increment` that contributed calls to each month."""
        return self.report.read(self.spark, f"{REPORT_SCHEMA}, increment int").select(
            *MONTH_KEY,
            "top_call_type",
            "top_call_type_count",
            "total_calls",
            "percentage",
            "increment",
        )
