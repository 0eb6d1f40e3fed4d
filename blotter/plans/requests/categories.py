"""Service request category reports by year, month and neighborhood."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import percent, percent_change
from blotter.functions.text import is_non_empty, normalise_spaces
from blotter.functions.times import timestamp_literal, month_label
from blotter.operators.ranking import get_most_frequent_item, get_top_items
from blotter.operators.series import (
    lagged_value,
    fill_gaps,
    last_active_index,
    monthly_counts,
)
from blotter.plans.records import get_dated_requests
from blotter.sources.datasets import SERVICE_REQUESTS, WAREHOUSE_REQUESTS
from blotter.sources.tables import Table

# The time of day at which the weekly reports run.
WEEKLY_RUN_TIME = time(4, 0)


def get_yearly_top_category(requests: DataFrame) -> DataFrame:
    """Return the most frequent category per year and its share of requests. Rows are not deduplicated.

    The year is the first four characters of `created_date` and is not validated, so malformed dates
    can produce spurious years.
    """
    year = F.substring(F.col("created_date").cast("string"), 1, 4).alias("year")
    counts = (
        requests.filter("created_date is not null").groupBy(year, "category").count()
    )
    return get_most_frequent_item(counts, ["year"], "category")


def run_category_report(spark: SparkSession, source: Table, target: Table) -> DataFrame:
    """Run the weekly request job: overwrite `target` with the report and read it back ordered by year."""
    target.require_apart_from(spark, source)
    requests = SERVICE_REQUESTS.only("created_date", "category").read(spark, source)
    return target.publish(get_yearly_top_category(requests)).orderBy("year")


def snapshot_category_report(
    spark: SparkSession, source: Table, history: Table, run_date: date
) -> DataFrame:
    """Write a snapshot of the report as of `run_date` to `history` and return the full history.

    The history is partitioned by run date, so a rerun overwrites only its own partition.
    """
    history.require_apart_from(spark, source)
    requests = WAREHOUSE_REQUESTS.only("created_date", "category").read(spark, source)
    as_of_df = requests.filter(
        F.col("created_date")
        < timestamp_literal(datetime.combine(run_date, WEEKLY_RUN_TIME))
    )
    snapshot = get_yearly_top_category(as_of_df).select(
        F.lit(run_date).alias("run_date"), "*"
    )
    history.replace_partitions(snapshot, ["run_date"])
    return history.read(spark, snapshot.schema).select(snapshot.columns)


def get_top_categories_by_neighborhood(requests: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` categories per neighborhood and year, with their share of requests."""
    located_df = (
        get_dated_requests(requests)
        .filter("neighborhood is not null")
        .withColumn("year", F.year("created"))
    )
    return (
        get_top_items(located_df, ["neighborhood", "year"], "category", n)
        .withColumnsRenamed({"count": "requests", "total_count": "total_requests"})
        .withColumn("share_pct", percent("requests", "total_requests"))
    )


def compute_monthly_trends(requests: DataFrame) -> DataFrame:
    """Compute monthly request counts per category, with a 12-month moving average and year-over-year change.

    Categories that differ only in case or whitespace are merged. Normalisation runs after aggregation,
    so it is applied once per spelling and month rather than once per request.
    """
    counts = (
        monthly_counts(
            get_dated_requests(requests).filter(is_non_empty(F.trim("category"))),
            ["category"],
            "created",
        )
        .groupBy(normalise_spaces(F.lower("category")).alias("category"), "month")
        .agg(F.sum("y").alias("y"))
    )
    window_12m = Window.partitionBy("category").orderBy("month").rowsBetween(-11, 0)
    return fill_gaps(
        counts, ["category"], "month", through=last_active_index(counts, "month")
    ).select(
        "category",
        month_label("month").alias("month_year"),
        F.col("y").alias("requests"),
        F.when(F.count("*").over(window_12m) == 12, F.avg("y").over(window_12m)).alias(
            "average_12m"
        ),
        percent_change("y", lagged_value(["category"], 12)).alias("change_pct"),
    )
