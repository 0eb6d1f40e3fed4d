"""Entry points for running the weekly pipeline on a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.unions import union_all
from blotter.plans.crime.queries import LAST_FRIDAY
from blotter.plans.loads.feeds import DAILY_FEEDS
from blotter.plans.loads.tables import LoadRoute, run_table_loads
from blotter.plans.weekly.run import (
    CALLS,
    CRIME,
    REQUESTS,
    SOURCES,
    TARGETS,
    run_weekly,
    run_weekly_reports,
)
from blotter.scratch import new_scratch_path
from blotter.sources.tables import Table

# Combined schema of the three reports. JSON doesn't preserve column types, and the request report's `year` is a string.
_HISTORY_SCHEMA = """
    run_date date, report string, year {year_type}, month int, dayOfWeek int, hour int, request_year string,
    stolen_count bigint, theft_count bigint, total_count bigint, stolen_pct double, theft_pct double,
    topStreets array<struct<street: string, count: bigint>>, totalThefts bigint, count bigint,
    top_call_type string, top_call_type_count bigint, category string, percentage double"""


def weekly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a weekly run after its second job, resume it in a second attempt, and return the run log."""
    output_dir = new_scratch_path(spark, "weekly_reports")
    run_weekly_reports(spark, data_dir, output_dir, LAST_FRIDAY, stop_after=2)
    return run_weekly_reports(spark, data_dir, output_dir, LAST_FRIDAY)


def load_and_report_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of report history, loading all three stores in between and rerunning the second week."""
    base_dir = new_scratch_path(spark, "cycle")
    stores = {name: Table(f"{base_dir}/stores/{name}", "orc") for name in SOURCES}
    reports = {name: Table(f"{base_dir}/reports/{name}", "json") for name in TARGETS}
    routes = {}
    for feed in DAILY_FEEDS:
        name = feed.store.name
        stores[name].replace(feed.store.load(spark, data_dir))
        routes[name] = LoadRoute(
            feed.source.table(data_dir),
            Table(f"{base_dir}/staging/{name}"),
            stores[name],
        )

    run_reports = partial(
        run_weekly, spark, model="changepoints", keep_history=True, as_of=LAST_FRIDAY
    )
    run_reports(date(2024, 3, 1), stores, reports, f"{base_dir}/runs")
    run_table_loads(spark, routes, f"{base_dir}/loads")
    for _ in range(2):
        run_reports(date(2024, 3, 8), stores, reports, f"{base_dir}/runs")

    def read_history(name: str, year_type: str = "int") -> DataFrame:
        df = reports[name].read(spark, _HISTORY_SCHEMA.format(year_type=year_type))
        return df.select("run_date", *df.drop("run_date").columns)

    request_columns = {
        "report": F.lit("requests"),
        "request_year": F.col("year"),
        "year": F.lit(None).cast("int"),
    }
    return union_all(
        read_history(CRIME),
        read_history(CALLS).withColumn("report", F.lit("calls")),
        read_history(REQUESTS, "string").withColumns(request_columns),
    )
