"""Command-line interface, called by a scheduler to run the daily load and the weekly reports."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.catalog import QUERIES
from blotter.models.comparison import MODELS
from blotter.plans.crime.car_crime import REPORT_YEAR, run_crime_analysis
from blotter.plans.fire.call_types import REPORT_START, run_call_type_report
from blotter.plans.forecasts import stations, transports
from blotter.plans.loads import feeds
from blotter.plans.loads.daily import IncrementalLoad, run_daily_load
from blotter.plans.loads.tables import LoadRoute, run_table_loads
from blotter.plans.requests.categories import run_category_report
from blotter.plans.weekly.run import DEFAULT_MODEL, SOURCES, TARGETS, run_weekly
from blotter.scratch import new_scratch_path
from blotter.session import build_session
from blotter.sources.datasets import DATASETS
from blotter.sources.tables import Table
from blotter.streaming.loads import CallLoad, IncidentLoad, RequestUpsert
from blotter.streaming.matches import OffenceCallJoin
from blotter.streaming.reports import (
    CrimeSharesReport,
    OpenRequestsReport,
    TopCallTypeReport,
)
from blotter.streaming.sessions import AddressSessions
from blotter.streaming.windows import DispatchWindows

FEEDS = {feed.store.name: feed for feed in feeds.DAILY_FEEDS}
STREAM_JOBS = {
    "call-load": CallLoad,
    "incident-load": IncidentLoad,
    "request-upsert": RequestUpsert,
    "crime-shares": CrimeSharesReport,
    "top-call-type": TopCallTypeReport,
    "open-requests": OpenRequestsReport,
    "dispatch-windows": DispatchWindows,
    "address-sessions": AddressSessions,
    "offences-with-calls": OffenceCallJoin,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:36} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    result_df = args.run(build_session(args.master, dict(args.conf)), args)
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder and write the result if a target is given."""
    target = _table_from_args(args, "target")
    if target == Table():
        return QUERIES[args.name](spark, args.data)
    for dataset in DATASETS:
        target.require_apart_from(spark, dataset.table(args.data))
    result_df = QUERIES[args.name](spark, args.data)
    target.replace(result_df)
    return target.read(spark, result_df.schema)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Append new source records to the store."""
    selected_feeds = [feed for name, feed in FEEDS.items() if name in args.datasets]
    if args.look_back_days:
        selected_feeds = [
            feed.looking_back(args.look_back_days) for feed in selected_feeds
        ]
    loads = [
        IncrementalLoad(spark, feed, feed.source.table(args.sources), args.store)
        for feed in selected_feeds
    ]
    if args.seed_from:
        for load in loads:
            load.seed(load.feed.store.table(args.seed_from))
    run_daily_load(loads)


def _run_load_table(spark: SparkSession, args: Namespace) -> None:
    """Append one source's new records to an existing table of any format."""
    work_dir = args.work or new_scratch_path(spark, "load")
    staging = Table(f"{work_dir}/{args.dataset}/staging")
    route = LoadRoute(
        _table_from_args(args, "source"),
        staging,
        _table_from_args(args, "target"),
        args.look_back_days,
    )
    run_table_loads(spark, {args.dataset: route}, work_dir)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the store with the next days of archived fire calls."""
    IncrementalLoad(
        spark,
        feeds.backfill_call_feed(args.cap),
        _table_from_args(args, "source"),
        args.store,
    ).run()


def _run_weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the four weekly jobs, or resume an interrupted run."""
    sources = {
        name: Table(f"{args.data}/{name}.{args.data_format}", args.data_format)
        for name in SOURCES
    }
    targets = {
        name: Table(f"{args.output}/{name}", args.output_format) for name in TARGETS
    }
    run_log_dir = f"{args.output}/runs"
    return run_weekly(
        spark,
        args.as_of,
        sources,
        targets,
        run_log_dir,
        model=args.model,
        keep_history=args.keep_history,
    )


def _run_crime_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the three car-crime analyses."""
    return run_crime_analysis(
        spark,
        _table_from_args(args, "source"),
        _table_from_args(args, "target"),
        args.as_of,
        args.year,
    )


def _run_call_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the most common call type per month."""
    return run_call_type_report(
        spark,
        _table_from_args(args, "source"),
        _table_from_args(args, "target"),
        args.since,
    )


def _run_request_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the most common request category per year."""
    return run_category_report(
        spark, _table_from_args(args, "source"), _table_from_args(args, "target")
    )


def _run_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the model and write the hospital transport forecast."""
    source = _table_from_args(args, "source")
    target = _table_from_args(args, "target")
    model = MODELS[args.model]
    return transports.run_transport_forecast(
        spark, source, target, args.horizon, model, args.complete_months
    )


def _run_forecast_selection(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each station's next-quarter forecast, using the model that performed best on its past quarters."""
    return stations.run_model_selection(
        spark, _table_from_args(args, "source"), _table_from_args(args, "target")
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in the inbox folder."""
    job = STREAM_JOBS[args.name](spark, args.state)
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()
    return job.result()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="blotter", description="Loads, reports and forecasts for a city's records."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; 0 for none",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    today = datetime.now(UTC).date()

    def add_command(
        name: str, handler: Callable, *tables: str, **folders: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for folder, help_text in folders.items():
            command.add_argument(
                f"--{folder}", required=True, metavar="FOLDER", help=help_text
            )
        for table in tables:
            command.add_argument(
                f"--{table}",
                metavar="PATH",
                help="left out for a connector or a catalog table",
            )
            command.add_argument(
                f"--{table}-name", metavar="TABLE", help="a table of the catalog"
            )
            command.add_argument(
                f"--{table}-format", default="parquet", metavar="FORMAT"
            )
            command.add_argument(
                f"--{table}-option",
                type=_parse_key_value,
                action="append",
                default=[],
                metavar="KEY=VALUE",
            )
        return command

    query = add_command("query", _run_query, "target", data="holds the tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )

    load = add_command(
        "load", _run_load, sources="holds the source tables", store="holds the store"
    )
    load.add_argument("--datasets", nargs="+", choices=FEEDS, default=list(FEEDS))
    load.add_argument(
        "--seed-from",
        metavar="FOLDER",
        help="existing records to copy into a store that is empty",
    )
    load.add_argument(
        "--look-back-days",
        type=int,
        metavar="DAYS",
        help="also take records that came this late",
    )

    load_table = add_command("load-table", _run_load_table, "source", "target")
    load_table.add_argument("dataset", choices=FEEDS)
    load_table.add_argument("--look-back-days", type=int, default=0, metavar="DAYS")
    load_table.add_argument(
        "--work",
        metavar="FOLDER",
        help="keeps the ledger and the quarantine from run to run",
    )

    backfill = add_command("backfill", _run_backfill, "source", store="holds the store")
    backfill.add_argument(
        "--cap",
        type=int,
        default=feeds.BACKFILL_CAP,
        help="the rows that a run aims for",
    )

    weekly = add_command(
        "weekly", _run_weekly, data="holds the store", output="receives the reports"
    )
    weekly.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        metavar="DATE",
        help="names the run",
    )
    weekly.add_argument(
        "--data-format",
        default="parquet",
        metavar="FORMAT",
        help="also ends the tables' names",
    )
    weekly.add_argument("--output-format", default="parquet", metavar="FORMAT")
    weekly.add_argument("--model", choices=MODELS, default=DEFAULT_MODEL)
    weekly.add_argument(
        "--keep-history",
        action="store_true",
        help="keep each run's reports under its date",
    )

    crime = add_command("crime-report", _run_crime_report, "source", "target")
    crime.add_argument(
        "--as-of", type=date.fromisoformat, default=today, metavar="DATE"
    )
    crime.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="the year of the street rankings"
    )

    calls = add_command("call-report", _run_call_report, "source", "target")
    calls.add_argument(
        "--since", type=date.fromisoformat, default=REPORT_START, metavar="DATE"
    )

    add_command("request-report", _run_request_report, "source", "target")

    forecast = add_command("forecast", _run_forecast, "source", "target")
    forecast.add_argument(
        "--horizon", type=int, default=transports.MONTHS_PER_QUARTER, metavar="MONTHS"
    )
    forecast.add_argument("--model", choices=MODELS, default=DEFAULT_MODEL)
    forecast.add_argument(
        "--complete-months",
        action="store_true",
        help="leave out the incomplete first and last ones",
    )

    add_command("choose-forecasts", _run_forecast_selection, "source", "target")

    stream = add_command(
        "stream",
        _run_stream,
        inbox="receives the files",
        state="holds the job's tables and checkpoint",
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '10 minutes'; by default catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int, metavar="FILES")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _table_from_args(args: Namespace, role: str) -> Table:
    values = vars(args)
    return Table(
        values[role],
        values[f"{role}_format"],
        dict(values[f"{role}_option"]),
        values[f"{role}_name"],
    )
