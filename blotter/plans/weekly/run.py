"""Run the four weekly jobs from a single entry point that resumes interrupted runs."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.models.comparison import MODELS
from blotter.operators.versions import get_latest_versions
from blotter.plans.crime.car_crime import run_crime_analysis
from blotter.plans.fire.call_types import run_call_type_report
from blotter.plans.forecasts.transports import run_transport_forecast
from blotter.plans.requests.categories import run_category_report
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    Dataset,
)
from blotter.sources.tables import Table

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Table, Table], DataFrame]

SOURCES = (POLICE_INCIDENTS.name, FIRE_CALLS.name, SERVICE_REQUESTS.name)
TARGETS = CRIME, FORECAST, CALLS, REQUESTS = (
    "crime_analysis_job",
    "hospital_transport_forecast",
    "monthly_top_call_type",
    "yearly_top_request_category",
)
DEFAULT_MODEL = "trend_season"
# A run log entry with a null `job` marks the start of an attempt; its `position` counts the jobs already completed.
_RECORD_SCHEMA = "position int, job string, attempt int, stored_rows bigint"


def weekly_jobs(
    as_of: date, model: str = DEFAULT_MODEL
) -> dict[str, tuple[Dataset, Job]]:
    """Return the jobs in execution order, each paired with its input dataset."""
    return {
        CRIME: (POLICE_INCIDENTS, partial(run_crime_analysis, as_of=as_of)),
        FORECAST: (FIRE_CALLS, partial(run_transport_forecast, model=MODELS[model])),
        CALLS: (FIRE_CALLS, run_call_type_report),
        REQUESTS: (SERVICE_REQUESTS, run_category_report),
    }


def run_weekly(
    spark: SparkSession,
    run_date: date,
    sources: Mapping[str, Table],
    targets: Mapping[str, Table],
    record_dir: str,
    *,
    model: str = DEFAULT_MODEL,
    keep_history: bool = False,
    as_of: date | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the pending jobs for `run_date`, or rerun all if none are pending, and return the log of completed jobs.

    `sources` maps each name in `SOURCES` to an input table; `targets` maps each in `TARGETS` to a table to overwrite.
    With `keep_history`, the three reports overwrite only the rows for `run_date`; the forecast, which uses one of
    `MODELS`, is always fully overwritten. The crime report's reference date is `as_of`, which defaults to `run_date`.
    The attempt ends when a job fails or the job at position `stop_after` completes; later jobs do not start.
    """
    jobs = list(weekly_jobs(as_of or run_date, model).items())
    for target in targets.values():
        for source in sources.values():
            target.require_apart_from(spark, source)
    run_log = BatchTable(spark, f"{record_dir}/{run_date}", _RECORD_SCHEMA)
    last_entry = run_log.read_last().first()
    num_completed, attempt = (
        (last_entry.position % len(jobs), last_entry.attempt + 1)
        if last_entry
        else (0, 1)
    )
    run_log.write_record(run_log.next_number(), position=num_completed, attempt=attempt)
    for position, (name, (dataset, job)) in enumerate(
        jobs[num_completed:stop_after], start=num_completed + 1
    ):
        target = (
            targets[name].edition(run_date)
            if keep_history and name != FORECAST
            else targets[name]
        )
        row_count = job(spark, sources[dataset.name], target).count()
        run_log.write_record(
            run_log.next_number(),
            position=position,
            job=name,
            attempt=attempt,
            stored_rows=row_count,
        )
        log.info("%s stored %d rows", name, row_count)
    job_entries = run_log.read().filter("job is not null")
    return (
        get_latest_versions(job_entries, ["position"], "batch")
        .drop("batch")
        .orderBy("position")
    )


def run_weekly_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    stop_after: int | None = None,
) -> DataFrame:
    """Call `run_weekly` on the datasets in `data_dir`, writing one Parquet table per job to `output_dir`."""
    sources = {
        dataset.name: dataset.table(data_dir)
        for dataset, _ in weekly_jobs(as_of).values()
    }
    targets = {name: Table(f"{output_dir}/{name}") for name in TARGETS}
    return run_weekly(
        spark, as_of, sources, targets, f"{output_dir}/runs", stop_after=stop_after
    )
