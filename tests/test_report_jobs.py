"""End-to-end tests for report jobs: input validation, idempotency, failure recovery and incremental refresh."""

from datetime import date, datetime

import pytest

from blotter.catalog import QUERIES, get_equivalent_sql
from blotter.plans.crime import car_crime
from blotter.plans.fire.call_types import IncrementalCallTypeReport
from blotter.plans.forecasts.stations import run_model_selection, run_station_forecasts
from blotter.plans.forecasts.transports import run_transport_forecast
from blotter.plans.loads.upkeep import rewrite_latest_responses
from blotter.plans.quality.screening import screen_calls, screen_documents
from blotter.plans.requests.categories import snapshot_category_report
from blotter.plans.weekly.run import run_weekly_reports, weekly_jobs
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    WAREHOUSE_REQUESTS,
    SchemaError,
)
from blotter.sources.tables import Table
from tests.comparison import assert_same_rows, open_duckdb
from tests.failures import list_data_files

FRIDAY = date(2018, 5, 11)
JOBS = weekly_jobs(FRIDAY)


@pytest.mark.parametrize("name", JOBS)
def test_report_job_is_idempotent(spark, data_dirs, tmp_path, name):
    dataset, job = JOBS[name]
    source = dataset.table(data_dirs["awkward"])
    target = Table(str(tmp_path))
    first_run_rows = job(spark, source, target).collect()
    assert first_run_rows
    assert_same_rows(job(spark, source, target), first_run_rows)


@pytest.mark.parametrize(
    "job",
    [*[job for _, job in JOBS.values()], screen_calls],
    ids=[*JOBS, "screen_calls"],
)
def test_invalid_source_schema_fails_before_writing(spark, tmp_path, job):
    source = Table(str(tmp_path / "source"))
    source.replace(spark.range(1))
    with pytest.raises(SchemaError):
        job(spark, source, Table(str(tmp_path / "target")))
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize(
    "job",
    [
        *[job for _, job in JOBS.values()],
        *[
            rewrite_latest_responses,
            screen_calls,
            screen_documents,
            run_station_forecasts,
            run_model_selection,
        ],
    ],
)
def test_rejects_overlapping_source_and_target_paths(spark, tmp_path, job):
    source_path = tmp_path / "source"
    for target_path in (
        f"{source_path}/",
        f"file://{source_path}",
        f"{source_path}/../source",
        str(tmp_path),
        f"{source_path}/inside",
    ):
        with pytest.raises(ValueError, match="different tables"):
            job(spark, Table(str(source_path)), Table(target_path))


def test_rejects_target_at_source_catalog_table_location(
    spark, catalog_table, tmp_path
):
    catalog_table("calls").replace(spark.range(1))
    with pytest.raises(ValueError, match="different tables"):
        screen_calls(spark, catalog_table("calls"), Table(f"{tmp_path}/database/calls"))


def test_catalog_history_table_overwrites_only_matching_run_date(spark, catalog_table):
    history = catalog_table("history")
    first_date = date(2024, 3, 1)
    second_date = date(2024, 3, 8)
    for run_date, row_count in ((first_date, 1), (second_date, 3), (second_date, 2)):
        assert (
            history.edition(run_date).publish(spark.range(row_count)).count()
            == row_count
        )
    assert_same_rows(
        history.read(spark), [(0, first_date), (0, second_date), (1, second_date)]
    )


def test_attempt_number_increments_when_no_job_completes(spark, data_dirs, tmp_path):
    run_weekly_reports(spark, data_dirs["empty"], str(tmp_path), FRIDAY, stop_after=0)
    assert (
        run_weekly_reports(
            spark, data_dirs["empty"], str(tmp_path), FRIDAY, stop_after=1
        )
        .first()
        .attempt
        == 2
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("query", ["load_and_report_cycle"])
def test_history_retains_both_weekly_runs_without_duplicates(
    result, query, tables, data_dirs
):
    history = result.to_pylist()
    keys = [tuple(row.values())[:7] for row in history]
    assert len(keys) == len(set(keys))
    reports_by_query = {
        "monthly_top_call_type": {"calls"},
        "yearly_top_request_category": {"requests"},
    }
    for name in ("crime_analysis_job", *reports_by_query):
        with open_duckdb(data_dirs[tables]) as connection:
            expected = connection.sql(
                get_equivalent_sql(QUERIES[name])
            ).to_arrow_table()
        columns = [
            "request_year" if "request" in name and column == "year" else column
            for column in expected.column_names
        ]
        report_rows = [
            row
            for row in history
            if row["report"]
            in reports_by_query.get(name, {"monthly", "weekday", "hourly"})
        ]
        first_week, second_week = (
            [
                [row[column] for column in columns]
                for row in report_rows
                if row["run_date"].day == day
            ]
            for day in (1, 8)
        )
        assert_same_rows(first_week, [row.values() for row in expected.to_pylist()])
        assert (sorted(map(repr, first_week)) == sorted(map(repr, second_week))) == (
            tables == "empty"
        )


def test_weekly_forecast_supports_arima(spark, data_folder, tmp_path):
    arrivals = [
        {"unit_type": "MEDIC", "hospital_timestamp": datetime(2023, month, 1)}
        for month in range(1, 13)
    ]
    _, job = weekly_jobs(FRIDAY, model="arima")["hospital_transport_forecast"]
    job(
        spark,
        FIRE_CALLS.table(data_folder(fire_calls=arrivals * 2)),
        Table(str(tmp_path)),
    )
    assert_same_rows(
        Table(str(tmp_path)).read(spark),
        [("2024-01", 2), ("2024-02", 2), ("2024-03", 2)],
    )


def test_failed_weekly_job_blocks_later_jobs_until_retry(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    invalid_data_dir = str(tmp_path / "broken")
    output_dir = tmp_path / "reports"
    POLICE_INCIDENTS.table(invalid_data_dir).replace(
        POLICE_INCIDENTS.load(spark, data_dir)
    )
    FIRE_CALLS.table(invalid_data_dir).replace(spark.range(1))
    with pytest.raises(SchemaError):
        run_weekly_reports(spark, invalid_data_dir, str(output_dir), FRIDAY)
    assert [(output_dir / name).exists() for name in JOBS] == [
        True,
        False,
        False,
        False,
    ]

    files_before_retry = list_data_files(output_dir)
    run_log = run_weekly_reports(spark, data_dir, str(output_dir), FRIDAY).collect()
    assert [(row.job, row.attempt) for row in run_log] == list(zip(JOBS, [1, 2, 2, 2]))
    assert files_before_retry < list_data_files(output_dir)


def test_new_forecast_fully_overwrites_previous_forecast(spark, data_folder, tmp_path):
    arrivals = [datetime(2023, month, 1) for month in (11, 12, 12)]
    data_dir = data_folder(
        fire_calls=[
            {"unit_type": "MEDIC", "hospital_timestamp": time} for time in arrivals
        ]
    )
    target = Table(str(tmp_path))
    for horizon in (6, 1):
        run_transport_forecast(spark, FIRE_CALLS.table(data_dir), target, horizon)
    assert_same_rows(
        target.read(spark), [("2023-11", 1), ("2023-12", 2), ("2024-01", 3)]
    )


def test_incremental_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path
):
    schema = "call_date string, call_type string"
    report = IncrementalCallTypeReport(spark, str(tmp_path))
    report.apply(1, frame(schema, [("2023-01-31", "Alarm"), ("2023-02-01", "Alarm")]))
    files_before = list_data_files(report.report.path)
    for _ in range(2):
        assert report.apply(2, frame(schema, [("2023-02-02", "Rescue")] * 3)) == 1
    assert {
        file.parent.name for file in files_before ^ list_data_files(report.report.path)
    } == {"month=2"}
    assert_same_rows(
        report.read(),
        [(2023, 1, "Alarm", 1, 1, 100.0, 1), (2023, 2, "Rescue", 3, 4, 75.0, 2)],
    )


def test_snapshot_rerun_overwrites_only_matching_run_date(spark, data_folder, tmp_path):
    def write_snapshot(run_date: date, category: str):
        data_dir = data_folder(
            warehouse_requests=[
                {"created_date": datetime(2024, 1, 1), "category": category}
            ]
        )
        return snapshot_category_report(
            spark, WAREHOUSE_REQUESTS.table(data_dir), Table(str(tmp_path)), run_date
        )

    first_date = date(2024, 3, 1)
    second_date = date(2024, 3, 8)
    write_snapshot(first_date, "Noise")
    write_snapshot(second_date, "Noise")
    assert_same_rows(
        write_snapshot(second_date, "Trees").select("run_date", "category"),
        [(first_date, "Noise"), (second_date, "Trees")],
    )


def test_top_streets_can_exclude_addresses_without_a_number(frame):
    theft = {
        "category": "LARCENY/THEFT",
        "descript": "THEFT FROM LOCKED AUTO",
        "incident_ts": datetime(2016, 1, 3),
    }
    incidents_df = frame(
        POLICE_INCIDENTS.schema,
        [theft | {"address": address} for address in ("A / B", "C / D", "8 ELM ST")],
    )
    assert_same_rows(
        car_crime.get_top_streets(incidents_df, 2016, n=1), [(1, [("", 2)], 2)]
    )
    assert_same_rows(
        car_crime.get_top_streets(incidents_df, 2016, n=1, drop_unmatched=True),
        [(1, [("8 ELM ST", 1)], 1)],
    )
