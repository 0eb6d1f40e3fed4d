"""End-to-end CLI tests, from argument parsing to output tables."""

import shutil
from pathlib import Path

import pytest

from blotter import cli
from blotter.catalog import QUERIES
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
)
from blotter.sources.tables import Table
from tests.comparison import assert_same_rows


@pytest.fixture
def blotter(spark, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list_prints_every_query_with_description(blotter):
    descriptions = dict(line.split(maxsplit=1) for line in blotter("list").splitlines())
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_result_or_writes_to_target(spark, blotter, data_dirs, tmp_path):
    command = ["query", "yearly_auto_crime_shares", "--data", data_dirs["awkward"]]
    assert "stolen_pct" in blotter(*command)
    csv_args = [
        "--target",
        tmp_path,
        "--target-format",
        "csv",
        "--target-option",
        "header=true",
    ]
    assert blotter("--show", 0, *command, *csv_args) == ""
    assert "stolen_pct" in spark.read.csv(str(tmp_path), header=True).columns


def test_weekly_reports_read_daily_load_output(spark, blotter, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    store_dir = str(tmp_path / "store")
    blotter(
        "load",
        "--sources",
        data_dir,
        "--store",
        store_dir,
        "--seed-from",
        data_dir,
        "--look-back-days",
        30,
    )
    for dataset in (FIRE_CALLS, POLICE_INCIDENTS, SERVICE_REQUESTS):
        assert (
            dataset.load(spark, store_dir).count()
            > dataset.load(spark, data_dir).count()
        )

    assert "yearly_top_request_category" in blotter(
        "weekly", "--data", store_dir, "--output", tmp_path / "reports"
    )
    report_df = spark.read.parquet(
        str(tmp_path / "reports" / "yearly_top_request_category")
    )
    dated_requests_df = SERVICE_REQUESTS.load(spark, store_dir).filter(
        "created_date is not null"
    )
    assert (
        sum(row.total_count for row in report_df.collect()) == dated_requests_df.count()
    )


@pytest.mark.parametrize(
    "command, dataset, column",
    [
        (
            ["crime-report", "--as-of", "2017-06-01", "--year", 2017],
            POLICE_INCIDENTS,
            "topStreets",
        ),
        (["call-report", "--since", "2016-01-01"], FIRE_CALLS, "top_call_type"),
        (["request-report"], SERVICE_REQUESTS, "percentage"),
        (
            [
                "forecast",
                "--model",
                "changepoints",
                "--complete-months",
                "--horizon",
                6,
            ],
            FIRE_CALLS,
            "month_year",
        ),
    ],
)
def test_standalone_job_writes_report(
    spark, blotter, data_dirs, tmp_path, command, dataset, column
):
    source = dataset.table(data_dirs["awkward"]).path
    assert column in blotter(
        *command, "--source", source, "--target", tmp_path, "--target-format", "json"
    )
    assert column in spark.read.json(str(tmp_path)).columns


def test_load_table_into_json_target_is_idempotent(spark, blotter, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    target = Table(str(tmp_path), "json")
    target.replace(FIRE_CALLS.load(spark, data_dir))
    table_args = [
        "--source",
        WAREHOUSE_CALLS.table(data_dir).path,
        "--target",
        target.path,
        "--target-format",
        "json",
    ]
    for _ in range(2):
        blotter("load-table", "fire_calls", *table_args)
    expected_df = QUERIES["load_new_fire_calls"](spark, data_dir)
    assert_same_rows(
        FIRE_CALLS.read(spark, target).select(expected_df.columns), expected_df
    )


def test_each_backfill_run_appends_to_store(spark, blotter, data_dirs, tmp_path):
    for _ in range(2):
        blotter(
            "backfill",
            "--source",
            FIRE_CALLS.table(data_dirs["awkward"]).path,
            "--store",
            tmp_path,
            "--cap",
            10,
        )
    assert FIRE_CALLS.store(spark, str(tmp_path)).numbers() == [1, 2]


def test_stream_processes_backlog_in_micro_batches_of_given_size(
    blotter, data_dirs, tmp_path
):
    input_dir = Path(FIRE_CALLS.table(str(tmp_path)).path)
    input_dir.mkdir()
    for name in ("monday", "tuesday"):
        shutil.copy(
            FIRE_CALLS.table(data_dirs["awkward"]).path, input_dir / f"{name}.parquet"
        )
    state_dir = tmp_path / "state"
    stdout = blotter(
        "stream",
        "top-call-type",
        "--inbox",
        tmp_path,
        "--state",
        state_dir,
        "--files-per-batch",
        1,
    )
    assert "top_call_type" in stdout
    assert len(list(state_dir.glob("report/batch=*"))) == 2


def test_rejects_malformed_conf_argument(blotter):
    with pytest.raises(SystemExit):
        blotter("--conf", "spark.sql.shuffle.partitions", "list")
