"""Tests that streaming jobs produce the same result regardless of arrival order or failure point."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from blotter.functions.times import HOUR
from blotter.plans.loads.daily import IncrementalLoad
from blotter.plans.loads.feeds import CALL_FEED
from blotter.sources.datasets import (
    FIRE_CALLS,
    INCIDENT_DOCUMENTS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    Dataset,
)
from blotter.streaming.job import StreamJob
from blotter.streaming.loads import CallLoad, IncidentLoad, RequestUpsert
from blotter.streaming.matches import OffenceCallJoin
from blotter.streaming.reports import (
    CrimeSharesReport,
    OpenRequestsReport,
    TopCallTypeReport,
)
from blotter.streaming.sessions import AddressSessions
from blotter.streaming.windows import DispatchWindows
from tests.comparison import assert_same_rows
from tests.failures import stopped_at

JOBS = {
    "stream_load_fire_calls": CallLoad,
    "stream_load_incidents": IncidentLoad,
    "stream_upsert_requests": RequestUpsert,
    "stream_document_crime_shares": CrimeSharesReport,
    "stream_top_call_type": TopCallTypeReport,
    "stream_open_requests": OpenRequestsReport,
    "stream_station_call_windows": DispatchWindows,
    "stream_address_call_sessions": AddressSessions,
    "stream_incidents_with_calls": OffenceCallJoin,
}
MIDNIGHT = datetime(2020, 1, 1)


def make_inbox_file_path(inbox: Path, dataset: Dataset) -> Path:
    dataset_dir = Path(dataset.table(str(inbox)).path)
    dataset_dir.mkdir(parents=True, exist_ok=True)
    return dataset_dir / f"{uuid4().hex}.parquet"


def run_with_repeated_batches(job: StreamJob, data_dir: str, inbox: Path) -> StreamJob:
    """Run the job on two micro-batches of alternating rows, deleting each batch's commit to force a replay."""
    for batch_id in (0, 1):
        for dataset in job.inputs:
            arrow_table = pq.read_table(dataset.table(data_dir).path)
            pq.write_table(
                arrow_table[1 - batch_id :: 2], make_inbox_file_path(inbox, dataset)
            )
        job.catch_up(str(inbox))
        for commit_file in (str(batch_id), f".{batch_id}.crc"):
            Path(job.path, "checkpoint", "commits", commit_file).unlink()
        job.catch_up(str(inbox))
    return job


@pytest.fixture(scope="module")
def repeated_jobs(spark, data_dirs, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_with_repeated_batches,
                JOBS[name](spark, str(job_dir)),
                data_dirs["awkward"],
                job_dir / "inbox",
            )
            for name, job_dir in job_dirs.items()
        }


@pytest.fixture
def deliver(frame, tmp_path):
    """Return a function that writes rows to a dataset's inbox directory and runs the job on them."""

    def write_and_run(job: StreamJob, dataset: Dataset, *rows: dict) -> None:
        pq.write_table(
            frame(dataset.schema, rows).toArrow(),
            make_inbox_file_path(tmp_path / "inbox", dataset),
        )
        job.catch_up(str(tmp_path / "inbox"))

    return write_and_run


def call(call_number: int, hours: float) -> dict:
    return {
        "call_number": call_number,
        "address": "27 OAK AV",
        "received_timestamp": MIDNIGHT + hours * HOUR,
    }


def version(
    call_number: int | None,
    call_date: str | None = "2020-01-01",
    unit: str | None = "M1",
) -> dict:
    return {
        "call_number": call_number,
        "unit_id": unit,
        "updated_timestamp": MIDNIGHT,
        "call_date": call_date,
    }


def test_late_call_merges_sessions_after_mid_batch_failure(spark, deliver, tmp_path):
    job = AddressSessions(spark, str(tmp_path))
    deliver(job, FIRE_CALLS, call(1, hours=0), call(1, hours=4))
    with stopped_at(job.sessions.changes):
        deliver(job, FIRE_CALLS, call(2, hours=2))
    assert job.result().count() == 2
    job.catch_up(str(tmp_path / "inbox"))
    assert_same_rows(job.result(), [("27 OAK AV", MIDNIGHT, MIDNIGHT + 4 * HOUR, 2)])


def test_calls_join_to_offence_regardless_of_arrival_order(spark, deliver, tmp_path):
    job = OffenceCallJoin(spark, str(tmp_path))
    deliver(job, FIRE_CALLS, call(1, hours=1))
    deliver(
        job,
        POLICE_INCIDENTS,
        {"offence_id": 9, "address": "27 OAK AV", "incident_ts": MIDNIGHT},
    )
    assert_same_rows(job.result(), [(9, 1, 1, MIDNIGHT + HOUR)])
    deliver(job, FIRE_CALLS, call(2, hours=-1), call(3, hours=-1.01))
    assert_same_rows(job.result(), [(9, 2, 2, MIDNIGHT - HOUR)])


def test_stale_update_does_not_reopen_closed_request(spark, deliver, tmp_path):
    job = OpenRequestsReport(spark, str(tmp_path))
    open_request = {"unique_key": 1, "updated_date": MIDNIGHT, "agency_name": "Parks"}
    deliver(job, SERVICE_REQUESTS, open_request)
    assert_same_rows(job.result(), [("Parks", None, 1, MIDNIGHT)])
    deliver(
        job,
        SERVICE_REQUESTS,
        open_request | {"updated_date": MIDNIGHT + 2 * HOUR, "closed_date": MIDNIGHT},
    )
    deliver(job, SERVICE_REQUESTS, open_request | {"updated_date": MIDNIGHT + HOUR})
    assert job.result().isEmpty()


def test_invalid_records_are_quarantined(spark, deliver, tmp_path):
    # The malformed date and truncated document are synthetic test data.
    calls_job = CallLoad(spark, str(tmp_path / "calls"))
    shares_job = CrimeSharesReport(spark, str(tmp_path / "shares"))
    deliver(calls_job, FIRE_CALLS, {"call_number": 1, "call_date": "unknown"})
    deliver(shares_job, INCIDENT_DOCUMENTS, {"doc_id": 1, "body": '{"offence'})
    assert_same_rows(
        calls_job.quarantine.read().select("call_number", "call_date"), [(1, "unknown")]
    )
    assert_same_rows(
        shares_job.quarantine.read().drop("batch"), [(1, "not_an_object", '{"offence')]
    )
    assert calls_job.result().isEmpty() and shares_job.result().isEmpty()


@pytest.mark.parametrize("has_history, passes", [(False, 2), (True, 4)])
def test_call_load_limits_scans_per_micro_batch(
    spark, frame, deliver, tmp_path, has_history, passes
):
    job = CallLoad(spark, str(tmp_path / "job"))
    rows = [version(1), version(2), version(3, call_date=None)]
    if has_history:
        deliver(job, FIRE_CALLS, version(1))
    pq.write_table(
        frame(FIRE_CALLS.schema, rows).toArrow(),
        make_inbox_file_path(tmp_path / "inbox", FIRE_CALLS),
    )
    query = job.start(str(tmp_path / "inbox"))
    query.awaitTermination()
    # Spark adds a micro-batch's rows to numInputRows on every scan.
    assert len(rows) <= query.lastProgress.numInputRows <= passes * len(rows)
    assert_same_rows(job.result().select("call_number"), [(1,), (2,)])


@pytest.mark.parametrize("table", ["quarantine", "store"])
def test_call_load_recovers_from_write_failure_in_either_table(
    spark, deliver, tmp_path, table
):
    job = CallLoad(spark, str(tmp_path / "job"))
    deliver(job, FIRE_CALLS, version(1))
    with stopped_at(getattr(job, table)):
        deliver(job, FIRE_CALLS, version(1), version(2), version(3, call_date=None))
    job.catch_up(str(tmp_path / "inbox"))
    assert_same_rows(job.result().select("call_number"), [(1,), (2,)])
    assert_same_rows(job.quarantine.read().select("call_number"), [(3,)])


def test_call_load_handles_duplicates_null_keys_and_batches_without_valid_rows(
    spark, deliver, tmp_path
):
    job = CallLoad(spark, str(tmp_path / "job"))
    non_null_keys = [(-(2**63), "M1"), (2**63 - 1, "M1")]
    null_keys = [(None, "M1"), (1, None)]
    rows = [
        version(call_number, unit=unit)
        for call_number, unit in non_null_keys + null_keys
    ]
    for batch_rows in (
        rows * 2,
        [],
        [version(7, call_date="")] * 2,
        [version(None)],
        rows * 2,
    ):
        deliver(job, FIRE_CALLS, *batch_rows)
    # A key containing a null never matches a stored key, so it is only deduplicated within a batch.
    assert_same_rows(
        job.result().select("call_number", "unit_id"),
        non_null_keys + null_keys * 2 + [(None, "M1")],
    )
    assert_same_rows(job.quarantine.read().select("call_number"), [(7,), (7,)])


def test_streaming_and_daily_loads_cannot_share_a_target(
    spark, data_folder, deliver, tmp_path
):
    source = WAREHOUSE_CALLS.table(
        data_folder(warehouse_calls=[{"call_number": 1, "call_date": MIDNIGHT.date()}])
    )
    daily_dir = str(tmp_path / "loaded")
    streaming_dir = str(tmp_path / "streamed")
    row = {"call_number": 2, "call_date": "2020-01-01"}
    IncrementalLoad(spark, CALL_FEED, source, daily_dir).run()
    with pytest.raises(FileExistsError, match="another load"):
        deliver(CallLoad(spark, daily_dir), FIRE_CALLS, row)
    CallLoad(spark, streaming_dir).catch_up(str(tmp_path / "inbox"))
    with pytest.raises(FileExistsError, match="another load"):
        IncrementalLoad(spark, CALL_FEED, source, streaming_dir).run()
    assert [
        FIRE_CALLS.load(spark, target_dir).first().call_number
        for target_dir in (daily_dir, streaming_dir)
    ] == [1, 2]


def test_job_rejects_existing_tables_when_checkpoint_is_missing(
    spark, deliver, tmp_path
):
    row = {"unique_key": 1, "updated_date": MIDNIGHT}
    deliver(RequestUpsert(spark, str(tmp_path / "job")), SERVICE_REQUESTS, row)
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(FileExistsError, match="checkpoint"):
        deliver(
            RequestUpsert(spark, str(tmp_path / "restored")),
            SERVICE_REQUESTS,
            row | {"unique_key": 2},
        )


def test_running_stream_processes_files_as_they_arrive(spark, frame, tmp_path):
    job = RequestUpsert(spark, str(tmp_path))
    query = job.start(str(tmp_path / "inbox"), every="100 milliseconds")
    try:
        for key in (1, 2):
            df = frame(
                SERVICE_REQUESTS.schema, [{"unique_key": key, "updated_date": MIDNIGHT}]
            )
            SERVICE_REQUESTS.table(str(tmp_path / "inbox")).append(df)
            query.processAllAvailable()
            assert job.result().count() == key
    finally:
        query.stop()


def test_job_sets_state_partition_count_and_preserves_session_config(
    spark, deliver, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "50"})
    deliver(
        TopCallTypeReport(spark, str(tmp_path)), FIRE_CALLS, {"call_date": "2020-01-01"}
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"


def test_job_processes_files_with_old_modification_times(
    spark, frame, deliver, tmp_path
):
    job = TopCallTypeReport(spark, str(tmp_path))
    row = {"call_date": "2020-01-01", "call_type": "Alarm"}
    deliver(job, FIRE_CALLS, row)
    old_file = make_inbox_file_path(tmp_path / "inbox", FIRE_CALLS)
    pq.write_table(
        frame(FIRE_CALLS.schema, [row | {"call_type": "Rescue"}] * 3).toArrow(),
        old_file,
    )
    os.utime(old_file, (MIDNIGHT.timestamp(), MIDNIGHT.timestamp()))
    job.catch_up(str(tmp_path / "inbox"))
    assert_same_rows(job.result(), [(2020, 1, "Rescue", 3, 4, 75.0)])
