"""Test that loads neither lose nor duplicate rows on reruns, interruptions or empty input."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from blotter.plans.loads import feeds
from blotter.plans.loads.compaction import MonthlyStore
from blotter.plans.loads.daily import IncrementalLoad, LoadRun, run_daily_load
from blotter.plans.loads.merging import RequestStateTable, ResponseStateTable
from blotter.plans.loads.tables import LoadRoute, TableLoad
from blotter.plans.loads.upkeep import SchemaEvolvingStore, IncidentArchive
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    SchemaError,
)
from blotter.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.failures import list_data_files, stopped_at


def call(call_number: int, call_date: date | str | None, version: int = 1) -> dict:
    updated_at = datetime(2024, 1, version)
    return {
        "call_number": call_number,
        "unit_id": "M1",
        "call_date": call_date,
        "updated_timestamp": updated_at,
    }


def march_date(day: int) -> date:
    return date(2023, 3, day)


def get_stored_call_numbers(load: IncrementalLoad) -> list[int]:
    return sorted(row.call_number for row in load.store.read().collect())


# The invalid date is synthetic. It sorts after the valid one and must not become the high-water mark.
CALLS = {
    "fire_calls": [call(1, "2023-03-10"), call(2, "2023-13-45")],
    "warehouse_calls": [
        *[
            call(call_number, march_date(day))
            for call_number, day in {1: 10, 2: 9, 3: 10, 4: 11, 5: 12, 6: 7}.items()
        ],
        call(7, None),
    ],
}


@pytest.fixture
def seeded_load(spark, data_folder, tmp_path):
    def make_load(feed: feeds.Feed, **rows_by_table: list[dict]) -> IncrementalLoad:
        data_dir = data_folder(**rows_by_table)
        load = IncrementalLoad(spark, feed, feed.source.table(data_dir), str(tmp_path))
        load.seed(feed.store.table(data_dir))
        return load

    return make_load


def test_incremental_load_is_idempotent(spark, seeded_load):
    load = seeded_load(feeds.CALL_FEED, **CALLS)
    assert load.run() == LoadRun(
        "fire_calls", 1, datetime(2023, 3, 10), inserted_rows=2, store_rows=4
    )
    files_before = list_data_files(load.store.path)
    assert load.run() == LoadRun(
        "fire_calls", 2, datetime(2023, 3, 12), inserted_rows=0, store_rows=4
    )
    assert list_data_files(load.store.path) == files_before
    assert load.staging.read(spark).isEmpty()


@pytest.mark.parametrize("step", ["store", "ledger"])
def test_interrupted_run_completes_on_retry(seeded_load, step):
    load = seeded_load(feeds.CALL_FEED, **CALLS)
    with stopped_at(getattr(load, step)):
        load.run()
    assert load.run() == LoadRun(
        "fire_calls", 1, datetime(2023, 3, 10), inserted_rows=2, store_rows=4
    )
    assert get_stored_call_numbers(load) == [1, 2, 4, 5]


def test_load_continues_after_empty_batch(seeded_load):
    empty_load = seeded_load(feeds.CALL_FEED, fire_calls=CALLS["fire_calls"])
    assert empty_load.run().inserted_rows == 0
    next_load = seeded_load(feeds.CALL_FEED, **CALLS)
    assert next_load.run() == LoadRun(
        "fire_calls", 2, datetime(2023, 3, 10), inserted_rows=2, store_rows=4
    )


def test_initial_load_inserts_all_dated_rows(seeded_load):
    load = seeded_load(feeds.CALL_FEED, warehouse_calls=CALLS["warehouse_calls"])
    assert load.run() == LoadRun("fire_calls", 1, None, inserted_rows=6, store_rows=6)


def test_lookback_loads_late_arriving_rows_once(seeded_load):
    load = seeded_load(feeds.CALL_FEED.looking_back(days=3), **CALLS)
    assert [load.run().inserted_rows for _ in range(2)] == [3, 0]
    assert get_stored_call_numbers(load) == [1, 2, 3, 4, 5]


def test_request_with_fractional_seconds_is_not_reloaded(seeded_load):
    requests = [
        {"unique_key": 1, "created_date": datetime(2023, 3, 10, 9, 0, 0, 500_000)}
    ]
    load = seeded_load(feeds.REQUEST_FEED, warehouse_requests=requests)
    assert [load.run().inserted_rows for _ in range(2)] == [1, 0]


def test_invalid_documents_are_quarantined_and_valid_ones_populate_all_columns(
    spark, seeded_load
):
    # Both documents are synthetic; the second is a truncated copy of the first.
    body = """{"offence_id": 7, "incident_number": 8, "category": "c", "descript": "d", "district": "e",
        "timestamp": "2018-06-01T00:00:00Z", "resolution": "f", "address": "g", "neighborhood": "h",
        "location": {"latitude": 1.5, "longitude": 2}}"""
    documents = [{"doc_id": 1, "body": body}, {"doc_id": 2, "body": body[:-1]}]
    load = seeded_load(feeds.INCIDENT_FEED, incident_documents=documents)
    assert [load.run().inserted_rows for _ in range(2)] == [1, 0]
    assert_same_rows(
        load.store.read(),
        [(7, 8, "c", "d", datetime(2018, 6, 1), "e", "f", "g", "h", 1.5, 2.0, 1)],
    )
    quarantine_df = load.screening.quarantine.read()
    assert_same_rows(
        quarantine_df.select("doc_id", "verdict", "body"),
        [(2, "not_an_object", body[:-1])],
    )


def test_capped_backfill_does_not_split_days_or_skip_rows(spark, data_folder, tmp_path):
    days = ["2023-03-01", "2023-03-02", "2023-03-02 10:00", "2023-03-03", None]
    archive = FIRE_CALLS.table(
        data_folder(
            fire_calls=[call(call_number, day) for call_number, day in enumerate(days)]
        )
    )
    load = IncrementalLoad(
        spark, feeds.backfill_call_feed(cap=2), archive, str(tmp_path)
    )
    assert [load.run().inserted_rows for _ in range(3)] == [3, 1, 0]
    assert get_stored_call_numbers(load) == [0, 1, 2, 3]


def test_failed_load_does_not_block_other_loads(spark, seeded_load, tmp_path):
    failing_load = IncrementalLoad(
        spark, feeds.REQUEST_FEED, Table(str(tmp_path / "missing")), str(tmp_path)
    )
    healthy_load = seeded_load(feeds.CALL_FEED, **CALLS)
    with pytest.raises(ExceptionGroup, match="1 of 2 loads failed"):
        run_daily_load([failing_load, healthy_load])
    assert get_stored_call_numbers(healthy_load) == [1, 2, 4, 5]


def test_incremental_load_rejects_plain_table_as_target(spark, data_folder):
    data_dir = data_folder(**CALLS)
    with pytest.raises(FileExistsError):
        IncrementalLoad(
            spark, feeds.CALL_FEED, WAREHOUSE_CALLS.table(data_dir), data_dir
        ).run()


def test_incremental_load_adds_new_columns_and_rejects_type_changes(
    spark, frame, tmp_path
):
    source = Table(str(tmp_path / "source"))
    store_dir = str(tmp_path / "store")

    def run_load(day: int, extra_columns: str = "", **extra_values: object) -> None:
        source.replace(
            frame(
                WAREHOUSE_CALLS.schema + extra_columns,
                [call(day, march_date(day)) | extra_values],
            )
        )
        IncrementalLoad(
            spark, feeds.CALL_FEED.looking_back(days=3), source, store_dir
        ).run()

    run_load(1)
    run_load(2, ", battalion string", battalion="B01")
    run_load(3)
    with pytest.raises(SchemaError, match="type of battalion"):
        run_load(4, ", battalion int", battalion=1)
    stored_df = FIRE_CALLS.read(spark, FIRE_CALLS.table(store_dir), carry=True)
    assert_same_rows(
        stored_df.select("call_number", "battalion"), [(1, None), (2, "B01"), (3, None)]
    )


def test_catalog_table_load_adds_new_columns_and_records_rejected_runs(
    spark, frame, catalog_table, tmp_path
):
    route = LoadRoute(
        *map(catalog_table, ["source", "staging", "store"]), run_column="run"
    )
    route.store.replace(frame(FIRE_CALLS.schema, [call(1, "2023-03-01")]))
    load = TableLoad(spark, feeds.CALL_FEED, route, str(tmp_path))
    route.source.replace(
        frame(
            f"{WAREHOUSE_CALLS.schema}, battalion string",
            [call(2, march_date(2)) | {"battalion": "B01"}],
        )
    )
    assert [load.run() for _ in range(2)] == [1, 0]
    route.source.replace(
        frame(f"{WAREHOUSE_CALLS.schema}, battalion int", [call(3, march_date(3))])
    )
    with pytest.raises(SchemaError):
        load.run()
    assert_same_rows(
        route.store.read(spark).select("call_number", "battalion", "run"),
        [(1, None, None), (2, "B01", 1)],
    )
    expected_runs = [(1, "loaded", 1), (2, "loaded", 0), (3, "refused", 0)]
    assert_same_rows(
        load.ledger.read().select("run", "outcome", "inserted_rows"), expected_runs
    )


def test_table_load_rejects_batch_table_as_target(spark, seeded_load, tmp_path):
    load = seeded_load(feeds.CALL_FEED, **CALLS)
    route = LoadRoute(
        load.source, Table(str(tmp_path / "staging")), Table(load.store.path)
    )
    with pytest.raises(FileExistsError, match="store of batches"):
        TableLoad(spark, feeds.CALL_FEED, route, str(tmp_path / "work")).run()
    load.run()
    assert get_stored_call_numbers(load) == [1, 2, 4, 5]


def test_merge_recovers_from_interruption_and_is_idempotent(spark, frame, tmp_path):
    def make_versions(*rows: tuple):
        records = [
            {
                "unique_key": key,
                "updated_date": datetime(2024, 1, day),
                "status": status,
            }
            for key, day, status in rows
        ]
        return frame(SERVICE_REQUESTS.schema, records)

    state_table = RequestStateTable(spark, str(tmp_path))
    state_table.seed(make_versions((1, 1, "Open"), (2, 5, "Closed")))
    warehouse_df = make_versions((1, 2, None), (2, 4, "Open"), (3, 1, "Open"))
    with stopped_at(state_table.table.changes):
        state_table.merge(warehouse_df)
    assert state_table.read().count() == 2
    assert [state_table.merge(warehouse_df) for _ in range(2)] == [2, 0]
    expected = [(1, None, "updated"), (2, "Closed", "kept"), (3, "Open", "inserted")]
    assert_same_rows(
        state_table.read().select("unique_key", "status", "action"), expected
    )


def test_sync_deletes_only_within_warehouse_retention_window(spark, frame, tmp_path):
    state_table = ResponseStateTable(spark, str(tmp_path))
    state_table.seed(
        frame(
            FIRE_CALLS.schema,
            [call(1, "2023-03-01"), call(2, "2023-03-05"), call(3, "2023-03-05")],
        )
    )
    warehouse_df = frame(
        WAREHOUSE_CALLS.schema, [call(3, march_date(4), version=2), call(4, None)]
    )
    assert [state_table.sync(warehouse_df) for _ in range(2)] == [3, 0]
    expected = [(1, "2023-03-01"), (3, "2023-03-04"), (4, None)]
    assert_same_rows(state_table.read().select("call_number", "call_date"), expected)


def test_deduplicating_one_year_leaves_other_partitions_unchanged(
    spark, frame, tmp_path
):
    timestamps = [datetime(2015, 12, 31), datetime(2016, 1, 1), None]
    incidents = [
        {"offence_id": offence_id, "incident_ts": ts}
        for offence_id, ts in enumerate(timestamps)
    ]
    archive = IncidentArchive(spark, Table(str(tmp_path)))
    archive.write(frame(POLICE_INCIDENTS.schema, incidents * 2))
    files_before = list_data_files(tmp_path)
    assert archive.remove_repeats(2016) == 1
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        "year=2016"
    }
    assert_same_rows(
        archive.read().groupBy("year").count(), [(2015, 2), (2016, 1), (None, 2)]
    )


def test_compaction_rewrites_only_affected_partitions_and_keeps_reads_consistent(
    spark, frame, tmp_path
):
    schema = "id bigint, day date"
    store = MonthlyStore(
        spark, str(tmp_path / "store"), str(tmp_path / "retired"), schema, "day"
    )
    store.deliver(
        frame(
            schema,
            [(1, march_date(1)), (2, march_date(2)), (3, date(2023, 4, 1)), (4, None)],
        ),
        F.col("id"),
    )
    for step in (store.write_months, store.compact):
        assert store.read().count() == 4
        step()
    files_before = list_data_files(store.path)
    assert len(files_before) == 3

    store.deliver(frame(schema, [(5, march_date(3))]), F.col("id"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        store.compact()
    for step in (store.write_months, store.compact, store.compact):
        assert store.read().count() == 5
        step()
    assert {
        file.parent.name for file in files_before ^ list_data_files(store.path)
    } == {"month_year=2023-03"}
    assert len(list_data_files(store.path)) == 3
    expected = [
        (1, "2023-03", 2),
        (2, "2023-03", 2),
        (3, "2023-04", 1),
        (4, None, 1),
        (5, "2023-03", 2),
    ]
    assert_same_rows(store.read().select("id", "month_year", "compaction"), expected)


def test_schema_evolution_allows_column_changes_but_rejects_type_changes(
    spark, frame, tmp_path
):
    store = SchemaEvolvingStore(spark, str(tmp_path))
    store.append(frame("id bigint, old string", [(1, "a")]))
    store.append(frame("new string, id bigint", [("b", 2)]))
    with pytest.raises(SchemaError, match="type of id"):
        store.append(frame("id string", [("3",)]))
    assert_same_rows(
        store.read().select("delivery", "id", "old", "new"),
        [(1, 1, "a", None), (2, 2, None, "b")],
    )
