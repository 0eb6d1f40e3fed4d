"""Test that incremental load cost scales with batch size rather than history size."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from blotter.operators import joins
from blotter.operators.joins import prune_history
from blotter.plans.quality.audits import filter_to_reconciliation_scope
from blotter.plans.quality.screening import ValidatedDocumentStore
from blotter.plans.records import RESPONSE_KEY
from blotter.sources import batches
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import FIRE_CALLS, INCIDENT_DOCUMENTS, WAREHOUSE_CALLS
from tests.comparison import assert_same_rows

FIRST_DAY = date(2010, 1, 1)


def count_scanned_rows(executed_df) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_input_folders(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


@pytest.mark.parametrize("broadcast_keys", [0, 2, 1000])
def test_late_arriving_row_does_not_trigger_full_history_scan(
    spark, frame, configure, monkeypatch, tmp_path, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    configure({"spark.sql.adaptive.enabled": "false"})
    history = BatchTable(spark, str(tmp_path), "day date, id bigint", order="day")
    history.append(
        spark.range(730_000, numPartitions=1).selectExpr(
            f"date'{FIRST_DAY}' + int(id % 3650) as day", "id"
        )
    )
    keys = [
        (FIRST_DAY + timedelta(row_id % 3650), row_id)
        for row_id in (3, 3648, 3649, 7299, 10949)
    ]
    pruned_df = prune_history(
        history.read(), frame("day date, id bigint", [*keys, (None, 1)]), ["day", "id"]
    ).drop("batch")
    rows = list(map(tuple, pruned_df.collect()))
    assert set(keys) <= set(rows) and len(rows) == len(set(rows))
    assert 0 < count_scanned_rows(pruned_df) < 730_000 / 10


def test_compaction_limits_batch_folders_and_survives_interruption(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(batches, "MOST_FOLDERS", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint", order="id")
    for batch_id in range(1, 11):
        table.append(spark.range(batch_id, batch_id + 1))
        assert len(get_input_folders(table.read())) <= 3
    expected = [(batch_id, batch_id) for batch_id in range(1, 11)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read([2, 3, 4]), expected[1:4])
    assert_same_rows(spark.read.parquet(table.path), expected)

    Path(table.path, "_folded", "1-9", "_SUCCESS").unlink()
    assert_same_rows(table.read(), expected)
    table.append(spark.range(11, 12))
    assert_same_rows(table.read(), [*expected, (11, 11)])


def test_small_merges_into_large_table_keep_input_folders_bounded(
    spark, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(batches, "MOST_FOLDERS", 3)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], compact_after=2
    )
    table.seed(spark.range(50_000).selectExpr("id", "xxhash64(id) as value"))
    for batch_id in range(1, 10):
        table.merge(
            batch_id,
            frame(
                "id bigint, value bigint, removed boolean",
                [(batch_id % 3, batch_id, batch_id == 8)],
            ),
        )
    assert (
        table.snapshots.numbers() == [0] and len(get_input_folders(table.read())) <= 4
    )
    assert_same_rows(table.read().filter("id < 3"), [(0, 9), (1, 7)])
    assert_same_rows(table.read(before=6).filter("id < 3"), [(0, 3), (1, 4), (2, 5)])


def test_documents_are_validated_once_regardless_of_id_order(spark, frame, tmp_path):
    # The documents are synthetic; those with odd IDs are truncated.
    def make_documents(*doc_ids: int):
        body = '{"offence_id": 1, "timestamp": "2018-06-01T00:00:00Z"}'
        return frame(
            INCIDENT_DOCUMENTS.schema,
            [(doc_id, body[:9] if doc_id % 2 else body) for doc_id in doc_ids],
        )

    store = ValidatedDocumentStore(spark, str(tmp_path))
    assert [
        store.catch_up(make_documents(*doc_ids))
        for doc_ids in ([8, 9], [8, 9], [2, 3, 8, 9])
    ] == [2, 0, 2]
    assert_same_rows(store.clean.read().select("doc_id"), [(2,), (8,)])
    assert_same_rows(store.quarantine.read().select("doc_id"), [(3,), (9,)])


def test_reconciliation_excludes_old_unchanged_keys(frame):
    def make_call(call_number: int, call_date: date | str) -> dict:
        return {
            "call_number": call_number,
            "unit_id": "M1",
            "call_date": call_date,
            "updated_timestamp": datetime(2024, 1, 1),
        }

    # The malformed date is synthetic.
    stored_calls = [
        make_call(1, "2001-01-01"),
        make_call(2, "unknown"),
        make_call(3, "2001-01-01"),
        make_call(4, "2023-03-05"),
        make_call(4, "2001-01-01"),
    ]
    warehouse_df = frame(WAREHOUSE_CALLS.schema, [make_call(2, date(2023, 3, 5))])
    in_scope_df = filter_to_reconciliation_scope(
        frame(FIRE_CALLS.schema, stored_calls), warehouse_df, RESPONSE_KEY, "call_date"
    )
    assert_same_rows(in_scope_df.select("call_number"), [(2,), (4,), (4,)])
