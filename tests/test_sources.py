"""Tests for tables, datasets and the shared scratch directory."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.scratch import new_scratch_path, get_scratch_dir
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import Dataset, SchemaError
from blotter.sources.tables import Table
from tests.comparison import assert_same_rows

NOTES_DATASET = Dataset("notes", "id bigint, note string, at timestamp_ntz")
ID_NOTE_SCHEMA = "id bigint, note string"
# This timestamp falls in a daylight saving gap in the tests' time zone.
SAMPLE_TIMESTAMP = datetime(2016, 3, 13, 2, 30)


@pytest.mark.parametrize(
    "format, options",
    [("parquet", {}), ("orc", {}), ("json", {}), ("csv", {"header": "true"})],
)
def test_dataset_reads_supported_formats(spark, frame, tmp_path, format, options):
    table = Table(str(tmp_path / "notes"), format, options)
    rows = [(1, "a", SAMPLE_TIMESTAMP), (2, None, None)]
    assert (
        table.replace(frame(NOTES_DATASET.schema, rows).withColumn("extra", F.lit(1)))
        == 2
    )
    assert_same_rows(NOTES_DATASET.read(spark, table), rows)


def test_conform_widens_types_and_reads_timestamps_as_utc(frame):
    df = frame(
        "at timestamp, note date, id int",
        [(SAMPLE_TIMESTAMP.replace(tzinfo=UTC), SAMPLE_TIMESTAMP.date(), 1)],
    )
    assert_same_rows(NOTES_DATASET.conform(df), [(1, "2016-03-13", SAMPLE_TIMESTAMP)])


def test_conform_casts_unparseable_strings_to_null(frame):
    df = frame("id string, note string, at string", [("1", "a", "unknown")])
    assert_same_rows(NOTES_DATASET.conform(df, from_text=True), [(1, "a", None)])


def test_schema_error_lists_all_invalid_columns(frame):
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; at should be .* but is missing",
    ):
        NOTES_DATASET.conform(frame("id string, note string", []))


def test_append_adds_rows_and_replace_overwrites_them(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    assert [
        table.append(spark.range(2)),
        table.append(spark.range(1)),
        table.read(spark).count(),
    ] == [2, 1, 3]
    assert [table.replace(spark.range(0)), table.read(spark).count()] == [0, 0]


def test_replace_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            Table(str(path)).replace(spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_failed_publish_preserves_previous_report(spark, tmp_path):
    table = Table(str(tmp_path / "report"))
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="broken report"):
        table.publish(
            spark.range(3).select(
                F.raise_error("broken report").cast("bigint").alias("id")
            )
        )
    assert table.read(spark).count() == 3


def test_task_retry_does_not_duplicate_or_miscount_rows(spark, tmp_path):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id == 70 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id

    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert (
        table.append(
            spark.range(100, numPartitions=2).select(
                fail_on_first_attempt("id").alias("id")
            )
        )
        == 100
    )
    assert_same_rows(table.read(), [(row_id, 1) for row_id in range(100)])


def test_only_committed_batches_are_read_and_preserved(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), ID_NOTE_SCHEMA)
    table.append(frame(ID_NOTE_SCHEMA, [(1, "complete")]))
    frame(ID_NOTE_SCHEMA, [(2, "half written")]).write.parquet(table.folder(2))
    Path(table.folder(2), "_SUCCESS").unlink()
    assert_same_rows(
        Dataset("pairs", ID_NOTE_SCHEMA).read(spark, Table(table.path)),
        [(1, "complete")],
    )

    assert [
        table.write(batch_id, frame(ID_NOTE_SCHEMA, [(batch_id, "again")]))
        for batch_id in (1, 2)
    ] == [0, 1]
    assert_same_rows(table.read(), [(1, "complete", 1), (2, "again", 2)])


def test_keyed_table_reads_are_consistent_across_compaction(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_NOTE_SCHEMA, ["id"], compact_after=2)
    table.seed(frame(ID_NOTE_SCHEMA, [(1, "a"), (2, "b")]))
    change_batches = [
        [(2, None, False), (3, "c", False)],
        [(1, None, True), (3, "d", False)],
        [(1, "back", False)],
    ]
    expected_states = [
        [(1, "a"), (2, None), (3, "c")],
        [(2, None), (3, "d")],
        [(1, "back"), (2, None), (3, "d")],
    ]
    for changes, expected in zip(change_batches, expected_states):
        table.merge(
            table.next_number(), frame(f"{ID_NOTE_SCHEMA}, removed boolean", changes)
        )
        assert_same_rows(table.read(), expected)
    assert table.snapshots.numbers() == [0, 2]
    assert_same_rows(table.read(before=2), expected_states[0])


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/run"
    )
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert new_scratch_path(mock_spark, "report").startswith("hdfs:///shared/report-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
