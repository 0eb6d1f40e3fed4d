"""Parquet tables with atomic batch commits, so an interrupted job can be safely rerun.

Concurrent writes to the same table are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.unions import union_all
from blotter.operators.versions import get_latest_versions
from blotter.sources import folders
from blotter.sources.tables import Table

DataFrameFilter = Callable[[DataFrame], DataFrame]

# Compaction thresholds: a soft limit on directories per read, and the size below which one is always worth compacting.
MOST_FOLDERS = 16
SMALL_FOLDER_BYTES = 32 * 2**20
_WRITER_PREFIX = "_writer-"


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of `batch=N` partitions. A batch is committed once Spark writes its `_SUCCESS` marker.

    Consecutive small batches may be compacted into `_folded/FIRST-LAST`, which is then read instead of the originals.
    Files are sorted by the `order` column to enable data skipping for range filters.
    If `schema` is not set, batches may have different columns and their schemas are merged on read.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    order: str | None = None

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, including every ID within a compacted range."""
        batch_ids = (
            batch_id
            for span in self._spans()
            for batch_id in range(span.first, span.last + 1)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def last_number(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID without checking the commit markers of older batches."""
        batch_ids = {
            span.last for span in self._listed() if before is None or span.last < before
        }
        return next(
            (
                last
                for last in sorted(batch_ids, reverse=True)
                if self._is_complete(_BatchRange(last, last))
            ),
            None,
        )

    def next_number(self) -> int:
        return (self.last_number() or 0) + 1

    def claim(self, writer_id: str) -> None:
        """Register `writer_id` as the sole writer, or raise `FileExistsError`. Writers assign their own batch IDs, so a
        second writer would skip IDs already committed. Plain tables are also rejected, as batches would hide their rows.
        """
        names = folders.list_names(self.spark, self.path)
        if folders.is_file(self.spark, self.path) or not all(
            name.startswith(("batch=", "_", ".")) for name in names
        ):
            raise FileExistsError(
                f"{self.path} holds a plain table; seed a store in another folder from it."
            )
        if _WRITER_PREFIX + writer_id not in names:
            if any(name.startswith((_WRITER_PREFIX, "batch=")) for name in names):
                raise FileExistsError(
                    f"{self.path} belongs to another load, stream or checkpoint."
                )
            folders.make_folder(self.spark, f"{self.path}/{_WRITER_PREFIX}{writer_id}")

    def with_stored_columns(self) -> "BatchTable":
        """Return the table with the schema of its latest batch. Assumes schema evolution only adds columns."""
        last_id = self.last_number()
        return (
            self
            if last_id is None
            else replace(
                self,
                schema=self.spark.read.parquet(self.folder(last_id)).schema.toDDL(),
            )
        )

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size in bytes of the directories containing the given consecutive batches."""
        return sum(
            folders.size(self.spark, self._folder_of(span))
            for span in self._spans(batch_ids)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given consecutive batches (all by default), with the batch ID in the `batch` column."""
        spans = self._spans(batch_ids)
        rows = self._read(spans)
        if (
            spans
            and batch_ids
            and (spans[0].first < batch_ids[0] or spans[-1].last > batch_ids[-1])
        ):
            return rows.filter(F.col("batch").between(batch_ids[0], batch_ids[-1]))
        return rows

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch supersedes the previous one."""
        last_id = self.last_number(before)
        return self._read(
            [] if last_id is None else [_BatchRange(last_id, last_id)]
        ).drop("batch")

    def write(self, batch_id: int, rows: DataFrame) -> int:
        """Write the batch unless it is already committed, and return the number of rows written."""
        if self._is_complete(_BatchRange(batch_id, batch_id)):
            return 0
        if self.schema:
            fields = StructType.fromDDL(self.schema)
            rows = rows.selectExpr(
                *[
                    f"cast(`{field.name}` as {field.dataType.simpleString()})"
                    for field in fields
                ]
            )
        return Table(self.folder(batch_id)).replace(
            rows.sortWithinPartitions(self.order) if self.order else rows
        )

    def extend(self, batch_id: int, rows: DataFrame) -> int:
        """Write the latest batch and compact earlier ones if needed. Intended for tables that are read in full."""
        rows_written = self.write(batch_id, rows)
        if batch_id > MOST_FOLDERS:
            self.compact(self.numbers(before=batch_id))
        return rows_written

    def append(self, rows: DataFrame) -> int:
        """Write `rows` as the next batch and return the number of rows written."""
        return self.extend(self.next_number(), rows)

    def compact(self, batch_ids: Sequence[int]) -> None:
        """Compact the newest of these batches into one directory if they span too many directories.

        Nothing is deleted, so it is safe to interrupt. A large directory is included only once the newer ones total
        at least half its size, which keeps write amplification logarithmic in the table size.
        """
        spans = self._spans(batch_ids)
        if len(spans) < MOST_FOLDERS:
            return
        selected_spans, total_bytes = [], 0
        for span in reversed(spans):
            size_bytes = folders.size(self.spark, self._folder_of(span))
            if len(selected_spans) >= 2 and size_bytes > max(
                2 * total_bytes, SMALL_FOLDER_BYTES
            ):
                break
            selected_spans = [span, *selected_spans]
            total_bytes = total_bytes + size_bytes
        rows = self._read(selected_spans)
        compacted_table = Table(
            self._folder_of(
                _BatchRange(selected_spans[0].first, selected_spans[-1].last)
            )
        )
        compacted_table.replace(
            rows.orderBy(self.order, "batch") if self.order else rows.hint("rebalance")
        )

    def write_record(self, batch_id: int, **values: object) -> None:
        """Write a single-row batch, such as a run log entry."""
        self.extend(batch_id, self._literal_row(values))

    def _folder_of(self, span: _BatchRange) -> str:
        return (
            self.folder(span.first)
            if span.first == span.last
            else f"{self.path}/_folded/{span.first}-{span.last}"
        )

    def _is_complete(self, span: _BatchRange) -> bool:
        return folders.exists(self.spark, f"{self._folder_of(span)}/_SUCCESS")

    def _listed(self) -> list[_BatchRange]:
        """List the batch ranges of all directories, including uncommitted ones."""
        names = folders.list_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        compacted = (
            folders.list_names(self.spark, f"{self.path}/_folded")
            if "_folded" in names
            else []
        )
        return [
            *map(_BatchRange, batch_ids, batch_ids),
            *(_BatchRange(*map(int, entry.split("-"))) for entry in compacted),
        ]

    def _spans(self, batch_ids: Sequence[int] | None = None) -> list[_BatchRange]:
        """Return the fewest committed ranges covering the given consecutive batches (all by default), in order."""
        if batch_ids is not None and len(batch_ids) <= 1:
            return [
                span
                for batch_id in batch_ids
                if self._is_complete(span := _BatchRange(batch_id, batch_id))
            ]
        spans = []
        for span in sorted(self._listed(), key=lambda span: (span.first, -span.last)):
            is_requested = batch_ids is None or (
                span.last >= batch_ids[0] and span.first <= batch_ids[-1]
            )
            if (
                is_requested
                and (not spans or span.first > spans[-1].last)
                and self._is_complete(span)
            ):
                spans.append(span)
        return spans

    def _read(self, spans: Sequence[_BatchRange]) -> DataFrame:
        if not spans:
            return (
                self._literal_row({})
                .withColumn("batch", F.lit(None).cast("int"))
                .limit(0)
            )

        def read_paths(paths: list[str], **options: str) -> list[DataFrame]:
            reader = (
                self.spark.read.schema(f"{self.schema}, batch int")
                if self.schema
                else self.spark.read
            )
            return (
                [reader.options(mergeSchema=True, **options).parquet(*paths)]
                if paths
                else []
            )

        batch_paths = [
            self._folder_of(span) for span in spans if span.first == span.last
        ]
        compacted_paths = [
            self._folder_of(span) for span in spans if span.first < span.last
        ]
        return union_all(
            *read_paths(batch_paths, basePath=self.path), *read_paths(compacted_paths)
        )

    def _literal_row(self, values: dict) -> DataFrame:
        string_values = {
            name: str(value) for name, value in values.items() if value is not None
        }
        fields = StructType.fromDDL(self.schema) if self.schema else []
        columns = [
            F.lit(string_values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in fields
        ]
        return self.spark.range(1, numPartitions=1).select(*columns)


class KeyedTable:
    """A merge-on-read table with one current row per key. Each merge writes only the changed rows.

    Reads combine the latest snapshot with the change batches written since. Data files are
    immutable, so an interrupted merge loses no data, and late-arriving rows spread across the
    whole history cost no more to write than recent ones. Changes are compacted into a new snapshot
    once they span `compact_after` merges and total at least half the size of the latest snapshot.
    Rewrite cost therefore stays proportional to the rows merged, regardless of table size.
    Files are sorted by the first key, which should increase over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 10,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema, order=keys[0])
        self.changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, removed boolean", order=keys[0]
        )

    def claim(self, writer_id: str) -> None:
        """Register `writer_id` as the sole writer of change batches, or raise `FileExistsError`."""
        self.changes.claim(writer_id)

    def next_number(self) -> int:
        return max(self.snapshots.next_number(), self.changes.next_number())

    def read(
        self, before: int | None = None, narrow: DataFrameFilter = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows, or the table state just prior to the merge with batch ID `before`.

        `narrow` must filter on key columns only. It is applied directly to the file scans, before any shuffle.
        """
        snapshot_ids, change_ids = self._live_batches(before)
        snapshot_df = narrow(self.snapshots.read(snapshot_ids)).drop("batch")
        if not change_ids:
            return snapshot_df
        changes = narrow(self.changes.read(change_ids))
        latest_changes = (
            get_latest_versions(changes, self.keys, "batch")
            if len(change_ids) > 1
            else changes
        )
        unchanged_df = snapshot_df.join(changes, self.keys, "left_anti")
        return (
            latest_changes.filter(~F.col("removed"))
            .select(snapshot_df.columns)
            .unionByName(unchanged_df)
        )

    def seed(self, rows: DataFrame) -> int:
        """Write the initial snapshot (batch 0) before the first merge and return the number of rows written."""
        return self.snapshots.write(0, rows)

    def merge(self, batch_id: int, rows: DataFrame) -> int:
        """Upsert `rows` by key, deleting those flagged in the optional `removed` column."""
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", F.lit(False))
        rows_written = self.changes.write(batch_id, rows)
        snapshot_ids, change_ids = self._live_batches()
        if len(change_ids) >= self.compact_after and 2 * self.changes.size(
            change_ids
        ) >= self.snapshots.size(snapshot_ids):
            self.snapshots.write(
                change_ids[-1], self.read().repartitionByRange(*self.keys)
            )
        elif len(change_ids) > MOST_FOLDERS:
            self.changes.compact(change_ids[:-1])
        return rows_written

    def _live_batches(self, before: int | None = None) -> tuple[list[int], range]:
        snapshot_id = self.snapshots.last_number(before)
        change_ids = range(
            (snapshot_id or 0) + 1, (self.changes.last_number(before) or 0) + 1
        )
        return [] if snapshot_id is None else [snapshot_id], change_ids
