"""Daily incremental load: find the high-water mark, stage and append newer rows, and record the run."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.unions import union_all
from blotter.plans.loads.feeds import Feed
from blotter.plans.quality.screening import ValidatedDocumentStore
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import SchemaError, merge_schemas
from blotter.sources.tables import Table

log = logging.getLogger(__name__)

_WRITER = "daily-load"
_LEDGER_SCHEMA = "dataset string, run int, mark timestamp_ntz, inserted_rows bigint, store_rows bigint"


@dataclass(frozen=True)
class LoadRun:
    """Metadata for one run: its starting high-water mark, rows inserted, and the store's resulting row count."""

    dataset: str
    run: int = 0
    mark: datetime | None = None
    inserted_rows: int = 0
    store_rows: int = 0


class IncrementalLoad:
    """Loads one dataset into the store under `store_dir`, which reports can use as a data directory.

    Run N appends its rows as batch N and then writes a ledger entry. If it is interrupted before the
    batch commits, a retry starts from scratch; if it is interrupted afterwards, a retry only writes
    the ledger entry. In both cases, no rows are lost or duplicated.

    New source columns are added to the store and are null in older rows. Column type changes are rejected.
    """

    def __init__(self, spark: SparkSession, feed: Feed, source: Table, store_dir: str):
        self.spark = spark
        self.feed = feed
        self.source = source
        self.store = feed.store.store(spark, store_dir)
        work_dir = f"{store_dir}/loads/{feed.store.name}"
        self.screening = ValidatedDocumentStore(spark, work_dir)
        self.staging = Table(f"{work_dir}/staging")
        self.ledger = BatchTable(spark, f"{work_dir}/ledger", _LEDGER_SCHEMA)

    def seed(self, history: Table) -> int:
        """Seed an empty store with existing records as batch 0 and return the number of rows copied."""
        self.store.claim(_WRITER)
        return (
            0
            if self.store.numbers()
            else self._add_batch(
                0, self.feed.store.read(self.spark, history, carry=True)
            )
        )

    def stage(self) -> LoadRun:
        """Overwrite the staging table with the next run's rows, leaving stored data unchanged."""
        self.store.claim(_WRITER)
        last_run = self._last_run()
        batch_ids = self.store.numbers()
        run_id = max([last_run.run + 1, *batch_ids])
        prior_batch_ids = [batch_id for batch_id in batch_ids if batch_id < run_id]
        high_water_mark, stored_count = self._measure_store(last_run, prior_batch_ids)
        if run_id in batch_ids:
            inserted_count = self.store.read([run_id]).count()
        else:
            source_df = self.feed.read_source(self.spark, self.source, self.screening)
            inserted_count = self.staging.replace(
                self.feed.increment(
                    source_df, self.store.read(prior_batch_ids), high_water_mark
                )
            )
        return LoadRun(
            last_run.dataset,
            run_id,
            high_water_mark,
            inserted_count,
            stored_count + inserted_count,
        )

    def run(self) -> LoadRun:
        """Stage and append the next increment. An empty increment leaves the store unchanged."""
        load_run = self.stage()
        if load_run.inserted_rows:
            self._add_batch(load_run.run, self.staging.read(self.spark))
        self.ledger.write_record(load_run.run, **asdict(load_run))
        log.info(
            "%s, run %d: inserted %d rows after mark %s",
            load_run.dataset,
            load_run.run,
            load_run.inserted_rows,
            load_run.mark,
        )
        return load_run

    def runs(self) -> DataFrame:
        """Return the ledger, with one row per completed `LoadRun`."""
        return self.ledger.read().drop("batch")

    def _last_run(self) -> LoadRun:
        if self.ledger.last_number() is None:
            return LoadRun(self.feed.store.name)
        return LoadRun(**self.ledger.read_last().first().asDict())

    def _measure_store(
        self, last_run: LoadRun, batch_ids: Sequence[int]
    ) -> tuple[datetime | None, int]:
        """Return the batches' high-water mark and row count, scanning only those added since `last_run` started."""
        prior_count = last_run.store_rows - last_run.inserted_rows
        new_batch_ids = [
            batch_id
            for batch_id in batch_ids
            if batch_id >= last_run.run or not prior_count
        ]
        if not new_batch_ids:
            return last_run.mark, prior_count
        max_timestamp, new_count = (
            self.store.read(new_batch_ids)
            .agg(F.max(self.feed.stored_time()), F.count("*"))
            .first()
        )
        return (
            max(filter(None, [last_run.mark, max_timestamp]), default=None),
            prior_count + new_count,
        )

    def _add_batch(self, batch_id: int, df: DataFrame) -> int:
        """Write a batch with all known columns, so that the latest batch defines the store's schema."""
        if "batch" in map(str.lower, df.columns):
            raise SchemaError(
                f"{self.feed.store.name}: the column name 'batch' is taken by the store."
            )
        empty_df = self.store.with_stored_columns().read([]).drop("batch")
        store = replace(
            self.store, schema=merge_schemas(empty_df.schema, df.schema).toDDL()
        )
        return store.extend(batch_id, union_all(df, empty_df))


class Load(Protocol):
    spark: SparkSession
    feed: Feed

    def run(self) -> object: ...


def run_daily_load(loads: Sequence[Load]) -> list:
    """Run the loads concurrently. A failed load does not block the others; failures are raised at the end."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(load.spark)(load.run))
            for load in loads
        ]
    failures = []
    for load, future in zip(loads, futures):
        if failure := future.exception():
            failure.add_note(f"while loading {load.feed.store.name}")
            failures.append(failure)
    if failures:
        raise ExceptionGroup(f"{len(failures)} of {len(loads)} loads failed", failures)
    return [future.result() for future in futures]
