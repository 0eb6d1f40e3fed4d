"""Daily loads for tables other than Parquet stores: catalog tables, other file formats and connectors."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blotter.plans.loads.daily import run_daily_load
from blotter.plans.loads.feeds import DAILY_FEEDS, Feed
from blotter.plans.quality.screening import ValidatedDocumentStore
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import SchemaError, merge_schemas
from blotter.sources.tables import Table

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "dataset string, run int, outcome string, inserted_rows bigint, reason string"
)


@dataclass(frozen=True)
class LoadRoute:
    """Tables used to load one dataset. The store must exist; `run_column` optionally names a run ID column."""

    source: Table
    staging: Table
    store: Table
    look_back_days: int = 0
    run_column: str | None = None


class TableLoad:
    """Loads one dataset using a `LoadRoute`. The ledger and any validated documents are stored under `work_dir`.

    Reruns are idempotent. Recovery from an interrupted append depends on the store: if it retains a partial
    write, the high-water mark advances and the remaining rows are skipped unless the lookback covers them.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, route: LoadRoute, work_dir: str
    ):
        self.spark = spark
        self.feed = (
            feed.looking_back(route.look_back_days) if route.look_back_days else feed
        )
        self.route = route
        self.screening = ValidatedDocumentStore(spark, f"{work_dir}/{feed.store.name}")
        self.ledger = BatchTable(
            spark, f"{work_dir}/{feed.store.name}/ledger", _LEDGER_SCHEMA
        )

    def run(self) -> int:
        """Append new rows and return their count. Schema errors are recorded as 'refused' and re-raised."""
        entry = {"dataset": self.feed.store.name, "run": self.ledger.next_number()}
        try:
            inserted_count = self._append(entry["run"])
        except SchemaError as error:
            self.ledger.write_record(
                entry["run"], **entry, outcome="refused", inserted_rows=0, reason=error
            )
            raise
        self.ledger.write_record(
            entry["run"], **entry, outcome="loaded", inserted_rows=inserted_count
        )
        log.info("%s, run %d: inserted %d rows", *entry.values(), inserted_count)
        return inserted_count

    def _append(self, run_id: int) -> int:
        spark = self.spark
        feed = self.feed
        route = self.route
        for target, other in (
            (route.store, route.source),
            (route.staging, route.source),
            (route.staging, route.store),
        ):
            target.require_apart_from(spark, other)
        if (
            route.store.path
            and BatchTable(spark, route.store.path).last_number() is not None
        ):
            raise FileExistsError(
                f"{route.store.path} is a store of batches, whose readers would miss plain files."
            )

        has_schema = route.store.name or route.store.format not in {"json", "csv"}
        stored = feed.store.read(spark, route.store, carry=bool(has_schema))
        increment = feed.increment(
            feed.read_source(spark, route.source, self.screening),
            stored,
            feed.mark(stored),
        )
        if route.run_column:
            increment = increment.withColumn(route.run_column, F.lit(run_id))
        new_columns = merge_schemas(stored.schema, increment.schema).names[
            len(stored.columns) :
        ]
        if new_columns and route.store.format == "csv":
            raise SchemaError(
                f"{feed.store.name}: CSV files cannot gain the columns {', '.join(new_columns)}."
            )
        if inserted_count := route.staging.replace(increment):
            route.store.append(route.staging.read(spark, increment.schema))
        return inserted_count


def run_table_loads(
    spark: SparkSession, routes: Mapping[str, LoadRoute], work_dir: str
) -> dict[str, int]:
    """Load the datasets in `routes` concurrently and return the inserted row count for each.

    A rejected or failed load does not block the others; failures are raised at the end.
    """
    feeds = {feed.store.name: feed for feed in DAILY_FEEDS}
    loads = [
        TableLoad(spark, feeds[name], route, work_dir) for name, route in routes.items()
    ]
    return dict(zip(routes, run_daily_load(loads)))
