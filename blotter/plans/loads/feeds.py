"""Feed definitions: the source, incremental filter and schema mapping for each store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import (
    MICROSECOND,
    SECOND,
    start_of_day,
    parse_date,
    parse_time,
    format_timestamp,
)
from blotter.operators.increments import get_batch_cutoff, get_high_water_mark, is_after
from blotter.operators.joins import prune_history, filter_new_records
from blotter.operators.versions import get_latest_versions
from blotter.plans.quality.screening import (
    OK,
    ValidatedDocumentStore,
    validate_documents,
)
from blotter.plans.records import OFFENCE_KEY, REQUEST_KEY, RESPONSE_KEY
from blotter.scratch import checkpoint
from blotter.sources.datasets import (
    FIRE_CALLS,
    INCIDENT_DOCUMENTS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    WAREHOUSE_REQUESTS,
    Dataset,
)
from blotter.sources.tables import Table

# Target row count per backfill run.
BACKFILL_CAP = 5000


@dataclass(frozen=True)
class Feed:
    """Incremental load configuration for one store.

    The store's high-water mark is the maximum `stored_time`. `increment` takes the source rows, the stored
    rows and the high-water mark, and returns the rows to append. If `of_documents` is set, the source is
    validated first and only valid documents are loaded. Undeclared warehouse columns are passed through.
    """

    store: Dataset
    source: Dataset
    key: Sequence[str]
    stored_time: Callable[[], Column]
    increment: Callable[[DataFrame, DataFrame, datetime | None], DataFrame]
    of_documents: bool = False

    def read_source(
        self, spark: SparkSession, source: Table, document_store: ValidatedDocumentStore
    ) -> DataFrame:
        """Read the source rows to pass to `increment`."""
        if not self.of_documents:
            return self.source.read(spark, source, carry=True)
        document_store.catch_up(self.source.read(spark, source))
        return document_store.clean.read()

    def mark(self, stored: DataFrame) -> datetime | None:
        return get_high_water_mark(stored, self.stored_time())

    def pending(
        self, source: DataFrame, stored: DataFrame, mark: datetime | None
    ) -> DataFrame:
        """Return the rows that a load would append for the given high-water mark."""
        if self.of_documents:
            source = checkpoint(
                validate_documents(source).filter(F.col("verdict") == OK)
            )
        return self.increment(source, stored, mark)

    def looking_back(self, days: int) -> "Feed":
        """Return a feed that starts `days` before the high-water mark to include late-arriving and same-day rows.

        Rows whose `key` already exists anywhere in the store are skipped to avoid duplicates.
        """

        def get_increment(
            source: DataFrame, stored: DataFrame, mark: datetime | None
        ) -> DataFrame:
            return filter_new_records(
                self.increment(source, stored, mark and mark - timedelta(days)),
                stored,
                self.key,
            )

        return replace(self, increment=get_increment)


def conform_warehouse_requests(warehouse: DataFrame) -> DataFrame:
    return warehouse.withColumn("created_date", format_timestamp("created_date"))


def _get_new_requests(
    warehouse: DataFrame, stored: DataFrame, mark: datetime | None
) -> DataFrame:
    # Stored timestamps have second precision, so extend the high-water mark to the end of its second.
    cutoff = mark and mark + (SECOND - MICROSECOND)
    return conform_warehouse_requests(
        warehouse.filter(is_after(F.col("created_date"), cutoff))
    )


def _get_new_calls(
    warehouse: DataFrame, stored: DataFrame, mark: datetime | None
) -> DataFrame:
    return FIRE_CALLS.conform(
        warehouse.filter(is_after(F.col("call_date"), mark and mark.date())), carry=True
    )


def _get_new_incidents(
    documents: DataFrame, stored: DataFrame, mark: datetime | None
) -> DataFrame:
    is_newer = is_after(F.col("incident_ts"), mark)
    # A later version may backdate an offence, so compare all versions of each candidate offence.
    latest_versions = get_latest_versions(
        prune_history(documents, documents.filter(is_newer), OFFENCE_KEY),
        OFFENCE_KEY,
        "doc_id",
    )
    return filter_new_records(
        checkpoint(POLICE_INCIDENTS.conform(latest_versions.filter(is_newer))),
        stored,
        OFFENCE_KEY,
    )


def _call_time() -> Column:
    return start_of_day(parse_date("call_date"))


REQUEST_FEED = Feed(
    SERVICE_REQUESTS,
    WAREHOUSE_REQUESTS,
    REQUEST_KEY,
    lambda: parse_time("created_date"),
    _get_new_requests,
)
CALL_FEED = Feed(FIRE_CALLS, WAREHOUSE_CALLS, RESPONSE_KEY, _call_time, _get_new_calls)
INCIDENT_FEED = Feed(
    POLICE_INCIDENTS,
    INCIDENT_DOCUMENTS,
    OFFENCE_KEY,
    lambda: F.col("incident_ts"),
    _get_new_incidents,
    of_documents=True,
)
DAILY_FEEDS = (REQUEST_FEED, CALL_FEED, INCIDENT_FEED)


def backfill_call_feed(cap: int = BACKFILL_CAP) -> Feed:
    """Return a feed that backfills from an older call store in batches of about `cap` rows, oldest first.

    Each run loads whole days and may therefore exceed the cap. If a day were split, the next run's
    high-water mark would skip its remaining rows.
    """

    def get_increment(
        archive: DataFrame, stored: DataFrame, mark: datetime | None
    ) -> DataFrame:
        # Valid date strings sort chronologically, and comparing strings allows predicate pushdown.
        raw_date = F.col("call_date")
        candidates = archive.filter(
            is_after(raw_date, mark and str(mark.date())) & is_after(_call_time(), mark)
        )
        cutoff = get_batch_cutoff(candidates, _call_time(), cap)
        if cutoff is None:
            return archive.limit(0)
        return candidates.filter(
            (raw_date <= str(cutoff.date())) | raw_date.startswith(str(cutoff.date()))
        )

    return replace(CALL_FEED, source=FIRE_CALLS, increment=get_increment)
