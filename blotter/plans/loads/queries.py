"""Entry points that run the load and maintenance jobs against a data directory.

The data directory is never modified: each job uses a scratch store initialized from the stored table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import day_of, parse_date
from blotter.operators.increments import is_after
from blotter.operators.unions import union_with_tag, union_all
from blotter.plans.loads import feeds, status, upkeep
from blotter.plans.loads.compaction import MonthlyStore
from blotter.plans.loads.daily import IncrementalLoad, run_daily_load
from blotter.plans.loads.merging import RequestStateTable, ResponseStateTable
from blotter.plans.records import RESPONSE_KEY
from blotter.scratch import new_scratch_path
from blotter.sources import text_files
from blotter.sources.datasets import (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    WAREHOUSE_REQUESTS,
)
from blotter.sources.tables import Table


def _create_seeded_load(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> IncrementalLoad:
    load = IncrementalLoad(
        spark, feed, feed.source.table(data_dir), new_scratch_path(spark, "store")
    )
    load.seed(feed.store.table(data_dir))
    return load


def _load_and_read_store(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    load = _create_seeded_load(spark, data_dir, feed)
    load.run()
    return load.store.read()


def _load_with_lookback(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    load = _create_seeded_load(spark, data_dir, feed.looking_back(days=30))
    load_run = load.run()
    appended = load.store.read().filter(F.col("batch") == load_run.run)
    return appended.withColumn("is_late", ~is_after(feed.stored_time(), load_run.mark))


def load_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new requests from the warehouse and return the updated request store."""
    store = _load_and_read_store(spark, data_dir, feeds.REQUEST_FEED)
    return store.select(
        "unique_key", "created_date", "updated_date", "status", "category", "address"
    )


def load_new_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load warehouse calls dated after the high-water mark and return the updated call store."""
    return _load_and_read_store(spark, data_dir, feeds.CALL_FEED).select(
        *RESPONSE_KEY,
        "call_date",
        "call_type",
        "unit_type",
        "hospital_timestamp",
        "updated_timestamp",
    )


def load_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new offences from the incident documents and return the updated incident store."""
    store = _load_and_read_store(spark, data_dir, feeds.INCIDENT_FEED)
    return store.select("offence_id", "incident_ts", "category", "descript", "address")


def daily_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger for two daily loads of requests and calls; the first stops after staging and is resumed."""
    loads = [
        _create_seeded_load(spark, data_dir, feed)
        for feed in (feeds.REQUEST_FEED, feeds.CALL_FEED)
    ]
    for load in loads:
        load.stage()
    run_daily_load(loads)
    run_daily_load(loads)
    return union_all(*[load.runs() for load in loads])


def load_late_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calls with a 30-day lookback and return the appended rows, flagging late arrivals."""
    appended = _load_with_lookback(spark, data_dir, feeds.CALL_FEED)
    return appended.select(*RESPONSE_KEY, "call_date", "call_type", "is_late")


def load_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests with a 30-day lookback and return the appended rows, flagging late arrivals."""
    appended = _load_with_lookback(spark, data_dir, feeds.REQUEST_FEED)
    return appended.select("unique_key", "created_date", "category", "is_late")


def capped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three backfill batches, each with a soft cap of 5,000 rows, into an empty call store and return it."""
    load = IncrementalLoad(
        spark,
        feeds.backfill_call_feed(),
        FIRE_CALLS.table(data_dir),
        new_scratch_path(spark, "store"),
    )
    for _ in range(3):
        load.run()
    return load.store.read().select(
        *RESPONSE_KEY,
        "updated_timestamp",
        parse_date("call_date").alias("call_day"),
        F.col("batch").alias("run"),
    )


def pending_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's high-water mark and the count and time range of its pending rows."""
    statuses = [
        status.summarize_pending_load(
            feed, feed.source.load(spark, data_dir), feed.store.load(spark, data_dir)
        )
        for feed in feeds.DAILY_FEEDS
    ]
    return union_all(*statuses)


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses missed by the daily load that each lookback window would recover."""
    return status.count_missed_calls_by_lookback(
        WAREHOUSE_CALLS.load(spark, data_dir), FIRE_CALLS.load(spark, data_dir)
    )


def sync_fire_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply warehouse inserts, updates and deletes and return one row per response."""
    state_table = ResponseStateTable(spark, new_scratch_path(spark, "response_states"))
    state_table.seed(FIRE_CALLS.load(spark, data_dir))
    state_table.sync(WAREHOUSE_CALLS.load(spark, data_dir))
    return state_table.read().select(
        *RESPONSE_KEY,
        "updated_timestamp",
        "call_date",
        "call_type",
        "hospital_timestamp",
    )


def upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current warehouse versions and return the latest state of each request."""
    state_table = RequestStateTable(spark, new_scratch_path(spark, "request_states"))
    state_table.seed(SERVICE_REQUESTS.load(spark, data_dir))
    state_table.merge(
        feeds.conform_warehouse_requests(WAREHOUSE_REQUESTS.load(spark, data_dir))
    )
    return state_table.read().select(
        "unique_key",
        "created_date",
        "closed_date",
        "updated_date",
        "status",
        "agency_name",
        "category",
        "action",
    )


def deduplicate_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the call store with only the latest version of each response and return the result."""
    target = Table(new_scratch_path(spark, "latest_responses"))
    return upkeep.rewrite_latest_responses(
        spark, FIRE_CALLS.table(data_dir), target
    ).select(
        *RESPONSE_KEY,
        "updated_timestamp",
        "call_date",
        "call_type",
        "hospital_timestamp",
        "versions",
        "input_rows",
    )


def archive_incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive incidents by year, deduplicate only the 2016 partition, and return a monthly summary."""
    archive = upkeep.IncidentArchive(
        spark, Table(new_scratch_path(spark, "incident_archive"))
    )
    archive.write(POLICE_INCIDENTS.load(spark, data_dir))
    archive.remove_repeats(2016)
    return archive.monthly_contents()


def compact_call_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fire call deliveries after two compactions by month; the first is interrupted and resumed."""
    calls = WAREHOUSE_CALLS.load(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "compacted_calls")
    store = MonthlyStore(
        spark,
        f"{scratch_dir}/store",
        f"{scratch_dir}/retired",
        WAREHOUSE_CALLS.schema,
        "call_date",
    )
    delivery_date = day_of("updated_timestamp")
    is_before_cutoff = delivery_date < date(2024, 3, 1)
    store.deliver(calls.filter(is_before_cutoff), delivery_date)
    store.write_months()
    store.compact()
    store.deliver(calls.filter(~is_before_cutoff.eqNullSafe(True)), delivery_date)
    store.compact()
    return store.read().select(
        *RESPONSE_KEY,
        "call_date",
        "call_type",
        "updated_timestamp",
        "month_year",
        "compaction",
    )


def export_import_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the requests through JSON Lines and CSV and return the rows read from each format."""
    requests = SERVICE_REQUESTS.load(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "request_export")
    text_files.write_json_lines(requests, f"{scratch_dir}/json")
    text_files.write_csv(requests, f"{scratch_dir}/csv")
    imported = {
        "json": text_files.read_json_lines(
            spark, f"{scratch_dir}/json", SERVICE_REQUESTS.schema
        ),
        "csv": text_files.read_csv(
            spark, f"{scratch_dir}/csv", SERVICE_REQUESTS.schema
        ),
    }
    return union_with_tag("file_format", imported).select(
        "file_format",
        "unique_key",
        "created_date",
        "closed_date",
        "category",
        "status_notes",
        "address",
        "latitude",
    )
