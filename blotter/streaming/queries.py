"""Run the streaming jobs on a data directory by replaying its tables in batches, restarting the job for each."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.records import RESPONSE_KEY
from blotter.scratch import new_scratch_path
from blotter.streaming.loads import CallLoad, IncidentLoad, RequestUpsert
from blotter.streaming.matches import OffenceCallJoin
from blotter.streaming.replay import replay
from blotter.streaming.reports import (
    CrimeSharesReport,
    OpenRequestsReport,
    TopCallTypeReport,
)
from blotter.streaming.sessions import AddressSessions
from blotter.streaming.windows import DispatchWindows


def stream_load_fire_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of fire calls, keeping each version with a valid date exactly once."""
    return replay(
        CallLoad(spark, new_scratch_path(spark, "call_load")), data_dir
    ).select(
        *RESPONSE_KEY,
        "updated_timestamp",
        "call_day",
        "call_type",
        "unit_type",
        "hospital_timestamp"
    )


def stream_load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of raw documents, keeping the most recently delivered version of each offence."""
    return replay(
        IncidentLoad(spark, new_scratch_path(spark, "incident_load")), data_dir
    ).select("offence_id", "doc_id", "incident_ts", "category", "descript", "address")


def stream_upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each request from a stream of versions that may arrive out of order."""
    return replay(
        RequestUpsert(spark, new_scratch_path(spark, "request_upsert")), data_dir
    ).select(
        "unique_key",
        "updated_date",
        "created_date",
        "closed_date",
        "status",
        "agency_name",
        "category",
    )


def stream_document_crime_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly car-crime shares from a stream of raw documents."""
    return replay(
        CrimeSharesReport(spark, new_scratch_path(spark, "crime_shares")), data_dir
    )


def stream_top_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the most frequent call type per month."""
    return replay(
        TopCallTypeReport(spark, new_scratch_path(spark, "top_call_type")), data_dir
    ).drop("total_calls")


def stream_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live counts of open requests per agency and category."""
    return replay(
        OpenRequestsReport(spark, new_scratch_path(spark, "open_requests")), data_dir
    )


def stream_station_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispatches per station area in one-hour windows that slide every 15 minutes."""
    return replay(
        DispatchWindows(spark, new_scratch_path(spark, "dispatch_windows")), data_dir
    )


def stream_address_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of calls by address, with a maximum gap of two hours."""
    return replay(
        AddressSessions(spark, new_scratch_path(spark, "address_sessions")), data_dir
    )


def stream_incidents_with_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams to find offences with a fire call at the same address within one hour."""
    return replay(
        OffenceCallJoin(spark, new_scratch_path(spark, "offences_with_calls")), data_dir
    )
