"""Streaming ingestion jobs."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_date
from blotter.operators.joins import Bounds, deduplicate_new_records
from blotter.plans.loads.merging import LatestStateTable, RequestStateTable
from blotter.plans.quality.screening import (
    OK,
    REJECTED_DOCUMENT_SCHEMA,
    validate_documents,
)
from blotter.plans.records import OFFENCE_KEY, RESPONSE_KEY
from blotter.scratch import checkpoint
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import (
    FIRE_CALLS,
    INCIDENT_DOCUMENTS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
)
from blotter.streaming.job import StreamJob


class CallLoad(StreamJob):
    """Appends each version of a response to the store exactly once, no matter how late duplicates arrive.

    Rows without a valid date are quarantined. The rest are deduplicated against the keys already in
    the store. Reports can read `path` as a data directory.
    """

    inputs = (FIRE_CALLS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{FIRE_CALLS.schema}, call_day date"
        self.store = BatchTable(
            spark, FIRE_CALLS.table(path).path, schema, order="call_number"
        )
        self.quarantine = BatchTable(spark, f"{path}/quarantine", FIRE_CALLS.schema)

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.store, self.quarantine]

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.withColumn("call_day", parse_date("call_date"))

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        bounds = self._quarantine_and_measure(batch_df, batch_number)
        valid_df = batch_df.filter("call_day is not null")
        history_df = None if self.store.last_number() is None else self.store.read()
        self.store.extend(
            batch_number,
            deduplicate_new_records(
                valid_df, history_df, [*RESPONSE_KEY, "updated_timestamp"], bounds
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read().drop("batch")

    def _quarantine_and_measure(self, batch_df: DataFrame, batch_number: int) -> Bounds:
        """Quarantine rows without a valid date and, in the same pass, get the valid rows' min and max call number."""
        metrics = Observation()
        valid_number = F.when(F.col("call_day").isNotNull(), F.col("call_number"))
        observed_df = batch_df.observe(
            metrics, F.min(valid_number).alias("low"), F.max(valid_number).alias("high")
        )
        # A batch quarantined before a restart is not scanned again, so reading its observation would block forever.
        is_retry = batch_number < self.quarantine.next_number()
        self.quarantine.extend(batch_number, observed_df.filter("call_day is null"))
        if is_retry or metrics.get["low"] is None:
            return None
        return metrics.get["low"], metrics.get["high"]


class RequestUpsert(StreamJob):
    """Upserts the latest state of each request, even when versions arrive out of order."""

    inputs = (SERVICE_REQUESTS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.states = RequestStateTable(spark, f"{path}/states")

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.states.table]

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.states.merge(batch_df, batch_number)

    def result(self) -> DataFrame:
        return self.states.read().drop("action")


class IncidentLoad(StreamJob):
    """Upserts one row per offence from its most recently delivered document. Invalid documents are quarantined."""

    inputs = (INCIDENT_DOCUMENTS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{POLICE_INCIDENTS.schema}, doc_id bigint"
        self.offences = LatestStateTable(
            spark, f"{path}/offences", schema, OFFENCE_KEY, "doc_id"
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", REJECTED_DOCUMENT_SCHEMA
        )

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.offences.table, self.quarantine]

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        validated_df = checkpoint(validate_documents(batch_df))
        self.quarantine.extend(
            batch_number, validated_df.filter(validated_df.verdict != OK)
        )
        self.offences.merge(
            validated_df.filter(validated_df.verdict == OK), batch_number
        )

    def result(self) -> DataFrame:
        return self.offences.read().drop("action")
