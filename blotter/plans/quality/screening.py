"""Validate records and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.documents import (
    as_id,
    as_number,
    as_text,
    as_time,
    get_nested_field,
    with_json_object,
)
from blotter.functions.times import parse_date
from blotter.operators.joins import prune_history
from blotter.operators.partitions import repartition_if_small
from blotter.scratch import materialize_with_metrics
from blotter.sources.batches import BatchTable
from blotter.sources.datasets import FIRE_CALLS, INCIDENT_DOCUMENTS, POLICE_INCIDENTS
from blotter.sources.tables import Table

OK = "ok"
REJECTED_DOCUMENT_SCHEMA = "doc_id bigint, verdict string, body string"

# Expected incident document schema: maps each store column to its parser and JSON field path.
DOCUMENT_FIELDS = {
    "offence_id": (as_id, "offence_id"),
    "incident_number": (as_id, "incident_number"),
    "category": (as_text, "category"),
    "descript": (as_text, "descript"),
    "incident_ts": (as_time, "timestamp"),
    "district": (as_text, "district"),
    "resolution": (as_text, "resolution"),
    "address": (as_text, "address"),
    "neighborhood": (as_text, "neighborhood"),
    "latitude": (as_number, "location", "latitude"),
    "longitude": (as_number, "location", "longitude"),
}


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse documents and add a `verdict`. Valid rows get typed columns; invalid rows keep their raw `body`."""
    parsed_df = with_json_object(
        repartition_if_small(documents, "doc_id"), "body", "document"
    )
    typed_df = parsed_df.withColumns(
        {
            column: parse(get_nested_field("document", *path))
            for column, (parse, *path) in DOCUMENT_FIELDS.items()
        }
    )
    verdict = (
        F.when(F.col("document").isNull(), "not_an_object")
        .when(F.col("offence_id").isNull(), "bad_id")
        .when(F.col("incident_ts").isNull(), "bad_time")
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    return typed_df.withColumn("verdict", verdict).select(
        "doc_id",
        "verdict",
        *[F.when(is_valid, F.col(column)).alias(column) for column in DOCUMENT_FIELDS],
        F.when(~is_valid, F.col("body")).alias("body"),
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add the parsed date (`call_day`) and the date validation result (`verdict`) to each fire call."""
    verdict = (
        F.when(F.col("call_date").isNull(), "date_null")
        .when(F.col("call_date") == "", "date_empty")
        .when(F.col("call_day").isNull(), "date_invalid")
        .when(
            F.col("hospital_timestamp") < F.col("received_timestamp"),
            "hospital_before_call",
        )
        .otherwise(OK)
    )
    return calls.withColumn("call_day", parse_date("call_date")).withColumn(
        "verdict", verdict
    )


def write_by_outcome(validated_df: DataFrame, target: Table) -> DataFrame:
    """Write valid rows to the `outcome=clean` partition and the rest to `outcome=quarantine`, then read both back.

    A single write scans and validates the input once and ensures that every row lands in exactly one partition.
    """
    output_df = validated_df.withColumn(
        "outcome", F.when(F.col("verdict") == OK, "clean").otherwise("quarantine")
    )
    target.replace(output_df, partition_by=["outcome"])
    return target.read(output_df.sparkSession, output_df.schema)


class ValidatedDocumentStore:
    """Incremental store that parses each document once: valid ones go to `clean`, invalid ones to `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        self.clean = BatchTable(
            spark,
            f"{path}/clean",
            f"doc_id bigint, {POLICE_INCIDENTS.schema}",
            order="offence_id",
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", REJECTED_DOCUMENT_SCHEMA
        )

    def catch_up(self, documents: DataFrame) -> int:
        """Validate and append the documents whose IDs are in neither table, and return their count.

        IDs may arrive out of order. Only IDs are compared, so no document bodies are read when there is no new data.
        """
        if self.clean.last_number() or self.quarantine.last_number():
            processed_ids = (
                self.clean.read()
                .select("doc_id")
                .union(self.quarantine.read().select("doc_id"))
            )
            unprocessed_ids = documents.select("doc_id").join(
                processed_ids, "doc_id", "left_anti"
            )
            new_ids, id_metrics = materialize_with_metrics(
                unprocessed_ids, ids=F.count("*")
            )
            if not id_metrics["ids"]:
                return 0
            documents = prune_history(documents, new_ids, ["doc_id"]).join(
                new_ids, "doc_id", "left_semi"
            )
        is_valid = F.col("verdict") == OK
        validated_df, counts = materialize_with_metrics(
            validate_documents(documents),
            good=F.count_if(is_valid),
            bad=F.count_if(~is_valid),
        )
        if counts["bad"]:
            self.quarantine.append(validated_df.filter(~is_valid))
        if counts["good"]:
            self.clean.append(validated_df.filter(is_valid))
        return counts["good"] + counts["bad"]


def screen_documents(spark: SparkSession, source: Table, target: Table) -> DataFrame:
    """Parse and validate incident documents, writing them to clean and quarantine partitions."""
    target.require_apart_from(spark, source)
    return write_by_outcome(
        validate_documents(INCIDENT_DOCUMENTS.read(spark, source)), target
    )


def screen_calls(spark: SparkSession, source: Table, target: Table) -> DataFrame:
    """Validate fire call dates, writing the rows to clean and quarantine partitions."""
    target.require_apart_from(spark, source)
    return write_by_outcome(validate_calls(FIRE_CALLS.read(spark, source)), target)
