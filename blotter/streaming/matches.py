"""Streaming join of police offences to fire calls at the same address within a time tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import is_non_empty
from blotter.functions.times import HOUR, day_of
from blotter.operators.joins import join_lookup, prune_history
from blotter.operators.timeline import explode_days_in_range, match_nearby_events
from blotter.operators.unions import union_all
from blotter.scratch import checkpoint
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import FIRE_CALLS, POLICE_INCIDENTS
from blotter.streaming.job import StreamJob

JOIN_KEY = ["day", "address"]

_EVENT_SCHEMA = (
    "day date, address string, at timestamp_ntz, id bigint, is_offence boolean"
)
_MATCH_SCHEMA = "offence_id bigint, calls bigint, first_call_number bigint, first_received timestamp_ntz"


class OffenceCallJoin(StreamJob):
    """A stream-stream join in which either side may arrive arbitrarily late.

    Offences are keyed by day and address, and calls are exploded to every day within the tolerance,
    so each join key can be matched independently. A micro-batch recomputes only the keys it adds events to.
    Calls are counted in a time-ordered sweep, so a hot address never materializes offence-call pairs.
    """

    inputs = (
        POLICE_INCIDENTS.only("address", "incident_ts", "offence_id"),
        FIRE_CALLS.only("address", "received_timestamp", "call_number"),
    )

    def __init__(self, spark: SparkSession, path: str, tolerance: timedelta = HOUR):
        super().__init__(spark, path)
        self.reach = tolerance
        self.sightings = BatchTable(
            spark, f"{path}/sightings", _EVENT_SCHEMA, order="day"
        )
        self.matches = KeyedTable(
            spark, f"{path}/matches", _MATCH_SCHEMA, ["offence_id"]
        )

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.sightings, self.matches]

    def prepare(self, incidents_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        offences_df, calls_df = (
            stream.toDF("address", "at", "id") for stream in (incidents_df, calls_df)
        )
        events_df = union_all(
            offences_df.withColumns({"day": day_of("at"), "is_offence": F.lit(True)}),
            calls_df.withColumns(
                {
                    "day": explode_days_in_range("at", self.reach),
                    "is_offence": F.lit(False),
                }
            ),
        )
        return events_df.filter(is_non_empty("address") & F.col("at").isNotNull())

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.sightings.extend(batch_number, batch_df.distinct())
        events_df = checkpoint(self._in_changed_cells(batch_number))
        offences_df = events_df.filter("is_offence")
        calls_df = events_df.filter("not is_offence")
        matched_df = match_nearby_events(
            offences_df, calls_df, JOIN_KEY, "at", "id", self.reach
        )
        updates_df = matched_df.select("id", "nearby", "earliest.id", "earliest.at")
        self.matches.merge(
            batch_number,
            updates_df.toDF(
                "offence_id", "calls", "first_call_number", "first_received"
            ),
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _in_changed_cells(self, batch_number: int) -> DataFrame:
        """Return the distinct events for join keys that appear in this batch and have both offences and calls."""
        history_df = prune_history(
            self.sightings.read(), self.sightings.read([batch_number]), JOIN_KEY
        )
        needs_matching = (
            F.bool_or(F.col("batch") == batch_number)
            & F.bool_or("is_offence")
            & ~F.bool_and("is_offence")
        )
        keys_df = (
            history_df.groupBy(JOIN_KEY)
            .agg(needs_matching.alias("needs_matching"))
            .filter("needs_matching")
        )
        return join_lookup(
            history_df.drop("batch"), keys_df, JOIN_KEY, "left_semi"
        ).distinct()
