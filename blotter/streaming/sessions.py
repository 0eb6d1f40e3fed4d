"""Streaming sessionization of fire calls by address, where each session represents an ongoing emergency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import is_non_empty
from blotter.functions.times import HOUR, time_bucket
from blotter.operators.joins import BatchKeyFilter, join_lookup, prune_history
from blotter.operators.sessions import aggregate_by_time_slot, assign_session_ids
from blotter.operators.unions import union_all
from blotter.scratch import checkpoint
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import FIRE_CALLS
from blotter.streaming.job import StreamJob

SESSION_KEY = ["address", "started"]

_EVENT_SCHEMA = (
    "address string, received timestamp_ntz, call_number bigint, slot bigint"
)
_SESSION_SCHEMA = """
    address string, started timestamp_ntz, ended timestamp_ntz, calls bigint, first_slot bigint, last_slot bigint"""


class AddressSessions(StreamJob):
    """Groups calls at most `gap` apart into sessions per address. A late call may extend a session or merge two.

    A micro-batch updates only the sessions that its calls affect. Distinct call counts are recomputed
    from the stored events, because a call recorded with two timestamps may appear in both of the
    sessions being merged.
    """

    inputs = (FIRE_CALLS.only("address", "received_timestamp", "call_number"),)

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 2 * HOUR):
        super().__init__(spark, path)
        self.gap = gap
        self.sightings = BatchTable(
            spark, f"{path}/sightings", _EVENT_SCHEMA, order="slot"
        )
        self.sessions = KeyedTable(
            spark, f"{path}/sessions", _SESSION_SCHEMA, ["first_slot", *SESSION_KEY]
        )

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.sightings, self.sessions]

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        events_df = calls_df.withColumnRenamed("received_timestamp", "received")
        valid_df = events_df.filter(
            is_non_empty("address") & F.col("received").isNotNull()
        )
        return valid_df.withColumn("slot", time_bucket("received", self.gap))

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.sightings.extend(batch_number, batch_df.distinct())
        intervals_df = checkpoint(self._regroup(batch_number))
        deletes_df = intervals_df.filter(
            "not is_new and started != merged_start"
        ).select(*SESSION_KEY, F.lit(True).alias("removed"))
        upserts_df = self._count_calls(intervals_df).withColumn("removed", F.lit(False))
        slot_cols = {
            "first_slot": time_bucket("started", self.gap),
            "last_slot": time_bucket("ended", self.gap),
        }
        self.sessions.merge(
            batch_number, union_all(upserts_df, deletes_df).withColumns(slot_cols)
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("first_slot", "last_slot")

    def _regroup(self, batch_number: int) -> DataFrame:
        """Return the new call intervals and the stored sessions they affect, each with its merged session's bounds."""
        batch_df = self.sightings.read([batch_number])
        key_filter = BatchKeyFilter(batch_df, ["address"], along="slot")
        existing_df = self.sessions.read(
            before=batch_number, narrow=key_filter.candidates
        )
        is_near_batch = key_filter.meets("first_slot", "last_slot", margin=1)
        intervals_df = union_all(
            aggregate_by_time_slot(
                batch_df, ["address"], "received", self.gap
            ).withColumn("is_new", F.lit(True)),
            existing_df.filter(is_near_batch)
            .drop("calls")
            .withColumn("is_new", F.lit(False)),
        )
        session_window = Window.partitionBy("address", "session")
        merged_cols = {
            "merged_start": F.min("started").over(session_window),
            "merged_end": F.max("ended").over(session_window),
            "is_changed": F.bool_or("is_new").over(session_window),
        }
        return (
            assign_session_ids(intervals_df, ["address"], self.gap)
            .withColumns(merged_cols)
            .filter("is_changed")
        )

    def _count_calls(self, intervals_df: DataFrame) -> DataFrame:
        """Count the distinct calls in each changed session.

        A time slot of length `gap` overlaps at most one session per address, so joining on the slot matches
        each event once. It also reduces skew by spreading a hot address across many tasks.
        """
        join_key = ["slot", "address"]
        sessions_df = (
            intervals_df.select("address", "merged_start", "merged_end")
            .distinct()
            .toDF(*SESSION_KEY, "ended")
        )
        slots = F.explode(
            F.sequence(time_bucket("started", self.gap), time_bucket("ended", self.gap))
        )
        events_df = prune_history(
            self.sightings.read(), intervals_df.withColumn("slot", slots), join_key
        )
        return (
            join_lookup(
                events_df.select(*join_key, "call_number"),
                sessions_df.withColumn("slot", slots),
                join_key,
            )
            .groupBy(*SESSION_KEY, "ended")
            .agg(F.count_distinct("call_number").alias("calls"))
        )
