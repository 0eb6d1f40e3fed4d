"""Sliding-window dispatch counts per station area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import day_of
from blotter.operators.joins import BatchKeyFilter, deduplicate_new_records
from blotter.operators.unions import union_all
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import FIRE_CALLS
from blotter.streaming.job import StreamJob

DISPATCH_KEY = ["call_number", "unit_id", "dispatch_timestamp", "station_area"]
# The key includes `day` because data skipping works on date columns but not on timestamp_ntz columns.
WINDOW_KEY = ["day", "window_start", "station_area"]

_DISPATCHES = FIRE_CALLS.only(*DISPATCH_KEY)
_WINDOW_SCHEMA = (
    "station_area string, window_start timestamp_ntz, dispatches bigint, day date"
)


class DispatchWindows(StreamJob):
    """Counts each distinct dispatch once in every sliding window that contains it.

    Each micro-batch adds its new dispatches to the stored counts, so windows are never recomputed from scratch.
    """

    inputs = (_DISPATCHES,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self.length = length
        self.slide = slide
        self.dispatches = BatchTable(
            spark, f"{path}/dispatches", _DISPATCHES.schema, order="call_number"
        )
        self.windows = KeyedTable(spark, f"{path}/windows", _WINDOW_SCHEMA, WINDOW_KEY)

    def tables(self) -> list[BatchTable | KeyedTable]:
        return [self.dispatches, self.windows]

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.filter(
            "station_area is not null and dispatch_timestamp is not null"
        )

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.dispatches.extend(
            batch_number,
            deduplicate_new_records(batch_df, self.dispatches.read(), DISPATCH_KEY),
        )
        window_start = F.window("dispatch_timestamp", self.length, self.slide)[
            "start"
        ].alias("window_start")
        deltas_df = self.dispatches.read([batch_number]).select(
            window_start, "station_area", F.lit(1).alias("added")
        )
        deltas_df = deltas_df.withColumn("day", day_of("window_start"))
        existing_df = self.windows.read(
            before=batch_number,
            narrow=BatchKeyFilter(deltas_df, WINDOW_KEY).candidates_in_range,
        )
        totals_df = (
            union_all(existing_df, deltas_df)
            .groupBy(WINDOW_KEY)
            .agg(
                F.count("added").alias("added"),
                F.sum(F.coalesce("dispatches", "added")).alias("dispatches"),
            )
        )
        self.windows.merge(batch_number, totals_df.filter("added > 0"))

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")
