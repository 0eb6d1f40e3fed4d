"""Base class for streaming jobs that read from a landing directory and resume from a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.session import changed_settings
from blotter.sources import folders
from blotter.sources.batches import BatchTable, KeyedTable
from blotter.sources.datasets import Dataset

# Serialize job startup so that no job inherits or restores another's session config overrides.
_start_lock = Lock()


class StreamJob(ABC):
    """A job that streams Parquet files from a landing directory and maintains tables under `path`.

    The landing directory is laid out like a data directory, with one subdirectory for each of `inputs`.
    The checkpoint determines which files make up each micro-batch, and Spark may retry a batch after a
    failure. Writes are keyed by batch number, so retries are idempotent. This ties the tables to one
    checkpoint, so a job fails to start if they are owned by another checkpoint or by a daily load.
    """

    inputs: tuple[Dataset, ...]
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the `inputs` streams into the single stream whose micro-batches are passed to `process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def tables(self) -> list[BatchTable | KeyedTable]:
        """Return the tables that `process` writes to by batch number."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply one micro-batch to the job's tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. '10 minutes'), or with `availableNow` if omitted.

        By default a micro-batch includes all pending files, so a backlog needs only one lookup against the history.
        """
        self._claim_tables()
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        # By default Spark ignores files more than a week older than the newest file it has seen.
        options["maxFileAge"] = "36500d"
        streams = []
        for dataset in self.inputs:
            source_dir = dataset.table(landing_dir).path
            folders.make_folder(self.spark, source_dir)
            streams.append(
                self.spark.readStream.schema(dataset.schema)
                .options(**options)
                .parquet(source_dir)
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
        )
        # A streaming query takes its own copy of the session config when it starts.
        with _start_lock, changed_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_dir).awaitTermination()

    def _claim_tables(self) -> None:
        """Claim ownership of the job's tables. The writer ID is stored in the checkpoint and is lost with it."""
        writer_dir = f"{self.path}/checkpoint/writer"
        (writer_id,) = folders.list_names(self.spark, writer_dir) or [uuid4().hex]
        folders.make_folder(self.spark, f"{writer_dir}/{writer_id}")
        for table in self.tables():
            table.claim(writer_id)
