"""Compact the small files from daily deliveries into monthly partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import month_index, month_label
from blotter.operators.unions import union_all
from blotter.sources import folders
from blotter.sources.tables import Table

_UNDATED_PARTITION = "undated"


class MonthlyStore:
    """Stages deliveries under `path` and compacts them into monthly partitions by the `date` column.

    Compaction N claims all pending deliveries with a single rename, rewrites the affected partitions, and
    then moves superseded files out of the store to `retired`. Its partitions become visible as soon as the
    write commits, so readers see each row exactly once even if it is interrupted. No data is ever deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retired: str, schema: str, date: str
    ):
        self.spark = spark
        self.path = path
        self.retired = retired
        self.schema = schema
        self.date = date
        self._waiting = f"{path}/waiting"

    def deliver(self, df: DataFrame, delivery_id: Column) -> int:
        """Append `df` to the pending deliveries, partitioned by `delivery_id`."""
        deliveries = df.withColumn("delivery", delivery_id).hint(
            "rebalance", "delivery"
        )
        return Table(self._waiting).append(deliveries, partition_by=["delivery"])

    def compact(self) -> None:
        """Compact pending deliveries or resume an interrupted compaction. With no deliveries, no data files change."""
        self.write_months()
        self._retire()

    def write_months(self) -> None:
        """Run the write phase of `compact`, after which superseded files are no longer read."""
        compaction_id = self._next_number()
        claimed_path = self._taken(compaction_id)
        if not folders.exists(self.spark, claimed_path):
            if not any(
                name.startswith("delivery=")
                for name in folders.list_names(self.spark, self._waiting)
            ):
                return
            self._move(self._waiting, claimed_path)
        month = F.when(
            F.isnotnull(self.date), month_label(month_index(self.date))
        ).otherwise(_UNDATED_PARTITION)
        incoming = self._deliveries(claimed_path).withColumn("month_year", month)
        # Safe to collect: there is at most one row per calendar month.
        affected_months = {
            row.month_year for row in incoming.select("month_year").distinct().collect()
        }
        existing = self._months(
            {
                name: latest_id
                for name, latest_id in self._current_months().items()
                if name in affected_months
            }
        )
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        compacted = union_all(incoming, existing.drop("compaction")).hint(
            "rebalance", "month_year"
        )
        Table(self._output(compaction_id)).replace(
            compacted, partition_by=["month_year"]
        )

    def read(self) -> DataFrame:
        """Read all rows with their `month_year` and `compaction` partition values; both are null for pending rows."""
        compacted = self._months(self._current_months()).withColumn(
            "month_year", F.nullif("month_year", F.lit(_UNDATED_PARTITION))
        )
        return union_all(
            compacted,
            self._deliveries(self._waiting),
            self._deliveries(self._taken(self._next_number())),
        )

    def _retire(self) -> None:
        latest_ids = self._current_months()
        for compaction_id in self._numbers():
            superseded_paths = [
                self._month(compaction_id, month)
                for month in self._written_by(compaction_id)
                if latest_ids[month] != compaction_id
            ]
            for path in (self._taken(compaction_id), *superseded_paths):
                if folders.exists(self.spark, path):
                    self._move(path, self.retired + path.removeprefix(self.path))

    def _taken(self, compaction_id: int) -> str:
        return f"{self.path}/taken/{compaction_id}"

    def _output(self, compaction_id: int) -> str:
        return f"{self.path}/months/compaction={compaction_id}"

    def _month(self, compaction_id: int, month: str) -> str:
        return f"{self._output(compaction_id)}/month_year={month}"

    def _numbers(self) -> list[int]:
        """Return the IDs of committed compactions in ascending order."""
        names = folders.list_names(self.spark, f"{self.path}/months")
        started_ids = sorted(int(name.removeprefix("compaction=")) for name in names)
        return [
            compaction_id
            for compaction_id in started_ids
            if folders.exists(self.spark, f"{self._output(compaction_id)}/_SUCCESS")
        ]

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _written_by(self, compaction_id: int) -> list[str]:
        names = folders.list_names(self.spark, self._output(compaction_id))
        return [
            name.removeprefix("month_year=")
            for name in names
            if name.startswith("month_year=")
        ]

    def _current_months(self) -> dict[str, int]:
        """Map each month to the ID of the latest compaction that wrote it."""
        return {
            month: compaction_id
            for compaction_id in self._numbers()
            for month in self._written_by(compaction_id)
        }

    def _months(self, compaction_by_month: dict[str, int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, compaction int, month_year string"
        )
        paths = [
            self._month(compaction_id, month)
            for month, compaction_id in compaction_by_month.items()
        ]
        return (
            reader.option("basePath", f"{self.path}/months").parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _deliveries(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(path)
            if folders.exists(self.spark, path)
            else reader.parquet()
        )

    def _move(self, source_path: str, target_path: str) -> None:
        folders.make_folder(self.spark, target_path.rpartition("/")[0])
        folders.move(self.spark, source_path, target_path)
