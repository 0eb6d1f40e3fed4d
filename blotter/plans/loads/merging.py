"""Latest-state tables, maintained by upserting newer record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import BatchKeyFilter
from blotter.operators.versions import get_latest_versions
from blotter.plans.quality.audits import reconcile_calls
from blotter.plans.records import REQUEST_KEY, RESPONSE_KEY
from blotter.sources.batches import KeyedTable
from blotter.sources.datasets import FIRE_CALLS, SERVICE_REQUESTS


class LatestStateTable:
    """Stores the row with the highest `version` per key, with an `action` of 'kept', 'inserted' or 'updated'."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str,
    ):
        self.keys = list(keys)
        self.version = version
        self.table = KeyedTable(spark, path, f"{schema}, action string", keys)

    def seed(self, history: DataFrame) -> int:
        """Initialize the table with the latest version of each record. Subsequent calls are no-ops."""
        return self.table.seed(
            get_latest_versions(history, self.keys, self.version).withColumn(
                "action", F.lit("kept")
            )
        )

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> int:
        """Upsert new keys and newer versions from `updates` and return the number of changed rows.

        Streaming callers pass `batch_id` so that replaying a batch is idempotent.
        """
        batch_id = batch_id or self.table.next_number()
        stored = self.table.read(
            before=batch_id,
            narrow=BatchKeyFilter(updates, self.keys).candidates_in_range,
        )
        stored_version = F.col("stored_version")
        action = F.when(stored_version.isNull(), "inserted").when(
            stored_version < F.col(self.version), "updated"
        )
        changes = (
            get_latest_versions(updates, self.keys, self.version)
            .join(
                stored.select(*self.keys, F.col(self.version).alias("stored_version")),
                self.keys,
                "left",
            )
            .withColumn("action", action)
            .filter("action is not null")
        )
        return self.table.merge(batch_id, changes)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the merge for `batch_id`."""
        return self.table.changes.read([batch_id])

    def read(self) -> DataFrame:
        return self.table.read()


class RequestStateTable(LatestStateTable):
    """Latest state of each service request. `schema` may be a subset of the store's columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = SERVICE_REQUESTS.schema
    ):
        super().__init__(spark, path, schema, REQUEST_KEY, "updated_date")


class ResponseStateTable(LatestStateTable):
    """Latest state of each fire response, with support for propagating warehouse deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, FIRE_CALLS.schema, RESPONSE_KEY, "updated_timestamp"
        )

    def sync(self, warehouse: DataFrame) -> int:
        """Resolve all `reconcile_calls` findings except 'ahead' and return the number of changed rows."""
        finding = F.col("finding")
        changes = (
            reconcile_calls(self.read(), warehouse)
            .filter(finding != "ahead")
            .join(warehouse, self.keys, "left")
            .withColumn(
                "action", F.when(finding == "missing", "inserted").otherwise("updated")
            )
            .withColumn("removed", finding == "withdrawn")
        )
        return self.table.merge(self.table.next_number(), changes)
