"""Table abstraction for any format that Spark can read and write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.scratch import checkpoint
from blotter.sources import folders

FILE_FORMATS = {"parquet", "orc", "json", "csv"}
# Write the `_SUCCESS` marker regardless of the cluster default, and keep microsecond precision in text formats.
_FILE_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Table:
    """A file-based table, a catalog table identified by `name`, or an external source accessed through a connector.

    `format` and `options` are passed to Spark unchanged, so a document store or a warehouse needs only its
    connector on the classpath: `Table(format=connector, options={"collection": "fire_calls"})`.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    name: str | None = None

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. `schema` is ignored for catalog tables, which define their own."""
        if self.name:
            return spark.read.options(**self.options).table(self.name)
        return spark.read.load(self.path, self.format, schema, **self.options)

    def require_apart_from(self, spark: SparkSession, source: "Table") -> None:
        """Raise `ValueError` if this table is `source` or their paths overlap, as a write would corrupt the source."""
        dst_path = self._location(spark)
        src_path = source._location(spark)
        is_same = all(
            getattr(self, attr) == getattr(source, attr)
            for attr in ("path", "format", "options", "name")
        )
        if is_same or (
            dst_path
            and src_path
            and (dst_path.startswith(src_path) or src_path.startswith(dst_path))
        ):
            raise ValueError("Source and target must be different tables.")

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Append `df` and return the number of rows written. New columns are added to a catalog table's schema."""
        spark = df.sparkSession
        if self.name and spark.catalog.tableExists(self.name):
            existing_cols = {name.lower() for name in self.read(spark).columns}
            if new_fields := [
                f for f in df.schema.toNullable() if f.name.lower() not in existing_cols
            ]:
                spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(new_fields).toDDL()})",
                    {"name": self.name},
                )
        return self._write(df, "append", partition_by)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the entire table with `df` and return the number of rows written.

        Overwriting deletes everything under the path, so a non-empty path without earlier Spark output is rejected.
        """
        if (
            self.format in FILE_FORMATS
            and self.path
            and folders.has_only_non_spark_files(df.sparkSession, self.path)
        ):
            raise FileExistsError(
                f"{self.path} holds files that Spark did not write; choose another target."
            )
        return self._write(
            df, "overwrite", partition_by, partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.path:
            raise ValueError(
                "Only a folder of files can have some of its partitions replaced."
            )
        return self._write(
            df, "overwrite", partition_by, partitionOverwriteMode="dynamic"
        )

    def publish(self, report_df: DataFrame) -> DataFrame:
        """Overwrite the table with `report_df` and read it back.

        The report is materialized first, so the previous version stays readable during the computation and
        is preserved if the computation fails.
        """
        self.replace(checkpoint(report_df))
        return self.read(report_df.sparkSession, report_df.schema)

    def edition(self, run_date: date) -> "Edition":
        """Return the snapshot for `run_date`, treating this table as a history of all runs."""
        return Edition(
            self.path, self.format, self.options, self.name, run_date=run_date
        )

    def _location(self, spark: SparkSession) -> str | None:
        path = self.path
        if self.name and spark.catalog.tableExists(self.name):
            details = spark.sql(
                "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
            ).collect()
            path = {row.col_name: row.data_type for row in details}.get("Location")
        return path and f"{folders.qualify_path(spark, path).rstrip('/')}/"

    def _write(
        self, df: DataFrame, mode: str, partition_by: Sequence[str], **options: str
    ) -> int:
        defaults = _FILE_WRITE_OPTIONS if self.format in FILE_FORMATS else {}
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        writer = (
            observed_df.write.options(**defaults)
            .options(**self.options)
            .options(**options)
        )
        if self.name:
            writer.saveAsTable(self.name, self.format, mode, list(partition_by) or None)
        else:
            writer.save(self.path, self.format, mode, list(partition_by) or None)
        return observation.get["rows"]


@dataclass(frozen=True, kw_only=True)
class Edition(Table):
    """One run's snapshot in a history table partitioned by `run_date`. Other partitions are never modified."""

    run_date: date

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        if self._is_folder():
            return self._own_folder().read(spark, schema)
        return (
            super()
            .read(spark)
            .filter(F.col("run_date") == self.run_date)
            .drop("run_date")
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        if self._is_folder():
            return self._own_folder().replace(df, partition_by)
        if not self.name:
            raise ValueError(
                "A history must be a folder of files or a catalog table, so that one run can be replaced."
            )
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            self._write(
                df.limit(0).withColumn("run_date", F.lit(self.run_date)),
                "append",
                ["run_date"],
            )
        partition_spec = f"PARTITION (run_date = DATE'{self.run_date.isoformat()}')"
        statement = f"INSERT OVERWRITE IDENTIFIER(:name) {partition_spec} SELECT * FROM {{rows}}"
        spark.sql(statement, {"name": self.name}, rows=df)
        return self.read(spark).count()

    def _is_folder(self) -> bool:
        return bool(self.path) and self.format in FILE_FORMATS

    def _own_folder(self) -> Table:
        return Table(f"{self.path}/run_date={self.run_date}", self.format, self.options)
