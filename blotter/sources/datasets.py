"""Dataset definitions for the city's data: three stored tables that reports read, and their three upstream sources."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.batches import BatchTable
from blotter.sources.tables import Table

# Maps each declared type to the other source types that can be cast to it losslessly.
_CONVERTIBLE_TYPES = {
    "bigint": {"int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
    "string": {"date", "timestamp", "timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a source column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Dataset:
    """A table name and its declared schema. Only simple column types are supported."""

    name: str
    schema: str

    def only(self, *columns: str) -> "Dataset":
        """Return a projection of this dataset onto `columns`."""
        types = self.types()
        return Dataset(
            self.name, ", ".join(f"{name} {types[name]}" for name in columns)
        )

    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    def table(self, data_dir: str) -> Table:
        """Return the dataset's Parquet table under `data_dir`."""
        return Table(f"{data_dir}/{self.name}.parquet")

    def store(self, spark: SparkSession, data_dir: str) -> BatchTable:
        """Return the dataset's table under `data_dir` as a `BatchTable` for loads to append to."""
        return BatchTable(spark, self.table(data_dir).path, self.schema)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.table(data_dir))

    def read(
        self, spark: SparkSession, source: Table, carry: bool = False
    ) -> DataFrame:
        """Read and validate the declared columns, passing extra columns through if `carry` is set.

        If the source is a batch table, only committed batches are read.
        """
        if source.name:
            return self.conform(source.read(spark), carry=carry)
        store = BatchTable(spark, source.path, self.schema)
        if source.format == "parquet" and store.last_number() is not None:
            return self.conform(
                (store.with_stored_columns() if carry else store).read().drop("batch"),
                carry=carry,
            )
        if source.format == "json":
            extra_fields = (
                source.read(spark).drop(*self.types()).schema if carry else []
            )
            return source.read(
                spark, StructType([*StructType.fromDDL(self.schema), *extra_fields])
            )
        if carry and source.format in {"parquet", "orc"}:
            source = replace(source, options={"mergeSchema": "true", **source.options})
        return self.conform(
            source.read(spark), from_text=source.format == "csv", carry=carry
        )

    def conform(
        self, df: DataFrame, from_text: bool = False, carry: bool = False
    ) -> DataFrame:
        """Select and cast the declared columns, raising `SchemaError` if any is missing or incompatible.

        With `from_text`, any column may be a string, as in CSV input, and values that fail to cast
        become null. With `carry`, undeclared columns are appended unchanged.
        """
        expected_types = self.types()
        actual_types = dict(df.dtypes)
        always_allowed = {"string"} if from_text else set()
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name)
            not in {dtype, *always_allowed, *_CONVERTIBLE_TYPES.get(dtype, ())}
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        extras = [
            f"`{name}`" for name in actual_types if carry and name not in expected_types
        ]
        return df.selectExpr(
            *[
                _cast_expr(c, actual_types[c], dtype)
                for c, dtype in expected_types.items()
            ],
            *extras,
        )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new fields to the existing schema. Reject type changes, which would make the table unreadable."""
    types = {f.name.lower(): f.dataType.simpleString() for f in existing}
    conflicts = [
        f.name
        for f in incoming
        if types.get(f.name.lower()) not in {None, f.dataType.simpleString()}
    ]
    if conflicts:
        raise SchemaError(f"The delivery changes the type of {', '.join(conflicts)}.")
    return StructType(
        [*existing, *(f for f in incoming if f.name.lower() not in types)]
    ).toNullable()


def _cast_expr(name: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return name
    # A plain cast would convert the timestamp using the session time zone instead of UTC.
    utc_expr = f"timestampadd(microsecond, unix_micros({name}), timestamp_ntz'1970-01-01 00:00:00')"
    return f"try_cast({utc_expr if source_type == 'timestamp' else name} as {target_type}) as {name}"


_LOCATION_SCHEMA = (
    "address string, neighborhood string, latitude double, longitude double"
)


def _call_schema(date_type: str) -> str:
    return f"""
        call_number bigint, unit_id string, unit_type string, call_type string, call_date {date_type},
        priority string, station_area string, {_LOCATION_SCHEMA},
        received_timestamp timestamp_ntz, dispatch_timestamp timestamp_ntz,
        on_scene_timestamp timestamp_ntz, hospital_timestamp timestamp_ntz,
        available_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"""


def _request_schema(date_type: str) -> str:
    return f"""
        unique_key bigint, created_date {date_type}, closed_date timestamp_ntz, updated_date timestamp_ntz,
        status string, status_notes string, agency_name string, category string, complaint_type string,
        channel string, {_LOCATION_SCHEMA}, duplicate_of bigint"""


_INCIDENT_SCHEMA = f"""
    offence_id bigint, incident_number bigint, category string, descript string,
    incident_ts timestamp_ntz, district string, resolution string, {_LOCATION_SCHEMA}"""

FIRE_CALLS = Dataset("fire_calls", _call_schema("string"))
POLICE_INCIDENTS = Dataset("police_incidents", _INCIDENT_SCHEMA)
SERVICE_REQUESTS = Dataset("service_requests", _request_schema("string"))

WAREHOUSE_CALLS = Dataset("warehouse_calls", _call_schema("date"))
WAREHOUSE_REQUESTS = Dataset("warehouse_requests", _request_schema("timestamp_ntz"))
INCIDENT_DOCUMENTS = Dataset("incident_documents", "doc_id bigint, body string")

DATASETS = (
    FIRE_CALLS,
    POLICE_INCIDENTS,
    SERVICE_REQUESTS,
    WAREHOUSE_CALLS,
    WAREHOUSE_REQUESTS,
    INCIDENT_DOCUMENTS,
)
