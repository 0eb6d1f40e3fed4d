"""Strictly typed access to JSON documents stored as Spark VARIANT values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName
from blotter.functions.times import parse_iso_time

# Maps Spark's VARIANT type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into the VARIANT column `output_col`; null unless it is exactly one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect such content, the
    text is wrapped in an array with its own hash as a sentinel, which is the second element only if
    nothing trails the object. Whether a duplicate field name resolves to its last value or
    invalidates the document depends on the session config; see `session.SETTINGS`.
    """
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_object = (F.try_variant_get(output_col, "$[1]", "bigint") == sentinel) & F.btrim(
        json_col, F.lit(" \t\r\n")
    ).startswith("{")
    # Using a generator (explode) ensures the text is parsed once, even if a later filter references its fields.
    parsed_df = df.withColumn(output_col, F.explode(F.array(wrapped)))
    return parsed_df.withColumn(
        output_col, F.when(is_object, F.try_variant_get(output_col, "$[0]", "variant"))
    )


def get_nested_field(value: ColumnOrName, *path: str) -> Column:
    """Return the nested field at `path`, or null if it is missing."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in path), "variant"
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )[spark_type]


def as_text(value: Column) -> Column:
    """Return a JSON string's text. Other types yield null, since only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other value."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_id(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer; return null for any other value."""
    is_integer = (F.schema_of_variant(value) == "BIGINT") | as_text(value).rlike(
        r"^-?[0-9]+\z"
    )
    return F.when(is_integer, value.try_cast("bigint"))


def as_time(value: Column) -> Column:
    """A time written like 2017-03-04T05:06:00Z, either directly or under '$date'."""
    return parse_iso_time(
        F.coalesce(as_text(value), as_text(get_nested_field(value, "$date")))
    )
