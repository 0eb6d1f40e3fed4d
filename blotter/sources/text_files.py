"""Lossless bulk import and export in JSON Lines and CSV.

Each record occupies exactly one line, which keeps files of any size splittable across tasks.
CSV cannot represent a line break within a single line or distinguish null from a string, so both
are percent-encoded.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sources.tables import Table

# Characters that must be escaped in CSV, and their escape sequences. The percent sign must come first.
CSV_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))
# This sentinel cannot collide with an encoded string, where a percent sign is always followed by hex digits.
CSV_NULL = "%NULL"

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def write_json_lines(df: DataFrame, path: str) -> int:
    return Table(path, "json").replace(df)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return Table(path, "json", _FAILFAST_OPTIONS).read(spark, schema)


def write_csv(df: DataFrame, path: str) -> int:
    return Table(path, "csv", _CSV_OPTIONS).replace(
        _replace_in_string_columns(df, CSV_ESCAPES)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    df = Table(path, "csv", _CSV_OPTIONS | _FAILFAST_OPTIONS).read(spark, schema)
    return _replace_in_string_columns(
        df, [(escaped, char) for char, escaped in reversed(CSV_ESCAPES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {name: F.col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)
