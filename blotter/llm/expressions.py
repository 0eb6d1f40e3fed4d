"""Helpers for large column expressions that must be evaluated only once per row."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element.

    This aggregates an empty array, so the initial value is passed straight to the finish function.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def json_literal(values: list, data_type: str) -> Column:
    """Build a large literal that is sent to the JVM as one JSON string and constant-folded by the optimiser."""
    return F.from_json(F.lit(_to_compact_json(values)), data_type)


def create_literal_row(spark: SparkSession, values: list) -> DataFrame:
    """Create a single-row DataFrame with `values` in a `json` column, for use as a scalar subquery.

    A session retains the text of every executed plan, which repeats each `json_literal` several
    times. Use this instead for literals that would grow that text to megabytes.
    """
    return spark.sql(
        "VALUES (:json) AS literal(json)", {"json": _to_compact_json(values)}
    )


def _to_compact_json(values: list) -> str:
    return json.dumps(values, separators=(",", ":"))


def stash_columns(rows: DataFrame) -> list[Column]:
    """Alias all columns by position so they cannot collide with an operator's temporary columns."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in rows.columns)
    return [
        F.col(name).alias(f"_column{index}") for index, name in enumerate(quoted_names)
    ]


def get_stashed_column(rows: DataFrame, name: str) -> Column:
    """Look up a column aliased by `stash_columns`, given its original name in lower case."""
    return F.col(f"_column{[column.lower() for column in rows.columns].index(name)}")


def restore_columns(rows: DataFrame, /, **results: Column) -> list[Column]:
    """Restore the original names of stashed columns. `results` replace same-named columns or are appended."""
    new_cols = {name.lower(): result.alias(name) for name, result in results.items()}
    restored_cols = [
        new_cols.pop(name.lower(), F.col(f"_column{i}").alias(name))
        for i, name in enumerate(rows.columns)
    ]
    return [*restored_cols, *new_cols.values()]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any columns with the same names.

    The struct passes through a generator, so downstream filters and projections cannot make Spark recompute it.
    """
    expanded = rows.select(*stash_columns(rows), F.inline(F.array(struct_col)))
    return expanded.select(
        restore_columns(
            rows,
            **{name: F.col(name) for name in expanded.columns[len(rows.columns) :]},
        )
    )
