"""Registry of named queries and their equivalent SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.city import queries as city
from blotter.plans.crime import queries as crime
from blotter.plans.fire import queries as fire
from blotter.plans.forecasts import queries as forecasts
from blotter.plans.loads import queries as loads
from blotter.plans.quality import queries as quality
from blotter.plans.requests import queries as requests
from blotter.plans.weekly import queries as weekly
from blotter.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        crime,
        fire,
        requests,
        city,
        forecasts,
        weekly,
        loads,
        quality,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, or None if it has none (models and estimates).

    The statement is read from the `.sql` file next to the query's module, with the shared definitions
    from `plans/records.sql` prepended.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        prepend_sql_definitions(sql_path.read_text("utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_sql_definitions(statement: str) -> str:
    definitions_path = Path(__file__).with_name("plans") / "records.sql"
    return f"{definitions_path.read_text('utf-8')}SELECT * FROM (\n{statement})"
