import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.catalog import QUERIES
from blotter.session import build_session, changed_settings
from blotter.sources.tables import Table
from tests.awkward_tables import EdgeCaseGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Return the input data directories for query tests, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            returncode=4,
        )
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dirs):
    """Yield query futures for the module's selected tests. Queries run concurrently because planning dominates runtime."""
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(
            lambda query, tables: QUERIES[query](spark, data_dirs[tables]).toArrow(),
            *case,
        )
        for case in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, tables):
    """Return the Arrow result of the parametrized `query` on the data directory named by `tables`."""
    return started_queries[query, tables].result()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuple or dict rows, which may omit columns."""

    def create_dataframe(ddl: str, rows):
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_dataframe


@pytest.fixture
def data_folder(spark, tmp_path_factory):
    """Return a factory that writes the given rows for each dataset to a new data directory."""
    return lambda **rows_by_dataset: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_dataset
    )


@pytest.fixture
def catalog_table(spark, tmp_path):
    """Return a factory for ORC table references in a new database in the session catalog."""
    database = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/database'")
    return lambda name: Table(name=f"{database}.{name}", format="orc")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
