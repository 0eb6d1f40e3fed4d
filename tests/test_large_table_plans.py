"""Force the plans for large or skewed tables on small inputs and compare the results with equivalent SQL."""

import pytest

from blotter.catalog import QUERIES, get_equivalent_sql
from blotter.operators import joins, skew
from blotter.session import changed_settings
from tests.comparison import assert_equals_sql

SKEW_AWARE_QUERIES = [
    "deduplicate_fire_calls",
    "request_version_history",
    "repeat_thefts_at_address",
    "requests_before_thefts",
    "duplicate_request_roots",
    "theft_hotspot_clusters",
    "load_new_incidents",
    "load_late_fire_calls",
    "upsert_requests",
    "stream_load_fire_calls",
    "stream_station_call_windows",
    "stream_address_call_sessions",
    "stream_incidents_with_calls",
]


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    """Lower the hot key threshold to three rows and disable broadcast joins."""
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(skew, "BUSY_ROWS", 3)
        patch.setattr(joins, "BROADCAST_KEYS", 0)
        yield


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES)
def test_query_matches_equivalent_sql(result, query, tables, data_dirs):
    assert result.num_rows > 0
    assert_equals_sql(result, get_equivalent_sql(QUERIES[query]), data_dirs[tables])
