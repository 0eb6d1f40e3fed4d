"""Test the physical plan properties that the reports depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.catalog import QUERIES
from blotter.operators import joins
from blotter.plans.fire.call_types import count_monthly_call_types
from blotter.plans.loads import feeds
from blotter.sources.batches import KeyedTable
from blotter.sources.datasets import FIRE_CALLS


@pytest.fixture
def plan(spark, data_dirs, capsys):
    """Return a helper that captures the formatted physical plan of a DataFrame or named query."""

    def explain(query) -> str:
        (
            QUERIES[query](spark, data_dirs["sample"])
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_details(plan_text: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan_text, re.MULTILINE))


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        "weekday_top_streets",
        "weekday_top_addresses",
        "hourly_thefts_trailing_year",
        "auto_crime_shares_for_year",
    ],
)
def test_report_date_filter_is_pushed_down_to_single_scan(plan, query):
    plan_text = plan(query)
    assert "GreaterThanOrEqual(incident_ts" in extract_plan_details(
        plan_text, "PushedFilters"
    )
    assert count_plan_nodes(plan_text, "Scan") == 1 and "Join" not in plan_text


def test_call_report_prunes_columns_and_pushes_down_date_filter(spark, data_dirs, plan):
    plan_text = plan(
        count_monthly_call_types(FIRE_CALLS.load(spark, data_dirs["sample"]))
    )
    assert "GreaterThanOrEqual(call_date,2018-01-01)" in extract_plan_details(
        plan_text, "PushedFilters"
    )
    assert (
        extract_plan_details(plan_text, "ReadSchema")
        == "struct<call_type:string,call_date:string>"
    )


@pytest.mark.parametrize(
    "feed, column",
    [(feeds.CALL_FEED, "call_date"), (feeds.REQUEST_FEED, "created_date")],
)
def test_high_water_mark_is_pushed_down_to_source_scan(
    spark, data_dirs, plan, feed, column
):
    source_df, stored_df = (
        dataset.load(spark, data_dirs["sample"])
        for dataset in (feed.source, feed.store)
    )
    plan_text = plan(feed.pending(source_df, stored_df, feed.mark(stored_df)))
    assert f"GreaterThan({column}" in extract_plan_details(plan_text, "PushedFilters")
    assert count_plan_nodes(plan_text, "Exchange") == 0


@pytest.mark.parametrize(
    "query",
    ["weekday_top_addresses", "address_top_categories", "daily_request_backlog"],
)
def test_rank_filters_apply_partial_limit_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


@pytest.mark.parametrize(
    "query, shuffles", [("request_version_history", 1), ("requests_before_thefts", 3)]
)
def test_skew_handling_adds_no_shuffles_or_joins_without_hot_keys(
    plan, query, shuffles
):
    plan_text = plan(query)
    assert (
        count_plan_nodes(plan_text, "Exchange") == shuffles and "Join" not in plan_text
    )


def test_peak_concurrency_scans_once_and_preaggregates_deltas_by_timestamp(plan):
    plan_text = plan("peak_busy_units")
    assert (
        count_plan_nodes(plan_text, "Scan") == 1
        and count_plan_nodes(plan_text, "Exchange") == 4
        and "Join" not in plan_text
    )
    assert re.search(
        r"Keys \[2\]: \[station_area#\d+, at#\d+\]\nFunctions \[1\]: \[partial_sum",
        plan_text,
    )


@pytest.mark.parametrize("batch_rows, broadcasts", [(10, 1), (11, 0)])
def test_batch_is_broadcast_only_within_threshold(
    spark, plan, monkeypatch, batch_rows, broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    candidates_df = joins.prune_history(
        spark.range(100), spark.range(batch_rows), ["id"]
    )
    assert count_plan_nodes(plan(candidates_df), "BroadcastExchange") == broadcasts
    assert candidates_df.count() == batch_rows


def test_keyed_table_is_filtered_before_changes_are_shuffled(spark, plan, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for batch_id in (1, 2):
        table.merge(batch_id, spark.range(100))
    filtered_df = table.read(
        narrow=joins.BatchKeyFilter(spark.range(0, 100, 50), ["id"]).candidates_in_range
    )
    top_down_plan = plan(filtered_df)
    assert top_down_plan.index("- Exchange") < top_down_plan.index("LeftSemi")
    assert filtered_df.count() == 2


def test_join_lookup_uses_aqe_skew_join_for_hot_key(spark, plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 != 0, F.col("id"))
    )
    joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan(joined_df)
