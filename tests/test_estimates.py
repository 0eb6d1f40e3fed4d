"""Check that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from blotter.operators import sketches
from tests.comparison import fetch_sql_rows

parametrize_tables = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])

ADDRESS_RECORDS_SQL = """(
    SELECT * FROM (
        SELECT 'police' AS dataset, year(incident_ts) AS year, address FROM police_incidents
        UNION ALL SELECT 'fire', year(received_timestamp), address FROM fire_calls
        UNION ALL SELECT 'request', year(created), address FROM request_versions
    ) WHERE address <> ''
)"""


@parametrize_tables
@pytest.mark.parametrize("query", ["approx_distinct_addresses"])
def test_distinct_address_counts_are_within_five_percent(
    result, query, tables, data_dirs
):
    sql = f"""
        SELECT coalesce(dataset, 'all'), year, count(*), count(DISTINCT address) FROM {ADDRESS_RECORDS_SQL}
        WHERE year IS NOT NULL GROUP BY CUBE (dataset, year) HAVING count(*) > 0"""
    exact_rows = fetch_sql_rows(sql, data_dirs[tables])
    estimates = {(row["dataset"], row["year"]): row for row in result.to_pylist()}
    assert result.num_rows == len(exact_rows)
    for dataset, year, row_count, distinct_count in exact_rows:
        assert estimates[dataset, year]["row_count"] == row_count
        assert estimates[dataset, year]["addresses"] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


@parametrize_tables
@pytest.mark.parametrize("query", ["approx_frequent_addresses"])
def test_reports_frequent_addresses_and_excludes_rare_ones(
    result, query, tables, data_dirs
):
    sql = f"""
        SELECT dataset, address, count(*), sum(count(*)) OVER (PARTITION BY dataset)
        FROM {ADDRESS_RECORDS_SQL} GROUP BY dataset, address"""
    estimates = {(row["dataset"], row["address"]): row for row in result.to_pylist()}
    for dataset, address, row_count, total_rows in fetch_sql_rows(
        sql, data_dirs[tables]
    ):
        if estimate := estimates.pop((dataset, address), None):
            assert (
                row_count >= 0.002 * total_rows and estimate["total_rows"] == total_rows
            )
            assert abs(estimate["estimated_rows"] - row_count) <= 0.001 * total_rows
        else:
            assert row_count < 0.003 * total_rows
    assert not estimates


@parametrize_tables
@pytest.mark.parametrize("query", ["approx_response_percentiles"])
def test_percentiles_are_within_rank_error_bound(result, query, tables, data_dirs):
    sql = """
        SELECT unit_type, year, list(seconds ORDER BY seconds) FROM (
            SELECT unit_type, year(dispatch_timestamp) AS year,
                   (epoch_us(on_scene_timestamp) - epoch_us(dispatch_timestamp)) // 1000000 AS seconds
            FROM fire_calls WHERE on_scene_timestamp >= dispatch_timestamp
        ) GROUP BY GROUPING SETS ((unit_type, year), (unit_type))"""
    exact_rows = fetch_sql_rows(sql, data_dirs[tables])
    estimates = {(row["unit_type"], row["year"]): row for row in result.to_pylist()}
    assert result.num_rows == len(exact_rows)
    for unit_type, year, seconds in exact_rows:
        row, tolerance = estimates[unit_type, year], 0.005 * len(seconds) + 1
        assert row["row_count"] == len(seconds)
        assert row["p50_seconds"] <= row["p90_seconds"] <= row["p99_seconds"]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(seconds)
                <= max_rank + tolerance
            )


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    row_count = 400_000
    df = spark.range(row_count, numPartitions=8).withColumns(
        {"kind": F.lit("a"), "period": F.col("id") % 2}
    )

    cube_df = sketches.estimate_distinct_cube(
        sketches.build_hll_sketches(df, ["period"], "id"), ["period"]
    )
    assert cube_df.filter("period is null").first().distinct == pytest.approx(
        row_count, rel=0.05
    )

    quantiles_df = sketches.estimate_quantiles(df, "kind", "period", "id", {"p90": 0.9})
    assert quantiles_df.filter("period is null").first().p90 == pytest.approx(
        0.9 * row_count, abs=0.005 * row_count
    )

    items_df = df.withColumn(
        "item",
        F.expr(
            "case when id % 1000 < 3 then -1 when id % 1000 = 3 then -2 else id end"
        ),
    )
    (heavy_hitter,) = sketches.estimate_frequent_items(
        items_df, [], "item", 0.0025
    ).collect()
    assert heavy_hitter.item == -1 and heavy_hitter.estimated_rows == pytest.approx(
        0.003 * row_count, abs=0.001 * row_count
    )
