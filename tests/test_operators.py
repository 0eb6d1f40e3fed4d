"""Compare operators with brute-force results on random data with one hot key and frequent timestamp ties."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.times import DAY, HOUR, MICROSECOND
from blotter.operators import graphs, joins, skew
from blotter.operators.increments import get_batch_cutoff
from blotter.operators.intervals import daily_peak_concurrency
from blotter.operators.quantiles import exact_percentiles
from blotter.operators.ranking import get_most_frequent_item, get_top_items
from blotter.operators.series import fill_gaps, trim_series, with_future_months
from blotter.operators.timeline import match_nearby_events, with_lookback_stats
from blotter.operators.versions import get_latest_with_counts, build_validity_periods
from tests.comparison import assert_same_rows

EVENT_SCHEMA = "key string, at timestamp_ntz, id bigint"
SERIES_SCHEMA = "month int, y bigint"


def generate_random_events(
    seed: int, count: int, ids: int, hours: int = 120
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", ""]),
            datetime(1969, 12, 30)
            + rng.randrange(hours) * HOUR
            + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND,
            rng.randrange(ids),
        )
        for _ in range(count)
    ]


@pytest.fixture
def hot_key_is_busy(monkeypatch):
    """Lower the skew threshold so only the hot key is split, given 400 rows from `generate_random_events`."""
    monkeypatch.setattr(skew, "BUSY_ROWS", 150)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_detects_hot_key_among_many_unique_keys(spark):
    df = spark.range(150_000).select(
        F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    )
    assert_same_rows(
        df.filter(skew.is_hot_key(df, ["key"])).groupBy("key").count(), [(None, 50_000)]
    )


def test_key_exceeding_task_row_limit_is_hot_regardless_of_share(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_ROWS", 10)
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    df = spark.range(100_000).selectExpr("if(id % 4000 = 0, -1, id % 20000) as key")
    assert_same_rows(
        df.filter(skew.is_hot_key(df, ["key"])).groupBy("key").count(), [(-1, 25)]
    )


def test_time_slices_split_subsecond_burst(spark):
    burst_df = spark.range(20_000).selectExpr(
        "timestamp_ntz'2020-01-01' + id * interval 1 microsecond as at"
    )
    slice_sizes = [
        row["count"]
        for row in skew.with_time_slice(burst_df, "at")
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert sum(slice_sizes) == 20_000 and max(slice_sizes) < 2_000


def test_with_lookback_stats(frame):
    probes = generate_random_events(1, 200, ids=50)
    events = generate_random_events(2, 300, ids=50)
    windows = {"hour": HOUR, "two_days": 2 * DAY}
    expected = []
    for key, probe_ts, probe_id in probes:
        prior_events = [
            event[1:] for event in events if event[0] == key and event[1] < probe_ts
        ]
        counts = [
            sum(probe_ts - event_ts <= window for event_ts, _ in prior_events)
            for window in windows.values()
        ]
        expected.append(
            (key, probe_ts, probe_id, *counts, *max(prior_events, default=(None, None)))
        )
    latest = F.struct("at", "id")
    is_hot = F.col("key") == "hot"
    actual_df = with_lookback_stats(
        frame(EVENT_SCHEMA, probes),
        frame(EVENT_SCHEMA, events),
        ["key"],
        "at",
        windows,
        latest,
        is_hot,
    )
    assert_same_rows(
        actual_df.select("key", "at", "id", *windows, "latest.*"), expected
    )


def test_match_nearby_events(frame):
    probes = generate_random_events(3, 200, ids=50)
    events = generate_random_events(4, 300, ids=4, hours=60)
    expected = []
    for key, probe_ts, probe_id in probes:
        if nearby := [
            event[1:]
            for event in events
            if event[0] == key and abs(event[1] - probe_ts) <= HOUR
        ]:
            expected.append(
                (
                    key,
                    probe_ts,
                    probe_id,
                    len({event_id for _, event_id in nearby}),
                    *min(nearby),
                )
            )
    actual_df = match_nearby_events(
        frame(EVENT_SCHEMA, probes),
        frame(EVENT_SCHEMA, events),
        ["key"],
        "at",
        "id",
        HOUR,
    )
    assert_same_rows(
        actual_df.select("key", "at", "id", "nearby", "earliest.*"), expected
    )


def test_get_latest_with_counts(frame, hot_key_is_busy):
    rows = [(key, ts, ts.day) for key, ts, _ in generate_random_events(5, 400, ids=1)]
    histories = [
        list(history) for _, history in groupby(sorted(rows), key=lambda row: row[0])
    ]
    expected = [
        (*history[-1], len(set(history)), len(history)) for history in histories
    ]
    assert_same_rows(
        get_latest_with_counts(frame(EVENT_SCHEMA, rows), ["key"], "at"), expected
    )


def test_build_validity_periods(frame, hot_key_is_busy):
    events = generate_random_events(6, 400, ids=9, hours=400)
    rows = [
        (key, ts, None if event_id else "open", precedence)
        for precedence, (key, ts, event_id) in enumerate(events)
    ]
    versions = sorted({(key, ts): status for key, ts, status, _ in rows}.items())
    expected = []
    for key, history in groupby(versions, key=lambda version: version[0][0]):
        starts = [
            (status, next(run)[0][1])
            for status, run in groupby(history, key=lambda version: version[1])
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [
            (key, period, *start, end)
            for period, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
    df = frame("key string, at timestamp_ntz, status string, precedence int", rows)
    assert_same_rows(
        build_validity_periods(df, "key", "at", ["status"], "precedence"), expected
    )


@pytest.mark.parametrize(
    "interpolate, method", [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_percentiles(frame, interpolate, method):
    rng = random.Random(7)
    groups = {
        None: [
            int(rng.lognormvariate(10, 4)) * rng.choice([-1, 1]) for _ in range(1001)
        ],
        "one bin": [10**9 + rng.randrange(50) for _ in range(500)],
        "one value": [0],
    }
    percentiles = {"least": 1, "median": 50, "greatest": 100}
    expected = [("no values", 1, 0, None, None, None, None)] + [
        (
            key,
            len(values),
            len(values),
            sum(values) / len(values),
            *np.percentile(values, [1, 50, 100], method=method),
        )
        for key, values in groups.items()
    ]
    rows = [
        ("no values", None),
        *[(key, value) for key, values in groups.items() for value in values],
    ]
    actual_df = exact_percentiles(
        frame("key string, value bigint", rows),
        ["key"],
        "value",
        percentiles,
        interpolate,
    )
    assert_same_rows(actual_df, expected)


def test_ranking_breaks_ties_by_item_ascending_with_nulls_last(frame):
    df = frame(
        "shop int, item string", [(1, item) for item in ["a", *["c", "b", None] * 3]]
    )
    assert_same_rows(
        get_top_items(df, ["shop"], "item", 2), [(1, 1, "b", 3, 10), (1, 2, "c", 3, 10)]
    )
    assert_same_rows(
        get_most_frequent_item(df.groupBy("shop", "item").count(), ["shop"], "item"),
        [(1, "b", 3, 10, 30.0)],
    )


def test_find_roots_handles_long_chains_and_cycles(frame, either_join):
    chain = [(node, node - 1) for node in range(300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001)]
    roots_df = graphs.find_roots(
        frame("id bigint, parent bigint", [*chain, *cycles, (2000, None)]),
        "id",
        "parent",
    )
    expected = (
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
        + [(2000, 2000, 0)]
    )
    assert_same_rows(roots_df, expected)
    # The partition count must not multiply with each iteration.
    assert roots_df.rdd.getNumPartitions() < 100


def test_grid_regions_match_flood_fill(frame):
    rng = random.Random(8)
    cells = {
        (y, x) for y in range(-20, 20) for x in range(-20, 20) if rng.random() < 0.4
    }
    expected, unvisited = set(), set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            region += neighbours
        expected.add(frozenset(region))
    cells_by_region = defaultdict(set)
    for y, x, region in graphs.label_grid_regions(
        frame("y int, x int", cells)
    ).collect():
        cells_by_region[region].add((y, x))
    assert set(map(frozenset, cells_by_region.values())) == expected


def test_grid_region_can_span_thousands_of_cells(spark):
    diagonal_df = spark.range(10_000).selectExpr("int(id) as y", "int(-id) as x")
    assert [
        row["count"]
        for row in graphs.label_grid_regions(diagonal_df)
        .groupBy("region")
        .count()
        .collect()
    ] == [10_000]


@pytest.mark.parametrize("count", [15, 400])
def test_daily_peak_concurrency(frame, count):
    durations = [-HOUR, 0 * HOUR, MICROSECOND, HOUR, 2 * HOUR, 5 * HOUR, DAY, 3 * DAY]
    intervals = [
        (key or None, ts, ts + durations[i])
        for key, ts, i in generate_random_events(11, count, ids=len(durations))
    ]
    expected = []
    for key in {key for key, _, _ in intervals}:
        key_intervals = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key
        ]
        for midnight in (datetime(1969, 12, 29) + days * DAY for days in range(10)):
            timestamps = sorted(
                {
                    midnight,
                    *(
                        start
                        for start, _ in key_intervals
                        if start.date() == midnight.date()
                    ),
                }
            )
            counts = [
                sum(start <= ts < end for start, end in key_intervals)
                for ts in timestamps
            ]
            if peak := max(counts):
                expected.append(
                    (key, midnight.date(), peak, timestamps[counts.index(peak)])
                )
    df = frame("key string, start timestamp_ntz, end timestamp_ntz", intervals)
    assert_same_rows(daily_peak_concurrency(df, ["key"], "start", "end"), expected)


def test_filter_and_deduplicate_new_records(frame, either_join):
    batch = generate_random_events(9, 200, ids=2)
    history = set(generate_random_events(10, 400, ids=2, hours=240))
    dfs = (frame(EVENT_SCHEMA, batch), frame(EVENT_SCHEMA, history))
    join_keys = ["at", "key", "id"]
    assert_same_rows(
        joins.filter_new_records(*dfs, join_keys),
        [row for row in batch if row not in history],
    )
    assert_same_rows(
        joins.deduplicate_new_records(*dfs, join_keys).select("key", "at", "id"),
        set(batch) - history,
    )


@pytest.mark.parametrize("cap, cutoff", [(1, 1), (2, 2), (3, 2), (4, 3), (99, 3)])
def test_batch_cutoff_is_time_of_last_row_within_cap(frame, cap, cutoff):
    assert (
        get_batch_cutoff(frame("day int", [(3,), (2,), (1,), (2,)]), F.col("day"), cap)
        == cutoff
    )


def test_series_are_filled_extended_and_trimmed(frame):
    series_df = frame(SERIES_SCHEMA, [(1, 5), (3, 7)])
    assert_same_rows(
        fill_gaps(series_df, [], "month", through=F.lit(4)),
        [(1, 5), (2, 0), (3, 7), (4, 0)],
    )
    assert_same_rows(
        with_future_months(series_df, [], 2), [(1, 5), (3, 7), (4, None), (5, None)]
    )
    trimmed_df = trim_series(
        frame(SERIES_SCHEMA, [(month, 1) for month in range(60)]), [], head=50, tail=2
    )
    assert sorted(row.position for row in trimmed_df.collect()) == list(range(51, 59))
