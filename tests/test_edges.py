"""Boundary-condition tests for operators, using small hand-written inputs."""

from datetime import date, datetime, timedelta

import pytest

from blotter.functions.times import HOUR, to_micros
from blotter.models.seasonal import backtest
from blotter.models.smoothing import fit_holt
from blotter.operators.baskets import compute_co_occurrence
from blotter.operators.intervals import daily_coverage, daily_peak_concurrency
from blotter.operators.profiling import profile_columns, profile_documents
from blotter.operators.series import (
    compute_diff_autocorrelation,
    decompose,
    detect_spikes,
)
from blotter.plans.crime.car_crime import count_trailing_hourly_thefts_by_week
from blotter.plans.requests.handling import compute_daily_backlog
from blotter.plans.requests.problems import sessionize_requests
from blotter.sources.datasets import POLICE_INCIDENTS, SERVICE_REQUESTS
from tests.comparison import assert_same_rows

MONTHLY = "key int, month int, y bigint"
DAILY = "key int, day date, y bigint"
INTERVAL_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"


def timestamp_at(hours: float) -> datetime:
    return datetime(2020, 1, 1) + hours * HOUR


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def test_peak_concurrency_treats_intervals_as_half_open_and_splits_at_midnight(frame):
    rows = [
        (1, timestamp_at(1), timestamp_at(2)),
        (1, timestamp_at(2), timestamp_at(3)),
        (2, timestamp_at(22), timestamp_at(26)),
        (2, timestamp_at(23), timestamp_at(25)),
    ]
    rows += [
        (3, timestamp_at(23), timestamp_at(24)),
        (4, timestamp_at(5), timestamp_at(5)),
    ]
    expected = [
        (1, day(0), 1, timestamp_at(1)),
        (2, day(0), 2, timestamp_at(23)),
        (2, day(1), 2, timestamp_at(24)),
        (3, day(0), 1, timestamp_at(23)),
    ]
    assert_same_rows(
        daily_peak_concurrency(frame(INTERVAL_SCHEMA, rows), ["key"], "start", "end"),
        expected,
    )


def test_peak_concurrency_carries_over_only_intervals_ending_after_midnight(frame):
    rows = [(1, timestamp_at(22), timestamp_at(24))] * 2 + [
        (1, timestamp_at(23), timestamp_at(73)),
        (1, timestamp_at(30), timestamp_at(31)),
        (1, timestamp_at(73), timestamp_at(74)),
    ]
    rows += [(1, timestamp_at(120), timestamp_at(144))]
    expected = [(0, 3, 23), (1, 2, 30), (2, 1, 48), (3, 1, 72), (5, 1, 120)]
    actual_df = daily_peak_concurrency(
        frame(INTERVAL_SCHEMA, rows), ["key"], "start", "end"
    )
    assert_same_rows(
        actual_df,
        [
            (1, day(offset), peak, timestamp_at(hours))
            for offset, peak, hours in expected
        ],
    )


def test_peak_concurrency_keeps_null_keys_and_drops_invalid_intervals(frame):
    invalid_rows = [
        (1, None, timestamp_at(1)),
        (1, timestamp_at(1), None),
        (1, timestamp_at(2), timestamp_at(1)),
    ]
    rows = [*invalid_rows, (None, timestamp_at(23), timestamp_at(25))]
    expected = [
        (None, day(0), 1, timestamp_at(23)),
        (None, day(1), 1, timestamp_at(24)),
    ]
    assert_same_rows(
        daily_peak_concurrency(frame(INTERVAL_SCHEMA, rows), ["key"], "start", "end"),
        expected,
    )
    assert daily_peak_concurrency(
        frame(INTERVAL_SCHEMA, invalid_rows), ["key"], "start", "end"
    ).isEmpty()


def test_daily_coverage_merges_overlaps_and_splits_at_midnight(frame):
    rows = [
        (1, timestamp_at(1), timestamp_at(5)),
        (1, timestamp_at(2), timestamp_at(3)),
        (1, timestamp_at(4), timestamp_at(6)),
        (1, timestamp_at(23), timestamp_at(48)),
    ]
    rows += [(1, timestamp_at(9), timestamp_at(8)), (1, timestamp_at(9), None)]
    expected = [(1, day(0), 6 * to_micros(HOUR)), (1, day(1), 24 * to_micros(HOUR))]
    assert_same_rows(
        daily_coverage(frame(INTERVAL_SCHEMA, rows), ["key"], "start", "end"), expected
    )


def test_count_equal_to_threshold_is_not_a_spike(frame):
    rows = [
        (last, day(offset), y)
        for last in (5, 6)
        for offset, y in enumerate([1, 3, 1, 3, last])
    ]
    assert_same_rows(
        detect_spikes(frame(DAILY, rows), ["key"], days=4, deviations=3),
        [(6, day(4), 6, 2.0, 1.0)],
    )


def test_linear_trend_with_seasonality_decomposes_with_zero_residual(frame):
    rows = [
        (1, month, 100 + 2 * month + (11 if month % 12 == 0 else -1))
        for month in range(36)
    ]
    components_df = (
        decompose(frame(MONTHLY, rows), ["key"])
        .filter("month in (5, 6, 12, 29, 30)")
        .drop("key", "y")
    )
    expected = [
        (5, None, -1.0, None),
        (6, 112.0, -1.0, 0.0),
        (12, 124.0, 11.0, 0.0),
        (29, 158.0, -1.0, 0.0),
    ]
    assert_same_rows(components_df, [*expected, (30, None, -1.0, None)])


def test_autocorrelation_detects_alternating_diffs_and_is_null_for_constant_diffs(
    frame,
):
    rows = [(1, month, month % 2) for month in range(5)] + [
        (2, month, month) for month in range(3)
    ]
    expected = [(1, 1, 3, -0.75), (1, 2, 2, 0.5), (2, 1, 1, None), (2, 2, 0, None)]
    assert_same_rows(
        compute_diff_autocorrelation(frame(MONTHLY, rows), ["key"], max_lag=2), expected
    )


def test_backtest_requires_39_months(frame):
    rows = [
        (length, month, 2 * month) for length in (38, 39) for month in range(length)
    ]
    errors = {
        "trend_season": (0.0, 0.0, 0.0),
        "last_value": (2.0, 4.0, 6.0),
        "last_year": (24.0, 24.0, 24.0),
    }
    expected = [
        (39, model, step, error, error)
        for model, model_errors in errors.items()
        for step, error in enumerate(model_errors, 1)
    ]
    assert_same_rows(
        backtest(frame(MONTHLY, rows), ["key"], horizon=3, origins=12, min_training=25),
        expected,
    )


def test_holt_smoothing_matches_hand_computed_values(frame):
    rows = [(1, day(0), 10), (1, day(1), 14), (1, day(2), 11), (2, day(0), 7)]
    assert_same_rows(
        fit_holt(frame(DAILY, rows), ["key"], 0.5, 0.5),
        [(1, 3, 12.0, 0.5, 3.0), (2, 1, 7.0, 0.0, None)],
    )


def test_co_occurrence_counts_each_item_once_per_basket(frame):
    df = frame(
        "basket int, kind string",
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, None), (4, None)],
    )
    assert_same_rows(
        compute_co_occurrence(df, "basket", "kind"), [("a", "b", 1, 2, 1, 1.5)]
    )


def test_column_profile_matches_hand_computed_values(frame):
    rows = [
        ("b", timestamp_at(1)),
        ("b", timestamp_at(0)),
        ("a", None),
        ("a", None),
        (" ", None),
        (None, None),
    ]
    df = frame("note string, at timestamp_ntz", rows)
    expected = [
        ("note", 6, 1, 1, 3, "a", 2),
        ("at", 6, 4, 0, 2, "2020-01-01 00:00:00", 1),
    ]
    assert_same_rows(profile_columns(df, ["note", "at"]), expected)


def test_profile_documents_handles_deeply_nested_json(frame):
    # The last body is a synthetic case that is not a JSON object.
    bodies = [
        '{"a": {"b": 1, "c": {}}, "d": [{"e": 1}]}',
        '{"a": null}',
        "{}",
        '{"x":' * 20 + "true" + "}" * 20,
        "[1]",
    ]
    fields = [
        ("a", "object"),
        ("a.b", "number"),
        ("a.c", "object"),
        ("d", "array"),
        ("a", "null"),
    ]
    fields += [
        (".".join("x" * depth), "object" if depth < 20 else "boolean")
        for depth in range(1, 21)
    ]
    assert_same_rows(
        profile_documents(frame("body string", zip(bodies)), "body"),
        [(*field, 1, 25.0) for field in fields],
    )


def test_trailing_window_includes_start_and_excludes_end(frame):
    theft = {"category": "LARCENY/THEFT", "descript": "THEFT FROM LOCKED AUTO"}
    incidents_df = frame(
        POLICE_INCIDENTS.schema,
        [theft | {"incident_ts": timestamp_at(hours)} for hours in (-169, -168, -1, 0)],
    )
    expected = [(day(0), 0, 1, 50.0), (day(0), 23, 1, 50.0), (day(7), 0, 1, 100.0)]
    assert_same_rows(
        count_trailing_hourly_thefts_by_week(incidents_df, day(0), day(13), days=7),
        expected,
    )


@pytest.mark.parametrize("agency", ["Parks", None])
def test_backlog_fills_date_gaps_and_clamps_closed_date_to_created_date(frame, agency):
    base_request = {
        "created_date": str(timestamp_at(9)),
        "updated_date": timestamp_at(99),
        "agency_name": agency,
    }
    requests = [
        base_request | {"unique_key": key, "closed_date": closed_at}
        for key, closed_at in enumerate([timestamp_at(-30), timestamp_at(48), None])
    ]
    expected = [
        (agency, day(0), 3, 1, 2),
        (agency, day(1), 0, 0, 2),
        (agency, day(2), 0, 1, 1),
    ]
    assert_same_rows(
        compute_daily_backlog(frame(SERVICE_REQUESTS.schema, requests)), expected
    )


def test_gap_of_exactly_24_hours_continues_session(frame):
    base_request = {
        "updated_date": timestamp_at(99),
        "address": "27 OAK AV",
        "category": "Noise",
    }
    timestamps = [
        timestamp_at(0),
        timestamp_at(24),
        timestamp_at(48) + timedelta(seconds=1),
    ]
    requests = [
        base_request | {"unique_key": key, "created_date": str(created_at)}
        for key, created_at in enumerate(timestamps)
    ]
    sessions_df = sessionize_requests(frame(SERVICE_REQUESTS.schema, requests)).drop(
        "address", "category"
    )
    assert_same_rows(
        sessions_df,
        [(0, timestamps[0], timestamps[1], 2), (2, timestamps[2], timestamps[2], 1)],
    )
