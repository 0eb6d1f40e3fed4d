"""Edge case tests for column expressions. The malformed dates and documents are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.functions import numbers, places, text, times
from blotter.plans.quality.screening import validate_documents


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression over the `value` column maps each input to its expected output."""

    def assert_expression(expression, data_type: str, expected: dict) -> None:
        df = frame(f"value {data_type}", [(value,) for value in expected])
        assert dict(df.select("value", expression).collect()) == expected

    return assert_expression


def test_parse_date_accepts_only_valid_dates(check):
    invalid = [
        None,
        "",
        "unknown",
        "2019/03/04",
        "2019-02-29",
        "2019-3-4",
        " 2019-03-04",
        "2019",
    ]
    valid = {"2020-02-29": date(2020, 2, 29), "2019-03-04 late": date(2019, 3, 4)}
    check(times.parse_date("value"), "string", valid | dict.fromkeys(invalid))


def test_parse_time_uses_first_19_characters(check):
    valid = {
        f"2019-03-04 05:06:07{suffix}": datetime(2019, 3, 4, 5, 6, 7)
        for suffix in ("", " UTC", "+05:00", ".999")
    }
    invalid = [
        "2019-03-04",
        "2019-03-04T05:06:07",
        "2019-03-04 24:00:00",
        "2019-03-04 23:59:60",
    ]
    check(times.parse_time("value"), "string", valid | dict.fromkeys(invalid))


def test_format_timestamp_preserves_time_in_dst_gap(check):
    check(
        times.format_timestamp("value"),
        "timestamp_ntz",
        {datetime(2016, 3, 13, 2, 30, 0, 999): "2016-03-13 02:30:00"},
    )


@pytest.mark.parametrize("include_end", [False, True])
def test_in_year_boundaries(check, include_end):
    start = datetime(2016, 1, 1)
    end = datetime(2017, 1, 1)
    expected = {
        start - times.MICROSECOND: False,
        start: True,
        end: include_end,
        end + times.MICROSECOND: False,
    }
    check(times.in_year("value", 2016, include_end), "timestamp_ntz", expected)


def test_lookback_window_is_relative_to_today_by_default(check):
    now = datetime.now()
    expected = {now - timedelta(days=363): True, now - timedelta(days=368): False}
    check(times.in_lookback_window("value", 365), "timestamp_ntz", expected)


def test_time_bucket_rounds_down_before_epoch(check):
    expected = {
        times.EPOCH - times.MICROSECOND: -1,
        times.EPOCH: 0,
        times.EPOCH + times.HOUR: 1,
    }
    check(times.time_bucket("value", times.HOUR), "timestamp_ntz", expected)


def test_round_half_even(check):
    check(numbers.round_half_even("value"), "double", {2.5: 2, 3.5: 4, 2.51: 3})


def test_percent_is_null_for_zero_or_null_denominator(check):
    check(numbers.percent(F.lit(1), "value"), "bigint", {4: 25.0, 0: None, None: None})


@pytest.mark.parametrize("keep_null, null_passes", [(False, None), (True, True)])
def test_is_not_in_excludes_values_and_optionally_keeps_nulls(
    check, keep_null, null_passes
):
    check(
        text.is_not_in("value", ["A"], keep_null),
        "string",
        {"A": False, "a": True, None: null_passes},
    )


def test_contains_phrase_ignores_case_for_ascii_only(check):
    expected = {
        "a Stolen (car)": True,
        "ſTOLEN (CAR)": False,
        "STOLEN  (CAR)": False,
        "STOLEN CAR": False,
    }
    check(
        text.contains_phrase("value", "STOLEN (CAR)", ignore_case=True),
        "string",
        expected,
    )


def test_extract_numbered_street(check):
    expected = {
        "800 ELM ST": "800 ELM ST",
        "800 Block of ELM ST": "800 B",
        "ELM ST / 5TH ST": "",
        None: None,
    }
    check(places.extract_numbered_street("value"), "string", expected)


def test_extract_street_names(check):
    expected = {
        "400 Block of Elm  St ": ["ELM ST"],
        "88 3rd wy / OAK AV": ["3RD WY", "OAK AV"],
        "a/A/": ["A"],
        " ": [],
    }
    check(places.extract_street_names("value"), "string", expected)


def test_validate_documents_assigns_first_matching_verdict(frame):
    timestamp_field = '"timestamp": {"$date": "2017-03-04T05:06:00Z"}'
    expected = {
        f'{{"offence_id": "12", {timestamp_field}}}': "ok",
        f'{{"offence_id": 12, "tags": 1, "tags": 2, {timestamp_field}}}': "ok",
        f'{{"offence_id": 12, {timestamp_field}}} trailing': "not_an_object",
        f'{{"offence_id": 12.5, {timestamp_field}}}': "bad_id",
        '{"timestamp": "never"}': "bad_id",
        '{"offence_id": 12, "timestamp": "2017-02-30T05:06:00Z"}': "bad_time",
    }
    validated_df = validate_documents(
        frame("doc_id bigint, body string", enumerate(expected))
    )
    assert [row.verdict for row in validated_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )
