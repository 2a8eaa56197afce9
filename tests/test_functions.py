"""Test timestamp conversion, expiry dates, numeric parsing and rounding."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from barflow import market
from barflow.functions import clocks, expiries, numbers
from barflow.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tests.builders import clock, make_df, seconds


def evaluate_expression(spark, data_type, inputs, expression):
    """Load the inputs into column ``x`` and return the expression's result for each row."""
    df = make_df(spark, build_schema(x=data_type), [{"x": value} for value in inputs])
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def test_market_clock_ignores_session_timezone_dst_gap(spark):
    timestamps = [
        "2024-03-10 02:30",
        "2024-11-03 01:30",
        "1970-01-01",
        "2099-12-31 23:59:59",
    ]
    times = [seconds(ts) for ts in timestamps]
    assert evaluate_expression(spark, LONG, times, clocks.market_clock("x")) == list(
        map(clock, timestamps)
    )
    assert (
        evaluate_expression(
            spark, LONG, times, clocks.to_epoch_seconds(clocks.market_clock("x"))
        )
        == times
    )


def test_audit_clock_repeats_an_hour_when_daylight_saving_ends(spark):
    local_times = evaluate_expression(
        spark, LONG, [1550367000, 1550370600], clocks.audit_clock("x")
    )
    assert local_times == [clock("2019-02-16 23:30")] * 2


@pytest.mark.parametrize(
    "reading", [clocks.market_clock, clocks.audit_clock, clocks.market_date]
)
def test_out_of_range_timestamps_convert_to_null(spark, reading):
    assert (
        evaluate_expression(spark, LONG, [1760950800000, 2**63 - 1, None], reading("x"))
        == [None] * 3
    )


def test_window_bounds_are_inclusive_at_second_precision(spark):
    times_of_day = ["08:59:59", "09:00:00", "18:25:00", "18:25:01", "23:59:59"]
    times = [seconds(f"2024-03-04 {time}") for time in times_of_day]
    in_session = evaluate_expression(
        spark, LONG, times, clocks.in_window("x", market.OFFICIAL_SESSION)
    )
    deadline_reached = evaluate_expression(
        spark, LONG, times, clocks.in_window("x", market.FLAT_DEADLINE)
    )
    assert in_session == [False, True, True, False, False]
    assert deadline_reached == [False, False, True, True, True]


def test_format_time_of_day_returns_empty_string_for_none():
    assert [
        market.format_time_of_day(time) for time in (market.time_of_day(9, 5), None)
    ] == ["09:05", ""]


def test_unknown_timeframe_duration_is_null_or_raises_when_required(spark):
    assert evaluate_expression(
        spark, STRING, ["H4", "m5"], clocks.timeframe_minutes("x")
    ) == [240, None]
    with pytest.raises(SparkRuntimeException, match="unknown timeframe: M1"):
        spark.range(1).select(clocks.require_timeframe_minutes(lit("M1"))).collect()


@pytest.mark.parametrize(
    ("years", "start"), [(1, "2023-02-28 12:00"), (4, "2020-02-29 12:00")]
)
def test_lookback_range_handles_leap_day(years, start):
    as_of = "2024-02-29 12:00"
    assert clocks.lookback_range(clock(as_of), years) == (
        seconds(start),
        seconds(as_of),
    )


def test_expiry_is_wednesday_nearest_15th_of_even_months(spark):
    all_days = [date(2019, 12, 1) + timedelta(n) for n in range(2600)]
    wednesdays = [day for day in all_days if day.weekday() == 2]
    expected = [
        min(wednesdays, key=lambda wednesday: abs(wednesday - day))
        for day in all_days
        if day.day == 15 and day.month % 2 == 0
    ]
    days = all_days[31:-31]
    assert evaluate_expression(spark, DATE, days, expiries.is_expiry("x")) == [
        d in expected for d in days
    ]
    latest = [max(expiry for expiry in expected if expiry <= day) for day in days]
    assert (
        evaluate_expression(spark, DATE, days, expiries.latest_expiry_date("x"))
        == latest
    )


def test_parses_strings_to_numbers_or_null(spark):
    # Synthetic inputs, most deliberately malformed: text -> (expected double, expected long).
    cases = {
        " 5 ": (5.0, 5),
        "+5": (5.0, 5),
        "5e0": (5.0, 5),
        "1654160400.0": (1654160400.0, 1654160400),
        "-7.9": (-7.9, -7),
        "-.5": (-0.5, 0),
        "1.25E2": (125.0, 125),
        "9007199254740993.0": (9007199254740992.0, 9007199254740993),
        "9223372036854775807": (2.0**63, 2**63 - 1),
        "9223372036854775808": (2.0**63, None),
        "1e30": (1e30, None),
        **dict.fromkeys(
            ["1e999", "abc", "NaN", "1d", "", "inf", "5\t", "٣", None], (None, None)
        ),
    }
    doubles = evaluate_expression(
        spark, STRING, cases, numbers.to_double(numbers.numeric_string_or_null("x"))
    )
    longs = evaluate_expression(
        spark, STRING, cases, numbers.to_long(numbers.numeric_string_or_null("x"))
    )
    assert dict(zip(cases, zip(doubles, longs))) == cases


def test_rounding_matches_python_on_near_ties(spark):
    ties = [k / 16000 * 100 for k in range(16001)] + [
        0.00005,
        -0.00005,
        0.00015,
        1234567.89015,
    ]
    rounded = evaluate_expression(spark, DOUBLE, ties, numbers.round_metric(col("x")))
    assert rounded == [round(value, 4) for value in ties]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e11, 1e11), min_size=50, max_size=200))
def test_rounding_matches_python_on_arbitrary_floats(spark, inputs):
    rounded = evaluate_expression(spark, DOUBLE, inputs, numbers.round_metric(col("x")))
    assert rounded == [round(value, 4) for value in inputs]


def test_percent_returns_zero_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, LONG, [997, 0], numbers.percent(lit(230), col("x"))
    ) == [23.0692, 0]
