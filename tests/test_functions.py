"""Tests for time, rounding and label functions against hand-calculated expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column

from quarterwatt.functions import labels, numbers, timegrid
from quarterwatt.functions.frames import rank_top_n, get_latest_per_key
from tests.builders import NAN, make_df
from tests.comparison import assert_rows


def evaluate(spark, expression: Column, data_type: str, values: list) -> list:
    df = make_df(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [value for _, value in sorted(df.select("place", expression).collect())]


def test_dst_transition_days_have_92_and_100_quarter_hours(spark):
    days = [date(2025, 3, 30), date(2025, 3, 9), date(2024, 10, 27)]
    assert evaluate(spark, timegrid.quarter_hours_in("x"), "date", days) == [
        92,
        96,
        100,
    ]


def test_day_grid_spans_local_calendar_day(spark):
    grids = evaluate(
        spark, timegrid.day_grid("x"), "date", [date(2025, 3, 9), date(2024, 10, 27)]
    )
    assert [(grid[0], grid[-1], len(set(grid))) for grid in grids] == [
        (datetime(2025, 3, 8, 23), datetime(2025, 3, 9, 22, 45), 96),
        (datetime(2024, 10, 26, 22), datetime(2024, 10, 27, 22, 45), 100),
    ]


def test_epoch_conversion_ignores_session_time_zone_dst(spark):
    times = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 1, 1),
    ]
    micros = [(time - datetime(1970, 1, 1)) // timegrid.MICROSECOND for time in times]
    assert evaluate(spark, timegrid.epoch_micros("x"), "timestamp_ntz", times) == micros
    timestamp_expr = timegrid.from_epoch("x", timegrid.MICROSECOND)
    assert evaluate(spark, timestamp_expr, "bigint", micros) == times


def test_local_hour_is_two_for_both_occurrences_of_repeated_dst_hour(spark):
    times = [datetime(2024, 10, 27, hour, 30) for hour in range(3)]
    assert evaluate(spark, timegrid.local_hour("x"), "timestamp_ntz", times) == [
        2,
        2,
        3,
    ]


def test_local_date_and_month_roll_over_before_utc_midnight(spark):
    midnight = datetime(2025, 3, 31, 22)
    times = [midnight - timegrid.MICROSECOND, midnight, datetime(1969, 5, 5)]
    days = [date(2025, 3, 31), date(2025, 4, 1), date(1969, 5, 5)]
    assert evaluate(spark, timegrid.local_date("x"), "timestamp_ntz", times) == days
    months = [day.replace(day=1) for day in days]
    assert evaluate(spark, timegrid.local_month("x"), "timestamp_ntz", times) == months


def test_timestamps_floor_to_quarter_hour_including_before_epoch(spark):
    times = [
        datetime(2025, 3, 9, 2, 29, 59, 999999),
        datetime(1969, 12, 31, 23, 59),
        None,
    ]
    expected = [datetime(2025, 3, 9, 2, 15), datetime(1969, 12, 31, 23, 45), None]
    assert evaluate(spark, timegrid.floor_time("x"), "timestamp_ntz", times) == expected


def test_quarter_hour_alignment_check_has_microsecond_precision(spark):
    times = [datetime(2025, 1, 1, 0, 45), datetime(2025, 1, 1, 0, 45, 0, 1)]
    assert evaluate(spark, timegrid.on_quarter_hour("x"), "timestamp_ntz", times) == [
        True,
        False,
    ]


def test_parse_time_requires_full_match_and_valid_timestamp(spark):
    parse_expr = timegrid.parse_time("x", r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    inputs = [
        "29.02.2024",
        "29.02.2025",
        "29.02.2024\n",
        " 29.02.2024",
        "2024-02-29",
        None,
    ]
    assert (
        evaluate(spark, parse_expr, "string", inputs)
        == [datetime(2024, 2, 29)] + [None] * 5
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [2.675, 0.125, 0.135, 0.125 + 5e-10, 0.125 + 5e-9, -2.665, -0.004, None]
    rounded = evaluate(spark, numbers.round_half_even("x", 2), "double", values)
    assert repr(rounded) == "[2.68, 0.12, 0.14, 0.12, 0.13, -2.66, 0.0, None]"


def test_nan_and_infinities_are_not_finite(spark):
    values = [0.0, NAN, float("-inf"), None]
    assert evaluate(spark, numbers.is_finite("x"), "double", values) == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("rows", "mean"),
    [
        ([(10, 1), (40, 2), (None, 7), (5, None)], 30.0),
        ([(10, 1), (20, -1)], None),
        ([], None),
    ],
)
def test_weighted_mean_skips_nulls_and_requires_nonzero_total_weight(spark, rows, mean):
    df = make_df(spark, "price double, volume double", rows)
    assert_rows(df.select(numbers.weighted_mean("price", "volume")), [(mean,)])


def test_technology_codes_are_case_sensitive_and_wind_takes_precedence(spark):
    codes = evaluate(
        spark, labels.technology_code("x"), "string", ["SOL-WND", "x-SOL", "wnd-1"]
    )
    assert codes == ["WND", "SOL", "UNKNOWN"]


def test_amounts_are_formatted_for_display(spark):
    formatted = evaluate(
        spark, labels.format_euros("x"), "double", [1234.5, -7.0, None]
    )
    assert formatted == ["€1,234.50", "€-7.00", None]


def test_get_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark, "id string, age int, a int, b int", [("x", 1, 1, 1), ("x", 2, None, 2)]
    )
    assert_rows(get_latest_per_key(df, ["id"], ["age"], ["a", "b"]), [("x", None, 2)])


def test_rank_top_n_sorts_strings_by_code_point(spark):
    df = make_df(spark, "name string", [("😀",), ("a",), ("￮",), ("B",)])
    assert_rows(rank_top_n(df, ["name"], 3, "n"), [(1, "B"), (2, "a"), (3, "￮")])
