"""Tests for forecasts, measurements and estimates against hand-calculated results."""

from datetime import date, timedelta

import pytest

from quarterwatt.operators import estimates, forecasts, infeed, measurements
from quarterwatt.operators.series import get_top_asset_curves
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.infeed.jobs import best_of_infeed_priority, infeed_restatement
from tests.builders import (
    NOON,
    at,
    make_contract_record,
    make_df,
    make_meter_record,
    write_tables,
)
from tests.comparison import assert_rows, get_file_mtimes

POINT_SCHEMA = """message_id bigint, point_no int, asset_id string, version timestamp_ntz,
    delivery_start timestamp_ntz, value_kw double"""
READING_SCHEMA = "asset_id string, measured_at timestamp_ntz, kw double"
KEY_SCHEMA = "asset_id string, delivery_start timestamp_ntz"


def readings(spark, *minutes_and_kw):
    return make_df(
        spark,
        READING_SCHEMA,
        [("WND-1", at(minutes), kw) for minutes, kw in minutes_and_kw],
    )


def test_selects_latest_forecast_version_with_inclusive_gate_closure(spark):
    rows = [(9, -30, 1.0), (1, -15, 2.0), (2, -15, 3.0), (3, 0, 4.0), (4, 15, 5.0)]
    points = make_df(
        spark,
        POINT_SCHEMA,
        [(n, 0, "a", at(minutes), NOON, kw) for n, minutes, kw in rows],
    )
    assert_rows(forecasts.latest_forecast(points), [("a", NOON, NOON, 4.0)])
    tradeable = forecasts.latest_forecast(points, forecasts.GATE_CLOSURE)
    assert_rows(tradeable, [("a", NOON, at(-15), 3.0)])
    revisions = forecasts.compute_revisions(forecasts.deduplicate_versions(points))
    assert_rows(revisions, [("a", NOON, 3, 1.0, 4.0, 3.0, 2.0)])


def test_quarter_hour_mean_requires_three_readings_and_excludes_interval_end(spark):
    readings_df = readings(spark, (0, 1), (0, 1), (14.99, 4), (15, 9), (16, 9))
    assert_rows(
        measurements.compute_quarter_hour_means(readings_df),
        [("WND-1", "WND", NOON, 2.0)],
    )


def test_readings_are_forward_filled_up_to_max_hold(spark):
    readings_df = readings(spark, (-5, 10), (-5, 30), (5, 80), (60, 7))
    expected = [
        (-15, 20.0, 300.0),
        (0, 60.0, 900.0),
        (15, 80.0, 300.0),
        (60, 7.0, 900.0),
    ]
    expected_rows = [
        ("WND-1", at(minutes), kw, seconds) for minutes, kw, seconds in expected
    ]
    assert_rows(measurements.compute_time_weighted_means(readings_df), expected_rows)


@pytest.mark.parametrize("hold_minutes", [1, 40, 500])
def test_time_weighted_means_match_per_minute_reference(spark, hold_minutes):
    kw_by_minute = {minute * minute % 997: float(minute) for minute in range(40)}
    kw_by_interval: dict[int, list[float]] = {}
    for minute in range(1600):
        last_reading_minute = max(time for time in kw_by_minute if time <= minute)
        if minute - last_reading_minute < hold_minutes:
            kw_by_interval.setdefault(minute // 15 * 15, []).append(
                kw_by_minute[last_reading_minute]
            )
    expected = [
        ("WND-1", at(start), sum(kw) / len(kw), 60.0 * len(kw))
        for start, kw in kw_by_interval.items()
    ]
    max_hold = timedelta(minutes=hold_minutes)
    assert_rows(
        measurements.compute_time_weighted_means(
            readings(spark, *kw_by_minute.items()), max_hold
        ),
        expected,
    )


def test_gap_equal_to_threshold_is_not_an_outage(spark):
    readings_df = readings(spark, (0, 1), (30, 1), (60.5, 1), (60.5, 2), (5000.5, 1))
    expected = [
        ("WND-1", at(30), at(60.5), 1830.0),
        ("WND-1", at(60.5), at(5000.5), 296400.0),
    ]
    assert_rows(measurements.detect_outages(readings_df), expected)


def test_best_of_infeed_selects_maximum_and_prefers_forecast_on_ties(spark):
    forecast = make_df(
        spark, f"{KEY_SCHEMA}, value_kw double", [("a", NOON, 5), ("a", at(15), -2)]
    )
    measured = make_df(
        spark, f"{KEY_SCHEMA}, measured_kw double", [("a", NOON, 5), ("SOL", NOON, 3)]
    )
    expected = [
        ("a", "UNKNOWN", NOON, 5.0, 5.0, 5.0, "forecast"),
        ("a", "UNKNOWN", at(15), 0.0, 0.0, 0.0, "forecast"),
        ("SOL", "SOL", NOON, 0.0, 3.0, 3.0, "measured"),
    ]
    assert_rows(infeed.compute_best_of_infeed(forecast, measured), expected)


def test_means_equal_to_six_decimals_are_ranked_by_asset_id(spark):
    rows = [("b", NOON, 1.00000004), ("a", NOON, 1.0), ("c", NOON, 2.0)]
    top_assets = get_top_asset_curves(
        make_df(spark, f"{KEY_SCHEMA}, kw double", rows), "kw", k=2
    )
    assert_rows(top_assets.select("asset_rank", "asset_id"), [(1, "c"), (2, "a")])


def test_best_estimates_follow_source_priority_and_treat_zero_as_present(spark):
    cases = [
        ((-1, 5, 9, True), (-1.0, "final")),
        ((None, 0, 9, True), (0.0, "measured")),
        ((None, None, 9, True), (0.0, "redispatch")),
        ((None, None, 9, None), (9.0, "forecast")),
    ]
    schema = f"{KEY_SCHEMA}, final_kw double, measured_kw double, forecast_kw double, redispatched boolean"
    withdrawn_flag = ("a", NOON, None, None, None, False)
    sources = make_df(
        spark, schema, [("a", NOON, *inputs) for inputs, _ in cases] + [withdrawn_flag]
    )
    result = estimates.best_estimates(sources).select("best_kw", "data_source")
    assert_rows(result, [expected for _, expected in cases])


def test_reports_unassigned_metering_points(spark, tmp_path):
    records = [
        make_meter_record(point, "20250330", NOON, 1.0)
        for point in ("MP-1", "MP-stray")
    ]
    contracts = [make_contract_record("C")]
    data_dir = write_tables(
        tmp_path, final_production=records, asset_contracts=contracts
    )
    assert best_of_infeed_priority(spark, data_dir, str(tmp_path)).count() == 1
    unassigned = spark.read.csv(
        f"{tmp_path}/estimates/unassigned_metering_points", header=True
    )
    assert_rows(
        unassigned.select("metering_point_id", "ignored_values"), [("MP-stray", "1")]
    )


def test_restatement_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path
):
    next_day = at(24 * 60)
    initial_records = [
        make_meter_record("MP-1", "20250331", start, 5.0, line_no)
        for line_no, start in enumerate([NOON, next_day])
    ]
    late_records = [
        make_meter_record("MP-1", "20250410", start, kw, line_no)
        for line_no, (start, kw) in enumerate(
            [(NOON, 6.0), (at(15), 7.0), (next_day, 5.0)]
        )
    ]
    contracts = [make_contract_record("C")]
    before_dir = write_tables(
        tmp_path / "before", final_production=initial_records, asset_contracts=contracts
    )
    all_records = initial_records + late_records
    after_dir = write_tables(
        tmp_path / "after", final_production=all_records, asset_contracts=contracts
    )
    table_path = tmp_path / "estimates/best_estimates"
    best_of_infeed_priority(spark, before_dir, str(tmp_path))
    unchanged_mtimes = get_file_mtimes(table_path / "delivery_date=2025-03-30")

    changes = infeed_restatement(spark, after_dir, str(tmp_path))

    day = date(2025, 3, 29)
    expected = [
        ("WND-1", NOON, day, 5.0, "final", 6.0),
        ("WND-1", at(15), day, None, None, 7.0),
    ]
    assert_rows(changes, expected)
    stored = spark.read.parquet(str(table_path)).drop("delivery_date")
    assert_rows(stored, Datasets(spark, after_dir).estimates)
    assert get_file_mtimes(table_path / "delivery_date=2025-03-30") == unchanged_mtimes
    restated_mtimes = get_file_mtimes(table_path)
    assert infeed_restatement(spark, after_dir, str(tmp_path)).isEmpty()
    assert get_file_mtimes(table_path) == restated_mtimes
