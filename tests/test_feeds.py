"""Tests for feed validation and decoding. The malformed payloads are synthetic."""

import json
from datetime import date, datetime

from quarterwatt.plans.feeds import jobs
from quarterwatt.plans.feeds.ingest import source_ingest_job
from quarterwatt.plans.feeds.queries import live_asset_ids
from quarterwatt.sources import forecast_feed, live_feed, regulator, trade_feed
from tests.builders import (
    NAN,
    NOON,
    at,
    make_forecast_payload,
    make_df,
    make_live_payload,
    messages,
    make_meter_record,
    make_trade,
    write_tables,
)
from tests.comparison import assert_rows, get_file_mtimes, collect_sorted_rows


def test_live_message_validation_assigns_first_matching_status(spark):
    cases = {
        " \t\r\n": (None, "empty", 0),
        '{"key": {"asset_id": "a"}, "values": [[1], [2]]}]}': (None, "malformed", 0),
        '{"key": {"asset_id": "a"}, "values": [[1], [NaN]]}': (None, "malformed", 0),
        '[{"key": {"asset_id": "a"}, "values": [[1], [2]]}]': (None, "malformed", 0),
        '{"key": {"asset_id": ""}, "values": []}': (None, "no_asset", 0),
        '{"key": {"asset_id": "a"}, "values": [[]]}': ("a", "too_few_arrays", 0),
        '{"key": {"asset_id": "a"}, "values": [[1], null]}': ("a", "empty_arrays", 0),
        '{"key": {"asset_id": "a"}, "values": [[1], [1, 2]]}': (
            "a",
            "length_mismatch",
            0,
        ),
        '{"key": {"entity_id": " e"}, "values": [[1, null], [1, 2], []]}': (
            " e",
            "ok",
            2,
        ),
    }
    validated_df = live_feed.check_live_messages(
        make_df(spark, "live_messages", messages(list(cases)))
    )
    expected = [
        (message_id, *result) for message_id, result in enumerate(cases.values())
    ]
    assert_rows(live_feed.build_live_message_report(validated_df), expected)


def test_decoding_drops_invalid_readings_and_preserves_array_positions(spark):
    readings = [(at(0), -1), (None, 5), (at(2), None), (at(3), 0), (at(3), 9e9)]
    messages_df = make_df(
        spark, "live_messages", messages([make_live_payload("a", readings)])
    )
    decoded_df = live_feed.decode_readings(
        live_feed.check_live_messages(messages_df)
    ).drop("received_at")
    assert_rows(decoded_df, [(0, 3, "a", at(3), 0.0), (0, 4, "a", at(3), 9e9)])


def test_live_asset_ids_are_extracted_from_objects_and_arrays_and_sorted(
    spark, tmp_path
):
    payloads = [
        '[{"key": {"asset_id": "b"}}, {"key": {"asset_id": null, "entity_id": "B"}}]',
        '{"key": {"asset_id": "a "}, "values": "unreadable"}',
        '{"key": {"asset_id": "cut"}',
    ]
    input_dir = write_tables(tmp_path, live_messages=messages(payloads))
    assert [row.asset_id for row in live_asset_ids(spark, input_dir).collect()] == [
        "B",
        "a ",
        "b",
    ]


def test_forecast_decoding_accepts_epoch_seconds_and_milliseconds(spark):
    points = [(at(15), 1.0), (at(20), 2.0), (at(30), None), (at(-15), -3.0)]
    payloads = [
        make_forecast_payload("a", NOON, points),
        make_forecast_payload("a", NOON, points, unit=1000),
        make_forecast_payload("a", at(1), points),
    ]
    messages_df = make_df(spark, "forecast_messages", messages(payloads))
    expected = [
        (message_id, index, "a", NOON, *points[index])
        for message_id in (0, 1)
        for index in (0, 3)
    ]
    assert_rows(
        forecast_feed.decode_points(forecast_feed.check_forecast_messages(messages_df)),
        expected,
    )


def test_trade_validation_assigns_first_matching_status(spark):
    cases = [
        (make_trade(1, side="SELL ", volume=None), "bad_side"),
        (make_trade(2, start=at(1), price=None), "bad_delivery"),
        (make_trade(3, minutes=30), "bad_delivery"),
        (make_trade(4, volume=float("inf")), "bad_volume"),
        (make_trade(5, volume=NAN), "bad_volume"),
        (make_trade(6, price=float("-inf")), "bad_price"),
        (make_trade(7, side="bUy", price=-5.0, start=at(15), minutes=60), "ok"),
    ]
    validated_df = trade_feed.check_trades(
        make_df(spark, "public_trades", [row for row, _ in cases])
    )
    assert_rows(
        validated_df.select("trade_id", "status"),
        [(row[0], status) for row, status in cases],
    )


def test_imbalance_series_prefers_final_price_and_handles_midnight_rollover(spark):
    def make_price_record(file_suffix: str, price: str) -> tuple:
        period = ("29.03.2025", "UTC", "23:45", "00:00")
        return (
            f"imbalance_price_{file_suffix}.csv",
            1,
            *period,
            "",
            "",
            "",
            price,
            "7",
        )

    rows = [
        make_price_record("final_20250401_000000", "-1203,48"),
        make_price_record("estimate_20250501_000000", "1,00"),
        make_price_record("final_20250601_000000", "N.A."),
    ]
    validated_df = regulator.check_imbalance_records(
        make_df(spark, "imbalance_prices", rows)
    )
    period = (datetime(2025, 3, 29, 23, 45), datetime(2025, 3, 30))
    assert_rows(
        regulator.imbalance_series(validated_df), [(*period, -1203.48, 7.0, "final")]
    )


def test_invalid_messages_are_quarantined_with_payload_and_reason(spark, tmp_path):
    message_rows = messages([make_live_payload("a", [(NOON, 1)]), "<html>"])
    jobs.live_message_validation(
        spark, write_tables(tmp_path, live_messages=message_rows), str(tmp_path)
    )
    (row,) = spark.read.parquet(
        f"{tmp_path}/live_validation/quarantine/live_messages"
    ).collect()
    assert (row.source, row.reason) == ("live_messages", "malformed")
    assert json.loads(row.record)["payload"] == "<html>"


def test_valid_trades_are_deduplicated_and_invalid_trades_quarantined(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        private_trades=[make_trade(1), make_trade(1), make_trade(2, volume=0.0)],
    )
    result = jobs.trade_validation(spark, input_dir, str(tmp_path))
    assert_rows(result, [("private", 1, 2, "ok"), ("private", 2, 1, "bad_volume")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/trade_validation/private_trades"),
        [make_trade(1)],
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/trade_validation/quarantine/private_trades"
    )
    assert_rows(quarantined_df.select("reason"), [("bad_volume",)])


def test_meter_upsert_handles_late_duplicate_and_invalid_files(spark, tmp_path):
    batches = [
        [make_meter_record("MP", "20250413", NOON, 7.0)],
        [
            make_meter_record("MP", "20250330", NOON, 5.0),
            make_meter_record("MP", "20250330", at(15), 6.0, 2),
        ],
        [
            make_meter_record("MP", "20250413", NOON, 7.0),
            make_meter_record("MP", "20250501", NOON, NAN),
        ],
    ]
    for batch_id, records in enumerate(batches):
        input_dir = write_tables(tmp_path / str(batch_id), final_production=records)
        meter_values = jobs.final_production_upsert(spark, input_dir, str(tmp_path))
    expected = [
        ("MP", NOON, 7.0, date(2025, 4, 13), 2),
        ("MP", at(15), 6.0, date(2025, 3, 30), 1),
    ]
    assert_rows(meter_values, expected)

    mtimes_before = get_file_mtimes(tmp_path / "meter_values/current")
    assert_rows(jobs.final_production_upsert(spark, input_dir, str(tmp_path)), expected)
    assert get_file_mtimes(tmp_path / "meter_values/current") == mtimes_before


def test_ingest_overwrites_only_requested_date_partitions(spark, tmp_path):
    days = [date(2025, 3, day) for day in (29, 30, 31)]
    first_batch = [make_trade(index, start=at(index * 24 * 60)) for index in range(3)]
    second_batch = [make_trade(7), make_trade(8), make_trade(9, start=at(48 * 60))]
    output_dir = str(tmp_path / "out")
    source_ingest_job(
        spark, write_tables(tmp_path / "first", public_trades=first_batch), output_dir
    )
    last_partition_dir = tmp_path / f"out/ingest/public_trades/delivery_date={days[2]}"
    mtimes_before = get_file_mtimes(last_partition_dir)

    input_dir = write_tables(tmp_path / "second", public_trades=second_batch)
    partition_counts = source_ingest_job(spark, input_dir, output_dir, dates=days[:2])

    assert collect_sorted_rows(
        partition_counts.select("delivery_date", "row_count")
    ) == [(days[0], 2), (days[2], 1)]
    assert get_file_mtimes(last_partition_dir) == mtimes_before
