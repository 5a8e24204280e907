"""Streaming results match batch results regardless of ordering, batching, restarts and retries."""

from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quarterwatt.plans.infeed.repair import late_measurement_repair
from quarterwatt.plans.sql_definitions import load_definition
from quarterwatt.streaming import trades
from quarterwatt.streaming.landing import STREAMS, open_stream
from tests.builders import (
    NOON,
    add_file,
    at,
    make_contract_record,
    make_flag_record,
    make_forecast_payload,
    make_live_payload,
    make_meter_record,
    make_trade,
    write_tables,
)
from tests.comparison import assert_rows, get_file_mtimes, run_sql
from tests.odd_portfolio import generate_edge_case_portfolio


@dataclass(frozen=True)
class BatchEquivalent:
    """Columns to select from a stream's result, and the batch query they must match."""

    columns: str
    sql: str


def load_batch_equivalent(columns: str, definition: str) -> BatchEquivalent:
    return BatchEquivalent(
        columns, f"SELECT {columns} FROM ({load_definition(definition)})"
    )


ON_TIME_READINGS_SQL = f"""
    SELECT asset_id, delivery_start, avg(kw), count(*)
    FROM ({load_definition("readings_by_lateness")})
    WHERE NOT late GROUP BY ALL HAVING count(*) >= 3"""
JOINED_FORECASTS_SQL = f"""
    SELECT * FROM ({load_definition("forecast_latest")})
    LEFT JOIN ({load_definition("forecast_tradeable")}) USING (asset_id, delivery_start)"""
DISTINCT_TRADES_SQL = """
    SELECT DISTINCT * EXCLUDE (volume, price),
        if(isnan(volume), NULL, volume), if(isnan(price), NULL, price)
    FROM public_trades"""

BATCH_EQUIVALENTS = {
    "measured": [BatchEquivalent("*", ON_TIME_READINGS_SQL)],
    "latest_forecast": [BatchEquivalent("*", JOINED_FORECASTS_SQL)],
    "best_estimates": [
        load_batch_equivalent(
            "asset_id, delivery_start, best_kw, data_source", "best_of_infeed_priority"
        )
    ],
    "trade_ledger": [BatchEquivalent("*", DISTINCT_TRADES_SQL)],
    "market_prices": [
        load_batch_equivalent(
            "delivery_start, vwap_eur_mwh, volume_mw, trades", "market_vwap"
        )
    ],
    "trading_monitor": [
        load_batch_equivalent(
            "delivery_start, own_vwap_eur_mwh, market_vwap_eur_mwh", "vwap_spread"
        ),
        load_batch_equivalent("sum(pnl_eur), sum(net_sold_mw)", "pnl_quarter_hour"),
    ],
}


def catch_up(spark, stream_name, base_dir, daily=True):
    """Process all available files in the ``in`` directory, one file per micro-batch."""
    job, sources = open_stream(
        spark, stream_name, str(base_dir / "in"), str(base_dir), 1, daily
    )
    return job.catch_up(*sources)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_failure_before_commit(
    spark, tmp_path, monkeypatch, odd_dir, name
):
    job_class = STREAMS[name]
    for table, rows in generate_edge_case_portfolio().items():
        for part in range(3):
            add_file(tmp_path / "in", table, rows[part::3])
    original_apply_batch = job_class.apply_batch

    def fail_before_commit(job, batch_df, batch_id):
        original_apply_batch(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(job_class, "apply_batch", fail_before_commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            catch_up(spark, name, tmp_path)
    result_df = catch_up(spark, name, tmp_path)

    for expected in BATCH_EQUIVALENTS[name]:
        actual_df = result_df.selectExpr(*expected.columns.split(", "))
        assert_rows(actual_df, run_sql(expected.sql, odd_dir))


def test_running_stream_updates_best_estimate_by_source_priority(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", asset_contracts=[make_contract_record("C")]
    )
    forecast = make_forecast_payload("WND-1", NOON, [(NOON, 9)])
    two_readings = make_live_payload("WND-1", [(NOON, 1), (at(1), 3)])
    steps = [
        ("forecast_messages", (1, NOON, forecast), 9, "forecast"),
        (
            "redispatch_flags",
            make_flag_record("MP-1", "20250330_0800", NOON, 1),
            0,
            "redispatch",
        ),
        (
            "redispatch_flags",
            make_flag_record("MP-1", "20250330_0900", NOON, 0),
            9,
            "forecast",
        ),
        ("live_messages", (1, NOON, two_readings), 9, "forecast"),
        ("live_messages", (2, NOON, two_readings), 2, "measured"),
        (
            "final_production",
            make_meter_record("MP-1", "20250330", NOON, -1.0),
            -1,
            "final",
        ),
        ("live_messages", (3, NOON, two_readings), -1, "final"),
    ]
    job, sources = open_stream(spark, "best_estimates", input_dir, str(tmp_path))
    query = job.start(*sources, every=timedelta(milliseconds=50))
    try:
        for table, row, expected_kw, expected_source in steps:
            add_file(input_dir, table, [row])
            query.processAllAvailable()
            assert_rows(job.result(), [("WND-1", NOON, expected_kw, expected_source)])
    finally:
        query.stop()


def test_late_readings_are_deferred_and_repair_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_message(
        message_id: int,
        event_minute: float,
        received_minute: float,
        kw: float,
        count: int,
    ) -> tuple:
        return (
            message_id,
            at(received_minute),
            make_live_payload("a", [(at(event_minute), kw)] * count),
        )

    next_day = 24 * 60
    on_time_messages = [
        make_message(1, 0, 45, 1, 3),
        make_message(2, 15, 20, 5, 2),
        make_message(3, next_day, next_day, 7, 3),
    ]
    late_messages = [make_message(4, 0, 45.01, 5, 1), make_message(5, 15, 999, 8, 1)]
    add_file(tmp_path / "in", "live_messages", on_time_messages)
    add_file(tmp_path / "in", "live_messages", late_messages)
    unaffected_row = ("a", at(next_day), 7.0, 3)
    assert_rows(
        catch_up(spark, "measured", tmp_path), [("a", NOON, 1.0, 3), unaffected_row]
    )
    unaffected_partition = tmp_path / "measured/means/current/delivery_date=2025-03-30"
    mtimes_before = get_file_mtimes(unaffected_partition)

    mtimes_per_run = []
    for _ in range(2):
        repairs_df = late_measurement_repair(spark, str(tmp_path / "in"), str(tmp_path))
        expected = [
            ("a", NOON, 1, 1.0, 2.0, "updated"),
            ("a", at(15), 1, None, 6.0, "inserted"),
        ]
        assert_rows(repairs_df, expected)
        mtimes_per_run.append(get_file_mtimes(tmp_path / "measured"))
    assert mtimes_per_run[0] == mtimes_per_run[1]

    repaired_rows = [("a", NOON, 2.0, 4), ("a", at(15), 6.0, 3), unaffected_row]
    assert_rows(catch_up(spark, "measured", tmp_path), repaired_rows)
    assert mtimes_before and get_file_mtimes(unaffected_partition) == mtimes_before


def test_stream_started_after_repair_counts_each_reading_once(spark, tmp_path):
    starts = [NOON, at(24 * 60)]
    for message_id, start in enumerate(starts):
        message = (message_id, start, make_live_payload("a", [(start, 3)] * 2))
        add_file(tmp_path / "in", "live_messages", [message])
    late_measurement_repair(spark, str(tmp_path / "in"), str(tmp_path))

    add_file(
        tmp_path / "in",
        "live_messages",
        [(9, NOON, make_live_payload("a", [(NOON, 6)]))],
    )
    assert_rows(
        catch_up(spark, "measured", tmp_path, daily=False), [("a", NOON, 4.0, 3)]
    )


def test_ledger_compacts_closed_partition_and_still_deduplicates_trades(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trades, "COMPACT_ABOVE_FILES", 1)
    unique_trades = [make_trade(1), make_trade(2), make_trade(3, executed=at(60))]
    for row in [*unique_trades, unique_trades[0]]:
        add_file(tmp_path / "in", "public_trades", [row])
        result_df = catch_up(spark, "trade_ledger", tmp_path, daily=False)
    assert_rows(result_df, unique_trades)
    assert (
        len(
            get_file_mtimes(
                tmp_path / "trade_ledger/trades/current/execution_hour=2025-03-29T11"
            )
        )
        == 1
    )


def test_hourly_partition_update_preserves_other_hours_of_same_day(spark, tmp_path):
    def process_message(message_id: int, minutes: int):
        message = (
            message_id,
            at(minutes),
            make_live_payload("a", [(at(minutes), 4)] * 3),
        )
        add_file(tmp_path / "in", "live_messages", [message])
        return catch_up(spark, "measured", tmp_path, daily=False)

    process_message(1, 0)
    noon_partition = tmp_path / "measured/means/current/delivery_hour=2025-03-29T12"
    mtimes_before = get_file_mtimes(noon_partition)
    process_message(2, 60)
    assert_rows(process_message(3, 61), [("a", NOON, 4.0, 3), ("a", at(60), 4.0, 6)])
    assert mtimes_before and get_file_mtimes(noon_partition) == mtimes_before


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_replayed_trades_are_deduplicated_regardless_of_batch_size(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(trades, "BROADCAST_LIMIT_TRADES", broadcast_limit)
    old_trade = make_trade(1, executed=at(-(10**6)))
    new_trade = make_trade(2, side=None)
    for batch in ([old_trade, old_trade], [new_trade, old_trade]):
        add_file(tmp_path / "in", "public_trades", batch)
    assert_rows(catch_up(spark, "trade_ledger", tmp_path), [old_trade, new_trade])


def test_single_file_table_is_read_once(spark, tmp_path):
    add_file(tmp_path / "staged", "public_trades", [make_trade(1)])
    (part_file,) = (tmp_path / "staged/public_trades.parquet").iterdir()
    (tmp_path / "in").mkdir()
    (tmp_path / "in/public_trades.parquet").write_bytes(part_file.read_bytes())
    for _ in range(2):
        assert_rows(
            catch_up(spark, "market_prices", tmp_path), [(NOON, 10.0, 1.0, 1, at(-60))]
        )
