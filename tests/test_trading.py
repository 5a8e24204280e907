"""Test trading metrics against hand-calculated or brute-force results."""

import re
from datetime import datetime, timedelta
from random import Random

import pytest

from quarterwatt.functions import frames
from quarterwatt.operators import market, slippage, trading
from quarterwatt.operators.slippage import trade_slippage
from quarterwatt.plans.trading import queries
from quarterwatt.sources.tables import table_path
from quarterwatt.sources.trade_feed import deduplicate_valid_trades
from quarterwatt.storage import paths
from tests.builders import (
    NAN,
    NOON,
    at,
    make_forecast_payload,
    make_df,
    messages,
    make_trade,
    write_tables,
)
from tests.comparison import assert_rows, collect_sorted_rows


def trades(spark, rows):
    return make_df(spark, "private_trades", rows)


def test_hourly_trade_is_equivalent_to_four_quarter_hour_trades(spark):
    hourly_trade = make_trade(1, "SELL", 10.0, 40.0, minutes=60)
    valid_df = deduplicate_valid_trades(
        trades(spark, [hourly_trade, hourly_trade, make_trade(2, "buy", 30.0, -20.0)])
    )
    totals_df = market.compute_quarter_hour_totals(valid_df)
    later_starts = [at(15), at(30), at(45)]
    pnl_rows = [(start, 100.0, 0.0, 100.0, 10.0, 1) for start in later_starts]
    assert_rows(
        market.compute_pnl(totals_df),
        [(NOON, 100.0, -150.0, 250.0, -20.0, 2), *pnl_rows],
    )
    vwap_rows = [(start, 40.0, 10.0, 1) for start in later_starts]
    assert_rows(market.compute_vwap(totals_df), [(NOON, -5.0, 40.0, 2), *vwap_rows])


def test_trade_with_unknown_side_counts_toward_volume_and_price_only(spark):
    rows = [
        make_trade(-1, "Sell", 2.0, 10.0),
        make_trade(9, "CROSS", 2.0, 30.0),
        make_trade(19, "BUY", 1.0, NAN),
    ]
    metrics_df = trading.group_metrics(trading.prepare_trades(trades(spark, rows)))
    assert_rows(metrics_df, [("A10", 20.0, 1.0, 3, 5.0, 20.0)])


@pytest.mark.parametrize(
    ("sold", "label"), [(5.0, "Long"), (1.0, "Short"), (3.0 + 1e-7, "Balanced")]
)
def test_portfolio_totals_split_by_side(spark, tmp_path, sold, label):
    rows = [
        make_trade(1, "sell", sold, 10.0),
        make_trade(2, "BUY", 3.0, 20.0),
        make_trade(3, None, 2.0, None),
    ]
    result_df = queries.portfolio_trading_metrics(
        spark, write_tables(tmp_path, private_trades=rows)
    )
    totals = (10 * sold - 60, 3, sold - 3, (10 * sold + 60) / (sold + 3))
    assert_rows(
        result_df, [(*totals, 1, 1, sold + 5, -60.0, 10 * sold, 3.0, sold, label)]
    )


def test_both_occurrences_of_repeated_dst_hour_map_to_hour_two(spark, tmp_path):
    starts = [datetime(2024, 10, 27, hour, 30) for hour in (0, 1, 2)]
    rows = [
        make_trade(trade_id, "Buy", start=start)
        for trade_id, start in enumerate(starts)
    ]
    rows += [make_trade(7, "SELL", None, None, starts[2])] * 2 + [
        make_trade(8, "SELL ", start=starts[0])
    ]
    result_df = queries.trades_by_hour_and_side(
        spark, write_tables(tmp_path, private_trades=rows)
    )
    assert_rows(result_df, [(2, 2, 0), (3, 1, 2)])


def test_valid_trades_are_deduplicated_and_split_into_quarter_hours(spark, tmp_path):
    hourly_trade = make_trade(1, "Sell", 8.0, -3.0, minutes=60)
    input_dir = write_tables(
        tmp_path,
        private_trades=[hourly_trade, hourly_trade],
        public_trades=[make_trade(2), make_trade(3, minutes=30)],
    )
    private_rows = [
        ("private", 1, at(m), at(m + 15), "sell", 8.0, -3.0, 2.0)
        for m in (0, 15, 30, 45)
    ]
    public_row = ("public", 2, NOON, at(15), "sell", 1.0, 10.0, 0.25)
    assert_rows(
        queries.trades_to_quarter_hours(spark, input_dir), [*private_rows, public_row]
    )


def test_index_windows_include_lower_bound_and_exclude_delivery_start(spark, tmp_path):
    trade_specs = [
        (-181, 1.0, 10.0),
        (-180, 1.0, 50.0),
        (-60, 3.0, 30.0),
        (0, 4.0, -5.0),
        (0, 1.0, 20.0),
    ]
    rows = [
        make_trade(trade_id, "BUY", volume, price, executed=at(minute))
        for trade_id, (minute, volume, price) in enumerate(trade_specs)
    ]
    rows.append(make_trade(9, price=7.0, minutes=60, executed=at(-61)))
    expected = [
        (NOON, at(15), 10.0, 50.0, -5.0, 20.0, 10.0, 15.0, 35.0, 30.0),
        (NOON, at(60), 7.0, 7.0, 7.0, 7.0, 1.0, 7.0, 7.0, None),
    ]
    input_dir = write_tables(tmp_path, public_trades=rows)
    assert_rows(queries.market_price_indices(spark, input_dir), expected)


def test_reconciliation_reports_first_mismatch_and_treats_nan_as_null(spark, tmp_path):
    private_rows = [make_trade(trade_id) for trade_id in (1, 1, 2, 3, 4)] + [
        make_trade(5, price=NAN)
    ]
    public_rows = [
        make_trade(2, volume=2.0, minutes=60),
        make_trade(3, volume=None, price=11.0),
        make_trade(4, price=11.0),
        make_trade(5, "BUY", price=None, executed=NOON),
        make_trade(6),
    ]
    expected = [
        (1, "not_published", 1.0, None, 10.0, None),
        (2, "delivery_differs", 1.0, 2.0, 10.0, 10.0),
        (3, "volume_differs", 1.0, None, 10.0, 11.0),
        (4, "price_differs", 1.0, 1.0, 10.0, 11.0),
    ]
    input_dir = write_tables(
        tmp_path, private_trades=private_rows, public_trades=public_rows
    )
    assert_rows(queries.trade_feed_reconciliation(spark, input_dir), expected)


def test_pnl_is_allocated_in_proportion_to_tradeable_forecasts(spark, tmp_path):
    payloads = [
        make_forecast_payload("a", at(-15), [(NOON, 3000), (at(120), 5)]),
        make_forecast_payload("b", at(-15), [(NOON, 1000), (at(15), 8)]),
        make_forecast_payload("idle", at(-15), [(NOON, 0), (at(30), -4)]),
        make_forecast_payload("too late", NOON, [(NOON, 9000)]),
    ]
    input_dir = write_tables(
        tmp_path,
        forecast_messages=messages(payloads),
        private_trades=[make_trade(1, "SELL", 4.0, 100.0, minutes=60)] * 2,
    )
    expected = [
        ("asset", "a", NOON.date(), 1, 0.75, 0.75, 75.0),
        ("asset", "b", NOON.date(), 2, 0.252, 1.25, 125.0),
        ("unallocated", "NONE", NOON.date(), 2, 0.0, 2.0, 200.0),
    ]
    assert_rows(queries.asset_trading_attribution(spark, input_dir), expected)


def test_groups_are_ranked_numerically_and_formatted_without_negative_zero(spark):
    rows = [
        make_trade(0, "BUY", 0.001, 1.0),
        make_trade(1, "SELL", 100.0, 100.0),
        make_trade(2, "SELL", 1.0, 9.005),
    ]
    metrics_df = trading.group_metrics(trading.prepare_trades(trades(spark, rows)))
    ranking_df = trading.rank_groups(metrics_df)
    expected = [
        ("A02", 1, True, False, "€10,000.00", "+100.00 MW", "€100.00/MWh"),
        ("A03", 2, False, False, "€9.00", "+1.00 MW", "€9.00/MWh"),
        ("A01", 3, False, True, "€0.00", "+0.00 MW", "€1.00/MWh"),
    ]
    assert_rows(ranking_df, expected)


@pytest.mark.parametrize(
    ("prices", "bins"),
    [
        (
            [0.1, 0.3, 0.4, NAN, float("inf")],
            [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 2)],
        ),
        ([-7.0, -7.0], [(1, -7.0, -7.0, 2)]),
        ([None], []),
    ],
)
def test_histogram_edges(spark, prices, bins):
    rows = [make_trade(trade_id, price=price) for trade_id, price in enumerate(prices)]
    assert_rows(trading.compute_price_histogram(trades(spark, rows), bins=3), bins)


@pytest.mark.parametrize("look_back", [timedelta(seconds=45), timedelta(minutes=30)])
def test_slippage_matches_brute_force_result(spark, look_back):
    rng = Random(5)

    def make_random_trade(trade_id: int) -> tuple:
        executed_at = at(-rng.randrange(400) / 4) - timedelta(
            microseconds=rng.randrange(2)
        )
        volume = rng.choice([1e-3, 1.0, 1e9])
        side = rng.choice(["BUY", "sell"])
        return make_trade(
            trade_id, side, volume, rng.uniform(-50, 200), executed=executed_at
        )

    public_rows = [make_random_trade(i) for i in range(300)]
    private_rows = [make_random_trade(i) for i in range(60)] + [
        make_trade(99, "BUY", executed=at(-500))
    ]
    expected = []
    for trade_id, executed_at, side, _, _, trade_volume, price in private_rows:
        window_rows = [
            row
            for row in public_rows
            if executed_at - look_back <= row[1] < executed_at
        ]
        window_volume = sum(row[5] for row in window_rows)
        benchmark = (
            sum(row[5] * row[6] for row in window_rows) / window_volume
            if window_rows
            else None
        )
        sold_mwh = trade_volume / 4 * (1 if side == "sell" else -1)
        gain = (price - benchmark) * sold_mwh if window_rows else None
        expected.append((trade_id, len(window_rows), benchmark, gain))

    feed_dfs = (
        deduplicate_valid_trades(trades(spark, rows))
        for rows in (private_rows, public_rows)
    )
    assert_rows(trade_slippage(*feed_dfs, look_back), expected)


def test_slippage_partition_count_scales_with_input_size(
    spark, sample_dir, monkeypatch, capsys
):
    expected = collect_sorted_rows(queries.trade_slippage(spark, sample_dir))
    session = spark.newSession()
    original_materialize = slippage.materialize
    session.conf.set("spark.sql.shuffle.partitions", "2")
    private_trades_bytes = paths.size_in_bytes(
        spark, table_path(sample_dir, "private_trades")
    )
    monkeypatch.setattr(frames, "FILE_BYTES_PER_TASK", private_trades_bytes // 3)
    monkeypatch.setattr(
        slippage,
        "materialize",
        lambda *args: args[0].explain() or original_materialize(*args),
    )

    assert_rows(queries.trade_slippage(session, sample_dir), expected)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(partition_counts) == 3 and min(map(int, partition_counts)) > 2


def test_slippage_requires_positive_look_back(spark):
    empty_df = deduplicate_valid_trades(trades(spark, []))
    with pytest.raises(ValueError, match="look_back"):
        trade_slippage(empty_df, empty_df, timedelta(0))
