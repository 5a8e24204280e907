"""Analytical queries over the firm's trades and market data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.frames import rank_top_n
from quarterwatt.operators import attribution, market, slippage, trading
from quarterwatt.plans.datasets import Datasets
from quarterwatt.sources import trade_feed
from quarterwatt.sources.tables import read_table
from quarterwatt.storage.workspace import broadcast_if_small, materialize

PREVIEW_ROWS = 20


def trades_prepared(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all own trade rows with signed revenue, signed volume and a reporting group."""
    return trading.prepare_trades(read_table(spark, input_dir, "private_trades"))


def trades_preview(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``rows`` prepared trades by trade ID."""
    return rank_top_n(trades_prepared(spark, input_dir), ["trade_id"], rows, "row_no")


def portfolio_trading_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's trading totals by side and its net position."""
    return trading.portfolio_metrics(trades_prepared(spark, input_dir))


def trades_by_hour_and_side(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count own buys and sells by local delivery hour."""
    return trading.count_trades_by_hour_and_side(trades_prepared(spark, input_dir))


def trade_price_histogram(
    spark: SparkSession, input_dir: str, bins: int = trading.NUM_PRICE_BINS
) -> DataFrame:
    """Return a histogram of own trade prices with equal-width bins."""
    return trading.compute_price_histogram(
        read_table(spark, input_dir, "private_trades"), bins
    )


def trading_group_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank reporting groups by revenue, flagging the top performer and the most active."""
    return trading.rank_groups(trading.group_metrics(trades_prepared(spark, input_dir)))


def mean_trade_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unweighted mean price of own trades per delivery start."""
    return trading.compute_mean_price_by_start(
        read_table(spark, input_dir, "private_trades")
    )


def trades_to_quarter_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split all valid own and public trades into quarter-hour deliveries."""
    return market.compute_quarter_hour_deliveries(
        _union_valid_trades(Datasets(spark, input_dir))
    )


def pnl_quarter_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the trading P&L per delivery quarter-hour."""
    return Datasets(spark, input_dir).pnl


def market_vwap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the market's volume-weighted average price (VWAP) per delivery quarter-hour."""
    return Datasets(spark, input_dir).market_prices


def vwap_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the spread between own and market VWAP per quarter-hour."""
    trades = _union_valid_trades(Datasets(spark, input_dir))
    return market.own_against_market(market.compute_desk_contributions(trades)).select(
        "delivery_start",
        "own_vwap_eur_mwh",
        "own_volume_mw",
        "market_vwap_eur_mwh",
        "market_volume_mw",
        "spread_eur_mwh",
    )


def market_price_indices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return OHLC prices and averages over the final trading hours for each traded product."""
    return market.compute_price_indices(Datasets(spark, input_dir).public_trades)


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate market price quantiles per delivery quarter-hour."""
    return market.compute_price_quantiles(Datasets(spark, input_dir).public_trades)


def trade_slippage(
    spark: SparkSession, input_dir: str, look_back: timedelta = slippage.LOOK_BACK
) -> DataFrame:
    """Compare each own trade with its product's market price just before execution."""
    datasets = Datasets(spark, input_dir)
    return slippage.trade_slippage(
        datasets.own_trades, datasets.public_trades, look_back
    )


def open_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the power unsold or oversold relative to the forecast at gate closure."""
    datasets = Datasets(spark, input_dir)
    return market.open_position(datasets.tradeable_forecast, datasets.pnl)


def asset_trading_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate P&L and net sales per physical asset and day, pro rata to the tradeable forecast."""
    datasets = Datasets(spark, input_dir)
    asset_weights = materialize(
        attribution.sharers(datasets.tradeable_forecast), "sharers"
    )
    traded_quarters = broadcast_if_small(
        attribution.traded_quarters(datasets.pnl, asset_weights), "traded-quarters"
    )
    return attribution.allocate_daily_shares(traded_quarters, asset_weights)


def trade_feed_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return own trades that are missing or mismatched in the public feed."""
    return market.reconcile_trade_feeds(
        trade_feed.without_nan(read_table(spark, input_dir, "private_trades")),
        trade_feed.without_nan(read_table(spark, input_dir, "public_trades")),
    )


def _union_valid_trades(datasets: Datasets) -> DataFrame:
    return trade_feed.union_feeds(datasets.own_trades, datasets.public_trades)
