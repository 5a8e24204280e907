"""Queries on asset and portfolio performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.operators import estimates, market, performance, trading
from quarterwatt.operators.report_text import render_report_lines
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import RUN_DATE
from quarterwatt.storage.workspace import broadcast_if_small, materialize


def build_report_rows(data: Datasets, infeed: DataFrame) -> DataFrame:
    """Build performance rows from a best-of-infeed series at the report's single market price."""
    priced_df = performance.with_opening_price(infeed, _compute_traded_prices(data))
    return performance.performance_rows(priced_df, data.asset_dimension)


def performance_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return energy, revenue and flat-rate imbalance cost per asset and quarter-hour."""
    data = Datasets(spark, input_dir)
    return build_report_rows(data, data.infeed)


def portfolio_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's production, financial metrics, accuracy and capacity factor."""
    return performance.portfolio_performance(
        _materialize_asset_totals(spark, input_dir)
    )


def hourly_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return forecast production, actual production and prices by local hour of day."""
    data = Datasets(spark, input_dir)
    return performance.hourly_performance(
        build_report_rows(data, data.infeed), _compute_traded_prices(data)
    )


def production_by_asset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the energy produced by each asset, labelled with its display name."""
    return performance.production_by_asset(performance_rows(spark, input_dir))


def capacity_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's installed capacity and production by technology."""
    totals = performance.asset_totals(performance_rows(spark, input_dir))
    return performance.capacity_mix(performance.asset_performance(totals))


def performance_report_text(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Render the performance report as ordered lines of text."""
    return render_report_lines(_materialize_asset_totals(spark, input_dir), run_date)


def asset_performance_at_interval_prices(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Return per-asset metrics with each quarter-hour valued at its own traded price.

    The price is the VWAP of the firm's valid trades for delivery in that quarter-hour.
    ``default_priced_mwh`` is the energy in quarter-hours with no VWAP, valued at the default price.
    """
    data = Datasets(spark, input_dir)
    prices = market.compute_vwap(market.compute_quarter_hour_totals(data.own_trades))
    priced_df = performance.with_interval_prices(
        data.infeed, broadcast_if_small(prices, "own-prices")
    )
    default_priced_col = "default_priced_mwh"
    report_df = performance.performance_rows(
        priced_df, data.asset_dimension, default_priced_col
    )
    return performance.asset_performance(
        performance.asset_totals(report_df, default_priced_col), default_priced_col
    )


def asset_market_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the market value of each asset's production, compared with the average price."""
    data = Datasets(spark, input_dir)
    prices = broadcast_if_small(data.market_prices, "market-prices")
    return estimates.compute_market_value(data.estimates, prices)


def _compute_traded_prices(data: Datasets) -> DataFrame:
    return trading.compute_mean_price_by_start(data.listed_trades)


def _materialize_asset_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        performance.asset_totals(performance_rows(spark, input_dir)), "asset-totals"
    )
