"""Datasets shared across plans, derived from a single input directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.periods import ALL_DATES, Period
from quarterwatt.operators import (
    assets,
    contracts,
    estimates,
    forecasts,
    infeed,
    market,
    measurements,
)
from quarterwatt.operators.series import ASSET_QUARTER_KEY, align_series
from quarterwatt.plans import digests
from quarterwatt.sources import (
    forecast_feed,
    grid_operator,
    live_feed,
    regulator,
    trade_feed,
)
from quarterwatt.sources.tables import read_optional_table, read_table

# Maps each time series input table to the validator that adds its status column.
FEED_CHECKS = {
    "live_messages": live_feed.check_live_messages,
    "forecast_messages": forecast_feed.check_forecast_messages,
    "final_production": grid_operator.check_meter_records,
    "redispatch_flags": grid_operator.check_flag_records,
    "compensation_prices": grid_operator.check_compensation_records,
    "imbalance_prices": regulator.check_imbalance_records,
    "private_trades": trade_feed.check_trades,
    "public_trades": trade_feed.check_trades,
}


class Datasets:
    """Named DataFrames over the tables in ``input_dir``, built lazily on first access.

    Decoded time series are filtered to ``period``. Master data and validated feeds are unfiltered.
    """

    def __init__(self, spark: SparkSession, input_dir: str, period: Period = ALL_DATES):
        self.spark = spark
        self.input_dir = input_dir
        self.period = period

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.input_dir, name)

    def optional_table(self, name: str) -> DataFrame:
        """Read a raw input table, or return an empty DataFrame if it does not exist."""
        return read_optional_table(self.spark, self.input_dir, name)

    def checked(self, name: str) -> DataFrame:
        """Read a table listed in ``FEED_CHECKS`` and add a validation ``status`` column."""
        return FEED_CHECKS[name](self.table(name))

    @cached_property
    def live_messages(self) -> DataFrame:
        """All live messages with their validation status."""
        return self.checked("live_messages")

    @cached_property
    def live_asset_ids(self) -> DataFrame:
        """All asset IDs referenced in the live feed."""
        return live_feed.named_asset_ids(self.table("live_messages"))

    @cached_property
    def readings(self) -> DataFrame:
        """Individual readings decoded from the live feed."""
        readings = live_feed.decode_readings(self.live_messages).drop("received_at")
        return self.period.select(readings, "measured_at")

    @cached_property
    def live_digest(self) -> DataFrame:
        """Materialized live feed aggregates, for plans that need more than the mean power."""
        return digests.live_totals(self.live_messages, self.period)

    @cached_property
    def measured(self) -> DataFrame:
        """Mean measured power per asset and quarter-hour."""
        return measurements.compute_quarter_hour_means(self.readings)

    @cached_property
    def forecast_messages(self) -> DataFrame:
        """All forecast messages with their validation status."""
        return self.checked("forecast_messages")

    @cached_property
    def forecast_points(self) -> DataFrame:
        """Data points from all forecast versions."""
        return self.period.select(forecast_feed.decode_points(self.forecast_messages))

    @cached_property
    def latest_forecast(self) -> DataFrame:
        """The latest forecast per asset and quarter-hour."""
        return forecasts.latest_forecast(self.forecast_points)

    @cached_property
    def tradeable_forecast(self) -> DataFrame:
        """The latest forecast before gate closure per asset and quarter-hour."""
        return forecasts.latest_forecast(self.forecast_points, forecasts.GATE_CLOSURE)

    @cached_property
    def technical_records(self) -> DataFrame:
        """Records from all technical snapshots."""
        return assets.technical_records(self.table("technical_assets"))

    @cached_property
    def assets(self) -> DataFrame:
        """The latest technical record for each asset."""
        return assets.get_latest_records(self.technical_records)

    @cached_property
    def known_asset_ids(self) -> DataFrame:
        """Asset IDs present in any technical snapshot."""
        return assets.known_asset_ids(self.table("technical_assets"))

    @cached_property
    def asset_dimension(self) -> DataFrame:
        """The asset dimension, including display names and flat rates."""
        return assets.asset_dimension(
            self.assets, self.optional_table("price_overrides")
        )

    @cached_property
    def contract_records(self) -> DataFrame:
        """Records from all contract snapshots."""
        return contracts.contract_records(self.table("asset_contracts"))

    @cached_property
    def contracts(self) -> DataFrame:
        """Each contract's current terms."""
        return contracts.newest_records(self.contract_records)

    @cached_property
    def metering_points(self) -> DataFrame:
        """Each asset's metering point."""
        return contracts.get_asset_metering_points(self.table("asset_contracts"))

    @cached_property
    def meter_records(self) -> DataFrame:
        """All meter records with their validation status."""
        return self.checked("final_production")

    @cached_property
    def meter_values(self) -> DataFrame:
        """The authoritative meter value per metering point and quarter-hour."""
        return self.period.select(grid_operator.meter_values(self.meter_records))

    @cached_property
    def flag_records(self) -> DataFrame:
        """All redispatch flag records with their validation status."""
        return self.checked("redispatch_flags")

    @cached_property
    def flags(self) -> DataFrame:
        """The current redispatch flag per metering point and quarter-hour."""
        return self.period.select(grid_operator.flag_series(self.flag_records))

    @cached_property
    def compensation_records(self) -> DataFrame:
        """All compensation price records with their validation status."""
        return self.checked("compensation_prices")

    @cached_property
    def compensation_prices(self) -> DataFrame:
        """The current compensation price per quarter-hour."""
        return self.period.select(
            grid_operator.compensation_series(self.compensation_records)
        )

    @cached_property
    def imbalance_records(self) -> DataFrame:
        """All imbalance price records with their validation status."""
        return self.checked("imbalance_prices")

    @cached_property
    def imbalance_prices(self) -> DataFrame:
        """The best available imbalance prices per quarter-hour."""
        return self.period.select(regulator.imbalance_series(self.imbalance_records))

    @cached_property
    def events(self) -> DataFrame:
        """Raw redispatch events; empty if the table is missing."""
        return self.period.select(self.optional_table("redispatch_events"))

    @cached_property
    def listed_trades(self) -> DataFrame:
        """The firm's raw trades, if any, including invalid and duplicate records."""
        return self.period.select(self.optional_table("private_trades"))

    @cached_property
    def own_trades(self) -> DataFrame:
        """The firm's valid trades, deduplicated."""
        return trade_feed.deduplicate_valid_trades(
            self.period.select(self.table("private_trades"))
        )

    @cached_property
    def public_trades(self) -> DataFrame:
        """The exchange's valid trades, deduplicated."""
        return trade_feed.deduplicate_valid_trades(
            self.period.select(self.table("public_trades"))
        )

    @cached_property
    def market_prices(self) -> DataFrame:
        """The market's volume-weighted average price (VWAP) per quarter-hour."""
        return market.compute_vwap(
            market.compute_quarter_hour_totals(self.public_trades)
        )

    @cached_property
    def pnl(self) -> DataFrame:
        """The firm's trading P&L per quarter-hour."""
        return market.compute_pnl(market.compute_quarter_hour_totals(self.own_trades))

    @cached_property
    def asset_forecast(self) -> DataFrame:
        """The latest forecast for portfolio assets (known assets referenced in the live feed)."""
        return forecasts.filter_portfolio_assets(
            self.latest_forecast, self.live_asset_ids, self.known_asset_ids
        )

    @cached_property
    def infeed(self) -> DataFrame:
        """The greater of forecast and measured power, without the ``data_source`` column."""
        return infeed.compute_best_of_infeed(*self.forecast_and_measured).drop(
            "data_source"
        )

    @cached_property
    def forecast_and_measured(self) -> tuple[DataFrame, DataFrame]:
        """``asset_forecast`` and ``measured``, computed with a single scan of the live feed."""
        live_ids = digests.extract_asset_ids(self.live_digest)
        forecast = forecasts.filter_portfolio_assets(
            self.latest_forecast, live_ids, self.known_asset_ids
        )
        return forecast, measurements.compute_means_from_totals(self.live_digest)

    @cached_property
    def turned_off(self) -> DataFrame:
        """The redispatched quarter-hours by asset, with their forecast."""
        return estimates.get_redispatched_quarters(
            self.by_asset(self.flags), self.latest_forecast
        )

    @cached_property
    def estimates(self) -> DataFrame:
        """The best estimate of production per asset and quarter-hour."""
        return estimates.best_estimates(
            self.production_sources(self.meter_values, self.flags)
        )

    def by_asset(self, series: DataFrame) -> DataFrame:
        """Re-key a grid operator series from metering point to asset."""
        return estimates.by_asset(series, self.metering_points)

    def by_quarter(self, df: DataFrame) -> DataFrame:
        """Repartition by asset and quarter-hour to match ``latest_forecast`` and ``measured``."""
        return df.repartition(*ASSET_QUARTER_KEY)

    def production_sources(self, *grid_series: DataFrame) -> DataFrame:
        """Align forecasts, measurements and grid operator series by asset and quarter-hour.

        Forecasts and measurements are already partitioned by this key. Co-partitioning the grid
        series with them avoids shuffling them again.
        """
        return align_series(
            estimates.get_expected_power(self.latest_forecast),
            self.measured.drop("asset_type"),
            self.by_quarter(self.by_asset(union_by_name(*grid_series))),
        )
