"""Best production estimate by source priority: meter value, then measurement, then forecast.

For an asset curtailed by the grid operator, 0 replaces the forecast. This series is the basis of
contract invoices and imbalance costs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import differs, first_matching_label, is_true
from quarterwatt.functions.numbers import (
    EPSILON,
    clamp_non_negative,
    quarter_hour_mwh,
    safe_divide,
    total,
)
from quarterwatt.functions.timegrid import (
    QUARTER_HOUR,
    delivery_date,
    local_month,
    period_number,
)
from quarterwatt.operators.series import ASSET_QUARTER_KEY, join_series

ESTIMATE_SCHEMA = """
    asset_id string, delivery_start timestamp_ntz, final_kw double, measured_kw double,
    forecast_kw double, redispatched boolean, best_kw double, data_source string"""


def by_asset(series: DataFrame, metering_points: DataFrame) -> DataFrame:
    """Re-key a grid operator series from metering point to asset."""
    return series.join(metering_points, "metering_point_id").drop("metering_point_id")


def unassigned_metering_points(
    series: DataFrame, metering_points: DataFrame
) -> DataFrame:
    """Return metering points with no matching asset and the number of values dropped for each."""
    return (
        series.groupBy("metering_point_id")
        .agg(
            F.count("*").alias("ignored_values"),
            F.min("delivery_start").alias("first_time"),
            F.max("delivery_start").alias("last_time"),
        )
        .join(metering_points, "metering_point_id", "left_anti")
    )


def get_expected_power(forecast: DataFrame) -> DataFrame:
    """Return the latest forecast as ``forecast_kw``, with negative values clamped to 0."""
    return forecast.select(
        *ASSET_QUARTER_KEY, clamp_non_negative("value_kw").alias("forecast_kw")
    )


def best_estimate_columns() -> list[Column]:
    """Build ``best_kw`` and ``data_source`` from the highest-priority non-null source."""
    sources_by_priority = {
        "final": F.col("final_kw"),
        "measured": F.col("measured_kw"),
        "redispatch": F.when(F.col("redispatched"), 0.0),
        "forecast": F.col("forecast_kw"),
    }
    has_value = {source: kw.isNotNull() for source, kw in sources_by_priority.items()}
    return [
        F.coalesce(*sources_by_priority.values()).alias("best_kw"),
        first_matching_label(has_value).alias("data_source"),
    ]


def best_estimates(sources: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``best_kw`` from the aligned sources, passing through ``extra_cols``."""
    return sources.select(
        *ASSET_QUARTER_KEY,
        "final_kw",
        "measured_kw",
        "forecast_kw",
        is_true("redispatched").alias("redispatched"),
        *best_estimate_columns(),
        *extra_cols,
    ).filter(F.isnotnull("best_kw"))


def restatements(estimates: DataFrame, meter_values: DataFrame) -> DataFrame:
    """Return the asset-keyed meter values that are new or changed relative to ``estimates``."""
    new_values = meter_values.select(
        *ASSET_QUARTER_KEY, F.col("final_kw").alias("new_kw")
    )
    return (
        join_series(new_values, estimates, "left")
        .filter(differs("new_kw", "final_kw"))
        .select(
            *ASSET_QUARTER_KEY,
            delivery_date(),
            F.col("best_kw").alias("old_kw"),
            F.col("data_source").alias("old_source"),
            "new_kw",
        )
    )


def apply_restatements(estimates: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the meter values from ``restatements`` and recompute the best estimates."""
    joined = join_series(
        estimates, changes.select(*ASSET_QUARTER_KEY, "new_kw"), "full"
    )
    return best_estimates(
        joined.withColumn("final_kw", F.coalesce("new_kw", "final_kw"))
    )


def aggregate_portfolio_by_source(estimates: DataFrame) -> DataFrame:
    """Aggregate the portfolio estimate per quarter-hour, with a breakdown by data source."""
    source = F.col("data_source")
    return estimates.groupBy("delivery_start").agg(
        F.sum("best_kw").alias("best_kw"),
        F.count("*").alias("assets"),
        total("best_kw", where=source == "final").alias("from_final_kw"),
        total("best_kw", where=source == "measured").alias("from_measured_kw"),
        total("best_kw", where=source == "forecast").alias("from_forecast_kw"),
        F.count_if(source == "final").alias("final_assets"),
        F.count_if("redispatched").alias("redispatched_assets"),
    )


def reconcile_measurements(measured: DataFrame, meter_values: DataFrame) -> DataFrame:
    """Compare live measurements with meter values per asset and day, where both exist."""
    abs_diff = F.abs(F.col("measured_kw") - F.col("final_kw"))
    return (
        join_series(measured, meter_values)
        .groupBy("asset_id", delivery_date())
        .agg(
            F.count("*").alias("quarter_hours"),
            quarter_hour_mwh(F.sum("measured_kw")).alias("live_mwh"),
            quarter_hour_mwh(F.sum("final_kw")).alias("final_mwh"),
            F.avg(abs_diff).alias("mean_abs_diff_kw"),
            F.max(abs_diff).alias("max_abs_diff_kw"),
        )
        .withColumn("live_to_final", safe_divide("live_mwh", "final_mwh"))
    )


def get_redispatched_quarters(flags: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return each asset's redispatched quarter-hours with their forecast power."""
    return join_series(
        flags.filter("redispatched"), get_expected_power(forecast), "left"
    )


def redispatch_episodes(redispatched: DataFrame) -> DataFrame:
    """Group consecutive redispatched quarter-hours into episodes and sum their lost energy.

    Uses gaps and islands: the period number minus the row number is constant within an episode.
    Each asset's window partition has at most one row per calendar quarter-hour.
    """
    row_number = F.row_number().over(
        Window.partitionBy("asset_id").orderBy("delivery_start")
    )
    return (
        redispatched.withColumn("episode", period_number("delivery_start") - row_number)
        .groupBy("asset_id", "episode")
        .agg(
            F.min("delivery_start").alias("episode_start"),
            (F.max("delivery_start") + QUARTER_HOUR).alias("episode_end"),
            F.count("*").alias("quarter_hours"),
            quarter_hour_mwh(total("forecast_kw")).alias("lost_mwh"),
            F.count_if(F.isnull("forecast_kw")).alias("without_forecast"),
        )
        .drop("episode")
    )


def compute_market_value(estimates: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Compute the market value and capture price of production per asset and month."""
    energy = quarter_hour_mwh("best_kw")
    price = F.col("vwap_eur_mwh")
    production = F.sum(energy)
    market_value = F.sum(energy * price)
    return (
        estimates.join(market_prices, "delivery_start")
        .groupBy("asset_id", local_month("delivery_start").alias("month_start"))
        .agg(
            production.alias("production_mwh"),
            market_value.alias("market_value_eur"),
            safe_divide(market_value, production).alias("capture_price_eur_mwh"),
            F.avg(price).alias("base_price_eur_mwh"),
            total(energy, where=price < -EPSILON).alias("negative_price_mwh"),
        )
    )
