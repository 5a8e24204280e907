"""Production, revenue, accuracy and capacity factor per asset and for the portfolio.

Quarter-hour values are rounded before aggregation so that the published rows reconcile with the
published totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.labels import is_wind
from quarterwatt.functions.numbers import (
    exact_sum,
    quarter_hour_mwh,
    safe_divide,
    round_half_even,
    sum_columns,
)
from quarterwatt.functions.timegrid import delivery_date, local_hour

# In EUR/MWh: the fallback when there is no traded price, and the flat imbalance penalty.
DEFAULT_MARKET_PRICE = 50.0
FLAT_IMBALANCE_PRICE = 50.0

# The capacity factor assumes a fixed day length, even across DST transitions.
HOURS_PER_DAY = 24

_ASSET_COLUMNS = ("asset_id", "asset_name", "asset_type", "capacity_mw")

# Columns to sum, mapped to their row-level number of decimal places.
_DECIMALS = {
    "forecast_mwh": 4,
    "actual_mwh": 4,
    "revenue_eur": 2,
    "imbalance_cost_eur": 2,
    "net_revenue_eur": 2,
}


def with_opening_price(
    infeed: DataFrame, prices: DataFrame, default_price: float = DEFAULT_MARKET_PRICE
) -> DataFrame:
    """Add a constant ``market_price``, taken from the earliest traded delivery."""
    opening_price = F.coalesce(
        F.min_by("price_eur_mwh", "delivery_start"), F.lit(default_price)
    )
    return infeed.withColumn("market_price", prices.agg(opening_price).scalar())


def with_daily_opening_prices(
    infeed: DataFrame, prices: DataFrame, default_price: float = DEFAULT_MARKET_PRICE
) -> DataFrame:
    """Add ``market_price``, taken from the earliest traded delivery of each local date."""
    opening_price = F.min_by("price_eur_mwh", "delivery_start").alias("price")
    daily_prices = prices.groupBy(delivery_date()).agg(opening_price)
    price_by_date = daily_prices.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    return infeed.withColumn(
        "market_price", F.coalesce(price_by_date[delivery_date()], F.lit(default_price))
    )


def with_interval_prices(
    infeed: DataFrame, prices: DataFrame, default_price: float = DEFAULT_MARKET_PRICE
) -> DataFrame:
    """Add each quarter-hour's ``market_price`` and the energy valued at the default price."""
    unpriced_mwh = F.when(
        F.isnull("vwap_eur_mwh"), quarter_hour_mwh("best_of_infeed_kw")
    )
    return infeed.join(prices, "delivery_start", "left").select(
        *infeed.columns,
        F.coalesce("vwap_eur_mwh", F.lit(default_price)).alias("market_price"),
        F.zeroifnull(unpriced_mwh).alias("default_priced_mwh"),
    )


def performance_rows(
    priced_infeed: DataFrame,
    assets: DataFrame,
    *passthrough_cols: str,
    imbalance_price: float = FLAT_IMBALANCE_PRICE,
) -> DataFrame:
    """Compute energy, revenue and flat-rate imbalance cost per asset and quarter-hour."""
    forecast_mwh = quarter_hour_mwh("forecast_kw")
    actual_mwh = quarter_hour_mwh("best_of_infeed_kw")
    revenue = actual_mwh * F.col("market_price")
    imbalance_cost = F.abs(forecast_mwh - actual_mwh) * imbalance_price
    asset_lookup = assets.select("asset_id", "asset_name", "capacity_mw")
    return priced_infeed.join(asset_lookup, "asset_id", "left").select(
        "asset_id",
        F.coalesce("asset_name", "asset_id").alias("asset_name"),
        "delivery_start",
        local_hour("delivery_start").alias("local_hour"),
        "forecast_kw",
        round_half_even("best_of_infeed_kw", 2).alias("actual_kw"),
        round_half_even(forecast_mwh, 4).alias("forecast_mwh"),
        round_half_even(actual_mwh, 4).alias("actual_mwh"),
        round_half_even("market_price", 2).alias("market_price_eur_mwh"),
        round_half_even(revenue, 2).alias("revenue_eur"),
        round_half_even(imbalance_cost, 2).alias("imbalance_cost_eur"),
        round_half_even(revenue - imbalance_cost, 2).alias("net_revenue_eur"),
        F.when(is_wind("asset_id"), "Wind").otherwise("Solar").alias("asset_type"),
        F.zeroifnull("capacity_mw").alias("capacity_mw"),
        *passthrough_cols,
    )


def compute_daily_asset_totals(df: DataFrame, *extra_sum_cols: str) -> DataFrame:
    """Compute the exact totals per asset and local date that downstream metrics use."""
    daily_totals = df.groupBy(*_ASSET_COLUMNS, delivery_date()).agg(
        *_metric_aggregates(*extra_sum_cols)
    )
    return daily_totals.withColumn("days", F.lit(1))


def asset_totals(df: DataFrame, *extra_sum_cols: str) -> DataFrame:
    """Compute exact totals per asset and collect the local ``dates`` they cover."""
    date_aggregates = [
        F.count("*").alias("days"),
        F.collect_list("delivery_date").alias("dates"),
    ]
    daily_totals = compute_daily_asset_totals(df, *extra_sum_cols)
    return daily_totals.groupBy(*_ASSET_COLUMNS).agg(
        *_metric_aggregates(*extra_sum_cols), *date_aggregates
    )


def asset_performance(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each asset's rounded totals, forecast accuracy and capacity factor."""
    return totals.select(
        *_ASSET_COLUMNS,
        round_half_even("forecast_mwh", 2).alias("total_forecast_mwh"),
        round_half_even("actual_mwh", 2).alias("total_actual_mwh"),
        F.col("revenue_eur").alias("total_revenue_eur"),
        "imbalance_cost_eur",
        "net_revenue_eur",
        _accuracy_pct().alias("forecast_accuracy_pct"),
        _capacity_factor_pct().alias("capacity_factor_pct"),
        *passthrough_cols,
    )


def portfolio_performance(totals: DataFrame) -> DataFrame:
    """Return one row of portfolio-level metrics, or no rows if there are no assets.

    ``totals`` is read twice and should be materialized.
    """
    accuracy = _accuracy_pct()
    capacity_factor = _capacity_factor_pct()
    dates = totals.select(F.explode("dates").alias("day"))
    return (
        totals.agg(
            F.count("*").alias("total_assets"),
            F.sum("capacity_mw").alias("capacity_mw"),
            *_exact_sums(*_DECIMALS),
            F.max("market_price_eur_mwh").alias("avg_market_price"),
            F.avg(accuracy).alias("mean_asset_accuracy_pct"),
            F.avg(capacity_factor).alias("mean_asset_capacity_factor_pct"),
        )
        .filter(F.col("total_assets") > 0)
        .withColumn("days", dates.agg(F.size(F.collect_set("day"))).scalar())
        .select(
            "total_assets",
            F.col("capacity_mw").alias("total_capacity_mw"),
            round_half_even("forecast_mwh", 2).alias("total_forecast_mwh"),
            round_half_even("actual_mwh", 2).alias("total_actual_mwh"),
            accuracy.alias("portfolio_accuracy_pct"),
            capacity_factor.alias("portfolio_capacity_factor_pct"),
            F.col("revenue_eur").alias("total_revenue_eur"),
            F.col("imbalance_cost_eur").alias("total_imbalance_cost_eur"),
            "net_revenue_eur",
            "avg_market_price",
            "mean_asset_accuracy_pct",
            "mean_asset_capacity_factor_pct",
        )
    )


def hourly_performance(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum forecast and actual energy per local hour, with the mean report and traded prices."""
    traded_prices = prices.groupBy(
        local_hour("delivery_start").alias("local_hour")
    ).agg(F.avg("price_eur_mwh").alias("traded_price_eur_mwh"))
    report_price = exact_sum("market_price_eur_mwh", 2) / F.count("*")
    return (
        df.groupBy("local_hour")
        .agg(
            *_exact_sums("forecast_mwh", "actual_mwh"),
            report_price.alias("report_price_eur_mwh"),
        )
        .join(traded_prices, "local_hour", "left")
    )


def production_by_asset(df: DataFrame) -> DataFrame:
    """Sum actual energy by asset display name and type."""
    return df.groupBy("asset_name", "asset_type").agg(*_exact_sums("actual_mwh"))


def capacity_mix(asset_metrics: DataFrame) -> DataFrame:
    """Aggregate ``asset_performance`` output into capacity and production per technology."""
    technology_totals = asset_metrics.groupBy("asset_type").agg(
        F.count("*").alias("assets"),
        F.sum("capacity_mw").alias("capacity_mw"),
        exact_sum("total_actual_mwh", 2).alias("production_mwh"),
    )
    global_window = Window.partitionBy()
    share_pct = safe_divide(
        100 * F.col("capacity_mw"), F.sum("capacity_mw").over(global_window)
    )
    return technology_totals.select(
        "asset_type",
        "assets",
        "capacity_mw",
        share_pct.alias("capacity_share_pct"),
        "production_mwh",
    )


def _metric_aggregates(*extra_sum_cols: str) -> list[Column]:
    price = F.max("market_price_eur_mwh").alias("market_price_eur_mwh")
    return [*_exact_sums(*_DECIMALS), price, *sum_columns(*extra_sum_cols)]


def _exact_sums(*names: str) -> list[Column]:
    return [exact_sum(name, _DECIMALS[name]).alias(name) for name in names]


def _accuracy_pct() -> Column:
    relative_error = safe_divide(
        F.abs(F.col("forecast_mwh") - F.col("actual_mwh")),
        "forecast_mwh",
        otherwise=1.0,
    )
    return round_half_even(100 * (1 - relative_error), 1)


def _capacity_factor_pct() -> Column:
    max_output_mwh = F.col("capacity_mw") * HOURS_PER_DAY * F.col("days")
    return round_half_even(
        safe_divide(100 * F.col("actual_mwh"), max_output_mwh, otherwise=0.0), 1
    )
