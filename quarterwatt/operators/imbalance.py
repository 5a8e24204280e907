"""Imbalance volumes and costs from deviations between production and forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.numbers import quarter_hour_mwh, total, snap_to_zero
from quarterwatt.operators.series import ASSET_QUARTER_KEY


def compute_imbalance_volumes(sources: DataFrame) -> DataFrame:
    """Compute actual minus forecast energy where both are non-null. Negative means short."""
    forecast = F.col("forecast_kw")
    actual = F.coalesce("final_kw", "measured_kw")
    return sources.filter(forecast.isNotNull() & actual.isNotNull()).select(
        *ASSET_QUARTER_KEY,
        forecast,
        actual.alias("actual_kw"),
        quarter_hour_mwh(snap_to_zero(actual - forecast)).alias("imbalance_mwh"),
    )


def compute_imbalance_costs(volumes: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the cost of each imbalance. A missing price gives a null cost, never 0."""
    price = _imbalance_price("imbalance_mwh")
    return volumes.join(prices, "delivery_start", "left").select(
        *volumes.columns,
        price.alias("price_eur_mwh"),
        F.coalesce("price_kind", F.lit("missing")).alias("price_kind"),
        (F.abs("imbalance_mwh") * price).alias("cost_eur"),
    )


def asset_totals(costs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate volumes and costs per asset, breaking out estimated cost and unpriced volume."""
    return costs.groupBy("asset_id", *group_cols).agg(
        F.count("*").alias("quarter_hours"),
        *_short_long_aggregates(),
        F.sum("cost_eur").alias("cost_eur"),
        total("cost_eur", where=F.col("price_kind") == "estimate").alias(
            "estimated_cost_eur"
        ),
        total(F.abs("imbalance_mwh"), where=F.isnull("price_eur_mwh")).alias(
            "unpriced_mwh"
        ),
    )


def with_portfolio_row(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Append a portfolio total per group to the asset totals, without netting across assets."""
    portfolio = totals.groupBy(*group_cols).agg(
        F.lit("portfolio").alias("scope"),
        F.lit("ALL").alias("asset_id"),
        F.sum("cost_eur").alias("cost_eur"),
        *(
            total(name).alias(name)
            for name in totals.drop("asset_id", "cost_eur", *group_cols).columns
        ),
    )
    return totals.select(F.lit("asset").alias("scope"), "*").unionByName(portfolio)


def find_unpriced_quarters(costs: DataFrame) -> DataFrame:
    """Find quarter-hours that have imbalances but neither a final nor an estimated price."""
    return (
        costs.filter(F.col("price_kind") == "missing")
        .groupBy("delivery_start")
        .agg(
            F.count("*").alias("assets"),
            F.sum(F.abs("imbalance_mwh")).alias("unpriced_mwh"),
        )
    )


def compute_netted_costs(volumes: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the imbalance cost per quarter-hour, with and without netting across assets.

    Volumes are aggregated before the price join, so it processes one row per quarter-hour.
    """
    quarter_hour_totals = volumes.groupBy("delivery_start").agg(
        F.count("*").alias("assets"),
        *_short_long_aggregates(),
        snap_to_zero(F.sum("imbalance_mwh")).alias("net_mwh"),
    )
    short = F.col("short_mwh")
    long = F.col("long_mwh")
    return quarter_hour_totals.join(prices, "delivery_start", "left").select(
        "delivery_start",
        "assets",
        (short + long).alias("gross_mwh"),
        "net_mwh",
        (short * F.col("short_price") + long * F.col("long_price")).alias(
            "separate_cost_eur"
        ),
        (F.abs("net_mwh") * _imbalance_price("net_mwh")).alias("netted_cost_eur"),
    )


def _short_long_aggregates() -> list[Column]:
    imbalance = F.col("imbalance_mwh")
    return [
        total(-imbalance, where=imbalance < 0).alias("short_mwh"),
        total(imbalance, where=imbalance > 0).alias("long_mwh"),
    ]


def _imbalance_price(imbalance_col: str) -> Column:
    return F.when(F.col(imbalance_col) < 0, F.col("short_price")).otherwise(
        F.col("long_price")
    )
