"""Allocate trading PnL to assets in proportion to their tradeable forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import QUARTERS_PER_HOUR, quarter_hour_mwh, total
from quarterwatt.functions.timegrid import delivery_date


def sharers(tradeable: DataFrame) -> DataFrame:
    """Return the asset quarter-hours with a positive forecast at gate closure."""
    return tradeable.filter(F.col("value_kw") > 0).select(
        "asset_id", "delivery_start", "value_kw"
    )


def traded_quarters(pnl: DataFrame, eligible_forecasts: DataFrame) -> DataFrame:
    """Join each quarter-hour's PnL to the total ``offered_kw``, which is null if none was offered."""
    offered = eligible_forecasts.groupBy("delivery_start").agg(
        F.sum("value_kw").alias("offered_kw")
    )
    trading_results = pnl.select("delivery_start", "net_sold_mw", "pnl_eur")
    return trading_results.join(offered, "delivery_start", "left")


def allocate_daily_shares(
    quarter_hour_pnl: DataFrame, eligible_forecasts: DataFrame
) -> DataFrame:
    """Allocate net sales and PnL pro rata by forecast, and aggregate per asset and local date.

    Quarter-hours traded without an eligible forecast go entirely to the ``unallocated`` scope.
    """
    allocated = eligible_forecasts.join(quarter_hour_pnl, "delivery_start").withColumns(
        {"scope": F.lit("asset"), "share": F.col("value_kw") / F.col("offered_kw")}
    )
    unallocated = quarter_hour_pnl.filter(F.isnull("offered_kw")).withColumns(
        {"scope": F.lit("unallocated"), "asset_id": F.lit("NONE"), "share": F.lit(1.0)}
    )
    share = F.col("share")
    return (
        union_by_name(allocated, unallocated)
        .groupBy("scope", "asset_id", delivery_date())
        .agg(
            F.count("*").alias("quarter_hours"),
            quarter_hour_mwh(total("value_kw")).alias("tradeable_mwh"),
            (F.sum(share * F.col("net_sold_mw")) / QUARTERS_PER_HOUR).alias(
                "net_sold_mwh"
            ),
            F.sum(share * F.col("pnl_eur")).alias("pnl_eur"),
        )
    )
