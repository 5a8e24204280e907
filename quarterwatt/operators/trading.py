"""Trading desk metrics computed from own trades exactly as the exchange lists them.

Trades are not validated or deduplicated, and revenue is volume times price regardless of delivery
duration. For energy-based metrics on valid trades, see ``market``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, first_matching_label
from quarterwatt.functions.labels import format_euros, format_price, format_signed_mw
from quarterwatt.functions.numbers import (
    EPSILON,
    is_finite,
    nan_to_null,
    round_half_even,
    total,
    weighted_mean,
)
from quarterwatt.functions.timegrid import local_hour

NUM_REPORTING_GROUPS = 10
NUM_PRICE_BINS = 20

# Tolerance for floating-point error in sums over many trades.
_SUM_TOLERANCE = 1e-6


def prepare_trades(
    trades: DataFrame, num_groups: int = NUM_REPORTING_GROUPS
) -> DataFrame:
    """Add signed revenue and volume: positive for sells, negative for buys, otherwise null.

    Trades do not reference an asset, so ``asset_id`` is a reporting group derived from the trade id.
    """
    side = F.lower("side")
    volume = nan_to_null("volume")
    price = nan_to_null("price")
    sign = F.when(side == "sell", 1).when(side == "buy", -1)
    group_names = F.lit([f"A{number:02d}" for number in range(1, num_groups + 1)])
    return trades.select(
        "trade_id",
        "delivery_start",
        "delivery_end",
        side.alias("side"),
        volume.alias("volume_mw"),
        price.alias("price_eur_mwh"),
        sign.alias("multiplier"),
        (volume * price * sign).alias("revenue_eur"),
        (volume * sign).alias("signed_volume"),
        F.get(group_names, F.pmod("trade_id", num_groups).cast("int")).alias(
            "asset_id"
        ),
    )


def group_metrics(prepared_trades: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute revenue, volumes, trade count and VWAP per reporting group."""
    return prepared_trades.groupBy("asset_id", *group_cols).agg(
        total("revenue_eur").alias("revenue_eur"),
        total("signed_volume").alias("net_volume_mw"),
        F.count("*").alias("num_trades"),
        total("volume_mw").alias("total_volume_mw"),
        weighted_mean("price_eur_mwh", "volume_mw").alias("vwap_eur_mwh"),
    )


def portfolio_metrics(prepared_trades: DataFrame) -> DataFrame:
    """Return one row of overall and per-side totals. A net sold position is labelled ``Long``."""
    is_buy = F.col("side") == "buy"
    is_sell = F.col("side") == "sell"
    net_volume = total("signed_volume")
    position_conditions = {
        "Long": net_volume > _SUM_TOLERANCE,
        "Short": net_volume < -_SUM_TOLERANCE,
    }
    return prepared_trades.agg(
        total("revenue_eur").alias("total_revenue_eur"),
        F.count("*").alias("total_trades"),
        net_volume.alias("net_traded_volume_mw"),
        weighted_mean("price_eur_mwh", "volume_mw").alias("portfolio_vwap"),
        F.count_if(is_buy).alias("buy_trades"),
        F.count_if(is_sell).alias("sell_trades"),
        total("volume_mw").alias("total_volume_mw"),
        total("revenue_eur", where=is_buy).alias("buy_revenue_eur"),
        total("revenue_eur", where=is_sell).alias("sell_revenue_eur"),
        total("volume_mw", where=is_buy).alias("buy_volume_mw"),
        total("volume_mw", where=is_sell).alias("sell_volume_mw"),
        first_matching_label(position_conditions, otherwise="Balanced").alias(
            "position_label"
        ),
    )


def rank_groups(metrics: DataFrame) -> DataFrame:
    """Rank the small set of reporting groups by revenue and format their metrics for display."""
    revenue = _round_to_hundredths("revenue_eur")
    revenue_rank = F.row_number().over(Window.orderBy(revenue.desc(), "asset_id"))
    activity_rank = F.row_number().over(
        Window.orderBy(F.desc("num_trades"), "asset_id")
    )
    return metrics.select(
        "asset_id",
        revenue_rank.alias("revenue_rank"),
        (revenue_rank == 1).alias("is_best"),
        (activity_rank == 1).alias("is_most_active"),
        format_euros(revenue).alias("revenue_text"),
        format_signed_mw(_round_to_hundredths("net_volume_mw")).alias(
            "net_volume_text"
        ),
        format_price(_round_to_hundredths("vwap_eur_mwh")).alias("vwap_text"),
    )


def count_trades_by_hour_and_side(prepared_trades: DataFrame) -> DataFrame:
    """Count buys and sells per local delivery hour."""
    is_buy = F.col("side") == "buy"
    is_sell = F.col("side") == "sell"
    return (
        prepared_trades.filter(F.isnotnull("delivery_start") & (is_buy | is_sell))
        .groupBy(local_hour("delivery_start").alias("local_hour"))
        .agg(
            F.count_if(is_buy).alias("buy_trades"),
            F.count_if(is_sell).alias("sell_trades"),
        )
    )


def compute_mean_price_by_start(trades: DataFrame) -> DataFrame:
    """Compute unweighted mean price per delivery start; hourly trades count only at their start."""
    return (
        trades.filter(F.isnotnull("delivery_start") & is_finite("price"))
        .groupBy("delivery_start")
        .agg(F.avg("price").alias("price_eur_mwh"), F.count("*").alias("trades"))
    )


def compute_price_histogram(trades: DataFrame, bins: int = NUM_PRICE_BINS) -> DataFrame:
    """Count prices in equal-width bins from the minimum to the maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. If all prices are
    equal, there is a single bin.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    prices = trades.filter(is_finite("price"))
    price_range = prices.agg(
        F.struct(F.min("price").alias("low"), F.max("price").alias("high"))
    )
    low = F.col("extent.low")
    high = F.col("extent.high")
    bin_no = F.col("bin_no")
    bin_width = (high - low) / bins
    last_bin = F.when(high > low, bins).otherwise(1)

    bin_index = F.floor(F.try_divide(F.col("price") - low + EPSILON, bin_width))
    counts = (
        prices.withColumn("extent", price_range.scalar())
        .groupBy(F.least(bin_index + 1, last_bin).cast("int").alias("bin_no"))
        .count()
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "count"))).alias(
                "counts"
            )
        )
    )
    return (
        counts.filter(F.size("counts") > 0)
        .withColumn("extent", price_range.scalar())
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), last_bin)))
        .select(
            bin_no,
            (low + (bin_no - 1) * bin_width).alias("lower_price"),
            F.when(bin_no == last_bin, high)
            .otherwise(low + bin_no * bin_width)
            .alias("upper_price"),
            F.zeroifnull(F.col("counts")[bin_no]).alias("trades"),
        )
    )


def _round_to_hundredths(col_name: str) -> Column:
    return round_half_even(col_name, 2, _SUM_TOLERANCE)
