"""Prices, P&L and positions per delivery quarter-hour, computed from valid trades.

An hourly trade is treated as four quarter-hour trades. Additive measures are pre-aggregated per
product before being exploded into quarter-hours, so a heavily traded product shuffles only one row
per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import differs, first_matching_label, value_if
from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import (
    QUARTERS_PER_HOUR,
    approx_quantiles,
    kw_to_mw,
    safe_divide,
    sum_columns,
    total,
    weighted_mean,
)
from quarterwatt.functions.timegrid import (
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    epoch_micros,
    from_epoch,
    to_micros,
    micros_between,
)
from quarterwatt.sources.trade_feed import OWN_FEED

PRODUCT_KEY = ("delivery_start", "delivery_end")

# The sums are additive across products and batches. Turnover is MW times EUR/MWh.
TOTALS_SCHEMA = """
    delivery_start timestamp_ntz, trades bigint, volume_mw double, net_sold_mw double,
    sell_turnover double, buy_turnover double, last_execution timestamp_ntz, vwap_eur_mwh double"""

DESK_SCHEMA = """
    delivery_start timestamp_ntz, pnl_eur double, net_sold_mw double, own_volume_mw double,
    own_turnover double, market_volume_mw double, market_turnover double, own_vwap_eur_mwh double,
    market_vwap_eur_mwh double, spread_eur_mwh double"""


def explode_quarter_hours(df: DataFrame) -> DataFrame:
    """Explode each delivery period into one row per quarter-hour, overwriting ``delivery_start``."""
    start_micros = epoch_micros("delivery_start")
    end_micros = epoch_micros("delivery_end")
    starts = F.sequence(start_micros, end_micros - 1, F.lit(to_micros(QUARTER_HOUR)))
    return (
        df.withColumn("start_micros", F.explode(starts))
        .withColumn("delivery_start", from_epoch("start_micros", MICROSECOND))
        .drop("start_micros", "delivery_end")
    )


def compute_quarter_hour_deliveries(trades: DataFrame) -> DataFrame:
    """Compute the delivered energy per trade and quarter-hour, for trades from either feed."""
    return explode_quarter_hours(trades).select(
        "feed",
        "trade_id",
        "delivery_start",
        (F.col("delivery_start") + QUARTER_HOUR).alias("delivery_end"),
        F.when(F.col("is_sale"), "sell").otherwise("buy").alias("side"),
        F.col("volume").alias("volume_mw"),
        F.col("price").alias("price_eur_mwh"),
        (F.col("volume") / QUARTERS_PER_HOUR).alias("energy_mwh"),
    )


def compute_product_contributions(trades: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate trades by product and ``group_cols``, then explode the totals into quarter-hours."""
    is_sale = F.col("is_sale")
    volume = F.col("volume")
    turnover = volume * F.col("price")
    product_totals = trades.groupBy(*group_cols, *PRODUCT_KEY).agg(
        F.count("*").alias("trades"),
        F.sum(volume).alias("volume_mw"),
        F.sum(F.when(is_sale, volume).otherwise(-volume)).alias("net_sold_mw"),
        total(turnover, where=is_sale).alias("sell_turnover"),
        total(turnover, where=~is_sale).alias("buy_turnover"),
        F.max("execution_time").alias("last_execution"),
    )
    return explode_quarter_hours(product_totals)


def add_up_totals(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions, or previous outputs of this function, into ``TOTALS_SCHEMA`` rows."""
    return (
        contributions.groupBy("delivery_start")
        .agg(
            *sum_columns(
                "trades", "volume_mw", "net_sold_mw", "sell_turnover", "buy_turnover"
            ),
            F.max("last_execution").alias("last_execution"),
        )
        .withColumn("vwap_eur_mwh", safe_divide(_turnover(), "volume_mw"))
    )


def compute_quarter_hour_totals(trades: DataFrame) -> DataFrame:
    """Compute one ``TOTALS_SCHEMA`` row for every quarter-hour with trades."""
    return add_up_totals(compute_product_contributions(trades))


def compute_vwap(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the volume-weighted average price per quarter-hour, treating buys and sells equally."""
    return totals.select(
        "delivery_start", "vwap_eur_mwh", "volume_mw", "trades", *extra_cols
    )


def compute_pnl(totals: DataFrame) -> DataFrame:
    """Compute sales revenue minus purchase cost per quarter-hour, with the net volume sold."""
    return totals.select(
        "delivery_start",
        (F.col("sell_turnover") / QUARTERS_PER_HOUR).alias("sell_eur"),
        (F.col("buy_turnover") / QUARTERS_PER_HOUR).alias("buy_eur"),
        _profit().alias("pnl_eur"),
        "net_sold_mw",
        "trades",
    )


def compute_desk_contributions(trades: DataFrame) -> DataFrame:
    """Pre-aggregate trades from both feeds as input to ``own_against_market``."""
    is_own = F.col("feed") == OWN_FEED
    return compute_product_contributions(trades, "feed").select(
        "delivery_start",
        value_if(is_own, _profit()).alias("pnl_eur"),
        value_if(is_own, "net_sold_mw").alias("net_sold_mw"),
        value_if(is_own, "volume_mw").alias("own_volume_mw"),
        value_if(is_own, _turnover()).alias("own_turnover"),
        value_if(~is_own, "volume_mw").alias("market_volume_mw"),
        value_if(~is_own, _turnover()).alias("market_turnover"),
    )


def own_against_market(contributions: DataFrame) -> DataFrame:
    """Compute the firm's P&L per quarter-hour and compare its volume and VWAP with the market's.

    Aggregates contributions, or previous outputs of this function, into ``DESK_SCHEMA`` rows.
    """
    own_cols = ("pnl_eur", "net_sold_mw", "own_volume_mw", "own_turnover")
    market_cols = ("market_volume_mw", "market_turnover")
    own_vwap = safe_divide("own_turnover", "own_volume_mw")
    market_vwap = safe_divide("market_turnover", "market_volume_mw")
    return (
        contributions.groupBy("delivery_start")
        .agg(*(total(name).alias(name) for name in own_cols + market_cols))
        .select(
            "*",
            own_vwap.alias("own_vwap_eur_mwh"),
            market_vwap.alias("market_vwap_eur_mwh"),
            (own_vwap - market_vwap).alias("spread_eur_mwh"),
        )
    )


def compute_price_indices(trades: DataFrame) -> DataFrame:
    """Compute OHLC prices and VWAPs (overall, last 3h and last 1h before delivery) per product."""
    lead_micros = micros_between("execution_time", "delivery_start")
    sort_key = F.struct("execution_time", "trade_id")

    def closing_vwap(hours: int) -> Column:
        return weighted_mean(
            value_if(lead_micros.between(1, to_micros(hours * HOUR)), "price"), "volume"
        )

    return trades.groupBy(*PRODUCT_KEY).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("volume").alias("volume_mw"),
        weighted_mean("price", "volume").alias("vwap_all"),
        closing_vwap(hours=3).alias("vwap_last_3h"),
        closing_vwap(hours=1).alias("vwap_last_1h"),
    )


def compute_price_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of unweighted prices per quarter-hour."""
    quantiles = approx_quantiles("price", p05=0.05, p50=0.5, p95=0.95)
    quarter_hour_prices = explode_quarter_hours(trades.select(*PRODUCT_KEY, "price"))
    return quarter_hour_prices.groupBy("delivery_start").agg(
        F.count("*").alias("trades"), *quantiles
    )


def open_position(tradeable_forecast: DataFrame, pnl: DataFrame) -> DataFrame:
    """Compute the open position at gate closure: positive if unsold, negative if oversold."""
    forecast_mw = kw_to_mw(total("value_kw"))
    net_sold_mw = total("net_sold_mw")
    return (
        union_by_name(tradeable_forecast, pnl)
        .groupBy("delivery_start")
        .agg(
            forecast_mw.alias("forecast_mw"),
            net_sold_mw.alias("net_sold_mw"),
            (forecast_mw - net_sold_mw).alias("open_mw"),
            ((forecast_mw - net_sold_mw) / QUARTERS_PER_HOUR).alias("open_mwh"),
        )
    )


def reconcile_trade_feeds(private_feed: DataFrame, public_feed: DataFrame) -> DataFrame:
    """Return own trades, valid or not, that are missing from or differ in the public feed.

    Expects both feeds unfiltered and free of NaN values. The public feed is semi-joined to the
    firm's trade IDs before replayed trades are dropped, which avoids deduplicating the full feed.
    """
    compared_fields = F.struct(
        F.struct(*PRODUCT_KEY).alias("product"), "volume", "price"
    )
    own_trades = private_feed.dropDuplicates(["trade_id"]).select(
        "trade_id", compared_fields.alias("own")
    )
    published_trades = (
        public_feed.join(own_trades, "trade_id", "left_semi")
        .dropDuplicates(["trade_id"])
        .select("trade_id", compared_fields.alias("published"))
    )
    mismatch_conditions = {
        "not_published": F.isnull("published"),
        "delivery_differs": differs("own.product", "published.product"),
        "volume_differs": differs("own.volume", "published.volume"),
        "price_differs": differs("own.price", "published.price"),
    }
    return (
        own_trades.join(published_trades, "trade_id", "left")
        .select(
            "trade_id",
            first_matching_label(mismatch_conditions).alias("finding"),
            F.col("own.volume").alias("own_volume"),
            F.col("published.volume").alias("public_volume"),
            F.col("own.price").alias("own_price"),
            F.col("published.price").alias("public_price"),
        )
        .filter(F.isnotnull("finding"))
    )


def _turnover() -> Column:
    return F.col("sell_turnover") + F.col("buy_turnover")


def _profit() -> Column:
    return (F.col("sell_turnover") - F.col("buy_turnover")) / QUARTERS_PER_HOUR
