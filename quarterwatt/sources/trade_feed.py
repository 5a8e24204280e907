"""Exchange trade feeds: the firm's own trades (private) and all market trades (public)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import is_true
from quarterwatt.functions.frames import repartition_by_keys, estimate_num_partitions
from quarterwatt.functions.numbers import is_finite, nan_to_null
from quarterwatt.functions.timegrid import (
    HOUR,
    QUARTER_HOUR,
    to_micros,
    micros_between,
    on_quarter_hour,
)
from quarterwatt.sources.quarantine import is_valid, with_status

OWN_FEED = "private"
PUBLIC_FEED = "public"


def with_feed(trades: DataFrame, feed: str) -> DataFrame:
    """Add a ``feed`` column. An own trade has the same ID in both feeds."""
    return trades.select(F.lit(feed).alias("feed"), "*")


def union_feeds(private_trades: DataFrame, public_trades: DataFrame) -> DataFrame:
    """Union both feeds, with a ``feed`` column identifying each row's source."""
    return with_feed(private_trades, OWN_FEED).unionByName(
        with_feed(public_trades, PUBLIC_FEED)
    )


def without_nan(trades: DataFrame) -> DataFrame:
    """Replace NaN volumes and prices with null."""
    return trades.withColumns(
        {col_name: nan_to_null(col_name) for col_name in ("volume", "price")}
    )


def check_trades(trades: DataFrame) -> DataFrame:
    """Add ``status``. A valid trade buys or sells a positive volume for an hour or a quarter-hour.

    Zero and negative prices are normal on a power exchange.
    """
    duration_micros = micros_between("delivery_start", "delivery_end")
    is_valid_delivery = on_quarter_hour("delivery_start") & duration_micros.isin(
        to_micros(QUARTER_HOUR), to_micros(HOUR)
    )
    rejection_rules = {
        "bad_side": ~is_true(F.lower("side").isin("buy", "sell")),
        "bad_delivery": ~is_true(is_valid_delivery),
        "bad_volume": ~is_finite("volume") | (F.col("volume") <= 0),
        "bad_price": ~is_finite("price"),
    }
    return with_status(trades, rejection_rules)


def repartition_by_trade(trades: DataFrame) -> DataFrame:
    """Repartition by ``trade_id`` to colocate duplicates in partitions of bounded size."""
    return repartition_by_keys(trades, estimate_num_partitions(trades), "trade_id")


def deduplicate_with_counts(trades: DataFrame) -> DataFrame:
    """Deduplicate identical trade rows and add their occurrence count as ``copies``."""
    return (
        repartition_by_trade(trades)
        .groupBy(*trades.columns)
        .agg(F.count("*").alias("copies"))
    )


def filter_valid_rows(trades: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates, with ``side`` replaced by ``is_sale``."""
    return (
        check_trades(trades)
        .filter(is_valid())
        .withColumn("is_sale", F.lower("side") == "sell")
        .drop("side", "status")
    )


def deduplicate_valid_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate valid trades by ``trade_id``. Replayed rows are identical, so any can be kept."""
    return repartition_by_trade(filter_valid_rows(trades)).dropDuplicates(["trade_id"])
