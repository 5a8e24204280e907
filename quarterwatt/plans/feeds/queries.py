"""Decoded views of the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.plans.datasets import Datasets
from quarterwatt.sources import live_feed
from quarterwatt.sources.tables import read_table


def live_asset_ids(
    spark: SparkSession, input_dir: str, id_fields: Sequence[str] = live_feed.ID_FIELDS
) -> DataFrame:
    """Return the asset IDs in any of the live message key's ``id_fields``, sorted ascending."""
    messages = read_table(spark, input_dir, "live_messages")
    return live_feed.named_asset_ids(messages, id_fields).orderBy("asset_id")


def live_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the individual power readings from all valid live messages."""
    return Datasets(spark, input_dir).readings


def forecast_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the points from all valid forecast messages, by asset, version and quarter-hour."""
    return Datasets(spark, input_dir).forecast_points


def compensation_price_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current compensation price for curtailed energy per quarter-hour."""
    return Datasets(spark, input_dir).compensation_prices
