"""Queries on asset and contract master data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.operators import assets, contracts, sites
from quarterwatt.plans.datasets import Datasets

AS_OF_DATE = date(2025, 3, 30)


def technical_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest technical record for each asset, flattened."""
    return Datasets(spark, input_dir).assets


def technical_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the assets added, removed or changed between consecutive snapshots."""
    return assets.diff_snapshots(Datasets(spark, input_dir).technical_records)


def asset_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each asset's type, name, capacity and flat rates, with agreed overrides applied."""
    return Datasets(spark, input_dir).asset_dimension


def asset_site_groups(
    spark: SparkSession, input_dir: str, distance_m: float = sites.NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Group nearby assets into sites to show the capacity one local redispatch can curtail."""
    return sites.assign_sites(Datasets(spark, input_dir).assets, distance_m)


def contracts_as_of(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the contracts active on ``as_of``, with their terms as known on that date."""
    return contracts.get_contracts_as_of(
        Datasets(spark, input_dir).contract_records, as_of
    )


def contract_quality_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find contracts that cannot be invoiced correctly or conflict with the technical data."""
    data = Datasets(spark, input_dir)
    return contracts.find_quality_issues(data.contracts, data.assets)
