"""Queries that detect missing or invalid feed data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.operators import coverage, estimates, measurements
from quarterwatt.plans.datasets import FEED_CHECKS, Datasets
from quarterwatt.sources import grid_operator


def feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each time-series feed's valid records, and its rejected records by reason."""
    data = Datasets(spark, input_dir)
    return coverage.compute_status_shares(
        {table: data.checked(table) for table in FEED_CHECKS}
    )


def forecast_version_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare received and expected forecast version counts per asset and day."""
    data = Datasets(spark, input_dir)
    return coverage.compute_version_coverage(data.forecast_messages, data.assets)


def forecast_version_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ranges of missing forecast versions to re-request from the provider."""
    data = Datasets(spark, input_dir)
    return coverage.find_version_gaps(data.forecast_messages, data.assets)


def forecast_horizons(
    spark: SparkSession, input_dir: str, horizon: timedelta = coverage.FULL_HORIZON
) -> DataFrame:
    """Return forecast horizons per asset and day, showing what can be sold in advance."""
    return coverage.compute_version_horizons(
        Datasets(spark, input_dir).forecast_points, horizon
    )


def production_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report missing binding meter values per contracted metering point and day."""
    data = Datasets(spark, input_dir)
    meter_candidates = grid_operator.build_meter_candidates(data.meter_records)
    return coverage.production_coverage(meter_candidates, data.contracts)


def price_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find quarter-hours that have metered production but lack a price required for settlement."""
    data = Datasets(spark, input_dir)
    return coverage.price_gaps(
        data.meter_values,
        data.market_prices,
        data.compensation_prices,
        data.imbalance_prices,
    )


def live_outages(
    spark: SparkSession,
    input_dir: str,
    outage_threshold: timedelta = measurements.OUTAGE_THRESHOLD,
) -> DataFrame:
    """Detect outages from gaps in each asset's live readings."""
    return measurements.detect_outages(
        Datasets(spark, input_dir).readings, outage_threshold
    )


def live_final_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile live and binding meter values per asset and day to detect faulty sensors."""
    data = Datasets(spark, input_dir)
    return estimates.reconcile_measurements(
        data.measured, data.by_asset(data.meter_values)
    )


def approx_reporting_assets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate distinct count of assets with live readings, per hour and per day."""
    return coverage.count_reporting_assets(Datasets(spark, input_dir).readings)
