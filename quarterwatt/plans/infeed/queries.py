"""Queries on asset infeed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.frames import rank_top_n
from quarterwatt.operators import estimates, infeed, measurements
from quarterwatt.operators.series import NUM_TOP_ASSETS, get_top_asset_curves
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.infeed.jobs import load_or_build_infeed
from quarterwatt.storage.workspace import materialize

TARGET_DATE = date(2025, 7, 8)
PREVIEW_ROWS = 50


def measured_quarter_hour(
    spark: SparkSession, input_dir: str, min_readings: int = measurements.MIN_READINGS
) -> DataFrame:
    """Return mean live power per asset and quarter-hour with at least ``min_readings`` readings."""
    return measurements.compute_quarter_hour_means(
        Datasets(spark, input_dir).readings, min_readings
    )


def measured_time_weighted(
    spark: SparkSession,
    input_dir: str,
    max_hold: timedelta = measurements.MAX_HOLD_DURATION,
) -> DataFrame:
    """Return mean power per quarter-hour, weighting each live reading by its hold duration."""
    return measurements.compute_time_weighted_means(
        Datasets(spark, input_dir).readings, max_hold
    )


def measured_aligned_to_day(
    spark: SparkSession, input_dir: str, target_date: date = TARGET_DATE
) -> DataFrame:
    """Shift the measured series to ``target_date`` for comparison with that day's forecast."""
    measured = materialize(Datasets(spark, input_dir).measured, "measured")
    return measurements.align_to_day(measured, target_date)


def measured_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return asset and quarter-hour counts for each local date with measurements."""
    return measurements.measured_dates(Datasets(spark, input_dir).measured)


def portfolio_best_of_infeed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's forecast, measured and best-of-infeed power per quarter-hour."""
    return infeed.portfolio_infeed(Datasets(spark, input_dir).infeed)


def portfolio_infeed_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return quarter-hourly forecast, measured and best-of-infeed power by asset type and total."""
    return infeed.aggregate_infeed_by_type(Datasets(spark, input_dir).infeed)


def infeed_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return summary infeed metrics and the portfolio's forecast accuracy."""
    return infeed.infeed_metrics(Datasets(spark, input_dir).infeed)


def top_assets_infeed(
    spark: SparkSession, input_dir: str, k: int = NUM_TOP_ASSETS
) -> DataFrame:
    """Return the infeed curves of the top ``k`` assets by mean best-of-infeed."""
    infeed_df = Datasets(spark, input_dir).infeed
    curves = infeed_df.select("asset_id", "delivery_start", "best_of_infeed_kw")
    return get_top_asset_curves(materialize(curves, "infeed"), "best_of_infeed_kw", k)


def infeed_preview(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of the stored best-of-infeed output, ordered by asset and time."""
    infeed_df = load_or_build_infeed(Datasets(spark, input_dir), output_dir)
    return rank_top_n(infeed_df, ["asset_id", "delivery_start"], num_rows, "row_no")


def portfolio_infeed_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the portfolio's best estimate per quarter-hour, broken down by data source."""
    return estimates.aggregate_portfolio_by_source(Datasets(spark, input_dir).estimates)


def redispatch_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the redispatch episodes per asset, with the energy curtailed in each."""
    return estimates.redispatch_episodes(Datasets(spark, input_dir).turned_off)
