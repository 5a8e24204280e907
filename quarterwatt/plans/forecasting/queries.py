"""Forecast queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.frames import rank_top_n
from quarterwatt.operators import backtest, forecasts
from quarterwatt.operators.series import NUM_TOP_ASSETS, get_top_asset_curves
from quarterwatt.plans.datasets import Datasets
from quarterwatt.storage.workspace import materialize

PREVIEW_ROWS = 50


def forecast_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest forecast for each asset and quarter-hour."""
    return Datasets(spark, input_dir).latest_forecast


def forecast_tradeable(
    spark: SparkSession, input_dir: str, lead: timedelta = forecasts.GATE_CLOSURE
) -> DataFrame:
    """Return the latest forecast issued before gate closure for each asset and quarter-hour."""
    return forecasts.latest_forecast(Datasets(spark, input_dir).forecast_points, lead)


def portfolio_forecast_at_gate(
    spark: SparkSession, input_dir: str, lead: timedelta = forecasts.GATE_CLOSURE
) -> DataFrame:
    """Compare the latest and tradeable portfolio forecasts to show changes after gate closure."""
    candidates = forecasts.build_forecast_candidates(
        Datasets(spark, input_dir).forecast_points, lead
    )
    return forecasts.compute_post_gate_changes(forecasts.gate_winners(candidates))


def forecast_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of assets with a forecast and the portfolio's peak and mean power."""
    return forecasts.forecast_summary(Datasets(spark, input_dir).asset_forecast)


def top_assets_forecast(
    spark: SparkSession, input_dir: str, k: int = NUM_TOP_ASSETS
) -> DataFrame:
    """Return the forecast curves of the top ``k`` assets by mean forecast."""
    forecast = materialize(Datasets(spark, input_dir).asset_forecast, "asset-forecast")
    return get_top_asset_curves(forecast, "value_kw", k)


def forecast_preview(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the asset forecast, ordered by asset and delivery start."""
    forecast = Datasets(spark, input_dir).asset_forecast
    return rank_top_n(forecast, ["asset_id", "delivery_start"], rows, "row_no")


def forecast_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute changes between consecutive forecast versions per asset and quarter-hour."""
    return forecasts.compute_revisions(
        forecasts.deduplicate_versions(Datasets(spark, input_dir).forecast_points)
    )


def profile_scaled_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a fallback from the asset's technology profile wherever its forecast is missing."""
    data = Datasets(spark, input_dir)
    return forecasts.profile_scaled_forecast(data.latest_forecast, data.assets)


def forecast_error_by_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest all forecast versions against measurements, by asset type and lead time in hours."""
    return backtest.compute_error_by_lead_time(
        _compute_forecast_errors(Datasets(spark, input_dir))
    )


def approx_forecast_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate error quantiles by asset type and lead time in hours, to size trading reserves."""
    return backtest.compute_error_quantiles(
        _compute_forecast_errors(Datasets(spark, input_dir))
    )


def _compute_forecast_errors(data: Datasets) -> DataFrame:
    return backtest.forecast_errors(
        forecasts.deduplicate_versions(data.forecast_points), data.measured
    )
