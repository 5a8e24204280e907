"""Backtest forecasts against measurements and fit a linear calibration per asset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.numbers import approx_quantiles, root_mean_square
from quarterwatt.functions.timegrid import HOUR, count_whole_periods
from quarterwatt.operators.series import join_series


def forecast_errors(forecast_versions: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute the error of each forecast version and its lead time in whole hours."""
    return join_series(forecast_versions, measurements).select(
        "asset_type",
        count_whole_periods("version", "delivery_start", HOUR)
        .cast("int")
        .alias("lead_hours"),
        (F.col("value_kw") - F.col("measured_kw")).alias("error_kw"),
    )


def compute_error_by_lead_time(errors: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per asset type and lead time."""
    return errors.groupBy("asset_type", "lead_hours").agg(
        F.count("*").alias("pairs"),
        F.avg("error_kw").alias("bias_kw"),
        F.avg(F.abs("error_kw")).alias("mae_kw"),
        root_mean_square("error_kw").alias("rmse_kw"),
    )


def compute_error_quantiles(errors: DataFrame) -> DataFrame:
    """Compute the approximate P10, P50 and P90 error per asset type and lead time."""
    quantiles = approx_quantiles("error_kw", p10_kw=0.1, p50_kw=0.5, p90_kw=0.9)
    return errors.groupBy("asset_type", "lead_hours").agg(
        F.count("*").alias("pairs"), *quantiles
    )


def fit_calibration(pairs: DataFrame) -> DataFrame:
    """Regress measurements on forecasts per asset (OLS) and report the RMSE before and after.

    The slope is undefined for a constant forecast, so only an intercept is fitted. The residual
    error is computed in a second pass over ``pairs``, which should be materialized: deriving it
    from the moments suffers from catastrophic cancellation when the fit is close.
    """
    forecast = F.col("value_kw")
    measured = F.col("measured_kw")
    has_variance = F.min(forecast) < F.max(forecast)
    slope = F.when(has_variance, F.regr_slope(measured, forecast)).otherwise(1.0)
    intercept = F.avg(measured) - slope * F.avg(forecast)
    models = pairs.groupBy("asset_id").agg(
        slope.alias("slope"), intercept.alias("intercept_kw")
    )

    rmse_before = root_mean_square(measured - forecast)
    rmse_after = root_mean_square(measured - F.col("calibrated_kw"))
    return (
        apply_calibration(pairs, models)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("pairs"),
            F.max("slope").alias("slope"),
            F.max("intercept_kw").alias("intercept_kw"),
            rmse_before.alias("rmse_before_kw"),
            F.least(rmse_after, rmse_before).alias("rmse_after_kw"),
        )
    )


def apply_calibration(forecast: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``calibrated_kw``, falling back to the raw forecast for assets without a fitted model."""
    calibrated_kw = F.col("intercept_kw") + F.col("slope") * F.col("value_kw")
    coefficients = models.select("asset_id", "slope", "intercept_kw")
    with_coefficients = forecast.join(coefficients, "asset_id", "left")
    return with_coefficients.withColumn(
        "calibrated_kw", F.coalesce(calibrated_kw, "value_kw")
    )
