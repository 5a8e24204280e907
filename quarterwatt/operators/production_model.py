"""Predict metered production from the tradeable forecast and the technical data.

Forecast error is mostly a constant multiplicative bias, and output is limited by capacity. The
model therefore has two parameters per asset: a yield factor that minimizes absolute error, making
it robust to bad meter values, and an output ceiling. It is a plain table with one row per asset,
fitted by aggregation and applied by a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import value_if
from quarterwatt.functions.numbers import is_finite, root_mean_square, sum_columns
from quarterwatt.functions.timegrid import local_date, local_midnight
from quarterwatt.operators.series import ASSET_QUARTER_KEY, join_series
from quarterwatt.storage.workspace import broadcast_if_small, materialize

# Meter-to-forecast ratios are binned at this width before they are sorted.
_RATIO_BIN_WIDTH = 0.001
# No ceiling is applied if peak output exceeds the rated capacity by more than this factor.
_CAPACITY_TOLERANCE = 1.05


def examples(
    meter_values: DataFrame, flags: DataFrame, tradeable: DataFrame
) -> DataFrame:
    """Join meter values to tradeable forecasts, excluding redispatched quarter-hours."""
    joined = join_series(meter_values, tradeable)
    return join_series(joined, flags.filter("redispatched"), "left_anti").select(
        *ASSET_QUARTER_KEY, F.col("value_kw").alias("tradeable_kw"), "final_kw"
    )


def hold_out_last_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized examples into train and test sets, holding out the last local date."""
    cutoff = df.agg(local_midnight(local_date(F.max("delivery_start")))).scalar()
    start = F.col("delivery_start")
    return df.filter(start < cutoff), df.filter(start >= cutoff)


def fit(train_df: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit a ``yield_factor`` and a nullable ``ceiling_kw`` for each asset.

    An asset without usable training rows falls back to the median factor of its technology. It gets
    no ceiling because there is no data to validate its rated capacity.
    """
    asset_lookup = assets.select("asset_id", "asset_type", "capacity_kw")
    asset_factors = materialize(
        asset_lookup.join(_fit_yield_factors(train_df), "asset_id", "full"), "plants"
    )
    median_factor = F.percentile_approx("own_factor", 0.5).alias("typical_factor")
    technology_factors = broadcast_if_small(
        asset_factors.groupBy("asset_type").agg(median_factor), "technologies"
    )
    capacity = F.col("capacity_kw")
    has_valid_capacity = (capacity > 0) & (
        F.col("peak_kw") <= capacity * _CAPACITY_TOLERANCE
    )
    return asset_factors.join(technology_factors, "asset_type", "left").select(
        "asset_id",
        F.coalesce("own_factor", "typical_factor", F.lit(1.0)).alias("yield_factor"),
        F.when(has_valid_capacity, F.greatest(capacity, "peak_kw")).alias("ceiling_kw"),
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_kw`` to rows with a ``tradeable_kw``; unknown assets keep their forecast."""
    scaled = F.col("tradeable_kw") * F.coalesce("yield_factor", F.lit(1.0))
    capped = F.least(scaled, "ceiling_kw")
    predicted = F.when(is_finite(capped) & (capped > 0), capped).otherwise(0.0)
    with_model = df.join(model, "asset_id", "left")
    return with_model.select(*df.columns, predicted.alias("predicted_kw"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the MAE and RMSE of the model and of the raw forecast."""
    model_error = F.col("predicted_kw") - F.col("final_kw")
    forecast_error = F.col("tradeable_kw") - F.col("final_kw")
    return predictions.agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(model_error)).alias("model_mae_kw"),
        root_mean_square(model_error).alias("model_rmse_kw"),
        F.avg(F.abs(forecast_error)).alias("forecast_mae_kw"),
        root_mean_square(forecast_error).alias("forecast_rmse_kw"),
    )


def _fit_yield_factors(train_df: DataFrame) -> DataFrame:
    """Fit each asset's L1 regression slope (no intercept) as the forecast-weighted median ratio."""
    forecast = F.col("tradeable_kw")
    ratio = F.col("final_kw") / forecast
    asset_window = Window.partitionBy("asset_id")
    cumulative_weight = F.sum(forecast).over(asset_window.orderBy("bin"))
    return (
        train_df.filter(is_finite(forecast) & (forecast > 0))
        .groupBy("asset_id", F.rint(ratio / _RATIO_BIN_WIDTH).alias("bin"))
        .agg(
            *sum_columns("tradeable_kw", "final_kw"), F.max("final_kw").alias("peak_kw")
        )
        .withColumn(
            "is_past_half", 2 * cumulative_weight >= F.sum(forecast).over(asset_window)
        )
        .groupBy("asset_id")
        .agg(
            F.min_by(ratio, value_if("is_past_half", "bin")).alias("own_factor"),
            F.max("peak_kw").alias("peak_kw"),
        )
    )
