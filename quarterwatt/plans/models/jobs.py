"""Jobs that train, save and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.operators import backtest, profile_clusters
from quarterwatt.operators import production_model as yield_model
from quarterwatt.operators.series import ASSET_QUARTER_KEY, join_series
from quarterwatt.plans.datasets import Datasets
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import require_output, write_json, write_parquet
from quarterwatt.storage.workspace import job_folder, materialize, new_temp_path


def asset_profile_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clusters: int = profile_clusters.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster assets by daily production profile; a large ``distance`` indicates an outlier.

    The cluster centroids are written to ``<output_dir>/cluster_profiles`` (Parquet).
    """
    data = Datasets(spark, input_dir)
    profiles = materialize(
        profile_clusters.build_load_profiles(data.measured, data.assets), "profiles"
    )
    assignments = profile_clusters.assign_clusters(profiles, clusters)
    folder = job_folder(spark, output_dir, "cluster_profiles")
    centroids = write_parquet(profile_clusters.compute_centroids(assignments), folder)
    return profile_clusters.describe_members(assignments, centroids)


def forecast_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear calibration from tradeable forecast to measured power for each asset.

    The result is written to ``<output_dir>/calibration`` (Parquet) for ``calibrated_forecast``.
    """
    data = Datasets(spark, input_dir)
    joined_df = join_series(data.tradeable_forecast, data.measured)
    train_df = materialize(
        joined_df.select("asset_id", "value_kw", "measured_kw"), "pairs"
    )
    coefficients = backtest.fit_calibration(train_df)
    return write_parquet(coefficients, job_folder(spark, output_dir, "calibration"))


def calibrated_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the calibration saved in ``output_dir`` to the tradeable forecast.

    If ``output_dir`` is omitted, the calibration is first fitted on the same input.
    """
    if output_dir is None:
        output_dir = new_temp_path(spark, "run")
        forecast_calibration(spark, input_dir, output_dir)
    coefficients = _read_model(
        spark, paths.join(output_dir, "calibration"), "forecast_calibration"
    )
    calibrated = backtest.apply_calibration(
        Datasets(spark, input_dir).tradeable_forecast, coefficients
    )
    return calibrated.select(*ASSET_QUARTER_KEY, "value_kw", "calibrated_kw")


def production_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of metered production and return its predictions for the held-out last day.

    Overwrites ``model`` (Parquet) and ``held_out_error`` (JSON, for both the model and the raw
    forecast) under ``<output_dir>/production_model``.
    """
    folder = job_folder(spark, output_dir, "production_model")
    data = Datasets(spark, input_dir)
    examples = yield_model.examples(
        data.by_asset(data.meter_values),
        data.by_asset(data.flags),
        data.tradeable_forecast,
    )
    train_df, holdout_df = yield_model.hold_out_last_day(
        materialize(examples, "examples")
    )
    model = write_parquet(
        yield_model.fit(train_df, data.assets), paths.join(folder, "model")
    )
    predictions = yield_model.predict(holdout_df, model)
    write_json(yield_model.evaluate(predictions), paths.join(folder, "held_out_error"))
    return predictions


def predicted_production(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict production for each tradeable forecast using the model saved in ``output_dir``.

    If ``output_dir`` is omitted, the model is first trained on the same input.
    """
    if output_dir is None:
        output_dir = new_temp_path(spark, "run")
        production_model(spark, input_dir, output_dir)
    model_path = paths.join(output_dir, "production_model", "model")
    forecast = Datasets(spark, input_dir).tradeable_forecast
    features = forecast.select(
        *ASSET_QUARTER_KEY, F.col("value_kw").alias("tradeable_kw")
    )
    return yield_model.predict(
        features, _read_model(spark, model_path, "production_model")
    )


def _read_model(spark: SparkSession, model_path: str, job_name: str) -> DataFrame:
    require_output(spark, model_path, job_name)
    return spark.read.parquet(model_path)
