"""Jobs that write and restate asset production data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.periods import Period
from quarterwatt.functions.timegrid import delivery_date
from quarterwatt.operators import estimates, infeed, measurements
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import ASSET_FORECAST, ASSET_INFEED
from quarterwatt.plans.ingested import load_datasets
from quarterwatt.sources import grid_operator
from quarterwatt.sources.quarantine import quarantine, extract_rejected_messages
from quarterwatt.storage import outputs, paths
from quarterwatt.storage.workspace import (
    job_folder,
    materialize,
    new_temp_path,
    releases_intermediates,
    run_concurrently,
)

RESTATEMENT_CUTOFF = date(2025, 3, 31)

_log = logging.getLogger(__name__)


@releases_intermediates
def best_of_infeed_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write and return the greater of forecast and measured power per asset and quarter-hour.

    The job reads the forecasting job's output from ``output_dir`` and falls back to measurements
    only if it is missing. If ``output_dir`` is None, it computes and writes the forecast first.
    Under ``<output_dir>/infeed``, it overwrites ``asset_infeed`` and ``portfolio_infeed`` (CSV),
    ``metrics`` (JSON) and the ``quarantine`` of invalid messages. It processes delivery dates
    from ``first_date`` to ``last_date`` (default: all dates).
    """
    data = Datasets(spark, input_dir, Period.between(first_date, last_date))
    if output_dir is None:
        output_dir = new_temp_path(spark, "run")
        ASSET_FORECAST.write(data.forecast_and_measured[0], output_dir)

    forecast = data.period.select(_read_stored_forecast(spark, output_dir))
    measured = measurements.compute_means_from_totals(data.live_digest)
    asset_infeed = materialize(
        infeed.compute_best_of_infeed(forecast, measured), "infeed"
    )
    portfolio_infeed = infeed.portfolio_infeed(asset_infeed)
    metrics = infeed.infeed_metrics(asset_infeed)
    job_dir = paths.join(output_dir, ASSET_INFEED.job)
    output_df, *_ = run_concurrently(
        spark,
        lambda: ASSET_INFEED.write(asset_infeed, output_dir),
        lambda: outputs.write_csv(
            portfolio_infeed, paths.join(job_dir, "portfolio_infeed")
        ),
        lambda: outputs.write_json(metrics, paths.join(job_dir, "metrics")),
        lambda: quarantine(
            extract_rejected_messages(data.live_digest), "live_messages", job_dir
        ),
    )
    return output_df


def load_or_build_infeed(data: Datasets, output_dir: str | None) -> DataFrame:
    """Read the infeed job's output, or build it in a temporary path if ``output_dir`` is None."""
    if output_dir is not None:
        return data.period.select(ASSET_INFEED.read(data.spark, output_dir))
    forecast, measured = data.forecast_and_measured
    asset_infeed = infeed.compute_best_of_infeed(
        materialize(forecast.drop("version"), "asset-forecast"), measured
    )
    return ASSET_INFEED.write(asset_infeed, new_temp_path(data.spark, "run"))


@releases_intermediates
def best_of_infeed_priority(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Write and return each asset's best production estimate, partitioned by delivery date.

    Under ``<output_dir>/estimates``, the job overwrites the ``best_estimates`` (Parquet) partitions
    from ``first_date`` to ``last_date`` (default: all dates) and ``unassigned_metering_points``
    (CSV), which lists metering points with no matching asset. If ``ingest_dir`` is set to the output
    directory of an earlier ingest, it reads only those dates from there instead of the raw feeds.
    """
    job_dir = job_folder(spark, output_dir, "estimates")
    data = load_datasets(
        spark, input_dir, ingest_dir, Period.between(first_date, last_date)
    )
    grid_series = materialize(
        union_by_name(data.meter_values, data.flags), "grid-series"
    )
    best_estimates = _with_delivery_date(
        estimates.best_estimates(data.production_sources(grid_series))
    )
    unassigned_points = estimates.unassigned_metering_points(
        grid_series, data.metering_points
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: outputs.replace_period(
            best_estimates, _estimate_table_path(job_dir), "delivery_date", data.period
        ),
        lambda: outputs.write_csv(
            unassigned_points, paths.join(job_dir, "unassigned_metering_points")
        ),
    )
    return output_df.drop("delivery_date")


def infeed_restatement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = RESTATEMENT_CUTOFF,
) -> DataFrame:
    """Restate stored estimates using meter files issued after ``cutoff`` and return the changes.

    If ``<output_dir>/estimates`` has no estimates yet, a baseline as of the cutoff is written first.
    Only date partitions with changed values are overwritten, so a rerun rewrites nothing.
    """
    table_path = _estimate_table_path(job_folder(spark, output_dir, "estimates"))
    data = Datasets(spark, input_dir)
    is_after_cutoff = F.col("issued_on") > cutoff

    def write_baseline_if_missing() -> None:
        if not outputs.is_complete(spark, table_path):
            values_at_cutoff = grid_operator.meter_values(
                data.meter_records.filter(~is_after_cutoff)
            )
            baseline = estimates.best_estimates(
                data.production_sources(values_at_cutoff, data.flags)
            )
            outputs.write_partitioned(
                _with_delivery_date(baseline), table_path, "delivery_date"
            )

    def read_affected_partitions(df: DataFrame) -> DataFrame:
        partitions = outputs.partitions_for(df.select(delivery_date()), "delivery_date")
        return outputs.read_partitions(
            spark, table_path, estimates.ESTIMATE_SCHEMA, partitions
        )

    late_values = data.by_asset(
        grid_operator.meter_values(data.meter_records.filter(is_after_cutoff))
    )
    _, new_values = run_concurrently(
        spark,
        write_baseline_if_missing,
        lambda: materialize(late_values, "later-values"),
    )
    changes = estimates.restatements(read_affected_partitions(new_values), new_values)
    changes = materialize(changes, "restatements")
    restated_estimates = estimates.apply_restatements(
        read_affected_partitions(changes), changes
    )
    outputs.replace_partitions(
        _with_delivery_date(restated_estimates), table_path, "delivery_date"
    )
    return changes


def _read_stored_forecast(spark: SparkSession, output_dir: str) -> DataFrame:
    if ASSET_FORECAST.is_stored(spark, output_dir):
        return ASSET_FORECAST.read(spark, output_dir)
    _log.warning(
        "No asset forecast in %s; going on with measurements alone", output_dir
    )
    return outputs.create_empty_df(spark, ASSET_FORECAST.schema)


def _estimate_table_path(job_dir: str) -> str:
    return paths.join(job_dir, "best_estimates")


def _with_delivery_date(df: DataFrame) -> DataFrame:
    return df.select("*", delivery_date())
