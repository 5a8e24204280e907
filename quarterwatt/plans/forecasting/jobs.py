"""Job that builds and writes asset and portfolio forecasts from raw messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.periods import Period
from quarterwatt.operators import forecasts
from quarterwatt.plans import digests
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import ASSET_FORECAST
from quarterwatt.sources.quarantine import quarantine, extract_rejected_messages
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_csv
from quarterwatt.storage.workspace import (
    materialize,
    new_temp_path,
    releases_intermediates,
    run_concurrently,
)


@releases_intermediates
def forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the latest asset and portfolio forecasts, and return the portfolio forecast.

    The portfolio consists of assets present in both the live feed and the technical master data.
    Under ``<output_dir>/forecast``, the job overwrites ``asset_forecast``, ``portfolio_forecast``
    and ``unknown_assets`` (CSV), and the ``quarantine`` of invalid messages. It processes delivery
    dates from ``first_date`` to ``last_date`` (default: all dates).
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    job_dir = paths.join(output_dir, ASSET_FORECAST.job)
    data = Datasets(spark, input_dir, Period.between(first_date, last_date))

    def process_live_feed() -> DataFrame:
        live_digest = digests.live_senders(data.live_messages)
        quarantine(extract_rejected_messages(live_digest), "live_messages", job_dir)
        return materialize(digests.extract_asset_ids(live_digest), "live-asset-ids")

    live_ids, forecast_digest = run_concurrently(
        spark,
        process_live_feed,
        lambda: digests.latest_forecasts(data.forecast_messages, data.period),
    )
    asset_forecast = forecasts.filter_portfolio_assets(
        forecast_digest, live_ids, data.known_asset_ids
    )
    totals = forecasts.portfolio_forecast(asset_forecast).orderBy("delivery_start")
    unknown_assets = _find_unknown_assets(
        data, live_messages=live_ids, forecast_messages=forecast_digest
    )
    portfolio_forecast, *_ = run_concurrently(
        spark,
        lambda: write_csv(totals, paths.join(job_dir, "portfolio_forecast")),
        lambda: ASSET_FORECAST.write(
            asset_forecast.filter(F.isnotnull("value_kw")), output_dir
        ),
        lambda: write_csv(unknown_assets, paths.join(job_dir, "unknown_assets")),
        lambda: quarantine(
            extract_rejected_messages(forecast_digest), "forecast_messages", job_dir
        ),
    )
    return portfolio_forecast


def _find_unknown_assets(data: Datasets, **feeds: DataFrame) -> DataFrame:
    """Return asset IDs missing from the technical master data, with their ``source`` feed."""
    asset_id_dfs = (
        df.select("asset_id", F.lit(name).alias("source")) for name, df in feeds.items()
    )
    return (
        union_by_name(*asset_id_dfs)
        .dropna()
        .distinct()
        .join(data.known_asset_ids, "asset_id", "left_anti")
    )
