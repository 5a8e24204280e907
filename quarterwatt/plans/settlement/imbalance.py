"""Imbalance costs caused by deviations from the forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.periods import Period
from quarterwatt.functions.timegrid import delivery_date
from quarterwatt.operators import imbalance
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.ingested import load_datasets
from quarterwatt.sources.quarantine import quarantine
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import replace_period, write_csv, write_parquet
from quarterwatt.storage.workspace import (
    broadcast_if_small,
    job_folder,
    releases_intermediates,
    run_concurrently,
)


def imbalance_quarter_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the imbalance volume and penalty per asset and quarter-hour."""
    return _compute_costs(Datasets(spark, input_dir))


def imbalance_netting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the portfolio's netted imbalance cost with the assets' standalone costs."""
    datasets = Datasets(spark, input_dir)
    return imbalance.compute_netted_costs(
        _compute_volumes(datasets), datasets.imbalance_prices
    )


@releases_intermediates
def imbalance_cost_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """Write the imbalance costs and return the asset and portfolio totals.

    Under ``<output_dir>/imbalance``, overwrites the dates from ``first_date`` to ``last_date``
    (default: all) in ``costs`` (Parquet), their ``totals`` (Parquet) and
    ``unpriced_quarter_hours`` (CSV), and the ``quarantine`` of invalid price records. If
    ``ingest_dir`` points to the output of an earlier ingest, only those dates are read from it.
    """
    job_dir = job_folder(spark, output_dir, "imbalance")
    datasets = load_datasets(
        spark, input_dir, ingest_dir, Period.between(first_date, last_date)
    )
    dated_costs = _compute_costs(datasets).select("*", delivery_date())
    costs = replace_period(
        dated_costs, paths.join(job_dir, "costs"), "delivery_date", datasets.period
    )
    totals = imbalance.with_portfolio_row(imbalance.asset_totals(costs))
    unpriced = imbalance.find_unpriced_quarters(costs)
    written_totals, *_ = run_concurrently(
        spark,
        lambda: write_parquet(totals, paths.join(job_dir, "totals")),
        lambda: write_csv(unpriced, paths.join(job_dir, "unpriced_quarter_hours")),
        lambda: quarantine(datasets.imbalance_records, "imbalance_prices", job_dir),
    )
    return written_totals


def _compute_costs(datasets: Datasets) -> DataFrame:
    prices = broadcast_if_small(datasets.imbalance_prices, "imbalance-prices")
    return imbalance.compute_imbalance_costs(_compute_volumes(datasets), prices)


def _compute_volumes(datasets: Datasets) -> DataFrame:
    return imbalance.compute_imbalance_volumes(
        datasets.production_sources(datasets.meter_values)
    )
