"""Reporting job that writes asset metrics, portfolio metrics and the text report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.periods import Period
from quarterwatt.operators import performance
from quarterwatt.operators.report_text import render_report_lines
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import RUN_DATE
from quarterwatt.plans.infeed.jobs import load_or_build_infeed
from quarterwatt.plans.reporting.queries import build_report_rows
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_csv, write_json, write_text
from quarterwatt.storage.workspace import (
    job_folder,
    materialize,
    releases_intermediates,
    run_concurrently,
)


@releases_intermediates
def performance_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the performance report and return the per-asset metrics.

    Reads the infeed job's output from ``output_dir`` and raises ``MissingOutputError`` if it is
    missing. If ``output_dir`` is omitted, that output is built first. Overwrites ``rows`` and
    ``asset_metrics`` (CSV), ``portfolio_metrics`` (JSON) and ``report`` (text) under
    ``<output_dir>/performance``. Covers delivery dates from ``first_date`` to ``last_date``
    (all dates by default).
    """
    folder = job_folder(spark, output_dir, "performance")
    data = Datasets(spark, input_dir, Period.between(first_date, last_date))
    report_df = materialize(
        build_report_rows(data, load_or_build_infeed(data, output_dir)),
        "performance-rows",
    )
    asset_metrics, _ = run_concurrently(
        spark,
        lambda: _write_summaries(report_df, folder, run_date),
        lambda: write_csv(report_df, paths.join(folder, "rows")),
    )
    return asset_metrics


def _write_summaries(report_df: DataFrame, folder: str, run_date: date) -> DataFrame:
    totals = materialize(performance.asset_totals(report_df), "asset-totals")
    asset_metrics = performance.asset_performance(totals)
    portfolio_metrics = performance.portfolio_performance(totals)
    lines = render_report_lines(totals, run_date).select("line")
    stored_asset_metrics, *_ = run_concurrently(
        report_df.sparkSession,
        lambda: write_csv(asset_metrics, paths.join(folder, "asset_metrics")),
        lambda: write_json(portfolio_metrics, paths.join(folder, "portfolio_metrics")),
        lambda: write_text(lines, paths.join(folder, "report")),
    )
    return stored_asset_metrics
