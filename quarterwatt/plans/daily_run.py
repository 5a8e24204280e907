"""Daily pipeline that runs every batch job per delivery date on the ingested tables.

All dates in a run are processed together, with the date as an additional key. Reprocessing one day
reads only that day's data, and a multi-year backfill still takes a fixed number of Spark jobs.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import quarter_hour_mwh, total
from quarterwatt.functions.periods import Period
from quarterwatt.functions.timegrid import delivery_date
from quarterwatt.operators import (
    flat_invoices,
    forecasts,
    imbalance,
    infeed,
    performance,
    trading,
)
from quarterwatt.plans.datasets import Datasets
from quarterwatt.plans.handover import RUN_DATE
from quarterwatt.plans.ingested import IngestedDatasets
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import replace_period
from quarterwatt.storage.workspace import (
    broadcast_if_small,
    materialize,
    new_temp_path,
    releases_intermediates,
    run_concurrently,
)

_SERIES = (
    "live_readings",
    "forecast_points",
    "final_production_upsert",
    "redispatch_flag_series",
    "imbalance_price_series",
    "listed_trades",
    "private_trades",
    "redispatch_events",
)
_DATE_COLUMN = "delivery_date"

type _Store = Callable[[DataFrame, str], DataFrame]


@releases_intermediates
def delivery_day_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    run_date: date = RUN_DATE,
    skip_ingest: bool = False,
) -> DataFrame:
    """Run forecasting, infeed, trading, imbalance, invoicing and reporting per delivery date.

    The job ingests the feeds into ``<output_dir>/ingest``, or reuses the existing tables if
    ``skip_ingest`` is set. It then reads the dates from ``first_date`` to ``last_date`` (default:
    all dates) and overwrites only those partitions of the Parquet tables under
    ``<output_dir>/days``. Each date's results depend only on its own quarter-hours, trades and
    events and on the master data, regardless of the requested range.

    It returns one row of summary metrics per date. This ``summary`` table is written last, and a
    run interrupted before then is safe to rerun.
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    data = IngestedDatasets(
        spark, input_dir, output_dir, Period.between(first_date, last_date)
    )
    if not skip_ingest:
        data.ingest(_SERIES)

    def write_table(df: DataFrame, name: str) -> DataFrame:
        dated_df = df if _DATE_COLUMN in df.columns else df.select("*", delivery_date())
        return replace_period(
            dated_df, paths.join(output_dir, "days", name), _DATE_COLUMN, data.period
        )

    trade_metrics = trading.group_metrics(
        trading.prepare_trades(data.listed_trades), delivery_date()
    )
    (forecast, asset_infeed), (estimates, imbalance_totals), trade_metrics, assets = (
        run_concurrently(
            spark,
            lambda: _write_forecast_and_infeed(data, write_table),
            lambda: _write_estimates_and_imbalance(data, write_table),
            lambda: write_table(trade_metrics, "trading_groups"),
            lambda: materialize(data.asset_dimension, "assets"),
        )
    )
    dates = materialize(
        estimates.select(_DATE_COLUMN)
        .union(trade_metrics.select(_DATE_COLUMN))
        .distinct(),
        "dates",
    )
    invoices, report = run_concurrently(
        spark,
        lambda: write_table(
            _build_invoices(data, assets, dates, asset_infeed, run_date),
            "flat_invoices",
        ),
        lambda: write_table(_report(data, assets, asset_infeed), "asset_performance"),
    )
    summary = _build_summary(
        forecast,
        asset_infeed,
        estimates,
        trade_metrics,
        invoices,
        report,
        imbalance_totals,
    )
    return write_table(summary, "summary")


def _write_forecast_and_infeed(
    data: IngestedDatasets, write_table: _Store
) -> tuple[DataFrame, DataFrame]:
    latest_forecast = forecasts.get_latest_with_control_total(data.spread_points)
    # Without accurate size statistics for the IDs, Spark may sort all points for a sort-merge join.
    known_ids = materialize(data.known_asset_ids, "known-assets")
    in_scope_forecast = forecasts.filter_portfolio_assets(
        latest_forecast, data.live_asset_ids, known_ids
    )
    forecast = write_table(in_scope_forecast, "asset_forecast")
    on_time_forecast = data.by_quarter(forecast.filter(F.isnotnull("value_kw")))
    asset_infeed = infeed.compute_best_of_infeed(
        on_time_forecast, data.measured, by_date=True
    )
    return run_concurrently(
        data.spark,
        lambda: write_table(
            forecasts.portfolio_forecast(forecast), "portfolio_forecast"
        ),
        lambda: write_table(asset_infeed, "asset_infeed"),
    )


def _write_estimates_and_imbalance(
    data: Datasets, write_table: _Store
) -> tuple[DataFrame, DataFrame]:
    estimates = write_table(data.estimates, "best_estimates")
    prices = broadcast_if_small(data.imbalance_prices, "imbalance-prices")
    costs = imbalance.compute_imbalance_costs(
        imbalance.compute_imbalance_volumes(estimates), prices
    )
    totals = imbalance.asset_totals(costs.select("*", delivery_date()), _DATE_COLUMN)
    totals = imbalance.with_portfolio_row(
        materialize(totals, "imbalance-totals"), _DATE_COLUMN
    )
    return estimates, write_table(totals, "imbalance_totals")


def _build_invoices(
    data: Datasets,
    assets: DataFrame,
    dates: DataFrame,
    asset_infeed: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build one invoice per asset and delivery date, including assets with no production."""
    all_dates = dates.agg(F.collect_list(_DATE_COLUMN)).scalar()
    asset_dates = assets.withColumn(_DATE_COLUMN, all_dates).withColumn(
        _DATE_COLUMN, F.explode(_DATE_COLUMN)
    )
    events = data.events.select("*", delivery_date())
    return flat_invoices.build_flat_rate_invoices(
        asset_dates, asset_infeed, events, run_date, by=[_DATE_COLUMN]
    )


def _report(data: Datasets, assets: DataFrame, asset_infeed: DataFrame) -> DataFrame:
    prices = trading.compute_mean_price_by_start(data.listed_trades)
    priced_infeed = performance.with_daily_opening_prices(asset_infeed, prices)
    totals = performance.compute_daily_asset_totals(
        performance.performance_rows(priced_infeed, assets)
    )
    return performance.asset_performance(totals, _DATE_COLUMN)


def _build_summary(
    forecast: DataFrame,
    asset_infeed: DataFrame,
    estimates: DataFrame,
    trade_metrics: DataFrame,
    invoices: DataFrame,
    report: DataFrame,
    imbalance_totals: DataFrame,
) -> DataFrame:
    metrics = union_by_name(
        forecast.select(_DATE_COLUMN, "portfolio_forecast_kw"),
        asset_infeed.select(_DATE_COLUMN, "best_of_infeed_kw"),
        estimates.select(_DATE_COLUMN, "best_kw"),
        trade_metrics.select(_DATE_COLUMN, "num_trades", "revenue_eur"),
        invoices.select(_DATE_COLUMN, "total_gross"),
        report.select(_DATE_COLUMN, "net_revenue_eur"),
        imbalance_totals.filter(F.col("scope") == "portfolio").select(
            _DATE_COLUMN, "cost_eur"
        ),
    )
    return metrics.groupBy(_DATE_COLUMN).agg(
        quarter_hour_mwh(total("portfolio_forecast_kw")).alias("forecast_mwh"),
        quarter_hour_mwh(total("best_of_infeed_kw")).alias("infeed_mwh"),
        quarter_hour_mwh(total("best_kw")).alias("estimate_mwh"),
        total("num_trades").alias("trades"),
        total("revenue_eur").alias("trading_revenue_eur"),
        total("total_gross").alias("invoiced_gross_eur"),
        total("net_revenue_eur").alias("report_net_eur"),
        F.sum("cost_eur").alias("imbalance_cost_eur"),
    )
