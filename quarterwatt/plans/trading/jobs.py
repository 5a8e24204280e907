"""Job that computes trading metrics per reporting group and for the portfolio."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.periods import Period
from quarterwatt.operators import trading
from quarterwatt.sources.tables import read_table
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import write_csv, write_json
from quarterwatt.storage.workspace import job_folder, run_concurrently


def trading_metrics_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the revenue, volumes and average price of own trades and return them per group.

    Under ``<output_dir>/trading``, overwrites ``trades`` and ``group_metrics`` (CSV) and
    ``portfolio_metrics`` (JSON). Includes trades with delivery from ``first_date`` to
    ``last_date`` (default: all).
    """
    job_dir = job_folder(spark, output_dir, "trading")
    raw_trades = read_table(spark, input_dir, "private_trades")
    trades = trading.prepare_trades(
        Period.between(first_date, last_date).select(raw_trades)
    )
    group_metrics = trading.group_metrics(trades)
    portfolio_metrics = trading.portfolio_metrics(trades)
    written_group_metrics, *_ = run_concurrently(
        spark,
        lambda: write_csv(group_metrics, paths.join(job_dir, "group_metrics")),
        lambda: write_json(portfolio_metrics, paths.join(job_dir, "portfolio_metrics")),
        lambda: write_csv(trades, paths.join(job_dir, "trades")),
    )
    return written_group_metrics
