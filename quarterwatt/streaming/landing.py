"""Run the streaming jobs on files arriving in the input tables' landing directories."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.sources.tables import read_table, table_path
from quarterwatt.storage import paths
from quarterwatt.streaming.base import StreamingJob, read_stream
from quarterwatt.streaming.estimates import BestEstimates
from quarterwatt.streaming.forecasts import LatestForecasts
from quarterwatt.streaming.measurements import QuarterHourMeans
from quarterwatt.streaming.trades import MarketPrices, TradeLedger, TradingMonitor

FILES_PER_BATCH = 1000

STREAMS: dict[str, type[StreamingJob]] = {
    "measured": QuarterHourMeans,
    "latest_forecast": LatestForecasts,
    "best_estimates": BestEstimates,
    "trade_ledger": TradeLedger,
    "market_prices": MarketPrices,
    "trading_monitor": TradingMonitor,
}


def open_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    daily: bool = False,
) -> tuple[StreamingJob, list[DataFrame]]:
    """Return the streaming job that writes to ``<output_dir>/<name>`` and its source DataFrames.

    ``daily`` partitions new tables by date instead of by hour, which suits a few large batches.
    """
    job = STREAMS[name](spark, paths.join(output_dir, name), daily)
    streaming_sources = [
        read_stream(spark, table_path(input_dir, table), table, files_per_batch)
        for table in job.streamed_tables
    ]
    return job, streaming_sources + [
        read_table(spark, input_dir, table) for table in job.static_tables
    ]
