"""Ingest each time series into a typed table partitioned by local delivery date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.periods import Period
from quarterwatt.plans.ingested import CLEAN_SERIES, SERIES, IngestedDatasets
from quarterwatt.storage.workspace import new_temp_path, releases_intermediates


@releases_intermediates
def source_ingest_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Ingest all time series and return per-date statistics for the eight validated tables.

    The tables and the ``quarantine`` of invalid records are written under ``<output_dir>/ingest``
    for downstream jobs. Delivery date partitions are overwritten in full, so reruns are idempotent
    even after an interruption. If ``dates`` is given, only those partitions are overwritten.
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    IngestedDatasets(spark, input_dir, output_dir, Period.of_dates(dates)).ingest(
        SERIES
    )
    data = IngestedDatasets(spark, input_dir, output_dir)
    timestamp_dfs = (
        data.stored(name).select(
            F.lit(name).alias("dataset"), "delivery_date", series.time
        )
        for name, series in CLEAN_SERIES.items()
    )
    return (
        union_by_name(
            *(df.toDF("dataset", "delivery_date", "time") for df in timestamp_dfs)
        )
        .groupBy("dataset", "delivery_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
