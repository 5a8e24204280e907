"""Nightly backfill of late readings into the streamed quarter-hour means."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.storage import paths
from quarterwatt.storage.workspace import new_temp_path
from quarterwatt.streaming.landing import open_stream


def late_measurement_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late readings into the means in ``<output_dir>/measured`` and return the affected rows.

    If the directory has no checkpoint, the stream first processes the live messages, partitioning
    the means by date. A stream started there later resumes from that checkpoint.
    """
    output_dir = output_dir or new_temp_path(spark, "run")
    stream, sources = open_stream(spark, "measured", input_dir, output_dir, daily=True)
    if not paths.exists(spark, stream.path("checkpoint")):
        stream.catch_up(*sources)
    return stream.repair()
