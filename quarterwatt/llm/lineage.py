"""Truncate long query plans by materializing intermediate results that survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.storage import paths
from quarterwatt.storage.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "256k",
}
_LIST_TASK_BYTES = 16 * 1024 * 1024
_LISTS_PER_TASK = 2**16


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared workspace and let Spark clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes.

    The files are never read again, but would otherwise fill the disks until the next garbage collection.
    """
    with _override_spark_conf(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        yield


@contextmanager
def filling_tasks(spark: SparkSession) -> Iterator[None]:
    """Coalesce partitions in the block to the session's target size, respecting explicit settings.

    By default Spark spreads even a tiny table across all cores, so each task opens files and
    compiles code for only a few rows. This overhead adds up in a job with many small stages.
    """
    unset_keys = [
        key for key in _COALESCE_PARTITIONS_CONF if spark.conf.get(key, None) is None
    ]
    with _override_spark_conf(
        spark, {key: _COALESCE_PARTITIONS_CONF[key] for key in unset_keys}
    ):
        yield


@contextmanager
def listing_in_memory(table: DataFrame) -> Iterator[None]:
    """Configure Spark to hash-aggregate a materialized ``table`` into similarly sized lists.

    By default a task falls back to sort-based aggregation at 128 groups, as in-memory lists cannot
    spill. This bounds memory by capping the input per task on both sides of the shuffle instead.
    """
    spark = table.sparkSession
    directories = {unquote(file).rpartition("/")[0] for file in table.inputFiles()}
    total_bytes = sum(
        paths.size_in_bytes(spark, directory) for directory in directories
    )
    overrides = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _LISTS_PER_TASK,
        "spark.sql.files.maxPartitionBytes": _LIST_TASK_BYTES,
        "spark.sql.shuffle.partitions": 1 + total_bytes // _LIST_TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _override_spark_conf(spark, overrides):
        yield


def document_key() -> Column:
    """Return a key for joining results back to documents, even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


@contextmanager
def _override_spark_conf(
    spark: SparkSession, values: dict[str, str | int]
) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
