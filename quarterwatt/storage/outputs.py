"""Readers and writers for job outputs that round-trip losslessly and are overwritten on rerun.

The ``write_*`` functions return a lazy DataFrame over the written files, so downstream steps read
the stored rows instead of recomputing them.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quarterwatt.functions.periods import Period
from quarterwatt.storage import paths

# Spark's default format would truncate timestamps to milliseconds.
TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Standard CSV quoting without trimming, so that any id survives the round trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Ids may contain line breaks, so CSV files are not splittable and must stay small.
_CSV_ROWS_PER_FILE = 1_000_000

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file has its own buffers, so limit the number of concurrent writers per task.
_MAX_WRITERS_PER_TASK = 16
# Without this, Spark does not split skewed partitions of a persisted DataFrame.
_ADAPTIVE_PERSIST_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class MissingOutputError(FileNotFoundError):
    """Raised when the required output of an upstream job is missing or incomplete."""


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    return paths.exists(spark, paths.join(folder, "_SUCCESS"))


def require_output(spark: SparkSession, folder: str, job: str) -> None:
    """Raise ``MissingOutputError`` unless ``job`` has finished writing to ``folder``."""
    if not is_complete(spark, folder):
        raise MissingOutputError(
            f"{folder} is missing or unfinished; run the {job} job"
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(ArrayType(_parse_schema(schema)))))
        .limit(0)
    )


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a directory with CSV files that include a header row."""
    writer = rows.write.options(
        **_CSV_DIALECT, **TIME_FORMAT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    writer.csv(folder, mode="overwrite")
    return read_csv(rows.sparkSession, folder, rows.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``; values that do not match their column type become null."""
    return spark.read.options(**_CSV_DIALECT).csv(folder, schema, multiLine=True)


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a directory with JSON Lines files, including null fields."""
    rows.write.options(**TIME_FORMAT).json(
        folder, mode="overwrite", ignoreNullFields=False
    )
    return rows.sparkSession.read.json(folder, rows.schema)


def write_text(lines: DataFrame, folder: str) -> None:
    """Overwrite a directory with text files, preserving sort order across files by file name."""
    lines.write.mode("overwrite").text(folder)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table."""
    rows.write.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(
    rows: DataFrame, folder: str, column: str, gather: bool = True
) -> DataFrame:
    """Overwrite an entire Parquet table partitioned by ``column``."""
    writer = _create_partitioned_writer(rows, column, gather=gather).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite")
    return read_partitions(rows.sparkSession, folder, rows.schema)


def replace_partitions(
    rows: DataFrame, folder: str, *columns: str, gather: bool = True
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    With ``gather=False`` there is no shuffle, and each task writes one file per partition value.
    """
    writer = _create_partitioned_writer(rows, *columns, gather=gather)
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, mode="overwrite")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default, a task buffers and sorts its rows to keep only one file open at a time. Once it
    reaches the writer limit, it falls back to sorting the remaining rows. A limit already set on
    the session takes precedence.
    """
    with _use_default_conf(spark, _MAX_WRITERS_SETTING, _MAX_WRITERS_PER_TASK):
        yield


@contextmanager
def gathered(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Rebalance and sort by partition column, then persist for several ``gather=False`` writes.

    The rows stay on executor disks until the context exits, so they need not fit in memory.
    """
    rebalanced_df = rows.hint("rebalance", column).sortWithinPartitions(column)
    with _use_default_conf(rows.sparkSession, _ADAPTIVE_PERSIST_SETTING, True):
        rebalanced_df.persist(StorageLevel.DISK_ONLY)
    try:
        yield rebalanced_df
    finally:
        rebalanced_df.unpersist()


def append_partitioned(rows: DataFrame, folder: str, column: str) -> None:
    """Append rows to a partitioned table without modifying existing files."""
    _create_partitioned_writer(rows, column).parquet(folder, mode="append")


def refresh_partitions(
    rows: DataFrame,
    folder: str,
    column: str,
    is_due: Callable[[str], bool],
    gather: bool = True,
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others due for refresh.

    ``is_due`` is called with the directory name of each existing partition.
    """
    spark = rows.sparkSession
    paths_to_refresh = [
        paths.join(folder, name)
        for name in list_partitions(spark, folder)
        if is_due(name)
    ]
    files_before = {
        partition: paths.list_dir(spark, partition) for partition in paths_to_refresh
    }
    replace_partitions(rows, folder, column, gather=gather)
    for partition, files in files_before.items():
        if files == paths.list_dir(spark, partition):
            write_parquet(rows.drop(column).limit(0), partition)


def replace_period(
    rows: DataFrame, folder: str, column: str, period: Period
) -> DataFrame:
    """Overwrite one period of a table partitioned by date or month, and return its rows."""
    if not period.is_limited:
        return write_partitioned(rows, folder, column)
    refresh_partitions(rows, folder, column, period.covers_partition)
    return read_period(rows.sparkSession, folder, rows.schema, column, period)


def read_period(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    column: str,
    period: Period,
) -> DataFrame:
    """Read one period of a partitioned table, pruning other partitions before listing files."""
    partitions = [
        name for name in list_partitions(spark, folder) if period.covers_partition(name)
    ]
    return read_partitions(spark, folder, schema, partitions).filter(
        period.covers(column)
    )


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """The partitions of a table by folder name, such as ``delivery_date=2025-03-30``."""
    return [name for name in paths.list_dir(spark, folder) if "=" in name]


def partitions_for(rows: DataFrame, column: str) -> list[str]:
    """Return the partition directory name for each distinct value of ``column``."""
    (values,) = rows.agg(F.collect_set(column).cast("array<string>")).first()
    return [f"{column}={value}" for value in values]


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read a partitioned table, or only the given partitions without listing files in the rest."""
    if only is None:
        input_paths = [folder] if paths.exists(spark, folder) else []
    else:
        existing_partitions = set(list_partitions(spark, folder))
        input_paths = [
            paths.join(folder, name) for name in only if name in existing_partitions
        ]
    if not input_paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", folder).parquet(*input_paths)
    return df.select(*_parse_schema(schema).names)


@contextmanager
def _use_default_conf(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _create_partitioned_writer(
    rows: DataFrame, *columns: str, gather: bool = True
) -> DataFrameWriter:
    # Rebalancing avoids small files while still splitting skewed partitions across tasks.
    return (rows.hint("rebalance", *columns) if gather else rows).write.partitionBy(
        *columns
    )
