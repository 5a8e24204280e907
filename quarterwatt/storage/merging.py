"""Idempotent upserts into a partitioned Parquet table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.functions.timegrid import delivery_date, format_hour
from quarterwatt.storage import outputs, paths


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. Its ``value`` must be derived from the row's key."""

    column: str
    data_type: str
    value: Callable[[], Column]


BY_DELIVERY_DATE = Partitioning("delivery_date", "date", delivery_date)
BY_EXECUTION_DATE = Partitioning(
    "execution_date", "date", lambda: F.to_date("execution_time")
)

# For streams with frequent micro-batches, so each batch touches hours instead of whole days.
BY_DELIVERY_HOUR = Partitioning(
    "delivery_hour", "string", lambda: format_hour("delivery_start")
)
BY_EXECUTION_HOUR = Partitioning(
    "execution_hour", "string", lambda: format_hour("execution_time")
)

# For tables where every load updates nearly every key, such as full snapshots.
SINGLE_PARTITION = Partitioning("part", "string", lambda: F.lit("all"))

_PARTITIONING_BY_COLUMN = {
    spec.column: spec
    for spec in (
        BY_DELIVERY_DATE,
        BY_EXECUTION_DATE,
        BY_DELIVERY_HOUR,
        BY_EXECUTION_HOUR,
    )
}


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table in ``<folder>/current`` with recoverable partition overwrites.

    New partitions are fully staged in ``<folder>/pending`` before being committed to the table.
    If the commit is interrupted, the next writer completes it from the staged files. ``pending``
    holds only the latest change, so it does not grow over time. Concurrent writers are not
    supported.

    ``partitioning`` applies only to new tables; an existing table keeps its partitioning.
    """

    spark: SparkSession
    folder: str
    schema: str
    partitioning: Partitioning

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all). The result is empty before the first write."""
        return self._read("current", partitions).drop(self._layout.column)

    def partitions(self) -> list[str]:
        """Return the sorted directory names of the existing partitions."""
        return outputs.list_partitions(self.spark, self._path("current"))

    def partitions_for(self, df: DataFrame) -> list[str]:
        """Return the directory names of the partitions that ``df`` would be written to."""
        return outputs.partitions_for(self._divided(df), self._layout.column)

    def file_count(self, partition: str) -> int:
        """Return the number of files in a partition."""
        return len(paths.list_dir(self.spark, self._path("current", partition)))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        outputs.append_partitioned(
            self._divided(df), self._path("current"), self._layout.column
        )

    def replace(self, df: DataFrame, progress: dict[str, int] | None = None) -> None:
        """Overwrite the partitions present in ``df`` and record ``progress`` in the same commit."""
        column = self._layout.column
        staging_dir = self._path("pending")
        with outputs.gathered(self._divided(df), column) as pending_df:
            outputs.write_partitioned(pending_df, staging_dir, column, gather=False)
            for writer, load_id in (progress or {}).items():
                paths.write_marker(
                    self.spark,
                    paths.join(staging_dir, "_progress", writer),
                    str(load_id),
                )
            paths.write_marker(self.spark, paths.join(staging_dir, "_READY"))
            self.finish(pending_df)

    def finish(self, pending_df: DataFrame | None = None) -> None:
        """Commit the staged partitions, unless they are incomplete or already committed.

        The staged files are read back only if ``pending_df`` is not provided.
        """
        markers = paths.list_dir(self.spark, self._path("pending"))
        if "_READY" not in markers or "_COPIED" in markers:
            return
        df = self._read("pending") if pending_df is None else pending_df
        outputs.replace_partitions(
            df, self._path("current"), self._layout.column, gather=False
        )
        for writer in paths.list_dir(self.spark, self._path("pending", "_progress")):
            load_id = paths.read_marker(
                self.spark, self._path("pending", "_progress", writer)
            )
            paths.write_marker(self.spark, self._path("progress", writer), load_id)
        paths.write_marker(self.spark, self._path("pending", "_COPIED"))

    def last_load(self, writer: str) -> int:
        """Complete any pending commit and return the writer's last load id, or -1 if none."""
        self.finish()
        return int(paths.read_marker(self.spark, self._path("progress", writer)) or -1)

    @cached_property
    def _layout(self) -> Partitioning:
        names = self.partitions() or outputs.list_partitions(
            self.spark, self._path("pending")
        )
        column = names[0].partition("=")[0] if names else None
        return _PARTITIONING_BY_COLUMN.get(column, self.partitioning)

    def _divided(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._layout.column, self._layout.value())

    def _read(
        self, subdir: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {self._layout.column} {self._layout.data_type}"
        return outputs.read_partitions(
            self.spark, self._path(subdir), schema, partitions
        )

    def _path(self, *parts: str) -> str:
        return paths.join(self.folder, *parts)


@dataclass(frozen=True)
class MergedTable(PartitionedTable):
    """A table with one row per key, updated by upserting loads or micro-batches.

    ``combine`` aggregates rows to one per key, with the columns of ``schema``. It must accept its
    own output as input and be commutative and associative.
    """

    combine: Callable[[DataFrame], DataFrame]

    def merge(
        self, df: DataFrame, load_id: int | None = None, writer: str = "stream"
    ) -> None:
        """Upsert a load, rewriting only the affected partitions.

        Load ids must increase per writer; a load at or below the last committed id is skipped.
        Omit the id when ``combine`` is unaffected by duplicates.
        """
        last_load_id = self.last_load(writer)
        if load_id is not None and load_id <= last_load_id:
            return
        updates_df = self.combine(df)
        progress = {} if load_id is None else {writer: load_id}
        existing_partitions = set(self.partitions())
        if not existing_partitions:
            self.replace(updates_df, progress)
            return
        updates_df.persist()
        try:
            affected_partitions = (
                set(self.partitions_for(updates_df)) & existing_partitions
            )
            merged_df = (
                self.combine(updates_df.unionByName(self.read(affected_partitions)))
                if affected_partitions
                else updates_df
            )
            self.replace(merged_df, progress)
        finally:
            updates_df.unpersist()
