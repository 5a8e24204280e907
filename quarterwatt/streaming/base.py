"""Base class and helpers for streaming jobs: file sources, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterwatt.sources.tables import SCHEMAS
from quarterwatt.storage import paths
from quarterwatt.storage.merging import BY_DELIVERY_DATE, BY_DELIVERY_HOUR, MergedTable
from quarterwatt.storage.outputs import write_parquet


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table from a directory of Parquet files or from a single file."""
    if paths.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = paths.join(parent_dir, "{" + file_name + "}")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so that concurrent writes to several sinks decode it once."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Restarting with the same ``folder`` resumes from the checkpoint. New tables are partitioned by
    hour, or by date if ``daily`` is set, which suits a few large batches that each span days.
    """

    spark: SparkSession
    folder: str
    daily: bool = False

    # Source tables, in the order they are passed to ``decode``.
    streamed_tables: ClassVar[tuple[str, ...]]
    static_tables: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def decode(self, *sources: DataFrame) -> DataFrame:
        """Apply the stateless transformations that turn raw sources into ``apply_batch`` input."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of decoded rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    def start(
        self, *sources: DataFrame, every: timedelta = timedelta(minutes=1)
    ) -> StreamingQuery:
        """Process new input at a fixed trigger interval until the returned query is stopped."""
        trigger_interval = f"{every.total_seconds():.3f} seconds"
        return self._writer(sources).trigger(processingTime=trigger_interval).start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available input in micro-batches and return the result."""
        self._writer(sources).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return paths.join(self.folder, *parts)

    def table(
        self, name: str, schema: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        """Return the named table that this job upserts into."""
        partitioning = BY_DELIVERY_DATE if self.daily else BY_DELIVERY_HOUR
        return MergedTable(self.spark, self.path(name), schema, partitioning, combine)

    def write_side_output(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write the batch's partition of a side output; a retry overwrites that partition."""
        write_parquet(df, self.path(name, f"batch_id={batch_id}"))

    def _writer(self, sources: tuple[DataFrame, ...]) -> DataStreamWriter:
        writer = self.decode(*sources).writeStream.foreachBatch(self.apply_batch)
        return writer.option("checkpointLocation", self.path("checkpoint"))
