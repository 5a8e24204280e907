"""Incrementally load unprocessed source files into a table in batches."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.storage import paths
from quarterwatt.storage.outputs import read_partitions
from quarterwatt.storage.workspace import broadcast_if_small

# A load is a batch that is merged as a unit and rerun in full after a failure.
NUM_LOADS = 2


@contextmanager
def unmerged_files(records: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield records from files that are new or have changed since the last merge into ``folder``.

    The files are added to the ``<folder>/merged_files`` manifest only if the block succeeds.
    """
    manifest_path = paths.join(folder, "merged_files")
    checksum = F.sum(F.hash(*records.columns)).alias("checksum")
    files = records.groupBy("file_name").agg(F.count("*").alias("records"), checksum)
    manifest = read_partitions(records.sparkSession, manifest_path, files.schema)
    new_files = broadcast_if_small(
        files.join(manifest, files.columns, "left_anti"), "new-files"
    )
    yield records.join(new_files, "file_name", "left_semi")
    if not new_files.isEmpty():
        new_files.write.parquet(manifest_path, mode="append")


def split_into_loads(
    records: DataFrame, issued_on: Column, num_loads: int = NUM_LOADS
) -> list[DataFrame]:
    """Split dated records into at most ``num_loads`` batches with disjoint issue date ranges.

    Files in one range mostly cover the same few delivery dates, so a load rewrites few partitions.
    """
    if num_loads < 1:
        raise ValueError("loads must be at least 1")
    issue_day = F.unix_date(issued_on)
    (days,) = records.agg(F.sort_array(F.collect_set(issue_day))).first()
    day_batches = batched(days, math.ceil(len(days) / num_loads)) if days else ()
    return [
        records.filter(issue_day.between(batch[0], batch[-1])) for batch in day_batches
    ]
