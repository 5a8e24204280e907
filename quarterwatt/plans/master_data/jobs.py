"""Jobs that merge contract snapshots into stored tables, regardless of arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwatt.operators import contracts
from quarterwatt.plans.loading import NUM_LOADS, split_into_loads, unmerged_files
from quarterwatt.sources.tables import read_table
from quarterwatt.storage.merging import SINGLE_PARTITION, MergedTable
from quarterwatt.storage.workspace import job_folder


def contracts_latest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    num_loads: int = NUM_LOADS,
) -> DataFrame:
    """Upsert snapshots into ``<output_dir>/contracts`` and return the current contract terms."""
    folder = job_folder(spark, output_dir, "contracts")
    table = MergedTable(
        spark,
        folder,
        contracts.TERMS_SCHEMA,
        SINGLE_PARTITION,
        contracts.newest_records,
    )
    _merge_new_snapshots(table, input_dir, num_loads, lambda records: records)
    return table.read().drop("line_no")


def contract_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    num_loads: int = NUM_LOADS,
) -> DataFrame:
    """Merge snapshots into ``<output_dir>/contract_history`` and return the revision history."""
    folder = job_folder(spark, output_dir, "contract_history")
    table = MergedTable(
        spark,
        folder,
        contracts.HISTORY_SCHEMA,
        SINGLE_PARTITION,
        contracts.merge_history,
    )
    _merge_new_snapshots(table, input_dir, num_loads, contracts.sightings)
    return table.read().drop("seen_in")


def _merge_new_snapshots(
    table: MergedTable,
    input_dir: str,
    num_loads: int,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    snapshots = read_table(table.spark, input_dir, "asset_contracts")
    with unmerged_files(snapshots, table.folder) as new_snapshots:
        for batch in split_into_loads(
            contracts.contract_records(new_snapshots),
            F.to_date("snapshot_at"),
            num_loads,
        ):
            table.merge(transform(batch))
