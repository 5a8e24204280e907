"""Record validation status and a common quarantine schema for all feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import first_matching_label
from quarterwatt.sources.tables import column_names
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import TIME_FORMAT, write_parquet

STATUS_OK = "ok"


def with_status(records: DataFrame, rejection_rules: Mapping[str, Column]) -> DataFrame:
    """Add ``status``: the name of the first matching rejection rule, or ``ok`` if none match."""
    return records.withColumn(
        "status", first_matching_label(rejection_rules, otherwise=STATUS_OK)
    )


def is_valid() -> Column:
    """Return whether a record passed validation."""
    return F.col("status") == STATUS_OK


def get_rejected_records(checked: DataFrame, source: str) -> DataFrame:
    """Return a checked table's invalid rows as ``source``, ``reason`` and JSON ``record``."""
    return checked.filter(~is_valid()).select(
        F.lit(source).alias("source"),
        F.col("status").alias("reason"),
        F.to_json(F.struct(*column_names(source)), TIME_FORMAT).alias("record"),
    )


def quarantine(checked: DataFrame, source: str, output_dir: str) -> None:
    """Write a checked table's invalid rows to ``<output_dir>/quarantine/<source>``."""
    write_parquet(
        get_rejected_records(checked, source),
        paths.join(output_dir, "quarantine", source),
    )


def with_reject_column(checked_messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``reject``: the message and its status if invalid, otherwise null.

    Passing this narrow column through a plan avoids a second scan of the feed when writing the
    quarantine.
    """
    message = F.struct("message_id", "received_at", "payload", "status")
    return checked_messages.withColumn("reject", F.when(~is_valid(), message)).drop(
        "payload"
    )


def extract_rejected_messages(df: DataFrame) -> DataFrame:
    """Extract the rejected messages from the column added by ``with_reject_column``."""
    return df.filter(F.isnotnull("reject")).select("reject.*")
