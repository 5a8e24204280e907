"""Compute quarter-hour means from the live feed and backfill late-arriving readings."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.numbers import sum_columns
from quarterwatt.functions.timegrid import QUARTER_HOUR, to_micros, micros_between
from quarterwatt.operators.measurements import (
    reading_quarter,
    to_partial_totals,
    mean_with_min_readings,
)
from quarterwatt.operators.series import ASSET_QUARTER_KEY
from quarterwatt.sources.live_feed import check_live_messages, decode_readings
from quarterwatt.sources.quarantine import (
    get_rejected_records,
    with_reject_column,
    extract_rejected_messages,
)
from quarterwatt.storage.merging import MergedTable
from quarterwatt.storage.outputs import is_complete, read_partitions
from quarterwatt.storage.workspace import run_concurrently
from quarterwatt.streaming.base import StreamingJob, cached

ALLOWED_LATENESS = timedelta(minutes=30)

_MEANS_SCHEMA = """
    asset_id string, delivery_start timestamp_ntz, kw_sum double, readings bigint,
    late_kw_sum double, late_readings bigint, measured_kw double"""
_READINGS_SCHEMA = """
    message_id bigint, point_no int, asset_id string, measured_at timestamp_ntz, kw double,
    received_at timestamp_ntz"""


@dataclass(frozen=True)
class QuarterHourMeans(StreamingJob):
    """Update each asset's quarter-hour means as live messages arrive.

    A reading is late if its message was received more than ``allowed_lateness`` after its
    quarter-hour ended. Lateness depends only on the message, never on batch boundaries. Late
    readings are written to a side output and merged later by ``repair``.
    """

    allowed_lateness: timedelta = ALLOWED_LATENESS

    streamed_tables = ("live_messages",)

    def decode(self, messages: DataFrame) -> DataFrame:
        return with_reject_column(check_live_messages(messages))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        delay_micros = micros_between(reading_quarter(), "received_at") - to_micros(
            QUARTER_HOUR
        )
        is_late = delay_micros > to_micros(self.allowed_lateness)
        zero_late_totals = {"late_kw_sum": F.lit(0.0), "late_readings": F.lit(0)}
        with cached(batch) as messages:
            readings = decode_readings(messages)
            on_time_totals = to_partial_totals(readings.filter(~is_late)).withColumns(
                zero_late_totals
            )
            rejected_df = get_rejected_records(
                extract_rejected_messages(messages), "live_messages"
            )
            run_concurrently(
                self.spark,
                lambda: self._means.merge(on_time_totals, batch_id),
                lambda: self.write_side_output(
                    readings.filter(is_late), "late", batch_id
                ),
                lambda: self.write_side_output(rejected_df, "quarantine", batch_id),
            )

    def result(self) -> DataFrame:
        reading_count = (F.col("readings") + F.col("late_readings")).alias("readings")
        return self._measured().select(*ASSET_QUARTER_KEY, "measured_kw", reading_count)

    def late_readings(self) -> DataFrame:
        """Return the late readings from the side output."""
        return read_partitions(self.spark, self.path("late"), _READINGS_SCHEMA)

    def repair(self) -> DataFrame:
        """Merge late readings into the means and return all quarter-hours with late readings.

        Reads only the batches since the last repair and rewrites only the affected partitions.
        Run it while the stream is stopped, since the table does not support concurrent writers.
        """
        first_batch_id = self._means.last_load("repair") + 1
        partition_names = (f"batch_id={batch_id}" for batch_id in count(first_batch_id))
        complete_partitions = takewhile(
            lambda name: is_complete(self.spark, self.path("late", name)),
            partition_names,
        )
        if batches := list(complete_partitions):
            late_totals = (
                to_partial_totals(
                    read_partitions(
                        self.spark, self.path("late"), _READINGS_SCHEMA, batches
                    )
                )
                .withColumnsRenamed(
                    {"kw_sum": "late_kw_sum", "readings": "late_readings"}
                )
                .withColumns({"kw_sum": F.lit(0.0), "readings": F.lit(0)})
            )
            self._means.merge(
                late_totals, first_batch_id + len(batches) - 1, writer="repair"
            )
        streamed_kw = mean_with_min_readings("kw_sum", "readings")
        repaired_df = self._measured().filter(F.col("late_readings") > 0)
        return repaired_df.select(
            *ASSET_QUARTER_KEY,
            "late_readings",
            streamed_kw.alias("streamed_kw"),
            F.col("measured_kw").alias("repaired_kw"),
            F.when(streamed_kw.isNull(), "inserted")
            .otherwise("updated")
            .alias("repair_kind"),
        )

    @property
    def _means(self) -> MergedTable:
        return self.table("means", _MEANS_SCHEMA, _merge_partial_totals)

    def _measured(self) -> DataFrame:
        return self._means.read().filter(F.isnotnull("measured_kw"))


def _merge_partial_totals(parts: DataFrame) -> DataFrame:
    kw_sum = F.col("kw_sum") + F.col("late_kw_sum")
    reading_count = F.col("readings") + F.col("late_readings")
    return (
        parts.groupBy(*ASSET_QUARTER_KEY)
        .agg(*sum_columns("kw_sum", "readings", "late_kw_sum", "late_readings"))
        .withColumn("measured_kw", mean_with_min_readings(kw_sum, reading_count))
    )
