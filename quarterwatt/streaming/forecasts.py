"""Maintain the latest and tradeable forecasts from versions that may arrive out of order."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.operators.forecasts import (
    GATE_CLOSURE,
    POINT_TYPE,
    build_forecast_candidates,
    gate_winners,
)
from quarterwatt.operators.series import ASSET_QUARTER_KEY
from quarterwatt.sources.forecast_feed import check_forecast_messages, decode_points
from quarterwatt.sources.quarantine import (
    get_rejected_records,
    with_reject_column,
    extract_rejected_messages,
)
from quarterwatt.storage.merging import MergedTable
from quarterwatt.storage.workspace import run_concurrently
from quarterwatt.streaming.base import StreamingJob, cached

_FORECASTS_SCHEMA = f"""
    asset_id string, delivery_start timestamp_ntz, latest {POINT_TYPE}, tradeable {POINT_TYPE}"""


@dataclass(frozen=True)
class LatestForecasts(StreamingJob):
    """Store the latest and tradeable points, with their ranking fields, per asset and quarter-hour.

    Late messages are ranked against the stored points like any other message, so they cannot
    overwrite a newer version but can still provide the tradeable one.
    """

    lead: timedelta = GATE_CLOSURE

    streamed_tables = ("forecast_messages",)

    def decode(self, messages: DataFrame) -> DataFrame:
        return with_reject_column(check_forecast_messages(messages))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            candidates = build_forecast_candidates(decode_points(messages), self.lead)
            rejected_df = get_rejected_records(
                extract_rejected_messages(messages), "forecast_messages"
            )
            run_concurrently(
                self.spark,
                lambda: self._forecasts.merge(candidates, batch_id),
                lambda: self.write_side_output(rejected_df, "quarantine", batch_id),
            )

    def result(self) -> DataFrame:
        return self._forecasts.read().select(
            *ASSET_QUARTER_KEY,
            F.col("latest.version").alias("latest_version"),
            F.col("latest.value_kw").alias("latest_kw"),
            F.col("tradeable.version").alias("tradeable_version"),
            F.col("tradeable.value_kw").alias("tradeable_kw"),
        )

    @property
    def _forecasts(self) -> MergedTable:
        return self.table("forecasts", _FORECASTS_SCHEMA, gate_winners)
