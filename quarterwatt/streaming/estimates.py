"""Maintain the best production estimate from four streaming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import clamp_non_negative, sum_columns
from quarterwatt.operators.contracts import get_asset_metering_points
from quarterwatt.operators.estimates import best_estimate_columns, by_asset
from quarterwatt.operators.forecasts import POINT_TYPE, build_forecast_candidates
from quarterwatt.operators.measurements import to_partial_totals, mean_with_min_readings
from quarterwatt.operators.series import ASSET_QUARTER_KEY
from quarterwatt.sources import grid_operator
from quarterwatt.sources.forecast_feed import check_forecast_messages, decode_points
from quarterwatt.sources.live_feed import check_live_messages, decode_readings
from quarterwatt.storage.merging import MergedTable
from quarterwatt.storage.workspace import broadcast_if_small
from quarterwatt.streaming.base import StreamingJob

_ESTIMATES_SCHEMA = f"""
    asset_id string, delivery_start timestamp_ntz, latest {POINT_TYPE}, kw_sum double,
    readings bigint, flag {grid_operator.FLAG_TYPE}, record {grid_operator.RECORD_TYPE},
    best_kw double, data_source string"""


class BestEstimates(StreamingJob):
    """Store each source's best value and the resulting estimate per asset and quarter-hour.

    Lower-priority sources are retained alongside higher-priority ones, so the result is independent
    of arrival order and falls back to the forecast when a redispatch flag is withdrawn.
    """

    streamed_tables = (
        "forecast_messages",
        "live_messages",
        "redispatch_flags",
        "final_production",
    )
    static_tables = ("asset_contracts",)

    def decode(
        self,
        forecast_messages: DataFrame,
        live_messages: DataFrame,
        redispatch_flags: DataFrame,
        final_production: DataFrame,
        contracts: DataFrame,
    ) -> DataFrame:
        """Decode and union the four streams; ``contracts`` is read only once, at startup."""
        points = decode_points(check_forecast_messages(forecast_messages))
        readings = decode_readings(check_live_messages(live_messages))
        flags = grid_operator.build_flag_candidates(
            grid_operator.check_flag_records(redispatch_flags)
        )
        meters = grid_operator.build_meter_candidates(
            grid_operator.check_meter_records(final_production)
        )
        metering_points = broadcast_if_small(
            get_asset_metering_points(contracts), "metering-points"
        )
        return union_by_name(
            build_forecast_candidates(points).drop("tradeable"),
            to_partial_totals(readings),
            by_asset(union_by_name(flags, meters.drop("issues")), metering_points),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._estimates.merge(batch, batch_id)

    def result(self) -> DataFrame:
        estimates_df = self._estimates.read().filter(F.isnotnull("best_kw"))
        return estimates_df.select(*ASSET_QUARTER_KEY, "best_kw", "data_source")

    @property
    def _estimates(self) -> MergedTable:
        return self.table("estimates", _ESTIMATES_SCHEMA, _merge_estimate_sources)


def _merge_estimate_sources(evidence: DataFrame) -> DataFrame:
    aggregated_df = evidence.groupBy(*ASSET_QUARTER_KEY).agg(
        F.max("latest").alias("latest"),
        *sum_columns("kw_sum", "readings"),
        F.max("flag").alias("flag"),
        F.max("record").alias("record"),
    )
    source_columns = {
        "final_kw": F.col("record.kw"),
        "measured_kw": mean_with_min_readings("kw_sum", "readings"),
        "forecast_kw": clamp_non_negative("latest.value_kw"),
        "redispatched": F.col("flag.redispatched"),
    }
    return aggregated_df.withColumns(source_columns).select(
        *aggregated_df.columns, *best_estimate_columns()
    )
