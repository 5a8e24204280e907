"""Materialized aggregates (digests) of the message feeds, for jobs with multiple outputs.

JSON parsing is the most expensive step in these jobs, but the parsed feed is too large to persist.
A digest aggregates the feed while keeping each rejected message in its own group, so a single scan
yields the time series, the asset IDs and the records to quarantine.
"""

from pyspark.sql import DataFrame

from quarterwatt.functions.columns import value_if
from quarterwatt.functions.periods import Period
from quarterwatt.functions.timegrid import local_date
from quarterwatt.operators import forecasts, measurements
from quarterwatt.sources import forecast_feed, live_feed
from quarterwatt.sources.quarantine import with_reject_column, extract_rejected_messages
from quarterwatt.storage.workspace import materialize


def live_senders(validated_df: DataFrame) -> DataFrame:
    """Materialize the live feed's distinct asset IDs and rejected messages."""
    return materialize(
        with_reject_column(validated_df).select("asset_id", "reject").distinct(),
        "live-senders",
    )


def live_totals(validated_df: DataFrame, period: Period) -> DataFrame:
    """Materialize the sum and count of live readings per asset and quarter-hour."""
    readings = live_feed.unfold_messages(with_reject_column(validated_df))
    readings = _nullify_outside_period(readings, period, "measured_at", "kw")
    return materialize(
        measurements.aggregate_readings(readings, "reject"), "live-totals"
    )


def latest_forecasts(validated_df: DataFrame, period: Period) -> DataFrame:
    """Materialize the latest forecast value and control total per asset and quarter-hour."""
    points = forecast_feed.explode_messages(with_reject_column(validated_df))
    points = _nullify_outside_period(points, period, "delivery_start", "value_kw")
    return materialize(
        forecasts.get_latest_with_control_total(points, "reject"), "latest-forecasts"
    )


def extract_asset_ids(live_digest: DataFrame) -> DataFrame:
    """Return the live feed's distinct asset IDs, including any in malformed messages (e.g. lists)."""
    ids_from_rejects = live_feed.named_asset_ids(extract_rejected_messages(live_digest))
    return live_digest.select("asset_id").dropna().union(ids_from_rejects).distinct()


def _nullify_outside_period(
    points: DataFrame, period: Period, time_col: str, value_col: str
) -> DataFrame:
    """Nullify times and values outside ``period``, so those rows form one null group per asset."""
    in_period = period.covers(local_date(time_col))
    return points.withColumns(
        {name: value_if(in_period, name) for name in (time_col, value_col)}
    )
