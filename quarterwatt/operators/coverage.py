"""Completeness checks for forecast versions, meter values, prices and live feeds."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import all_matching_labels, is_true, is_non_empty
from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import quarter_hour_mwh
from quarterwatt.functions.timegrid import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    day_grid,
    delivery_date,
    floor_time,
    local_date,
    local_midnight,
    to_micros,
    micros_between,
    quarter_hours_in,
    count_whole_periods,
)
from quarterwatt.operators.contracts import in_force_on
from quarterwatt.sources.quarantine import is_valid
from quarterwatt.storage.workspace import materialize

# A daily run forecasts every quarter-hour that starts within this horizon of its version timestamp.
FULL_HORIZON = timedelta(hours=48)

# 2^14 HyperLogLog registers give a distinct asset count with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_version_coverage(
    checked_messages: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count expected, received and missing quarter-hourly forecast versions per asset and day."""
    expected = quarter_hours_in("local_date")
    received = F.size("versions").cast("bigint")
    return _collect_daily_versions(checked_messages, assets).select(
        "asset_id",
        "local_date",
        expected.alias("expected_versions"),
        received.alias("received_versions"),
        (expected - received).alias("missing_versions"),
        (F.col("messages") - received).alias("repeated_messages"),
    )


def find_version_gaps(checked_messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing forecast versions per asset and day.

    Gaps are detected between adjacent versions, or between a version and a day boundary, which
    avoids generating the full grid of assets and versions.
    """
    start_sentinel = F.array(local_midnight("local_date") - QUARTER_HOUR)
    end_sentinel = F.array(local_midnight(F.date_add("local_date", 1)))
    adjacent_versions = F.arrays_zip(
        F.concat(start_sentinel, "versions").alias("previous"),
        F.concat("versions", end_sentinel).alias("next"),
    )
    return (
        _collect_daily_versions(checked_messages, assets)
        .select("asset_id", "local_date", F.inline(adjacent_versions))
        .select(
            "asset_id",
            "local_date",
            (F.col("previous") + QUARTER_HOUR).alias("first_missing"),
            (F.col("next") - QUARTER_HOUR).alias("last_missing"),
            (count_whole_periods("previous", "next") - 1).alias("missing_versions"),
        )
        .filter(F.col("missing_versions") > 0)
    )


def compute_version_horizons(
    points: DataFrame, horizon: timedelta = FULL_HORIZON
) -> DataFrame:
    """Compute the longest horizon and the count of versions covering ``horizon`` per asset and day."""
    horizon_micros = micros_between("version", "last_start")
    return (
        points.groupBy("asset_id", "version")
        .agg(F.max("delivery_start").alias("last_start"))
        .groupBy("asset_id", local_date("version").alias("local_date"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(horizon_micros >= to_micros(horizon)).alias("full_versions"),
            (F.max(horizon_micros) / to_micros(HOUR)).alias("longest_reach_hours"),
            F.max("last_start").alias("last_start"),
        )
    )


def production_coverage(meter_values: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count missing meter values and find the first gap per contracted metering point and day.

    ``meter_values`` is keyed by metering point and quarter-hour, and may contain duplicates.
    """
    join_keys = ["metering_point_id", "delivery_date"]
    by_day = meter_values.groupBy("metering_point_id", delivery_date())
    received = materialize(
        by_day.agg(F.collect_set("delivery_start").alias("starts")), "metered"
    )
    days_in_force = F.explode(F.filter("days", lambda day: in_force_on(day)))
    expected_keys = (
        contracts.filter(is_non_empty("metering_point_id"))
        .withColumn("days", received.agg(F.collect_set("delivery_date")).scalar())
        .select("metering_point_id", days_in_force.alias("delivery_date"))
        .distinct()
    )
    starts = F.coalesce("starts", F.array())
    expected = quarter_hours_in("delivery_date")
    present = F.size(starts).cast("bigint")
    first_gap = F.array_min(F.array_except(day_grid("delivery_date"), starts))
    midnight = local_midnight("delivery_date")
    return expected_keys.join(received, join_keys, "left").select(
        *join_keys,
        expected.alias("expected"),
        present.alias("present"),
        (expected - present).alias("missing"),
        F.when(present == 0, midnight)
        .when(present < expected, first_gap)
        .alias("first_missing"),
    )


def price_gaps(
    meter_values: DataFrame,
    market: DataFrame,
    compensation: DataFrame,
    imbalance: DataFrame,
) -> DataFrame:
    """Return the metered quarter-hours missing from each price series, with the exposed energy."""
    exposure = meter_values.groupBy("delivery_start").agg(
        F.count("*").alias("metering_points"),
        quarter_hour_mwh(F.sum("final_kw")).alias("exposed_mwh"),
    )
    gap_conditions = {
        "market": F.isnull("vwap_eur_mwh"),
        "compensation": F.isnull("price_eur_mwh"),
        "imbalance": F.isnull("price_kind"),
        "imbalance_final": ~is_true(F.col("price_kind") == "final"),
    }
    return (
        exposure.join(market, "delivery_start", "left")
        .join(compensation, "delivery_start", "left")
        .join(imbalance, "delivery_start", "left")
        .select(
            F.explode(all_matching_labels(gap_conditions)).alias("series"),
            *exposure.columns,
        )
    )


def count_reporting_assets(readings: DataFrame) -> DataFrame:
    """Count readings and approximate distinct reporting assets per UTC hour and day.

    HyperLogLog sketches are built once per hour and merged to get the daily counts.
    """
    hourly_sketches = readings.groupBy(
        floor_time("measured_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("asset_id", _HLL_LG_CONFIG_K).alias("senders"),
    )
    return (
        hourly_sketches.withColumn("day", floor_time("hour", DAY))
        .unpivot(["readings", "senders"], ["hour", "day"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("assets"),
        )
    )


def compute_status_shares(checked_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count records per ``source`` and ``status``, with their percentage of the source total."""
    statuses = (
        feed.select(F.lit(source).alias("source"), "status")
        for source, feed in checked_feeds.items()
    )
    source_total = F.sum("records").over(Window.partitionBy("source"))
    return (
        union_by_name(*statuses)
        .groupBy("source", "status")
        .agg(F.count("*").alias("records"))
        .withColumn("share_pct", 100 * F.col("records") / source_total)
    )


def _collect_daily_versions(
    checked_messages: DataFrame, assets: DataFrame
) -> DataFrame:
    """Collect sorted versions and message counts for every asset on each day with any forecast."""
    received = materialize(
        checked_messages.filter(is_valid())
        .groupBy("asset_id", local_date("version").alias("local_date"))
        .agg(
            F.collect_set("version").alias("versions"), F.count("*").alias("messages")
        ),
        "versions-per-day",
    )
    expected_keys = _cross_join_dates(assets.select("asset_id"), received, "local_date")
    return expected_keys.join(received, expected_keys.columns, "left").select(
        *expected_keys.columns,
        F.coalesce(F.sort_array("versions"), F.array()).alias("versions"),
        F.zeroifnull("messages").alias("messages"),
    )


def _cross_join_dates(df: DataFrame, series: DataFrame, date_col: str) -> DataFrame:
    """Cross join ``df`` with the distinct ``date_col`` values of a materialized series."""
    dates = series.agg(F.collect_set(date_col)).scalar()
    return df.withColumn(date_col, dates).withColumn(date_col, F.explode(date_col))
