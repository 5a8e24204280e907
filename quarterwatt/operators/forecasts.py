"""Reduce versioned forecast points to one value per asset and quarter-hour, and compute totals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import value_if
from quarterwatt.functions.frames import get_latest_per_key
from quarterwatt.functions.labels import is_solar
from quarterwatt.functions.numbers import (
    clamp_non_negative,
    kw_to_mw,
    safe_divide,
    total,
)
from quarterwatt.functions.timegrid import to_micros, micros_between
from quarterwatt.operators.series import (
    ASSET_QUARTER_KEY,
    aggregate_assets_and_portfolio,
)
from quarterwatt.storage.workspace import broadcast_if_small, materialize

# Trading for a quarter-hour closes this long before delivery.
GATE_CLOSURE = timedelta(minutes=15)
ZERO_LEAD_TIME = timedelta(0)

POINT_TYPE = (
    "struct<version timestamp_ntz, message_id bigint, point_no int, value_kw double>"
)


def latest_forecast(
    points: DataFrame, lead_time: timedelta = ZERO_LEAD_TIME
) -> DataFrame:
    """Return the latest forecast made at least ``lead_time`` ahead, per asset and quarter-hour."""
    return (
        points.filter(_meets_lead_time(lead_time))
        .groupBy(*ASSET_QUARTER_KEY)
        .agg(F.max(_point_ordering_struct()).alias("latest"))
        .select(*ASSET_QUARTER_KEY, "latest.version", "latest.value_kw")
    )


def filter_portfolio_assets(
    forecast: DataFrame, reporting_ids: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Filter the forecast to assets present in both the live feed and the technical data."""
    portfolio_assets = known_ids.join(reporting_ids, "asset_id", "left_semi")
    return forecast.join(portfolio_assets, "asset_id", "left_semi")


def build_forecast_candidates(
    points: DataFrame, lead_time: timedelta = GATE_CLOSURE
) -> DataFrame:
    """Map points to candidates for ``latest`` and, if they meet ``lead_time``, for ``tradeable``."""
    point = _point_ordering_struct()
    return points.filter(_meets_lead_time()).select(
        *ASSET_QUARTER_KEY,
        point.alias("latest"),
        F.when(_meets_lead_time(lead_time), point).alias("tradeable")
    )


def gate_winners(candidates: DataFrame) -> DataFrame:
    """Select the latest and the latest tradeable point per asset and quarter-hour in one pass."""
    return candidates.groupBy(*ASSET_QUARTER_KEY).agg(
        F.max("latest").alias("latest"), F.max("tradeable").alias("tradeable")
    )


def compute_post_gate_changes(selected_points: DataFrame) -> DataFrame:
    """Compute the forecast change after gate closure per quarter-hour."""
    latest = F.col("latest.value_kw")
    tradeable = F.col("tradeable.value_kw")
    return selected_points.groupBy("delivery_start").agg(
        F.sum(latest).alias("latest_kw"),
        F.count("*").alias("assets"),
        total(tradeable).alias("tradeable_kw"),
        F.count(tradeable).alias("tradeable_assets"),
        F.sum(F.abs(latest - F.zeroifnull(tradeable))).alias("late_change_kw"),
    )


def get_latest_with_control_total(points: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest ``value_kw`` (or null) and the sum of all versions per asset and quarter-hour."""
    return points.groupBy(*ASSET_QUARTER_KEY, *group_cols).agg(
        F.max(F.when(_meets_lead_time(), _point_ordering_struct()))["value_kw"].alias(
            "value_kw"
        ),
        F.sum("value_kw").alias("all_versions_kw"),
    )


def portfolio_forecast(asset_forecasts: DataFrame) -> DataFrame:
    """Sum the assets' latest values per quarter-hour, so that each asset counts once."""
    return (
        asset_forecasts.groupBy("delivery_start")
        .agg(
            F.sum("value_kw").alias("portfolio_forecast_kw"),
            F.count("value_kw").alias("assets"),
            F.sum("all_versions_kw").alias("all_versions_kw"),
        )
        .filter(F.col("assets") > 0)
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Return a single row with the asset count and the portfolio's peak and mean power in MW."""
    portfolio_kw = value_if("is_portfolio", "kw")
    return aggregate_assets_and_portfolio(forecast, F.sum("value_kw").alias("kw")).agg(
        F.count_if(~F.col("is_portfolio")).alias("total_assets"),
        kw_to_mw(F.max(portfolio_kw)).alias("portfolio_peak_mw"),
        kw_to_mw(F.avg(portfolio_kw)).alias("portfolio_avg_mw"),
    )


def deduplicate_versions(points: DataFrame) -> DataFrame:
    """Deduplicate on-time points by asset, version and quarter-hour, keeping the last one sent."""
    keys = ["asset_id", "version", "delivery_start"]
    on_time_points = points.filter(_meets_lead_time())
    return get_latest_per_key(
        on_time_points, keys, ["message_id", "point_no"], ["value_kw"]
    )


def compute_revisions(versions: DataFrame) -> DataFrame:
    """Summarize the changes between consecutive forecast versions per asset and quarter-hour.

    Each window partition holds at most one row per quarter-hour of the forecast horizon, and the
    aggregation reuses the window's partitioning.
    """
    previous_kw = F.lag("value_kw").over(
        Window.partitionBy(*ASSET_QUARTER_KEY).orderBy("version")
    )
    return (
        versions.withColumn(
            "change_kw", F.zeroifnull(F.abs(F.col("value_kw") - previous_kw))
        )
        .groupBy(*ASSET_QUARTER_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("value_kw", "version").alias("first_kw"),
            F.max_by("value_kw", "version").alias("latest_kw"),
            F.sum("change_kw").alias("total_change_kw"),
            F.max("change_kw").alias("largest_change_kw"),
        )
    )


def profile_scaled_forecast(forecast: DataFrame, assets: DataFrame) -> DataFrame:
    """Impute missing forecast values by scaling the technology's profile to the asset's capacity.

    Assets are joined to the profile at daily grain, using arrays of at most 96 start times. Only
    the missing quarter-hours are exploded into rows and returned.
    """
    asset_type = (
        F.when(is_solar("asset_id"), "solar").otherwise("wind").alias("asset_type")
    )
    assets_with_capacity = assets.filter(F.col("capacity_kw") > 0)
    plants = materialize(
        assets_with_capacity.select("asset_id", asset_type, "capacity_kw"), "plants"
    )
    day = F.col("delivery_start").cast("date").alias("day")
    point = F.struct("delivery_start", clamp_non_negative("value_kw").alias("kw"))
    daily_forecasts = materialize(
        forecast.groupBy("asset_id", day)
        .agg(F.collect_list(point).alias("points"))
        .join(plants, "asset_id"),
        "forecast-days",
    )
    profiles = broadcast_if_small(
        daily_forecasts.select("asset_type", F.inline("points"))
        .groupBy("asset_type", "delivery_start")
        .agg(F.sum("kw").alias("kw")),
        "profiles",
    )
    daily_profiles = profiles.groupBy("asset_type", day).agg(
        F.collect_list("delivery_start").alias("starts")
    )
    profile_stats = profiles.groupBy("asset_type").agg(
        F.collect_set(day).alias("days"), F.max("kw").alias("peak_kw")
    )

    missing_starts = F.array_except(
        "starts", F.coalesce("points.delivery_start", F.array())
    )
    scaled_kw = safe_divide("kw", "peak_kw", otherwise=0.0) * F.col("capacity_kw")
    return (
        plants.join(profile_stats, "asset_type")
        .withColumn("day", F.explode("days"))
        .join(
            daily_forecasts.select("asset_id", "day", "points"),
            ["asset_id", "day"],
            "left",
        )
        .join(daily_profiles, ["asset_type", "day"])
        .withColumn("delivery_start", F.explode(missing_starts))
        .join(profiles, ["asset_type", "delivery_start"])
        .select(*ASSET_QUARTER_KEY, "asset_type", scaled_kw.alias("value_kw"))
    )


def _point_ordering_struct() -> Column:
    """Build a struct ordered by version, message and point number, so its max is the latest point."""
    return F.struct("version", "message_id", "point_no", "value_kw")


def _meets_lead_time(lead_time: timedelta = ZERO_LEAD_TIME) -> Column:
    return micros_between("version", "delivery_start") >= to_micros(lead_time)
