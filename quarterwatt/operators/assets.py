"""Technical master data: daily snapshots, change detection and the asset dimension for billing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import (
    differs,
    first_matching_label,
    is_non_empty,
    value_if,
)
from quarterwatt.functions.frames import with_columns_evaluated_once, get_latest_per_key
from quarterwatt.functions.labels import billing_type, is_wind
from quarterwatt.functions.numbers import kw_to_mw, nan_to_null
from quarterwatt.functions.timegrid import parse_time
from quarterwatt.sources.tables import FILE_ORDER
from quarterwatt.storage.workspace import broadcast_if_small

_SNAPSHOT_FILE_PATTERN = (
    r"technical_data_((?!0000)\d{4}-\d\d-\d\d)T(\d\d)(\d\d)(\d\d)Z\.json"
)


@dataclass(frozen=True)
class FlatRates:
    """The price paid and the fee charged to an asset owner, in EUR per MWh."""

    price: float
    fee: float


# Default rates for assets without an override.
DEFAULT_WIND_RATES = FlatRates(price=45.0, fee=2.0)
DEFAULT_SOLAR_RATES = FlatRates(price=50.0, fee=2.5)


def snapshot_time() -> Column:
    """Parse the snapshot timestamp from ``file_name``, or return null if it does not match."""
    return parse_time("file_name", _SNAPSHOT_FILE_PATTERN, "$1 $2:$3:$4")


def known_asset_ids(snapshots: DataFrame) -> DataFrame:
    """Return the distinct non-null asset IDs across all snapshots."""
    return snapshots.select("asset_id").dropna().distinct()


def technical_records(snapshots: DataFrame) -> DataFrame:
    """Flatten the records that have an asset ID, parsing ``snapshot_at`` from the file name."""
    timestamped = with_columns_evaluated_once(
        snapshots.filter(is_non_empty("asset_id")), snapshot_at=snapshot_time()
    )
    return timestamped.filter(F.isnotnull("snapshot_at")).select(
        "asset_id",
        "snapshot_at",
        "asset_name",
        "asset_type",
        "asset_status",
        nan_to_null("asset_location.latitude").alias("latitude"),
        nan_to_null("asset_location.longitude").alias("longitude"),
        nan_to_null("technical_attributes.capacity_kw").alias("capacity_kw"),
        "technical_attributes.panel_type",
        "technical_attributes.tracking_type",
        "technical_attributes.turbine_model",
        "technical_attributes.turbine_count",
        "technical_attributes.hub_height_meters",
        "technical_attributes.commissioning_date",
        F.col("asset_owner.name").alias("owner_name"),
        "line_no",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest full record per asset, including assets missing from later snapshots."""
    value_cols = [
        name for name in records.columns if name not in ("asset_id", "line_no")
    ]
    return get_latest_per_key(
        records, ["asset_id"], ["snapshot_at", "line_no"], value_cols
    )


def get_latest_agreed_rates(overrides: DataFrame) -> DataFrame:
    """Return the latest non-null price and fee per asset, each resolved independently."""
    return overrides.groupBy("asset_id").agg(
        _latest_non_null_rate("price"), _latest_non_null_rate("fee")
    )


def asset_dimension(
    assets: DataFrame,
    overrides: DataFrame,
    wind_rates: FlatRates = DEFAULT_WIND_RATES,
    solar_rates: FlatRates = DEFAULT_SOLAR_RATES,
) -> DataFrame:
    """Build the asset dimension for invoices and reports: type, name, capacity and rates."""
    default_price = F.when(is_wind("asset_id"), wind_rates.price).otherwise(
        solar_rates.price
    )
    default_fee = F.when(is_wind("asset_id"), wind_rates.fee).otherwise(solar_rates.fee)
    asset_type = billing_type("asset_id")
    capacity_kw = F.zeroifnull("capacity_kw")
    return assets.join(get_latest_agreed_rates(overrides), "asset_id", "left").select(
        "asset_id",
        asset_type.alias("asset_type"),
        F.concat(F.initcap(asset_type), F.lit(" Farm "), "asset_id").alias(
            "asset_name"
        ),
        capacity_kw.alias("capacity_kw"),
        kw_to_mw(capacity_kw).alias("capacity_mw"),
        F.coalesce("price", default_price).alias("price"),
        F.coalesce("fee", default_fee).alias("fee"),
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the assets that were added, removed or changed between consecutive snapshots.

    Each record serves as the new state for its own snapshot and as the old state for the next.
    """
    tracked_attributes = F.struct("capacity_kw", "asset_status", "owner_name").alias(
        "facts"
    )
    record = F.struct("line_no", tracked_attributes)
    is_old = F.col("is_old")
    change_conditions = {"added": F.isnull("old"), "removed": F.isnull("new")}
    return (
        records.join(_pair_adjacent_snapshots(records), "snapshot_at")
        .groupBy(F.col("compared_at").alias("snapshot_at"), "asset_id")
        .agg(
            F.max(F.when(is_old, record))["facts"].alias("old"),
            F.max(F.when(~is_old, record))["facts"].alias("new"),
        )
        .filter(differs("old", "new"))
        .select(
            "snapshot_at",
            "asset_id",
            first_matching_label(change_conditions, otherwise="changed").alias(
                "change_kind"
            ),
            F.col("old.capacity_kw").alias("old_capacity_kw"),
            F.col("new.capacity_kw").alias("new_capacity_kw"),
            F.col("old.asset_status").alias("old_status"),
            F.col("new.asset_status").alias("new_status"),
            F.col("old.owner_name").alias("old_owner"),
            F.col("new.owner_name").alias("new_owner"),
        )
    )


def _latest_non_null_rate(rate_col: str) -> Column:
    sort_key = F.when(nan_to_null(rate_col).isNotNull(), F.struct(*FILE_ORDER))
    return F.max_by(rate_col, sort_key).alias(rate_col)


def _pair_adjacent_snapshots(records: DataFrame) -> DataFrame:
    """Map each snapshot to its comparisons: at most two rows, regardless of asset count."""
    is_old = F.col("is_old")
    adjacent_pairs = (
        records.agg(F.sort_array(F.collect_set("snapshot_at")).alias("times"))
        .select("times", F.posexplode("times").alias("place", "compared_at"))
        .select("compared_at", F.get("times", F.col("place") - 1).alias("previous"))
        .dropna()
    )
    comparisons = adjacent_pairs.withColumn(
        "is_old", F.explode(F.lit([True, False]))
    ).select(
        value_if(is_old, "previous")
        .otherwise(F.col("compared_at"))
        .alias("snapshot_at"),
        "compared_at",
        is_old,
    )
    return broadcast_if_small(comparisons, "snapshot-comparisons")
