"""Customer contracts: current and point-in-time terms, revision history and data quality checks."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwatt.functions.columns import (
    ColumnOrName,
    all_matching_labels,
    as_column,
    differs,
    is_true,
    is_non_empty,
)
from quarterwatt.functions.frames import with_columns_evaluated_once, get_latest_per_key
from quarterwatt.functions.numbers import KW_PER_MW, nan_to_null
from quarterwatt.functions.timegrid import parse_time
from quarterwatt.sources.tables import FILE_ORDER

# Price and fee model values as they appear in the contract files.
FIXED_PRICE = "fixed"
MARKET_PRICE = "market"
FEE_PER_MWH = "fixed_as_produced"
FEE_PER_MW = "fixed_for_capacity"
FEE_ON_MARKET_VALUE = "percent_of_market"
PRICE_MODELS = (FIXED_PRICE, MARKET_PRICE)
FEE_MODELS = (FEE_PER_MWH, FEE_PER_MW, FEE_ON_MARKET_VALUE)

CAPACITY_TOLERANCE_KW = 0.5

TERMS_SCHEMA = """
    contract_id string, snapshot_at timestamp_ntz, asset_id string, metering_point_id string,
    capacity double, technology string, contract_begin date, contract_end date, price_model string,
    price double, fee_model string, fee double, fee_percent double, email string, line_no bigint"""

HISTORY_SCHEMA = """
    contract_id string, revision int, valid_from timestamp_ntz, valid_to timestamp_ntz,
    asset_id string, contract_begin date, contract_end date, price_model string, price double,
    fee_model string, fee double, fee_percent double,
    seen_in array<struct<snapshot_at timestamp_ntz, line_no bigint>>"""

_SNAPSHOT_FILE_PATTERN = (
    r"asset_contracts_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.csv"
)

_COMMERCIAL_TERMS = (
    "asset_id",
    "contract_begin",
    "contract_end",
    "price_model",
    "price",
    "fee_model",
    "fee",
    "fee_percent",
)


def in_force_on(day: ColumnOrName) -> Column:
    """Check whether a contract covers a date. Bounds are inclusive; a null end is open-ended."""
    day, end = as_column(day), F.col("contract_end")
    return (F.col("contract_begin") <= day) & (end.isNull() | (end >= day))


def contract_records(snapshots: DataFrame) -> DataFrame:
    """Return the records that have a contract ID, parsing ``snapshot_at`` from the file name."""
    snapshot_time = parse_time("file_name", _SNAPSHOT_FILE_PATTERN, "$1-$2-$3 $4:$5:$6")
    timestamped = with_columns_evaluated_once(
        snapshots.filter(is_non_empty("contract_id")), snapshot_at=snapshot_time
    )
    return timestamped.filter(F.isnotnull("snapshot_at")).select(
        "contract_id",
        "snapshot_at",
        "asset_id",
        "metering_point_id",
        nan_to_null("capacity").alias("capacity"),
        "technology",
        "contract_begin",
        "contract_end",
        "price_model",
        nan_to_null("price").alias("price"),
        "fee_model",
        nan_to_null("fee").alias("fee"),
        nan_to_null("fee_percent").alias("fee_percent"),
        "email",
        "line_no",
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest full record per contract. The result can be merged with more records."""
    value_cols = [name for name in records.columns if name != "contract_id"]
    return get_latest_per_key(
        records, ["contract_id"], ["snapshot_at", "line_no"], value_cols
    )


def get_contracts_as_of(records: DataFrame, as_of_date: date) -> DataFrame:
    """Return the contracts in force on ``as_of_date``, with their terms as known on that date."""
    known_records = records.filter(F.col("snapshot_at").cast("date") <= as_of_date)
    return (
        newest_records(known_records)
        .filter(in_force_on(F.lit(as_of_date)))
        .drop("line_no")
    )


def get_asset_metering_points(snapshots: DataFrame) -> DataFrame:
    """Return each asset's metering point from the latest record that has both IDs."""
    mappings = snapshots.filter(
        is_non_empty("asset_id") & is_non_empty("metering_point_id")
    )
    return get_latest_per_key(mappings, ["asset_id"], FILE_ORDER, ["metering_point_id"])


def sightings(records: DataFrame) -> DataFrame:
    """Convert snapshot records to the input schema of ``merge_history``."""
    seen_in = F.array(F.struct("snapshot_at", "line_no"))
    return records.select("contract_id", *_COMMERCIAL_TERMS, seen_in.alias("seen_in"))


def merge_history(rows: DataFrame) -> DataFrame:
    """Merge snapshot records and stored revisions into an SCD Type 2 history of contract terms.

    Each revision tracks its source snapshots in ``seen_in``, so late-arriving or duplicate
    snapshots still yield correct revision boundaries. Each window has at most one row per snapshot.
    """
    terms = F.struct(*_COMMERCIAL_TERMS).alias("terms")
    snapshot_terms = rows.select("contract_id", terms, F.inline("seen_in"))
    snapshot_window = Window.partitionBy("contract_id").orderBy("snapshot_at")
    revision_window = Window.partitionBy("contract_id").orderBy("revision")
    return (
        get_latest_per_key(
            snapshot_terms,
            ["contract_id", "snapshot_at"],
            ["line_no"],
            ["line_no", "terms"],
        )
        .withColumn("changed", differs("terms", F.lag("terms").over(snapshot_window)))
        .withColumn("revision", F.count_if("changed").over(snapshot_window).cast("int"))
        .groupBy("contract_id", "revision")
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            F.min_by("terms", "snapshot_at").alias("terms"),
            F.sort_array(F.collect_list(F.struct("snapshot_at", "line_no"))).alias(
                "seen_in"
            ),
        )
        .withColumn("valid_to", F.lead("valid_from").over(revision_window))
        .select(
            "contract_id", "revision", "valid_from", "valid_to", "terms.*", "seen_in"
        )
    )


def find_quality_issues(
    contracts: DataFrame,
    assets: DataFrame,
    capacity_tolerance_kw: float = CAPACITY_TOLERANCE_KW,
) -> DataFrame:
    """Return one row per contract and issue that blocks invoicing or conflicts with asset data."""
    price_model = F.col("price_model")
    fee_model = F.col("fee_model")
    capacity_diff_kw = F.abs(F.col("capacity") * KW_PER_MW - F.col("capacity_kw"))
    issue_conditions = {
        "missing_price": (price_model == FIXED_PRICE) & F.isnull("price"),
        "missing_fee": fee_model.isin(FEE_PER_MWH, FEE_PER_MW) & F.isnull("fee"),
        "missing_fee_percent": (fee_model == FEE_ON_MARKET_VALUE)
        & F.isnull("fee_percent"),
        "unknown_price_model": ~is_true(price_model.isin(*PRICE_MODELS)),
        "unknown_fee_model": ~is_true(fee_model.isin(*FEE_MODELS)),
        "missing_metering_point": ~is_non_empty("metering_point_id"),
        "bad_period": ~_has_valid_period(),
        "unknown_asset": ~is_true("is_known"),
        "capacity_mismatch": capacity_diff_kw > capacity_tolerance_kw,
        "overlap": _has_valid_period() & F.col("is_overlapping"),
    }
    asset_lookup = assets.select(
        "asset_id", "capacity_kw", F.lit(True).alias("is_known")
    )
    return (
        contracts.join(asset_lookup, "asset_id", "left")
        .join(
            _flag_overlaps_by_begin_date(contracts),
            ["asset_id", "contract_begin"],
            "left",
        )
        .select(
            "contract_id",
            F.explode(all_matching_labels(issue_conditions)).alias("issue"),
            "asset_id",
        )
    )


def _has_valid_period() -> Column:
    return is_true(in_force_on("contract_begin"))


def _flag_overlaps_by_begin_date(contracts: DataFrame) -> DataFrame:
    """Flag each asset and begin date whose contracts overlap another contract for that asset.

    Sweeping over the distinct begin dates with a window avoids a pairwise self-join.
    """
    begin_window = Window.partitionBy("asset_id").orderBy("contract_begin")
    preceding_window = begin_window.rowsBetween(Window.unboundedPreceding, -1)
    first_day = F.unix_date("contract_begin")
    last_day = F.coalesce(F.unix_date("contract_end"), F.lit(math.inf))
    is_overlapping = (
        (F.col("contracts") > 1)
        | (F.max("last_day").over(preceding_window) >= first_day)
        | (F.lead(first_day).over(begin_window) <= F.col("last_day"))
    )
    return (
        contracts.filter(is_non_empty("asset_id") & _has_valid_period())
        .groupBy("asset_id", "contract_begin")
        .agg(F.count("*").alias("contracts"), F.max(last_day).alias("last_day"))
        .select("asset_id", "contract_begin", is_overlapping.alias("is_overlapping"))
    )
