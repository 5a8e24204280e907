"""Forecast runs: JSON messages with arrays of starts, ends, versions and kW values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import is_true, value_if
from quarterwatt.functions.frames import with_columns_evaluated_once
from quarterwatt.functions.timegrid import (
    END_OF_CALENDAR_MILLIS,
    MILLISECOND,
    QUARTER_HOUR,
    SECOND,
    from_epoch,
)
from quarterwatt.sources import payloads
from quarterwatt.sources.quarantine import is_valid, with_status

_KEY_FIELDS = ("asset_id", "type_id")
_ARRAY_FIELDS = ("starts", "ends", "versions", "powers")

# The feed declares epoch milliseconds but mostly sends seconds, so infer the unit by magnitude.
_EPOCH_MILLIS_THRESHOLD = 1e11


def check_forecast_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and add ``status``, ``asset_id`` and, if valid, ``version`` and ``pairs``."""
    parsed = payloads.parse_messages(messages, _KEY_FIELDS, _ARRAY_FIELDS)
    is_well_formed = payloads.is_well_formed()
    asset_id = F.when(is_well_formed, payloads.first_non_empty("asset_id"))
    lengths = [payloads.length(field) for field in _ARRAY_FIELDS]
    min_length = F.least(*lengths)
    max_length = F.greatest(*lengths)
    rejection_rules = {
        "malformed": ~is_well_formed,
        "no_asset": asset_id.isNull(),
        "bad_arrays": (min_length == 0) | (min_length != max_length),
        "bad_version": F.isnull("version"),
    }
    versioned = with_columns_evaluated_once(
        parsed, version=_epoch_to_quarter_hour(F.get("versions", 0))
    )
    return with_columns_evaluated_once(
        with_status(versioned, rejection_rules),
        asset_id=asset_id,
        version=value_if(is_valid(), "version"),
        pairs=value_if(is_valid(), F.arrays_zip("starts", "powers")),
    ).select(*messages.columns, "status", "asset_id", "version", "pairs")


def build_forecast_message_report(
    checked: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return one row per message with its status and whether its asset is in ``known_ids``."""
    known_assets = known_ids.withColumn("is_known", F.lit(True))
    return checked.join(known_assets, "asset_id", "left").select(
        "message_id",
        "asset_id",
        "version",
        "status",
        is_true("is_known").alias("known_asset"),
    )


def explode_messages(checked: DataFrame) -> DataFrame:
    """Explode messages into one row per pair, keeping one row for each message without pairs.

    ``delivery_start`` is null unless the pair has a value and starts on a quarter-hour.
    """
    kw = F.col("pair.powers")
    delivery_start = F.when(
        kw.isNotNull(), _epoch_to_quarter_hour(F.col("pair.starts"))
    )
    exploded = checked.select(
        "*", F.posexplode_outer("pairs").alias("point_no", "pair")
    )
    return with_columns_evaluated_once(
        exploded, delivery_start=delivery_start, value_kw=kw
    ).drop("pairs", "pair")


def decode_points(checked: DataFrame) -> DataFrame:
    """Return one row per forecast point that has a value and starts on a quarter-hour."""
    return (
        explode_messages(checked)
        .filter(F.col("delivery_start").isNotNull())
        .select(
            "message_id",
            "point_no",
            "asset_id",
            "version",
            "delivery_start",
            "value_kw",
        )
    )


def _epoch_to_quarter_hour(epoch: Column) -> Column:
    """Convert an epoch value to a timestamp; null unless on a quarter-hour in years 1970-9999."""
    is_millis = epoch > _EPOCH_MILLIS_THRESHOLD
    units_per_quarter = F.when(is_millis, QUARTER_HOUR / MILLISECOND).otherwise(
        QUARTER_HOUR / SECOND
    )
    quarter_index = F.rint(epoch / units_per_quarter)
    is_aligned = (
        (epoch >= 0)
        & (epoch < END_OF_CALENDAR_MILLIS)
        & (quarter_index * units_per_quarter == epoch)
    )
    return F.when(is_aligned, from_epoch(quarter_index, QUARTER_HOUR))
