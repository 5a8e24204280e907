"""Live power measurements: JSON messages with parallel arrays of timestamps and kW values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import (
    differs,
    first_matching_label,
    is_true,
    is_non_empty,
)
from quarterwatt.functions.timegrid import (
    END_OF_CALENDAR_MILLIS,
    MILLISECOND,
    from_epoch,
)
from quarterwatt.sources import payloads
from quarterwatt.sources.quarantine import is_valid, with_status

# Key fields that can hold a message's asset ID, in order of precedence.
ID_FIELDS = ("asset_id", "entity_id")


def check_live_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and add ``status``, ``asset_id`` and, if valid, ``pairs``."""
    parsed = payloads.parse_messages(messages, ID_FIELDS, arrays=("times", "powers"))
    is_malformed = ~payloads.is_well_formed()
    asset_id = F.when(~is_malformed, payloads.first_non_empty(*ID_FIELDS))
    times_length = payloads.length("times")
    powers_length = payloads.length("powers")
    rejection_rules = {
        "empty": is_malformed & ~is_true(F.col("payload").rlike(r"\S")),
        "malformed": is_malformed,
        "no_asset": asset_id.isNull(),
        "too_few_arrays": F.col("array_count") < 2,
        "empty_arrays": (times_length == 0) | (powers_length == 0),
        "length_mismatch": times_length != powers_length,
    }
    return with_status(parsed, rejection_rules).select(
        *messages.columns,
        "status",
        asset_id.alias("asset_id"),
        F.when(is_valid(), F.arrays_zip("times", "powers")).alias("pairs"),
    )


def build_live_message_report(checked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per message with its status and number of data points."""
    point_count = payloads.length("pairs").alias("points")
    return checked.select(
        "message_id", "asset_id", "status", point_count, *passthrough_cols
    )


def unfold_messages(checked: DataFrame) -> DataFrame:
    """Explode messages into one row per pair, keeping one row for each message without pairs.

    ``measured_at`` and ``kw`` are null unless the timestamp is valid and the power is non-negative.
    """
    epoch_millis = F.col("pair.times")
    kw = F.col("pair.powers")
    is_valid_reading = (
        (kw >= 0) & (epoch_millis >= 0) & (epoch_millis < END_OF_CALENDAR_MILLIS)
    )
    reading_cols = {
        "measured_at": F.when(is_valid_reading, from_epoch(epoch_millis, MILLISECOND)),
        "kw": F.when(is_valid_reading, kw),
    }
    exploded = checked.select(
        "*", F.posexplode_outer("pairs").alias("point_no", "pair")
    )
    return exploded.withColumns(reading_cols).drop("pairs", "pair")


def decode_readings(checked: DataFrame) -> DataFrame:
    """Return the readings with a valid timestamp and non-negative power, including duplicates."""
    return (
        unfold_messages(checked)
        .filter(F.isnotnull("kw"))
        .select(
            "message_id", "point_no", "asset_id", "measured_at", "kw", "received_at"
        )
    )


def named_asset_ids(
    messages: DataFrame, id_fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Extract distinct asset IDs from JSON object or array payloads, ignoring other fields."""
    parsed = payloads.parse_messages(payloads.explode_json_arrays(messages), id_fields)
    selected_id_field = first_matching_label(
        {field: is_non_empty(field) for field in id_fields}
    )
    return (
        parsed.filter(
            F.col("is_readable") & differs(selected_id_field, "mistyped_field")
        )
        .select(payloads.first_non_empty(*id_fields).alias("asset_id"))
        .distinct()
    )
