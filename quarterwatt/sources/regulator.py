"""The regulator's estimated and final imbalance prices, with German dates and decimal commas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import is_true, anchor_pattern
from quarterwatt.functions.frames import with_columns_evaluated_once, get_latest_per_key
from quarterwatt.functions.timegrid import DAY, on_quarter_hour, parse_time
from quarterwatt.sources.quarantine import is_valid, with_status
from quarterwatt.sources.tables import FILE_ORDER

# The regulator's file name, timestamp and number formats.
_FILE_KIND_PATTERN = r"\Aimbalance_price_(final|estimate)_"
_DATETIME_PATTERN = r"(\d\d)\.(\d\d)\.(?!0000)(\d{4}) (\d\d:\d\d)"
_DECIMAL_COMMA_PATTERN = anchor_pattern(r"-?\d+(,\d+)?")

PRICE_COLUMNS = (
    "delivery_start",
    "delivery_end",
    "short_price",
    "long_price",
    "price_kind",
)

PRICE_SCHEMA = """
    delivery_start timestamp_ntz, delivery_end timestamp_ntz, short_price double,
    long_price double, price_kind string, file_name string, line_no bigint"""


def check_imbalance_records(records: DataFrame) -> DataFrame:
    """Add ``status``, ``price_kind``, and the parsed timestamps and prices."""
    parsed = with_columns_evaluated_once(
        records,
        price_kind=F.regexp_extract("file_name", _FILE_KIND_PATTERN, 1),
        starts_at=_parse_timestamp("von"),
        ends_at=_parse_timestamp("bis"),
        short_price=_parse_price("rebap_unterdeckt"),
        long_price=_parse_price("rebap_ueberdeckt"),
    )
    rejection_rules = {
        "bad_file_name": F.col("price_kind") == "",
        "bad_time_zone": ~is_true(F.col("zeitzone") == "UTC"),
        "unreadable_time": F.isnull("starts_at") | F.isnull("ends_at"),
        "off_grid_time": ~on_quarter_hour("starts_at"),
        "bad_price": F.isnull("short_price") | F.isnull("long_price"),
    }
    return with_status(parsed, rejection_rules)


def build_price_candidates(checked: DataFrame) -> DataFrame:
    """Return the valid records, rolling an end time of 00:00 over to the next day."""
    ends_at = F.col("ends_at")
    return checked.filter(is_valid()).select(
        F.col("starts_at").alias("delivery_start"),
        F.when(F.col("bis") == "00:00", ends_at + DAY)
        .otherwise(ends_at)
        .alias("delivery_end"),
        "short_price",
        "long_price",
        "price_kind",
        *FILE_ORDER,
    )


def merge_price_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate into ``PRICE_SCHEMA`` rows, preferring final prices, then the latest record."""
    order_by = [F.col("price_kind") == "final", *FILE_ORDER]
    return get_latest_per_key(
        candidates, ["delivery_start"], order_by, PRICE_COLUMNS[1:] + FILE_ORDER
    )


def imbalance_series(checked: DataFrame) -> DataFrame:
    """Return the latest short and long prices per quarter-hour, preferring final to estimated."""
    return merge_price_candidates(build_price_candidates(checked)).select(
        *PRICE_COLUMNS
    )


def _parse_timestamp(time_col: str) -> Column:
    return parse_time(
        F.concat("datum", F.lit(" "), time_col), _DATETIME_PATTERN, "$3-$2-$1 $4"
    )


def _parse_price(col_name: str) -> Column:
    price_str = F.col(col_name)
    return F.when(
        price_str.rlike(_DECIMAL_COMMA_PATTERN),
        F.translate(price_str, ",", ".").try_cast("double"),
    )
