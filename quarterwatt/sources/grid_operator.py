"""Grid operator files: final meter values, redispatch flags and compensation prices.

Later files supersede earlier ones, but an invalid record never overwrites a valid one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import is_true, value_if, anchor_pattern
from quarterwatt.functions.frames import with_columns_evaluated_once, get_latest_per_key
from quarterwatt.functions.numbers import is_finite, quarter_hour_mwh, total
from quarterwatt.sources.quarantine import is_valid, with_status
from quarterwatt.sources.tables import FILE_ORDER

# Grid operator file names consist of a prefix, the metering point ID and the issue date or time.
_METER_FILE_PATTERN = anchor_pattern(r"final_production_(.+)_(?!0000)\d{8}\.csv")
_FLAG_FILE_PATTERN = anchor_pattern(r"redispatch_flag_(.+)_\d{8}_\d{4}\.csv")

# The two timestamp formats the grid operator uses for the start of a quarter-hour.
_UTC_SUFFIX_TIME_PATTERN = anchor_pattern(
    r"(?!0000)\d{4}-\d\d-\d\d \d\d:(?:00|15|30|45):00\.000000 UTC"
)
_ISO_TIME_PATTERN = anchor_pattern(r"(?!0000)\d{4}-\d\d-\d\dT\d\d:(?:00|15|30|45):00Z")

METER_QUARTER_KEY = ("metering_point_id", "delivery_start")

RECORD_TYPE = "struct<issued_on date, line_no bigint, kw double>"
FLAG_TYPE = "struct<file_name string, line_no bigint, redispatched boolean>"
METER_SCHEMA = f"""
    metering_point_id string, delivery_start timestamp_ntz, record {RECORD_TYPE},
    issues array<date>"""


def check_meter_records(records: DataFrame) -> DataFrame:
    """Add ``status``, ``starts_at``, and the metering point and issue date from the file name."""
    issue_date_str = F.substring("file_name", -len("yyyyMMdd.csv"), len("yyyyMMdd"))
    parsed = with_columns_evaluated_once(
        records,
        metering_point_id=F.regexp_extract("file_name", _METER_FILE_PATTERN, 1),
        issued_on=F.try_to_date(issue_date_str, "yyyyMMdd"),
        starts_at=_parse_quarter_hour("delivery_start_utc", _UTC_SUFFIX_TIME_PATTERN),
    )
    rejection_rules = {
        "bad_file_name": (F.col("metering_point_id") == "") | F.isnull("issued_on"),
        "bad_time": F.isnull("starts_at"),
        "bad_value": ~is_finite("kw"),
    }
    return with_status(parsed, rejection_rules)


def build_meter_candidates(checked: DataFrame) -> DataFrame:
    """Return the valid records. For each quarter-hour, the maximum ``record`` takes precedence."""
    return checked.filter(is_valid()).select(
        "metering_point_id",
        F.col("starts_at").alias("delivery_start"),
        F.struct("issued_on", "line_no", "kw").alias("record"),
        F.array("issued_on").alias("issues"),
    )


def meter_values(checked: DataFrame, as_of_date: Column | None = None) -> DataFrame:
    """Return the latest valid value per metering point and quarter-hour as ``final_kw``.

    If ``as_of_date`` is given, also return the value in effect on that date as ``earlier_kw``.
    """
    aggregations = [F.max("record")["kw"].alias("final_kw")]
    if as_of_date is not None:
        as_of_record = value_if(F.col("record.issued_on") <= as_of_date, "record")
        aggregations.append(F.max(as_of_record)["kw"].alias("earlier_kw"))
    return (
        build_meter_candidates(checked).groupBy(*METER_QUARTER_KEY).agg(*aggregations)
    )


def merge_meter_candidates(candidates: DataFrame) -> DataFrame:
    """Merge candidates, or previously merged results, into ``METER_SCHEMA`` rows.

    A metering point has at most one file per issue date, so ``issues`` identifies its source files.
    """
    return (
        candidates.select(
            *METER_QUARTER_KEY, "record", F.explode("issues").alias("issue")
        )
        .groupBy(*METER_QUARTER_KEY)
        .agg(
            F.max("record").alias("record"),
            F.sort_array(F.collect_set("issue")).alias("issues"),
        )
    )


def extract_meter_values(meter_table: DataFrame) -> DataFrame:
    """Extract the final value, issue date and source file count from ``METER_SCHEMA`` rows."""
    return meter_table.select(
        *METER_QUARTER_KEY,
        F.col("record.kw").alias("final_kw"),
        "record.issued_on",
        F.size("issues").cast("bigint").alias("files"),
    )


def summarize_meter_files(checked: DataFrame) -> DataFrame:
    """Return total and valid record counts and the energy of valid records per meter file."""
    return checked.groupBy("file_name", "metering_point_id", "issued_on").agg(
        F.count("*").alias("records"),
        F.count_if(is_valid()).alias("usable_records"),
        quarter_hour_mwh(total("kw", where=is_valid())).alias("energy_mwh"),
    )


def check_flag_records(records: DataFrame) -> DataFrame:
    """Add ``status``, ``starts_at``, and the metering point from the file name."""
    parsed = with_columns_evaluated_once(
        records,
        metering_point_id=F.regexp_extract("file_name", _FLAG_FILE_PATTERN, 1),
        starts_at=_parse_quarter_hour("delivery_start", _ISO_TIME_PATTERN),
    )
    rejection_rules = {
        "bad_file_name": F.col("metering_point_id") == "",
        "bad_time": F.isnull("starts_at"),
        "bad_flag": ~is_true(F.col("is_redispatched").isin(0, 1)),
    }
    return with_status(parsed, rejection_rules)


def build_flag_candidates(checked: DataFrame) -> DataFrame:
    """Return the valid flags. For each quarter-hour, the maximum ``flag`` takes precedence."""
    redispatched = (F.col("is_redispatched") == 1).alias("redispatched")
    return checked.filter(is_valid()).select(
        "metering_point_id",
        F.col("starts_at").alias("delivery_start"),
        F.struct(*FILE_ORDER, redispatched).alias("flag"),
    )


def flag_series(checked: DataFrame) -> DataFrame:
    """Return the latest flag per metering point and quarter-hour; a later file can clear a flag."""
    redispatched = F.max("flag")["redispatched"].alias("redispatched")
    return build_flag_candidates(checked).groupBy(*METER_QUARTER_KEY).agg(redispatched)


def check_compensation_records(records: DataFrame) -> DataFrame:
    """Add ``status`` and ``starts_at``. Zero and negative prices are valid."""
    parsed = with_columns_evaluated_once(
        records,
        starts_at=_parse_quarter_hour("delivery_start_utc", _UTC_SUFFIX_TIME_PATTERN),
    )
    rejection_rules = {
        "bad_time": F.isnull("starts_at"),
        "bad_price": ~is_finite("price_eur_mwh"),
    }
    return with_status(parsed, rejection_rules)


def compensation_series(checked: DataFrame) -> DataFrame:
    """Return the latest price of curtailed energy per quarter-hour. Gaps are not filled."""
    valid_records = checked.filter(is_valid()).withColumnRenamed(
        "starts_at", "delivery_start"
    )
    return get_latest_per_key(
        valid_records, ["delivery_start"], FILE_ORDER, ["price_eur_mwh"]
    )


def _parse_quarter_hour(col_name: str, pattern: str) -> Column:
    timestamp_str = F.col(col_name)
    truncated_to_minute = timestamp_str.substr(1, len("yyyy-MM-dd HH:mm"))
    return F.when(
        timestamp_str.rlike(pattern), truncated_to_minute.try_cast("timestamp_ntz")
    )
