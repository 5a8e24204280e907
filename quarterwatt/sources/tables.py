"""Schemas and readers for the twelve input tables, stored as ``<input_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterwatt.storage import paths
from quarterwatt.storage.outputs import create_empty_df

_MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"
_TRADE_SCHEMA = """
    trade_id bigint, execution_time timestamp_ntz, side string,
    delivery_start timestamp_ntz, delivery_end timestamp_ntz, volume double, price double"""
_FILE_RECORD_FIELDS = "file_name string, line_no bigint"

SCHEMAS = {
    "live_messages": _MESSAGE_SCHEMA,
    "forecast_messages": _MESSAGE_SCHEMA,
    "private_trades": _TRADE_SCHEMA,
    "public_trades": _TRADE_SCHEMA,
    "technical_assets": f"""{_FILE_RECORD_FIELDS},
        asset_id string, asset_name string, asset_type string,
        asset_location struct<latitude double, longitude double, timezone string>,
        technical_attributes struct<
            capacity_kw double, panel_type string, tracking_type string, turbine_model string,
            turbine_count bigint, hub_height_meters bigint, commissioning_date string>,
        asset_status string, asset_owner struct<name string>""",
    "asset_contracts": f"""{_FILE_RECORD_FIELDS},
        contract_id string, asset_id string, metering_point_id string, capacity double,
        technology string, contract_begin date, contract_end date, price_model string,
        price double, fee_model string, fee double, fee_percent double, email string""",
    "price_overrides": f"{_FILE_RECORD_FIELDS}, asset_id string, price double, fee double",
    "final_production": f"{_FILE_RECORD_FIELDS}, delivery_start_utc string, kw double",
    "redispatch_flags": f"""{_FILE_RECORD_FIELDS},
        delivery_start string, delivery_end string, is_redispatched int""",
    "redispatch_events": f"""{_FILE_RECORD_FIELDS},
        asset_id string, delivery_start timestamp_ntz, compensation_price double""",
    "compensation_prices": f"""{_FILE_RECORD_FIELDS},
        delivery_start_utc string, delivery_end_utc string, price_eur_mwh double""",
    "imbalance_prices": f"""{_FILE_RECORD_FIELDS},
        datum string, zeitzone string, von string, bis string, datenkategorie string,
        datentyp string, einheit string, rebap_unterdeckt string, rebap_ueberdeckt string""",
}

# Sort key for records from source files; the record with the highest key is the latest.
FILE_ORDER = ("file_name", "line_no")


def column_names(table_name: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def table_path(input_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return paths.join(input_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )


def read_optional_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist."""
    if paths.exists(spark, table_path(input_dir, table_name)):
        return read_table(spark, input_dir, table_name)
    return create_empty_df(spark, SCHEMAS[table_name])
