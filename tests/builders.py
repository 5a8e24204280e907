"""Test data builders. All IDs, addresses and malformed payloads are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quarterwatt.sources.tables import SCHEMAS, table_path

QUARTER = timedelta(minutes=15)
NOON = datetime(2025, 3, 29, 12)
NAN = float("nan")


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after noon on the day before the spring DST transition."""
    return NOON + timedelta(minutes=minutes)


def to_epoch_seconds(timestamp: datetime) -> float:
    return timestamp.replace(tzinfo=UTC).timestamp()


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    ddl = (
        schema.replace("timestamp_ntz", "timestamp").replace("<", "(").replace(">", ")")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({ddl})")
        arrow_schema = pa.table(connection.sql("SELECT * FROM shape")).schema
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def add_file(folder: Path | str, table: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = Path(table_path(str(folder), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables. Tables that are not passed in are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, rows_by_table.get(table, []))
    return str(folder)


def make_live_payload(
    asset_id: str, readings: list[tuple], id_field: str = "asset_id"
) -> str:
    timestamps_ms = [ts and round(to_epoch_seconds(ts) * 1000) for ts, _ in readings]
    return json.dumps(
        {
            "key": {id_field: asset_id},
            "values": [timestamps_ms, [kw for _, kw in readings]],
        }
    )


def make_forecast_payload(
    asset_id: str, version: datetime, points: list[tuple], unit: int = 1
) -> str:
    starts = [to_epoch_seconds(start) * unit for start, _ in points]
    ends = [start + 900 * unit for start in starts]
    versions = [to_epoch_seconds(version) * unit] * len(points)
    values = [starts, ends, versions, [kw for _, kw in points]]
    return json.dumps(
        {"key": {"asset_id": asset_id, "type_id": "run"}, "values": values}
    )


def messages(payloads: list[str | None], received_at: datetime = NOON) -> list[tuple]:
    return [
        (message_id, received_at, payload)
        for message_id, payload in enumerate(payloads)
    ]


def make_trade(
    trade_id, side="SELL", volume=1.0, price=10.0, start=NOON, minutes=15, executed=None
):
    end = start and start + timedelta(minutes=minutes)
    return (trade_id, executed or at(-60), side, start, end, volume, price)


def make_meter_record(
    metering_point_id: str,
    issued: str,
    start: datetime,
    kw: float | None,
    line_no: int = 1,
):
    file_name = f"final_production_{metering_point_id}_{issued}.csv"
    return (file_name, line_no, f"{start:%Y-%m-%d %H:%M:%S.%f} UTC", kw)


def make_flag_record(
    metering_point_id: str,
    issued: str,
    start: datetime,
    flag: int | None,
    line_no: int = 1,
):
    file_name = f"redispatch_flag_{metering_point_id}_{issued}.csv"
    return (file_name, line_no, f"{start:%Y-%m-%dT%H:%M:%SZ}", None, flag)


def make_contract_record(
    contract_id, file_timestamp: str = "20250101_043000", line_no: int = 1, **overrides
):
    defaults = {
        "asset_id": "WND-1",
        "metering_point_id": "MP-1",
        "capacity": 2.0,
        "technology": "wind",
        "contract_begin": datetime(2020, 1, 1).date(),
        "contract_end": None,
        "price_model": "fixed",
        "price": 50.0,
        "fee_model": "fixed_as_produced",
        "fee": 2.0,
        "fee_percent": None,
        "email": "owner@plant.example",
    }
    return (
        f"asset_contracts_{file_timestamp}.csv",
        line_no,
        contract_id,
        *(defaults | overrides).values(),
    )


def make_technical_record(
    asset_id,
    file_timestamp="2025-03-01T123000",
    line_no=1,
    capacity_kw=2000.0,
    place=(52.0, 13.0),
    status="operational",
    owner="Owner",
):
    return (
        f"technical_data_{file_timestamp}Z.json",
        line_no,
        asset_id,
        f'Plant "{asset_id}"',
        "wind",
        place
        and {"latitude": place[0], "longitude": place[1], "timezone": "Europe/Berlin"},
        {"capacity_kw": capacity_kw, "turbine_count": 1},
        status,
        owner and {"name": owner},
    )
