"""Helpers for comparing Spark results with the reference SQL or with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quarterwatt.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(sql: str, input_dir: str) -> list[tuple]:
    """Run a query against the tables in ``input_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(input_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(actual_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    sql_schema = run_sql(f"DESCRIBE {sql}", input_dir)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert_rows(actual_df, run_sql(sql, input_dir))


def assert_rows(actual_df: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that the rows match, ignoring order and tolerating floating-point summation error."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    actual_count = len(actual_rows)
    expected_count = len(expected_rows)
    assert actual_count == expected_count, f"{actual_count} != {expected_count} rows"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return actual == wanted


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error cannot reorder keyed rows."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        float_values = [
            "" if row[i] is None else f"{row[i] + 0.0:.6e}" for i in float_indices
        ]
        return exact_values, float_values

    return sorted(rows, key=sort_key)
