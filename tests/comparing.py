"""Helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        path_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(path_glob)).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows of `result` match DuckDB's output for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
        ] == expected_schema
        assert_rows_equal(result, expected.fetchall())
