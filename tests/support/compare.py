"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridelake.schema import INPUT_SCHEMAS

RowSource = DataFrame | Iterable[dict]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: RowSource, expected: RowSource, tolerance: float = 1e-9
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_file_mtimes(root: str) -> dict[Path, int]:
    """Return the modification time of every file under a local directory."""
    paths = Path(root.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def _sort_rows(rows: RowSource) -> list[dict]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(rows, key=_sort_key)


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    values = [row[name] for name in sorted(row)]
    exact_key = [
        "number" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected
