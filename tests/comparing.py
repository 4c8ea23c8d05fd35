"""Helpers for comparing a job's output with the result of its reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pytest import approx

from carereach.plain_sql import get_job_sql
from carereach.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.sql("SET enable_progress_bar = false")
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors do not affect the order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [pair for pair in row_pairs if not all(map(_values_match, *pair))]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_job_sql(job_name)).to_arrow_table()


def assert_rows(result_df, columns: str, *expected: tuple) -> None:
    """Assert that `columns`, sorted left to right, match `expected`. The tolerance allows a few metres on distances."""
    actual_rows = result_df.select(columns.split()).orderBy(columns.split()).collect()
    approx_rows = [
        [
            approx(value, rel=5e-5) if type(value) in (int, float) else value
            for value in row
        ]
        for row in expected
    ]
    assert [list(row) for row in actual_rows] == approx_rows
