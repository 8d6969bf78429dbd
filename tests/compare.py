"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.plain_sql import load_statement

INPUT_TABLES = (
    "companies",
    "company_notices",
    "daily_prices",
    "price_feed",
    "price_panels",
    "snapshot_files",
    "snapshot_lines",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that schema and rows match the reference SQL.

    Generated ids only need to be unique and non-null.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(load_statement(query_name), data_dir)
    assert _column_types(actual) == _column_types(expected)
    if "id" in actual.column_names:
        ids = actual["id"].to_pylist()
        assert None not in ids and len(set(ids)) == len(ids)
        actual = actual.drop_columns("id")
        expected = expected.drop_columns("id")
    assert_same_rows(actual, expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match in any order: doubles to nine digits, other values exactly."""
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
