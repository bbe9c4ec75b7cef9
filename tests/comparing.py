"""Helpers for comparing Spark results against reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardbook.queries.catalog import load_sql_definition
from wardbook.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
    return conn


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    with connect(data_dir) as conn:
        expected = conn.sql(load_sql_definition(query_name)).to_arrow_table()
    assert_tables_equal(result.toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted
