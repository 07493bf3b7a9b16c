"""Helpers for comparing a DataFrame with a DuckDB reference query on the same Parquet tables."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _cast_temporal_to_int(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast timestamps and dates to integers, since Python's datetime only supports years 1 to 9999."""
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    return column.cast(pa.int32()) if pa.types.is_date(column.type) else column


def to_records(table: pa.Table) -> list[dict]:
    """Return the rows of an Arrow table as dictionaries."""
    return pa.table(
        [_cast_temporal_to_int(c) for c in table.columns], names=table.column_names
    ).to_pylist()


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).split("[")[0].removeprefix("large_")) for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        return repr([v for v in row if not isinstance(v, float)]), repr(row)

    return sorted((tuple(row.values()) for row in to_records(table)), key=sort_key)


def assert_matches(
    result: DataFrame, sql: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> list[dict]:
    """Assert that schema and rows match the query, except ``ignore_columns``; return the full rows."""
    result_table = result.toArrow()
    actual = result_table.drop_columns(list(ignore_columns))
    expected = run_sql(sql, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(v, rel=1e-9, abs=1e-12, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
    assert actual.num_rows == expected.num_rows
    return to_records(result_table)
