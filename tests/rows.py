"""Builders for the few rows that a test spells out. All of them are made up for the tests."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyport.schema import LAST_MODIFIED

RECORD_COLUMNS = {
    "record_id": pa.int64(),
    "shipment_id": pa.int64(),
    LAST_MODIFIED: pa.string(),
    "status": pa.string(),
}


def make_timestamp_str(day: int, hour: int = 0) -> str:
    """Return a valid UTC timestamp string for the given day and hour in January 2025."""
    return f"2025-01-{day:02d}T{hour:02d}:00:00+0000"


def write_parquet_file(path: Path, rows: list[tuple], columns: dict) -> None:
    """Write tuples to a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_landing_batch(
    batch_dir: Path, *rows: tuple, columns: dict = RECORD_COLUMNS
) -> None:
    """Write ``(record_id, shipment_id, timestamp, status)`` rows to a landing batch directory."""
    write_parquet_file(batch_dir / "part-0.parquet", list(rows), columns)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting columns or SQL expressions."""
    return Counter(
        tuple(row) for row in (rows.selectExpr(*columns) if columns else rows).collect()
    )


def make_bag(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with the result of ``bag``."""
    return Counter(rows)
