"""Flatten nested records without shuffling. Array positions are 1-based."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, map_entries, posexplode
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyport.functions.columns import quoted
from tallyport.functions.time import parse_timestamp


def explode_packages(
    records: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per package with ``columns``, ``package_no`` and the package fields.

    With ``keep_empty``, a record without packages produces one row with a null ``package_no``.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    exploded = records.selectExpr(
        *columns, f"{explode_fn}(packages) as (package_no, package)"
    )
    numbered = exploded.withColumn("package_no", expr("package_no + 1"))
    return numbered.select("*", "package.*").drop("package")


def explode_contents(records: DataFrame) -> DataFrame:
    """Return one row per entry in each package's contents. Empty arrays produce no rows."""
    return (
        explode_packages(
            records, "record_id", "shipment_id", "destination.city as destination_city"
        )
        .selectExpr("*", "posexplode(contents) as (place, entry)")
        .selectExpr(
            "record_id",
            "shipment_id",
            "destination_city",
            "package_no",
            "barcode",
            "place + 1 as content_no",
            "entry.sku",
            "entry.quantity",
            "entry.unit_price",
        )
    )


def explode_scans(shipments: DataFrame) -> DataFrame:
    """Return one row per scan with its timestamp parsed.

    A shipment without scans produces one row with ``scan_no`` 0.
    """
    return shipments.selectExpr(
        "shipment_id", "posexplode_outer(scans) as (place, scan)"
    ).select(
        "shipment_id",
        expr("coalesce(place + 1, 0) as scan_no"),
        parse_timestamp("scan.scan_time").alias("scanned_at"),
        "scan.code",
        "scan.depot",
    )


@dataclass(frozen=True)
class FlatTable:
    """A table of scalar columns. All ``keys`` but the last form the foreign key to ``parent``."""

    name: str
    parent: str | None
    keys: tuple[str, ...]
    rows: DataFrame


class _IdentifierAllocator:
    """Allocates unique, lower-case, warehouse-safe identifiers."""

    def __init__(self, reserved: Sequence[str] = ()):
        self._taken = {name.lower() for name in reserved}

    def claim(self, *parts: str) -> str:
        name = re.sub(r"[^a-z0-9]+", "_", "_".join(parts).lower()).strip("_") or "value"
        name = f"c_{name}" if name[0].isdigit() else name
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate not in self._taken
        )
        self._taken.add(unique_name)
        return unique_name


_Field = tuple[tuple[str, ...], Column, DataType]


def _walk_struct_fields(
    path: tuple[str, ...], column: Column, data_type: DataType
) -> Iterator[_Field]:
    """Yield a column and its nested struct fields, without descending into arrays or maps."""
    yield path, column, data_type
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _walk_struct_fields(
                (*path, child.name), column[child.name], child.dataType
            )


def flatten_to_tables(df: DataFrame, name: str, *key_columns: str) -> list[FlatTable]:
    """Normalise a DataFrame of any schema into a flat root table and a table per array or map.

    ``key_columns`` must uniquely identify a row and be stable across reads of ``df``. Struct
    fields become columns. The result is lossless: ``<struct>_present`` distinguishes a null struct
    from a struct of nulls, and ``<array>_count`` distinguishes a null array from an empty one.
    """
    table_names = _IdentifierAllocator()

    def flatten_level(
        level_df: DataFrame, table_name: str, parent: str | None, keys: tuple[str, ...]
    ) -> Iterator[FlatTable]:
        column_names = _IdentifierAllocator(keys)
        columns = []
        arrays = []
        for root_field in (
            field for field in level_df.schema if field.name not in keys
        ):
            root_path = () if parent else (root_field.name,)
            for path, column, data_type in _walk_struct_fields(
                root_path, col(quoted(root_field.name)), root_field.dataType
            ):
                if isinstance(data_type, StructType):
                    columns.append(
                        column.isNotNull().alias(column_names.claim(*path, "present"))
                    )
                elif isinstance(data_type, ArrayType | MapType):
                    items = (
                        map_entries(column)
                        if isinstance(data_type, MapType)
                        else column
                    )
                    columns.append(
                        array_size(items).alias(column_names.claim(*path, "count"))
                    )
                    arrays.append((path or ("items",), items))
                else:
                    columns.append(column.alias(column_names.claim(*path)))
        yield FlatTable(table_name, parent, keys, level_df.select(*keys, *columns))
        for path, items in arrays:
            position_column = _IdentifierAllocator(keys).claim(*path, "no")
            exploded = level_df.select(
                *keys, posexplode(items).alias(position_column, "_element")
            )
            numbered = exploded.withColumn(position_column, col(position_column) + 1)
            yield from flatten_level(
                numbered,
                table_names.claim(table_name, *path),
                table_name,
                (*keys, position_column),
            )

    return list(flatten_level(df, table_names.claim(name), None, key_columns))
