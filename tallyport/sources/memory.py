"""Helpers for creating DataFrames from in-memory values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    columns = [pa.array(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, schema)
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(columns, names=parsed_schema.names), parsed_schema
    )


def from_strings(spark: SparkSession, values: Iterable[str], column: str) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return from_rows(spark, ((value,) for value in values), f"{column} string")


def from_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame from in-memory lines, with the same schema as ``text.read_lines``."""
    return from_strings(spark, lines, "line")
