"""Schema and column profiling."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, count, expr, inline, lit

from tallyport.functions.columns import quoted
from tallyport.functions.records import BUSINESS_FIELDS

log = logging.getLogger(__name__)


def log_schema(df: DataFrame) -> None:
    """Log the schema tree and the column names, quoted to reveal stray whitespace."""
    log.info("schema:\n%s", df.schema.treeString())
    log.info("columns: %s", ", ".join(map(repr, df.columns)))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the name, outer type and null count of every top-level column in a single scan."""
    counts = df.agg(
        count("*").alias("row_count"),
        array(*(count(quoted(name)) for name in df.columns)).alias("filled"),
    )
    column_stats = arrays_zip(
        lit(df.columns).alias("column_name"),
        lit([data_type.split("<")[0] for _, data_type in df.dtypes]).alias("data_type"),
        "filled",
    )
    return counts.select("row_count", inline(column_stats)).selectExpr(
        "column_name", "data_type", "row_count", "row_count - filled as null_count"
    )


def profile_columns(
    records: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Return the null count, exact distinct count and most frequent value per batch and field.

    All statistics derive from one count per value, so the records are read and shuffled once.
    Ties for the most frequent value go to the first in code point order.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in fields)
    return (
        records.selectExpr(
            "batch_id", f"stack({len(fields)}, {stack_args}) as (column_name, value)"
        )
        .groupBy("batch_id", "column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy("batch_id", "column_name")
        .agg(
            expr("sum(n) as row_count"),
            expr("sum(if(value is null, n, 0)) as null_count"),
            expr("count(value) as distinct_count"),
            expr("min(if(value is null, null, struct(-n, value))).value as top_value"),
            expr("max(if(value is null, 0, n)) as top_count"),
        )
    )
