"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown moves a filter below a projection by inlining the expressions it references.
    Spark cannot do that through a generator, and this one yields exactly one row per input row.
    """
    return explode(array(expr))
