"""Validation of a landed record's required fields: a shipment id and a valid modified time."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyport.functions.columns import with_pushdown_barrier
from tallyport.functions.records import modified_timestamp, modified_time_string
from tallyport.functions.time import parse_timestamp_lenient
from tallyport.schema import LAST_MODIFIED, REQUIRED_COLUMNS

_IS_VALID_SQL = "shipment_id is not null and modified_at is not null"


class ValidationError(ValueError):
    """Raised when a required field is missing or contains invalid data."""


def missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from ``columns``."""
    present = set(columns)
    return [name for name in REQUIRED_COLUMNS if name not in present]


def with_modified_at(records: DataFrame) -> DataFrame:
    """Add ``modified_at``: the parsed modified time, or null if the input is null or malformed.

    The source column may be a string or a timestamp and is kept as a string. This is idempotent.
    Raises ``ValidationError`` if a required column is missing.
    """
    if missing := missing_columns(records.columns):
        raise ValidationError(f"required columns are absent: {', '.join(missing)}")
    if "modified_at" in records.columns:
        return records
    parsed = records.withColumn(
        "modified_at", with_pushdown_barrier(modified_timestamp(records))
    )
    return parsed.withColumn(LAST_MODIFIED, modified_time_string(records))


def is_valid() -> Column:
    """Return a predicate matching rows from ``with_modified_at`` that have both required fields."""
    return expr(_IS_VALID_SQL)


def get_valid_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the valid records with ``modified_at`` added.

    If ``columns`` is given, select only those plus ``shipment_id`` and ``modified_at``.
    """
    valid = with_modified_at(records).filter(_IS_VALID_SQL)
    return valid.select("shipment_id", "modified_at", *columns) if columns else valid


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records in raw form, with the first rejection ``reason`` that applies."""
    reason = expr(f"""case when shipment_id is null then 'NULL_ID'
                 when {LAST_MODIFIED} is null then 'NULL_TIME'
                 else 'BAD_TIME' end""")
    invalid = with_modified_at(records).filter(~is_valid())
    return invalid.withColumn("reason", reason).drop("modified_at")


def cast_modified_time(valid_records: DataFrame) -> DataFrame:
    """Convert valid records to the storage schema, where the modified time is a timestamp."""
    return valid_records.withColumn(LAST_MODIFIED, col("modified_at")).drop(
        "modified_at"
    )


def required_fields_report(
    records: DataFrame, by: Iterable[str] = ("batch_id",)
) -> DataFrame:
    """Count validation failures by type per batch. A row may fail both the id and time checks."""
    return (
        with_modified_at(records)
        .groupBy(*by)
        .agg(
            expr("count(*) as row_count"),
            expr("count_if(shipment_id is null) as null_ids"),
            expr(f"count_if({LAST_MODIFIED} is null) as null_times"),
            expr(f"count({LAST_MODIFIED}) - count(modified_at) as bad_times"),
            expr(f"count_if({_IS_VALID_SQL}) as valid_rows"),
        )
        .withColumn("passed", expr("valid_rows = row_count"))
    )


def require_valid(records: DataFrame) -> DataFrame:
    """Return the records with a typed modified time, or raise if any of them is invalid."""
    report = required_fields_report(records, by=()).first()
    if not report.passed:
        raise ValidationError(
            f"of {report.row_count} rows, {report.null_ids} have no shipment_id, "
            f"{report.null_times} have no modified time and {report.bad_times} have a bad one"
        )
    return cast_modified_time(with_modified_at(records))


def repair_rejected_records(records: DataFrame) -> DataFrame:
    """Return records rejected only for their time format, with ``modified_at`` parsed leniently."""
    return (
        with_modified_at(records)
        .filter("shipment_id is not null and modified_at is null")
        .withColumn(
            "modified_at", with_pushdown_barrier(parse_timestamp_lenient(LAST_MODIFIED))
        )
        .filter(_IS_VALID_SQL)
    )
