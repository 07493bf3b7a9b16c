"""Change detection between landed records and the snapshot.

Each shipment's latest valid record is classified as an INSERT if the shipment is not in the
snapshot, an UPDATE if the stored timestamp is null or strictly earlier, and a SKIP otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from tallyport.functions.columns import quoted
from tallyport.operators.ranking import first_per_key, last_per_key
from tallyport.operators.skew import salted_join
from tallyport.operators.validation import is_valid, get_valid_records, with_modified_at
from tallyport.schema import INSERT, LAST_MODIFIED, SKIP, UPDATE

# Maps each field in a version diff to the SQL expression that extracts it. Array sizes are taken
# from a single nested field so that the other fields are not read.
DIFF_FIELDS = {
    "status": "status",
    "carrier": "carrier",
    "service_level": "service_level",
    "destination.city": "destination.city",
    "destination.postcode": "destination.postcode",
    "notes": "notes",
    "package_count": "array_size(packages.weight_kg)",
    "scan_count": "array_size(scans.code)",
}


def _tie_breaker(valid_records: DataFrame) -> Column:
    """Return a tie-breaker for records with equal timestamps that is independent of row order."""
    if "record_id" in valid_records.columns:
        return col("record_id")
    return xxhash64(to_json(struct(*map(quoted, sorted(valid_records.columns)))))


def latest_records(
    valid_records: DataFrame,
    keys: Sequence[str] = ("shipment_id",),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per key, breaking ties by the highest ``record_id``."""
    return last_per_key(
        valid_records, keys, ["modified_at", _tie_breaker(valid_records)], **aggregates
    )


def latest_in_batch_order(valid_records: DataFrame) -> DataFrame:
    """Return each shipment's final record as if batches were applied sequentially.

    An equal timestamp never triggers an update, so ties go to the earliest batch.
    """
    # Negate the timestamp and invert the tie-breaker to sort both in descending order.
    sort_order = [
        -unix_micros("modified_at"),
        "batch_id",
        bitwise_not(_tie_breaker(valid_records)),
    ]
    return first_per_key(valid_records, ["shipment_id"], sort_order)


def _select_stored_columns(
    snapshot: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    return snapshot.selectExpr(
        "shipment_id",
        "true as _is_stored",
        f"{LAST_MODIFIED} as stored_modified_at",
        *(f"{name} as stored_{name}" for name in columns),
    )


def _join_snapshot(
    df: DataFrame, snapshot: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return df.join(_select_stored_columns(snapshot, columns), "shipment_id", "left")


def _with_operation_type(df: DataFrame) -> DataFrame:
    operation = expr(f"""case when _is_stored is null then '{INSERT}'
                 when stored_modified_at is null or stored_modified_at < modified_at then '{UPDATE}'
                 else '{SKIP}' end""")
    return df.withColumn("operation_type", operation).drop("_is_stored")


def classify_changes(
    latest: DataFrame, snapshot: DataFrame, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``operation_type``, ``stored_modified_at`` and ``stored_<column>`` to each latest record.

    Only the join key, the timestamp and ``stored_columns`` are read from the snapshot.
    """
    return _with_operation_type(_join_snapshot(latest, snapshot, stored_columns))


def classify_changes_salted(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Classify records like ``classify_changes``, allowing any number of records per shipment.

    Hot keys are salted by ``record_id`` so that no single task gets all of a shipment's records.
    """
    join_keys = ["shipment_id"]
    return _with_operation_type(
        salted_join(
            records, _select_stored_columns(snapshot), join_keys, "left", ["record_id"]
        )
    )


def classify_changes_by_batch(
    valid_records: DataFrame, snapshot: DataFrame, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Classify the latest record per shipment and batch as if earlier batches had been applied.

    Each batch is compared with the maximum timestamp from the snapshot and earlier batches, so a
    whole backlog takes one pass. The window has one row per batch, however many records a
    shipment has.
    """
    latest_per_batch = latest_records(valid_records, ["shipment_id", "batch_id"])
    window = Window.partitionBy("shipment_id").orderBy("batch_id")
    prior_max_timestamp = F.max("modified_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pre_batch_state = {
        "stored_modified_at": greatest("stored_modified_at", "_newest_before"),
        "_is_stored": expr("if(_newest_before is null, _is_stored, true)"),
    }
    joined = _join_snapshot(latest_per_batch, snapshot, stored_columns)
    return _with_operation_type(
        joined.withColumn("_newest_before", prior_max_timestamp)
        .withColumns(pre_batch_state)
        .drop("_newest_before")
    )


def drop_skipped(classified: DataFrame) -> DataFrame:
    """Drop SKIP rows, leaving the inserts and updates to be written."""
    return classified.filter(f"operation_type <> '{SKIP}'")


def get_upserts(
    valid_records: DataFrame, snapshot: DataFrame, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each shipment's latest valid record if it is an insert or an update."""
    return drop_skipped(
        classify_changes(latest_records(valid_records), snapshot, stored_columns)
    )


def count_operations(
    classified: DataFrame, by: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Count ``skipped``, ``inserted`` and ``updated`` rows per group (per batch by default)."""
    return classified.groupBy(*by).agg(
        expr(f"count_if(operation_type = '{SKIP}') as skipped"),
        expr(f"count_if(operation_type = '{INSERT}') as inserted"),
        expr(f"count_if(operation_type = '{UPDATE}') as updated"),
    )


def count_record_outcomes(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count a run's rows by batch and outcome. The six outcome counts sum to ``rows_read``."""
    input_counts = (
        with_modified_at(records)
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_read"),
            count_if(is_valid()).alias("valid_rows"),
            count_distinct(when(is_valid(), col("record_id"))).alias("valid_records"),
        )
    )
    latest = latest_records(get_valid_records(records, "record_id", "batch_id"))
    return (
        input_counts.join(
            count_operations(classify_changes(latest, snapshot)), "batch_id", "left"
        )
        .fillna(0, ["skipped", "inserted", "updated"])
        .selectExpr(
            "batch_id",
            "rows_read",
            "rows_read - valid_rows as invalid",
            "valid_rows - valid_records as repeated",
            "valid_records - skipped - inserted - updated as superseded",
            "skipped",
            "inserted",
            "updated",
        )
    )


def diff_fields(
    records: DataFrame, snapshot: DataFrame, fields: Mapping[str, str] = DIFF_FIELDS
) -> DataFrame:
    """Return a ``shipment_id, field, old_value, new_value`` row per field changed by an update."""
    values = expr(
        f"array({', '.join(f'string({field})' for field in fields.values())})"
    )
    valid_records = get_valid_records(
        records.withColumn("fields", values), "record_id", "fields"
    )
    upserts = get_upserts(
        valid_records, snapshot.withColumn("fields", values), ["fields"]
    )
    zipped_values = arrays_zip(
        lit(list(fields)).alias("field"),
        col("stored_fields").alias("old_value"),
        col("fields").alias("new_value"),
    )
    return (
        upserts.filter(f"operation_type = '{UPDATE}'")
        .select("shipment_id", inline(zipped_values))
        .filter("old_value is distinct from new_value")
    )
