"""Reconciliation of the snapshot, the audit trail and the batch log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyport.operators.batches import filter_processed, filter_success_entries
from tallyport.operators.skew import flag_matching_keys
from tallyport.operators.validation import get_valid_records
from tallyport.schema import INSERT, LAST_MODIFIED, UPDATE

# Maps each audit finding to its SQL condition over a shipment's per-batch aggregates.
_AUDIT_CHECKS = {
    "NO_ENTRY": "sum(entries) = 0",
    "NOT_STORED": "not any(is_stored)",
    "NO_INSERT": "sum(entries) > 0 and not any(has_insert)",
    "DOUBLED": "any(batch_id is not null and entries > 1)",
    "UNCOMMITTED": "any(batch_id is not null and entries > 0 and not is_processed)",
    "WRITE_UNLOGGED": "sum(entries) > 0 and any(batch_id is not null and entries = 0)",
}


def find_snapshot_drift(
    records: DataFrame, batch_log: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return shipments whose snapshot timestamp differs from the latest in the processed batches.

    Shipments without a processed record are skipped, because old folders get purged.
    """
    expected = (
        get_valid_records(filter_processed(records, batch_log))
        .groupBy("shipment_id")
        .agg(F.max("modified_at").alias("expected_at"))
    )
    stored = snapshot.selectExpr(
        "shipment_id", "true as is_stored", f"{LAST_MODIFIED} as stored_at"
    )
    return (
        expected.join(stored, "shipment_id", "left")
        .filter("expected_at is distinct from stored_at")
        .selectExpr(
            "shipment_id",
            """case when is_stored is null then 'MISSING'
                    when stored_at is null then 'NO_TIME'
                    when stored_at < expected_at then 'BEHIND'
                    else 'AHEAD' end as finding""",
            "expected_at",
            "stored_at",
        )
    )


def find_audit_discrepancies(
    audit: DataFrame, snapshot: DataFrame, batch_log: DataFrame
) -> DataFrame:
    """Report missing, duplicate or uncommitted audit entries, one row per shipment and finding.

    Snapshot rows and audit entries are unioned and aggregated to avoid joining two large tables.
    """
    entries = audit.selectExpr(
        "shipment_id", "batch_id", "operation_type", "logged_at", "false as is_stored"
    )
    stored = snapshot.selectExpr("shipment_id", "batch_id", "true as is_stored")
    findings_sql = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in _AUDIT_CHECKS.items()
    )
    per_batch = (
        entries.unionByName(stored, allowMissingColumns=True)
        .groupBy("shipment_id", "batch_id")
        .agg(
            expr("count_if(not is_stored) as entries"),
            expr("any(is_stored) as is_stored"),
            expr(f"any(operation_type <=> '{INSERT}') as has_insert"),
            expr("max(logged_at) as logged_at"),
        )
    )
    return (
        flag_matching_keys(
            per_batch,
            filter_success_entries(batch_log).select("batch_id"),
            "is_processed",
        )
        .groupBy("shipment_id")
        .agg(
            expr(f"array({findings_sql}) as findings"),
            expr("sum(entries) as entries"),
            expr("max(logged_at) as last_logged_at"),
        )
        .selectExpr(
            "shipment_id", "explode(findings) as finding", "entries", "last_logged_at"
        )
        .filter("finding is not null")
    )


def build_change_log(audit: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Count shipments inserted and updated per successful batch, ignoring duplicates from retries.

    The running total uses an unpartitioned window over only one row per batch.
    """
    counts = (
        audit.filter(col("operation_type").isin(INSERT, UPDATE))
        .groupBy("batch_id", "shipment_id")
        .agg(expr(f"any(operation_type = '{INSERT}') as is_added"))
        .groupBy("batch_id")
        .agg(
            expr("count_if(is_added) as records_added"),
            expr("count_if(not is_added) as records_updated"),
        )
    )
    return (
        filter_success_entries(batch_log)
        .groupBy("batch_id")
        .agg(F.min("processed_timestamp").alias("batch_processed_timestamp"))
        .join(counts, "batch_id", "left")
        .fillna(0, ["records_added", "records_updated"])
        .select(
            "batch_id",
            "records_added",
            "records_updated",
            "batch_processed_timestamp",
            F.sum("records_added")
            .over(Window.orderBy("batch_id"))
            .alias("total_added"),
        )
    )
