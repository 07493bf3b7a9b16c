"""Snapshot corrections outside the regular run: backfills, repairs, withdrawals, forced writes.

Each job is one transaction. Jobs that change shipments also write their audit rows and return
the ``shipment_id`` and ``operation_type`` of every change.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyport.operators.batches import filter_processed
from tallyport.operators.changes import get_upserts, classify_changes, latest_records
from tallyport.operators.skew import prefilter_by_keys
from tallyport.operators.validation import (
    repair_rejected_records,
    get_valid_records,
    with_modified_at,
)
from tallyport.plans.snapshot import (
    BATCH_LOG_TABLE,
    QUARANTINE_TABLE,
    BatchOutcome,
    SnapshotUpdate,
    get_archive_table_name,
    read_log,
)
from tallyport.schema import DELETE, RESTORE, SKIP, UPDATE
from tallyport.sources.catalog import open_backing_store
from tallyport.sources.landing import LandingArea
from tallyport.sources.memory import from_strings, create_empty_df
from tallyport.sources.store import TableStore

_WITHDRAWN_BATCHES_KEY = "withdrawn_batches"
_OPERATIONS_SCHEMA = "shipment_id bigint, operation_type string"


def _select_operations(written: DataFrame) -> DataFrame:
    return written.select("shipment_id", "operation_type")


def get_withdrawn_batches(store: TableStore) -> list[str]:
    """Return the ids of the batches marked by ``withdraw_batch`` or ``skip_batches``."""
    return store.marks.get(_WITHDRAWN_BATCHES_KEY, [])


def _mark_withdrawn(store: TableStore, batch_ids: Collection[str]) -> None:
    store.marks[_WITHDRAWN_BATCHES_KEY] = sorted(
        {*get_withdrawn_batches(store), *batch_ids}
    )


def _exclude_withdrawn_batches(records: DataFrame, store: TableStore) -> DataFrame:
    return records.filter(~col("batch_id").isin(get_withdrawn_batches(store)))


def _upsert_if_newer(
    valid: DataFrame, store: TableStore, target_table: str
) -> DataFrame:
    """Upsert each shipment's latest record if it is new or newer; commit only if rows changed."""
    update = SnapshotUpdate(store, target_table)
    written = update.upsert(get_upserts(valid, update.snapshot(valid)))
    if not written.isEmpty():
        update.log_written(written)
        update.commit()
    return _select_operations(written)


def backfill(
    spark: SparkSession,
    landing_path: str,
    target_table: str,
    log_location: str,
    first_batch: str,
    last_batch: str,
) -> DataFrame:
    """Reprocess the batches from ``first_batch`` through ``last_batch``, ignoring the batch log.

    Reads only the folders in that range, including retired and withdrawn ones. Only new or newer
    records are written, so lost writes are recovered, newer stored rows are preserved, and the job
    is idempotent. The batch log and the quarantine are left to the regular run.
    """
    landing = LandingArea(spark, landing_path, include_retired=True)
    landing.check()
    batches = landing.with_data(
        b for b in landing.batch_ids() if first_batch <= b <= last_batch
    )
    if not batches:
        return create_empty_df(spark, _OPERATIONS_SCHEMA)
    valid = get_valid_records(landing.read(batches, with_modified_at))
    return _upsert_if_newer(valid, TableStore(spark, log_location), target_table)


def apply_repairs(
    spark: SparkSession, target_table: str, log_location: str
) -> DataFrame:
    """Reprocess the quarantined records whose timestamp can be recovered.

    The usual upsert rules apply, so records that have since been superseded are skipped and the
    job is idempotent. The original records stay in the quarantine for auditing.
    """
    store = TableStore(spark, log_location)
    if QUARANTINE_TABLE not in store:
        return create_empty_df(spark, _OPERATIONS_SCHEMA)
    rejected = _exclude_withdrawn_batches(store.read(QUARANTINE_TABLE), store).drop(
        "reason", "run_id"
    )
    return _upsert_if_newer(repair_rejected_records(rejected), store, target_table)


def withdraw_batch(
    records: DataFrame, target_table: str, log_location: str, batch_id: str
) -> DataFrame:
    """Atomically roll back the snapshot rows that came from a bad batch.

    Each row is replaced by its shipment's latest record from the other processed batches in
    ``records`` (RESTORE), or removed if there is none (DELETE). Previously withdrawn batches are
    never used as a restore source. Audit rows reference the source batch for a restore and the
    withdrawn batch for a delete. If the batch is still pending, use ``skip_batches`` to prevent
    the next run from reapplying it.
    """
    store = TableStore(records.sparkSession, log_location)
    _mark_withdrawn(store, [batch_id])
    active = store.read(target_table).select("shipment_id", "batch_id")
    archived = store.read(
        get_archive_table_name(target_table), if_absent=active.schema
    ).select(active.columns)
    affected = (
        active.union(archived).filter(col("batch_id") == batch_id).select("shipment_id")
    )
    candidates = _exclude_withdrawn_batches(
        filter_processed(records, read_log(store, BATCH_LOG_TABLE)), store
    )
    replacements = latest_records(
        get_valid_records(prefilter_by_keys(candidates, affected))
    )
    changes = affected.join(replacements, "shipment_id", "left").withColumns(
        {
            "operation_type": when(isnull("modified_at"), DELETE).otherwise(RESTORE),
            "batch_id": coalesce("batch_id", lit(batch_id)),
        }
    )
    update = SnapshotUpdate(store, target_table)
    written = update.upsert(changes, deletes=True)
    update.log_operations(written)
    update.commit()
    return _select_operations(written)


def skip_batches(
    spark: SparkSession, log_location: str, batch_ids: Collection[str], reason: str
) -> None:
    """Log unrecoverable pending batches as processed, without applying them.

    Later runs stop retrying them. Like withdrawn batches, they are never used as a restore source.
    """
    store = TableStore(spark, log_location)
    processed = filter_processed(
        from_strings(spark, batch_ids, "batch_id"), read_log(store, BATCH_LOG_TABLE)
    )
    if processed_row := processed.first():
        raise ValueError(
            f"batch {processed_row.batch_id} is not pending; withdraw it instead"
        )
    _mark_withdrawn(store, batch_ids)
    outcomes = [
        BatchOutcome(batch, reason=f"written off: {reason}") for batch in batch_ids
    ]
    update = SnapshotUpdate(store)
    update.log_batches(outcomes)
    update.commit()


def replace_rows(records: DataFrame, table_name: str) -> DataFrame:
    """Upsert each shipment's latest record into a published snapshot, ignoring stored timestamps.

    A stored row is overwritten even if it is newer, so a wrong future timestamp can be corrected.
    ``table_name`` is the catalog name; readers see the previous snapshot until the new one is
    complete.
    """
    store, table = open_backing_store(records.sparkSession, table_name)
    update = SnapshotUpdate(store, table)
    valid = get_valid_records(records)
    changes = classify_changes(latest_records(valid), update.snapshot(valid))
    written = update.upsert(changes.replace(SKIP, UPDATE, "operation_type"))
    update.log_written(written)
    update.commit()
    return _select_operations(written)
