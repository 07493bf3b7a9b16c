"""Queries for correcting the snapshot and maintaining its derived tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyport.operators.changes import get_upserts
from tallyport.operators.validation import get_valid_records
from tallyport.plans import corrections, derived, retention
from tallyport.plans.ingestion import ingest
from tallyport.plans.snapshot import (
    AUDIT_TRAIL_TABLE,
    BATCH_LOG_TABLE,
    SNAPSHOT_TABLE,
    get_archive_table_name,
)
from tallyport.queries.ingestion import SNAPSHOT_COLUMNS
from tallyport.queries.inputs import (
    folders_and_store,
    read_pending_records,
    stored_copies,
)
from tallyport.queries.sql_parts import (
    INGESTED_CTE,
    LATEST_FIRST,
    REPAIRED_CTE,
    STORED_CTE,
    SUCCESSFUL_BATCHES_SUBQUERY,
    NORMALIZED_STATUS,
    VALID,
    UPSERT_CANDIDATES_CTE,
)
from tallyport.schema import INSERT, UPDATE
from tallyport.sources.catalog import get_unique_dataset_name, publish
from tallyport.sources.landing import LandingArea, contains_parquet
from tallyport.sources.scratch import make_scratch_path, scratch_scope
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table, union_by_name

log = logging.getLogger(__name__)

FINISHED_BEFORE = datetime(2025, 1, 1, tzinfo=UTC)
ERASED_ACCOUNTS = (11, 17)
FIRST_BACKFILL_BATCH = "202412200000"
LAST_BACKFILL_BATCH = "202412311200"
WITHDRAWN_BATCH = "202501060000"


def _with_operation_flag(
    snapshot: DataFrame, operations: DataFrame, flag: str
) -> DataFrame:
    """Left-join a job's operations to the snapshot and add the ``flag`` expression as a column."""
    return snapshot.join(operations, "shipment_id", "left").selectExpr(
        *SNAPSHOT_COLUMNS, flag
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost writes by reprocessing a range of batches, regardless of the batch log.

    The range is ``FIRST_BACKFILL_BATCH`` to ``LAST_BACKFILL_BATCH``. Stored timestamps never move
    backwards. Returns a copy of the snapshot in which ``repaired`` flags the upserted rows.
    """
    with folders_and_store(spark, data_dir, SNAPSHOT_TABLE) as (landing_path, location):
        repairs = corrections.backfill(
            spark,
            landing_path,
            SNAPSHOT_TABLE,
            location,
            FIRST_BACKFILL_BATCH,
            LAST_BACKFILL_BATCH,
        )
    snapshot = TableStore(spark, location).read(SNAPSHOT_TABLE)
    return _with_operation_flag(
        snapshot, repairs, "operation_type is not null as repaired"
    )


BACKFILLED_SNAPSHOT_SQL = f"""
with {VALID}, {STORED_CTE},
repairs as (
    select w.*
    from (select * from valid
          where batch_id between '{FIRST_BACKFILL_BATCH}' and '{LAST_BACKFILL_BATCH}'
          qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1) w
    left join stored s using (shipment_id) where coalesce(s.modified_at < w.modified_at, true))
select shipment_id, modified_at, record_id, batch_id, status, true as repaired from repairs
union all
select shipment_id, modified_at, record_id, batch_id, status, false
from stored anti join repairs using (shipment_id)
"""


def snapshot_apply_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and upsert quarantined records whose only error is their timestamp format.

    A regular ingestion run populates the quarantine first. Returns a copy of the snapshot in which
    ``repaired`` flags the shipments whose latest version is a repaired record.
    """
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE)
    ingest(
        spark, read_table(spark, data_dir, "shipment_landing"), SNAPSHOT_TABLE, location
    ).check()
    repairs = corrections.apply_repairs(spark, SNAPSHOT_TABLE, location)
    snapshot = TableStore(spark, location).read(SNAPSHOT_TABLE)
    return _with_operation_flag(
        snapshot, repairs, "operation_type is not null as repaired"
    )


SNAPSHOT_WITH_REPAIRS_SQL = f"""
with {INGESTED_CTE}, {REPAIRED_CTE}
select * from (
    select shipment_id, modified_at, record_id, batch_id, status, false as repaired from ingested
    union all
    select shipment_id, modified_at, record_id, batch_id, status, true from repaired
    where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY})
qualify row_number() over (partition by shipment_id
    order by modified_at desc nulls last, repaired, record_id desc) = 1
"""


def snapshot_withdraw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a bad batch from the snapshot.

    Shipments last written by ``WITHDRAWN_BATCH`` revert to their latest record in the other
    processed batches, or are deleted if there is none. Returns a copy of the snapshot in which
    ``restored`` flags the reverted rows.
    """
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE)
    records = read_table(spark, data_dir, "shipment_landing")
    rollbacks = corrections.withdraw_batch(
        records, SNAPSHOT_TABLE, location, WITHDRAWN_BATCH
    )
    snapshot = TableStore(spark, location).read(SNAPSHOT_TABLE)
    return _with_operation_flag(
        snapshot, rollbacks, "operation_type is not null as restored"
    )


SNAPSHOT_WITHOUT_BATCH_SQL = f"""
with {VALID}, {STORED_CTE}
select shipment_id, modified_at, record_id, batch_id, status, true as restored from valid
where batch_id in {SUCCESSFUL_BATCHES_SUBQUERY} and batch_id <> '{WITHDRAWN_BATCH}'
    and shipment_id in (select shipment_id from stored where batch_id = '{WITHDRAWN_BATCH}')
qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1
union all
select shipment_id, modified_at, record_id, batch_id, status, false from stored
where batch_id is distinct from '{WITHDRAWN_BATCH}'
"""


def snapshot_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending records into a catalog copy of the snapshot, ignoring stored timestamps.

    Intended for records known to be correct, even if they are older than the stored rows.
    Returns the catalog table with each row labeled REPLACED, INSERTED or KEPT.
    """
    dataset = get_unique_dataset_name(spark, "shipments_replaced")
    publish(TableStore(spark, stored_copies(spark, data_dir, SNAPSHOT_TABLE)), dataset)
    table_name = f"{dataset}.{SNAPSHOT_TABLE}"
    upserts = corrections.replace_rows(
        read_pending_records(spark, data_dir), table_name
    )
    action_expr = f"decode(operation_type, '{INSERT}', 'INSERTED', '{UPDATE}', 'REPLACED', 'KEPT')"
    return _with_operation_flag(
        spark.table(table_name), upserts, f"{action_expr} as action"
    )


REPLACED_SNAPSHOT_SQL = f"""
with {UPSERT_CANDIDATES_CTE}
select shipment_id, modified_at, record_id, batch_id, status,
    if(operation_type = 'INSERT', 'INSERTED', 'REPLACED') as action
from winners
union all
select shipment_id, modified_at, record_id, batch_id, status, 'KEPT'
from stored anti join winners using (shipment_id)
"""


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive finished shipments to keep the live snapshot small, then run ingestion.

    Returns the union of the live and archive tables after that run. ``reopened`` flags the
    shipments that a newer record restored from the archive.
    """
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE)
    archived = retention.archive_finished(
        spark, SNAPSHOT_TABLE, location, FINISHED_BEFORE
    )
    ingest(
        spark, read_table(spark, data_dir, "shipment_landing"), SNAPSHOT_TABLE, location
    ).check()
    store = TableStore(spark, location)
    tables = {"LIVE": SNAPSHOT_TABLE, "ARCHIVE": get_archive_table_name(SNAPSHOT_TABLE)}
    all_shipments = union_by_name(
        store.read(table_name).selectExpr(f"'{label}' as location", *SNAPSHOT_COLUMNS)
        for label, table_name in tables.items()
    )
    flagged = all_shipments.join(
        archived.selectExpr("shipment_id", "true as was_moved"), "shipment_id", "left"
    )
    reopened_expr = "location = 'LIVE' and was_moved is not null as reopened"
    output_columns = (
        "shipment_id",
        "location",
        "modified_at",
        "record_id",
        "status",
        reopened_expr,
    )
    return flagged.selectExpr(*output_columns)


LIVE_AND_ARCHIVED_SQL = f"""
with {INGESTED_CTE},
moved as (
    select shipment_id from stored
    where modified_at < '{FINISHED_BEFORE}'::timestamptz
        and {NORMALIZED_STATUS} in ('DELIVERED', 'RETURNED', 'CANCELLED'))
select shipment_id, if(was_moved and operation_type is null, 'ARCHIVE', 'LIVE') as location,
    modified_at, record_id, status, was_moved and operation_type is not null as reopened
from (select *, shipment_id in (from moved) as was_moved from ingested)
"""


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the shipments of ``ERASED_ACCOUNTS`` from the snapshot, batches and audit trail.

    References to those shipments are cleared too, and the temporary input copies are deleted
    afterwards. Returns every remaining row with its ``location``.
    """
    new_landing_path = make_scratch_path(spark, "landing")
    new_location = make_scratch_path(spark, "store")
    with scratch_scope(spark), folders_and_store(
        spark, data_dir, SNAPSHOT_TABLE, AUDIT_TRAIL_TABLE
    ) as source_paths:
        erased_counts = retention.erase_accounts(
            spark, ERASED_ACCOUNTS, *source_paths, new_landing_path, new_location
        )
    log.info("rows erased: %s", erased_counts)
    store = TableStore(spark, new_location)
    tables = {
        "SNAPSHOT": store.read(SNAPSHOT_TABLE),
        "AUDIT": store.read(AUDIT_TRAIL_TABLE),
    }
    if contains_parquet(spark, new_landing_path):
        tables["LANDING"] = LandingArea(spark, new_landing_path).read()
    output_columns = (
        "shipment_id",
        "batch_id",
        "record_id",
        "account_id",
        "replaces_shipment_id",
    )
    return union_by_name(
        df.select(
            lit(label).alias("location"),
            *(c for c in output_columns if c in df.columns),
        )
        for label, df in tables.items()
    )


ROWS_AFTER_ERASURE_SQL = f"""
with everything as (
    select 'SNAPSHOT' as location, shipment_id, batch_id, record_id, account_id,
        replaces_shipment_id
    from shipment_snapshot
    union all
    select 'LANDING', shipment_id, batch_id, record_id, account_id, replaces_shipment_id
    from shipment_landing
    union all
    select 'AUDIT', shipment_id, batch_id, null, null, null from shipment_operations_log),
erased as (
    select shipment_id from everything
    where account_id in {ERASED_ACCOUNTS} and shipment_id is not null)
select * replace (
    if(replaces_shipment_id in (from erased), null, replaces_shipment_id) as replaces_shipment_id)
from everything anti join erased using (shipment_id)
where account_id is null or account_id not in {ERASED_ACCOUNTS}
"""


def package_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync a flattened package table with the snapshot.

    Builds the table from the snapshot, then atomically replaces all packages of each shipment
    changed by the pending batches, so packages dropped from a shipment are deleted. Returns the
    synced table.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT_TABLE)
    store = TableStore(spark, make_scratch_path(spark, "packages"))
    derived.create_package_table(store, snapshot)
    store.commit()
    pending_records = derived.drop_package_contents(
        read_pending_records(spark, data_dir)
    )
    valid_records = get_valid_records(pending_records, "record_id", "packages")
    derived.sync_package_table(store, get_upserts(valid_records, snapshot))
    store.commit()
    return store.read(derived.PACKAGES_TABLE)


SYNCED_PACKAGES_SQL = f"""
with {INGESTED_CTE}
select shipment_id, package_no::int as package_no, package.barcode, package.weight_kg, record_id
from (select shipment_id, record_id, unnest(packages) as package,
          generate_subscripts(packages, 1) as package_no
      from ingested)
"""


def status_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh shipment counts per account and status from a run's upserts.

    The totals are initialized from the snapshot and then adjusted. Each row has the previous
    count, the number of shipments that ``entered`` or were ``removed``, and the new count.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT_TABLE)
    store = TableStore(spark, make_scratch_path(spark, "status-totals"))
    derived.create_status_totals(store, snapshot)
    store.commit()
    valid_records = get_valid_records(
        read_pending_records(spark, data_dir), "record_id", *derived.TOTALS_KEY
    )
    upserts = get_upserts(valid_records, snapshot, stored_columns=derived.TOTALS_KEY)
    derived.refresh_status_totals(store, upserts, run_id="pending")
    store.commit()
    return store.read(derived.STATUS_TOTALS_TABLE)


STATUS_TOTALS_SQL = f"""
with {INGESTED_CTE}
select account_id, status, count(*) filter (kind = 'before') as shipments_before,
    count(*) filter (kind = 'in') as entered, count(*) filter (kind = 'out') as removed,
    count(*) filter (kind = 'after') as shipments_after
from (select account_id, status, 'before' as kind from stored
      union all select account_id, status, 'in' from changed
      union all select account_id, status, 'out' from stored semi join changed using (shipment_id)
      union all select account_id, status, 'after' from ingested)
group by account_id, status
"""
