"""Snapshot ingestion runs and dry-run previews of the next run."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from tallyport.functions.columns import sql_string_literal
from tallyport.operators import changes
from tallyport.operators.validation import get_valid_records
from tallyport.plans.ingestion import (
    IngestionError,
    ingest,
    ingest_and_publish,
    ingest_into_catalog,
)
from tallyport.plans.snapshot import (
    AUDIT_TRAIL_TABLE,
    BATCH_LOG_TABLE,
    CHANGE_LOG_TABLE,
    SNAPSHOT_TABLE,
    read_log,
)
from tallyport.queries.inputs import (
    folders_and_store,
    landed_as_folders,
    read_pending_records,
    stored_copies,
)
from tallyport.queries.sql_parts import (
    INGESTED_CTE,
    LATEST_FIRST,
    STORED_CTE,
    SUCCESSFUL_BATCHES_SUBQUERY,
    VALID,
    UPSERT_CANDIDATES_CTE,
)
from tallyport.schema import FAILED, LAST_MODIFIED
from tallyport.sources import files
from tallyport.sources.catalog import get_unique_dataset_name
from tallyport.sources.landing import LandingArea, contains_parquet
from tallyport.sources.memory import from_rows
from tallyport.sources.scratch import materialize, make_scratch_path, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table, union_by_name

FIRST_SCHEDULED_RUN_AT = datetime(2025, 1, 11, tzinfo=UTC)

# Snapshot columns returned by the queries. The stored table always has all columns.
SNAPSHOT_COLUMNS = (
    "shipment_id",
    f"{LAST_MODIFIED} as modified_at",
    "record_id",
    "batch_id",
    "status",
)


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard incremental load from the pending batch folders into the snapshot.

    Operates on copies of the landing area, snapshot and batch log. Quarantines invalid rows and
    upserts each shipment's latest record if it is new or newer than the stored version. Also writes
    the audit rows, a change summary and each batch's SUCCESS status. Returns the updated
    snapshot.
    """
    with folders_and_store(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE) as (
        landing_path,
        location,
    ):
        ingest(spark, landing_path, SNAPSHOT_TABLE, location).check()
    snapshot = TableStore(spark, location).read(SNAPSHOT_TABLE)
    package_count_expr = changes.DIFF_FIELDS["package_count"]
    return snapshot.selectExpr(
        *SNAPSHOT_COLUMNS, f"{package_count_expr} as package_count"
    )


INGESTED_SNAPSHOT_SQL = f"""
with {INGESTED_CTE}
select shipment_id, modified_at, record_id, batch_id, status, len(packages)::int as package_count
from ingested
"""


def snapshot_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, creating the snapshot and its logs as catalog tables.

    With no batch log yet, every batch is pending and every shipment is an insert. Returns the new
    snapshot, read from the catalog. The dataset is ``shipments_landing``, with a suffix if a
    database of that name already exists.
    """
    dataset = get_unique_dataset_name(spark)
    location = make_scratch_path(spark, "store")
    with landed_as_folders(spark, data_dir) as landing_path:
        ingest_and_publish(
            spark, landing_path, SNAPSHOT_TABLE, location, dataset
        ).check()
    return spark.table(f"{dataset}.{SNAPSHOT_TABLE}").selectExpr(*SNAPSHOT_COLUMNS)


FIRST_SNAPSHOT_SQL = f"""
with {VALID}
select shipment_id, modified_at, record_id, batch_id, status from valid
qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1
"""


def snapshot_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only fully valid batches, for teams that prefer to have a bad export resent.

    A batch that is empty or contains any invalid row is rejected entirely and stays pending.
    Returns the run's batch log entries, with counts of rows read, invalid and written for each
    batch.
    """
    staged_inputs = folders_and_store(
        spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE, as_listed=True
    )
    with staged_inputs as (landing_path, location):
        run = ingest(spark, landing_path, SNAPSHOT_TABLE, location, strict=True)
    run.check(allow_refusals=True)
    return read_log(TableStore(spark, location), BATCH_LOG_TABLE, run.run_id).select(
        "batch_id",
        "status",
        "rows_read",
        "rows_invalid",
        "records_written",
        "processed_timestamp",
    )


STRICT_OUTCOMES_SQL = f"""
with {VALID}, {STORED_CTE},
judged as (
    select batch_id, count(record_id) as rows_read,
        count(record_id) filter (shipment_id is null or modified_at is null) as rows_invalid,
        if(rows_read > 0 and rows_invalid = 0, 'SUCCESS', 'FAILED') as outcome
    from landing_folders full join landed using (batch_id)
    where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY} group by batch_id),
written as (
    select w.batch_id
    from (select * from valid
          where batch_id in (select batch_id from judged where outcome = 'SUCCESS')
          qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1) w
    left join stored s using (shipment_id) where coalesce(s.modified_at < w.modified_at, true))
select batch_id, outcome as status, rows_read, rows_invalid,
    (select count(*) from written w where w.batch_id = j.batch_id) as records_written
from judged j
"""


def snapshot_ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion twice to demonstrate that it is idempotent.

    Returns each run's summary and the resulting snapshot row count. The second run relies only on
    the state persisted by the first and is a no-op.
    """
    metric_names = (
        "batches",
        "rows_read",
        "rows_invalid",
        "records_added",
        "records_updated",
    )
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE)
    records = read_table(spark, data_dir, "shipment_landing")
    summaries = []
    for run_no in (1, 2):
        run = ingest(spark, records, SNAPSHOT_TABLE, location).check()
        snapshot_row_count = TableStore(spark, location).read(SNAPSHOT_TABLE).count()
        summaries.append(
            (run_no, run.status, *attrgetter(*metric_names)(run), snapshot_row_count)
        )
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in (*metric_names, "snapshot_rows")
    )
    return from_rows(spark, summaries, f"run_no int, status string, {metrics_ddl}")


TWO_RUN_SUMMARIES_SQL = f"""
with {INGESTED_CTE}
select 1 as run_no, 'SUCCESS' as status, count(distinct batch_id) as batches, count(*) as rows_read,
    count(*) filter (shipment_id is null or modified_at is null) as rows_invalid,
    (select count(*) from changed where operation_type = 'INSERT') as records_added,
    (select count(*) from changed where operation_type = 'UPDATE') as records_updated,
    (select count(*) from ingested) as snapshot_rows
from landed where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}
union all
select 2, 'SUCCESS', 0, 0, 0, 0, 0, count(*) from ingested
"""


def _make_stop_hook(last_step: str) -> Callable[[str], None]:
    def stop_after_step(step: str) -> None:
        if step == last_step:
            raise InterruptedError(f"stopped on request after step {step}")

    return stop_after_step


def snapshot_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting two attempts between writes, then retrying.

    One attempt stops after writing the snapshot and the other after writing the audit rows. Returns
    the full audit trail, in which ``is_new`` marks exactly one row per changed shipment.
    """
    location = stored_copies(
        spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE, AUDIT_TRAIL_TABLE
    )
    records = read_table(spark, data_dir, "shipment_landing")
    run_ingestion = partial(ingest, spark, records, SNAPSHOT_TABLE, location)
    for step in ("snapshot", "audit"):
        run = run_ingestion(after_step=_make_stop_hook(step))
        if run.status == FAILED and run.failed_step != step:
            raise IngestionError(
                f"the drill failed at step {run.failed_step}: {run.error}"
            )
    run_ingestion().check()
    return read_log(TableStore(spark, location), AUDIT_TRAIL_TABLE).select(
        "shipment_id", "operation_type", "batch_id", isnotnull("run_id").alias("is_new")
    )


AUDIT_TRAIL_AFTER_RUN_SQL = f"""
with {UPSERT_CANDIDATES_CTE}
select shipment_id, operation_type, batch_id, false as is_new from shipment_operations_log
union all
select shipment_id, operation_type, batch_id, true from changed
"""


def snapshot_catch_up_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a backlog, logging each batch as if it had been processed in a separate run.

    Batches are applied in ascending order within a single pass. Returns the change log, with
    counts of shipments added, updated and skipped per batch.
    """
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE, BATCH_LOG_TABLE)
    records = read_table(spark, data_dir, "shipment_landing")
    run = ingest(spark, records, SNAPSHOT_TABLE, location, batch_by_batch=True).check()
    return read_log(TableStore(spark, location), CHANGE_LOG_TABLE, run.run_id).drop(
        "run_id"
    )


CHANGES_PER_BATCH_SQL = f"""
with {VALID}, {STORED_CTE},
turns as (
    select batch_id, shipment_id, max(modified_at) as modified_at from valid
    where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY} group by all),
judged as (
    select t.batch_id,
        s.shipment_id is null and count(e.batch_id) = 0 as is_added,
        coalesce(t.modified_at > greatest(s.modified_at, max(e.modified_at)), true) as is_written
    from turns t left join stored s on s.shipment_id = t.shipment_id
    left join turns e on e.shipment_id = t.shipment_id and e.batch_id < t.batch_id
    group by t.batch_id, t.shipment_id, t.modified_at, s.shipment_id, s.modified_at)
select batch_id, count(*) filter (is_added) as records_added,
    count(*) filter (is_written and not is_added) as records_updated,
    count(*) filter (not is_written) as records_skipped
from (select distinct batch_id from shipment_landing where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY})
left join judged using (batch_id) group by batch_id
"""


def _with_audit_rows(spark: SparkSession, dataset: str, run_no: int) -> DataFrame:
    audit_counts = (
        spark.table(f"{dataset}.{AUDIT_TRAIL_TABLE}").groupBy("shipment_id").count()
    )
    joined_df = spark.table(f"{dataset}.{SNAPSHOT_TABLE}").join(
        audit_counts, "shipment_id", "left"
    )
    select_exprs = (
        f"{run_no} as run_no",
        *SNAPSHOT_COLUMNS,
        "coalesce(count, 0) as audit_rows",
    )
    return joined_df.selectExpr(*select_exprs).drop("batch_id")


def catalog_scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two scheduled ingestions into existing catalog tables, preserving the table names.

    The first run sees the listed folders that landed before ``FIRST_SCHEDULED_RUN_AT``; the second
    sees all. Returns the catalog snapshot after each run, with each shipment's audit row count.
    """
    dataset = get_unique_dataset_name(spark)
    db_path = make_scratch_path(spark, "database")
    spark.sql(
        f"CREATE DATABASE {dataset} LOCATION {sql_string_literal(files.qualify_path(spark, db_path))}"
    )
    for table_name in (SNAPSHOT_TABLE, BATCH_LOG_TABLE, AUDIT_TRAIL_TABLE):
        read_table(spark, data_dir, table_name).write.saveAsTable(
            f"{dataset}.{table_name}"
        )
    assigned_run = when(col("landed_at") < FIRST_SCHEDULED_RUN_AT, 1).otherwise(2)
    batch_runs = (
        read_table(spark, data_dir, "landing_folders")
        .select("batch_id", assigned_run)
        .collect()
    )
    snapshots = []
    with (
        landed_as_folders(spark, data_dir, as_listed=True) as staging_path,
        temporary_folder(spark, "landing") as landing_path,
    ):
        folders = LandingArea(spark, staging_path).folders
        files.make_folder(spark, landing_path)
        for run_no in (1, 2):
            files.move_into(
                spark, [folders[b] for b, n in batch_runs if n == run_no], landing_path
            )
            if contains_parquet(spark, landing_path):
                ingest_into_catalog(
                    spark, landing_path, SNAPSHOT_TABLE, dataset
                ).check()
            snapshots.append(materialize(_with_audit_rows(spark, dataset, run_no)))
    return union_by_name(snapshots)


SNAPSHOT_AFTER_EACH_RUN_SQL = f"""
with {VALID}, {STORED_CTE},
runs as (
    select batch_id, if(landed_at < '{FIRST_SCHEDULED_RUN_AT}'::timestamptz, 1, 2) as written_in
    from landing_folders where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}),
offers as (
    select 0 as written_in, shipment_id, modified_at, record_id, status from stored
    union all
    (select written_in, shipment_id, modified_at, record_id, status
     from valid join runs using (batch_id)
     qualify row_number() over (partition by shipment_id, written_in order by {LATEST_FIRST}) = 1)),
writes as (
    select * from offers
    qualify coalesce(modified_at > max(modified_at) over (partition by shipment_id
        order by written_in rows between unbounded preceding and 1 preceding), true)),
earlier as (select shipment_id, count(*) as logged from shipment_operations_log group by all)
select run_no, shipment_id, modified_at, record_id, status,
    coalesce(logged, 0) + count(*) filter (written_in > 0) over shipment as audit_rows
from writes join (values (1), (2)) r(run_no) on written_in <= run_no
    left join earlier using (shipment_id)
window shipment as (partition by run_no, shipment_id)
qualify written_in = max(written_in) over shipment
"""


def dedup_within_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch, keeping the latest record per shipment.

    Invalid rows are excluded and ties are broken by the highest ``record_id``. ``rows_dropped``
    counts the duplicates removed for that shipment and batch.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    valid_df = get_valid_records(records, "record_id", "status", "batch_id")
    return changes.latest_records(
        valid_df, ["batch_id", "shipment_id"], rows_dropped=count("*") - 1
    )


LATEST_PER_BATCH_SQL = f"""
with {VALID}
select batch_id, shipment_id, modified_at, record_id, status,
    count(*) over (partition by batch_id, shipment_id) - 1 as rows_dropped
from valid
qualify row_number() over (partition by batch_id, shipment_id order by {LATEST_FIRST}) = 1
"""


def records_to_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next run's upserts without writing them.

    Each row is a shipment's latest pending record, with its ``operation_type`` and the stored
    timestamp it supersedes. Records that are not strictly newer are excluded.
    """
    valid_df = get_valid_records(
        read_pending_records(spark, data_dir), "record_id", "batch_id", "status"
    )
    upserts = changes.get_upserts(valid_df, read_table(spark, data_dir, SNAPSHOT_TABLE))
    return upserts.select(*valid_df.columns, "operation_type", "stored_modified_at")


RECORDS_TO_UPDATE_SQL = f"""
with {UPSERT_CANDIDATES_CTE}
select shipment_id, modified_at, record_id, batch_id, status, operation_type, stored_modified_at
from changed
"""


def record_outcomes_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending rows by batch and outcome, to explain why a run writes fewer than it reads.

    Each row is invalid, a duplicate, superseded by a newer record or, if it is the latest record,
    skipped, inserted or updated. The six counts sum to ``rows_read``.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT_TABLE)
    return changes.count_record_outcomes(
        read_pending_records(spark, data_dir), snapshot
    )


RECORD_OUTCOMES_SQL = f"""
with {UPSERT_CANDIDATES_CTE},
fates as (
    select r.batch_id,
        case when r.shipment_id is null or r.modified_at is null then 'INVALID'
             when row_number() over (partition by record_id) > 1 then 'REPEAT'
             else coalesce(w.operation_type, 'SUPERSEDED') end as fate
    from landed r left join winners w using (record_id) where r.batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY})
select batch_id, count(*) as rows_read, count(*) filter (fate = 'INVALID') as invalid,
    count(*) filter (fate = 'REPEAT') as repeated,
    count(*) filter (fate = 'SUPERSEDED') as superseded,
    count(*) filter (fate = 'SKIP') as skipped, count(*) filter (fate = 'INSERT') as inserted,
    count(*) filter (fate = 'UPDATE') as updated
from fates group by batch_id
"""


def snapshot_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the field-level changes the next run would make to stored shipments.

    Returns the old and new values of each changed ``field`` as strings. Arrays are compared by
    length. New shipments are excluded because they have no stored version.
    """
    snapshot = read_table(spark, data_dir, SNAPSHOT_TABLE)
    return changes.diff_fields(read_pending_records(spark, data_dir), snapshot)


FIELD_DIFFERENCES_SQL = f"""
with {UPSERT_CANDIDATES_CTE},
cells as (
    select shipment_id,
        unnest(['status', 'carrier', 'service_level', 'destination.city', 'destination.postcode',
            'notes', 'package_count', 'scan_count']) as field,
        unnest([s.status, s.carrier, s.service_level, s.destination.city, s.destination.postcode,
            s.notes, len(s.packages)::text, len(s.scans)::text]) as old_value,
        unnest([c.status, c.carrier, c.service_level, c.destination.city, c.destination.postcode,
            c.notes, len(c.packages)::text, len(c.scans)::text]) as new_value
    from changed c join stored s using (shipment_id))
select * from cells where old_value is distinct from new_value
"""
