"""Data quality and reconciliation checks for landed records, the snapshot and its logs."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import anomalies, reconcile
from tallyport.plans.snapshot import AUDIT_TRAIL_TABLE, SNAPSHOT_TABLE
from tallyport.queries.inputs import read_batch_log
from tallyport.queries.sql_parts import (
    LATEST_FIRST,
    PAYLOAD,
    STORED_CTE,
    SUCCESSFUL_BATCHES_SUBQUERY,
    VALID,
    VERSIONS_CTE,
)
from tallyport.sources.scratch import materialize, make_scratch_path
from tallyport.sources.tables import read_table


def unchanged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with a newer timestamp but identical data, which cause redundant updates.

    Compares the full payload, including nested fields. Each row identifies an unchanged version
    and the previous version.
    """
    return anomalies.find_unchanged_versions(
        read_table(spark, data_dir, "shipment_landing")
    )


UNCHANGED_VERSIONS_SQL = f"""
with {VERSIONS_CTE}
select shipment_id, modified_at, record_id, lag(record_id) over timeline as previous_record_id,
    lag(modified_at) over timeline as previous_modified_at
from (select *, {PAYLOAD} as payload from versions)
window timeline as (partition by shipment_id order by modified_at)
qualify payload is not distinct from lag(payload) over timeline
"""


def same_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting payloads that share a shipment and modification timestamp.

    Returns the distinct payload, record and batch counts for each conflict, plus the highest
    ``record_id``, which is the tiebreaker. Duplicates of the same payload are not conflicts.
    """
    return anomalies.find_timestamp_conflicts(
        read_table(spark, data_dir, "shipment_landing")
    )


CONFLICTING_TIMESTAMPS_SQL = f"""
with {VALID}
select shipment_id, modified_at, count(distinct {PAYLOAD}) as payloads,
    count(distinct record_id) as records, count(distinct batch_id) as batches,
    max(record_id) as highest_record_id
from valid group by shipment_id, modified_at having payloads > 1
"""


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that landed after a newer version of the same shipment.

    These records are why ingestion must compare timestamps rather than rely on batch order. Each
    row includes the latest timestamp from earlier batches and the lag behind it in seconds.
    """
    return anomalies.find_late_records(read_table(spark, data_dir, "shipment_landing"))


LATE_RECORDS_SQL = f"""
with {VALID},
newest as (select shipment_id, batch_id, max(modified_at) as newest_at from valid group by all)
select r.record_id, r.shipment_id, r.batch_id, r.modified_at, max(newest_at) as newest_before,
    (epoch_us(newest_before) - epoch_us(r.modified_at)) // 1000000 as seconds_behind
from valid r
join newest e on e.shipment_id = r.shipment_id and e.batch_id < r.batch_id
    and e.newest_at > r.modified_at
group by r.record_id, r.shipment_id, r.batch_id, r.modified_at
"""


def future_dated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose latest record is dated after it landed, blocking legitimate updates.

    Returns that record and the number of later batches it blocked. Use a forced replacement to
    repair an affected shipment.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return anomalies.find_future_dated_shipments(
        records, read_table(spark, data_dir, "landing_folders")
    )


FUTURE_DATED_LATEST_RECORDS_SQL = f"""
with {VALID},
dated as (select * from valid left join landing_folders using (batch_id)),
latest as (
    select * from dated
    qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1)
select shipment_id, record_id, batch_id, modified_at, landed_at,
    (select count(distinct batch_id) from dated d
     where d.shipment_id = w.shipment_id and d.landed_at > w.landed_at)::int as blocked_batches
from latest w where modified_at > landed_at
"""


def busiest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 shipments by landed row count, to detect producers stuck in a loop.

    Includes each shipment's row count (valid and invalid), distinct record and batch counts, and
    ``share`` of all rows in the table.
    """
    return anomalies.top_shipments_by_row_count(
        read_table(spark, data_dir, "shipment_landing"), limit=100
    )


BUSIEST_SHIPMENTS_SQL = """
select (row_number() over (order by count(*) desc, shipment_id))::int as position, shipment_id,
    count(*) as row_count, count(distinct record_id) as records,
    count(distinct batch_id) as batches, count(*) / (select count(*) from shipment_landing) as share
from shipment_landing where shipment_id is not null group by shipment_id qualify position <= 100
"""


def snapshot_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot against the batches logged as processed.

    Returns only mismatched shipments. MISSING, NO_TIME and BEHIND require a backfill, while
    AHEAD indicates a write from a run that never succeeded.
    """
    return reconcile.find_snapshot_drift(
        read_table(spark, data_dir, "shipment_landing"),
        read_batch_log(spark, data_dir),
        read_table(spark, data_dir, SNAPSHOT_TABLE),
    )


SNAPSHOT_DRIFT_SQL = f"""
with {VALID}, {STORED_CTE},
judged as (
    select e.shipment_id,
        case when s.shipment_id is null then 'MISSING' when s.modified_at is null then 'NO_TIME'
             when s.modified_at < expected_at then 'BEHIND'
             when s.modified_at > expected_at then 'AHEAD' end as finding,
        expected_at, s.modified_at as stored_at
    from (select shipment_id, max(modified_at) as expected_at from valid
          where batch_id in {SUCCESSFUL_BATCHES_SUBQUERY} group by shipment_id) e
    left join stored s using (shipment_id))
select * from judged where finding is not null
"""


def audit_trail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit trail against the snapshot and the batch log.

    Returns one row per shipment and ``finding``: NO_ENTRY, NO_INSERT and WRITE_UNLOGGED for missing
    entries, DOUBLED for duplicates, NOT_STORED for entries whose shipment is not in the snapshot,
    and UNCOMMITTED for entries whose batch never succeeded.
    """
    return reconcile.find_audit_discrepancies(
        read_table(spark, data_dir, AUDIT_TRAIL_TABLE),
        read_table(spark, data_dir, SNAPSHOT_TABLE),
        read_batch_log(spark, data_dir),
    )


AUDIT_FINDINGS_SQL = f"""
with trail as (select * from shipment_operations_log),
findings as (
    select shipment_id, 'NO_ENTRY' as finding
    from shipment_snapshot anti join trail using (shipment_id)
    union select shipment_id, 'NOT_STORED'
        from trail anti join shipment_snapshot using (shipment_id)
    union select shipment_id, 'NO_INSERT' from trail
        where shipment_id not in (select shipment_id from trail where operation_type = 'INSERT')
    union select shipment_id, 'DOUBLED' from trail
        where batch_id is not null group by shipment_id, batch_id having count(*) > 1
    union select shipment_id, 'UNCOMMITTED' from trail
        where batch_id is not null and batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}
    union select shipment_id, 'WRITE_UNLOGGED'
        from shipment_snapshot anti join trail using (shipment_id, batch_id)
        where batch_id is not null and shipment_id in (select shipment_id from trail))
select shipment_id, finding, count(logged_at) as entries, max(logged_at) as last_logged_at
from findings left join trail using (shipment_id) group by all
"""


def change_log_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost change log from the audit trail and materialize it.

    Returns the added and updated shipment counts for each successful batch, plus a running total
    of added shipments. Duplicate entries from retries are counted once.
    """
    audit_trail = read_table(spark, data_dir, AUDIT_TRAIL_TABLE)
    change_log = reconcile.build_change_log(
        audit_trail, read_batch_log(spark, data_dir)
    )
    return materialize(change_log, make_scratch_path(spark, "change-log"))


REBUILT_CHANGE_LOG_SQL = """
with counted as (
    select batch_id, count(distinct shipment_id) filter (operation_type = 'INSERT') as added,
        count(distinct shipment_id) filter (operation_type in ('INSERT', 'UPDATE')) as written
    from shipment_operations_log group by batch_id)
select batch_id, coalesce(added, 0) as records_added,
    coalesce(written - added, 0) as records_updated, batch_processed_timestamp,
    (sum(records_added) over (order by batch_id))::bigint as total_added
from (select batch_id, min(processed_timestamp) as batch_processed_timestamp
      from processed_batches where status = 'SUCCESS' group by batch_id)
left join counted using (batch_id)
"""
