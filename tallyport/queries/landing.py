"""Queries for inspecting, validating and archiving landed batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import (
    batches,
    changes,
    monitoring,
    plausibility,
    profile,
    validation,
)
from tallyport.plans import exports, housekeeping, summaries
from tallyport.queries.inputs import landed_as_folders, read_batch_log
from tallyport.queries.sql_parts import (
    REPAIRED_CTE,
    STORED_CTE,
    SUCCESSFUL_BATCHES_SUBQUERY,
    NORMALIZED_STATUS,
    VALID,
    utc_date_sql,
)
from tallyport.schema import FINAL_STATUSES, LAST_MODIFIED, OPEN_STATUSES, SKIP
from tallyport.sources.landing import LandingArea
from tallyport.sources.scratch import materialize, make_scratch_path
from tallyport.sources.tables import read_table


def landing_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual schema of the exports by reading all batch folders as one dataset.

    Returns the exact name, outer data type and null count of each top-level column. The nested
    schema is logged.
    """
    with landed_as_folders(spark, data_dir) as landing_path:
        return materialize(housekeeping.inspect_landing(spark, landing_path))


SCHEMA_INVENTORY_SQL = """
select column_name,
    case when column_type like '%[]' then 'array' when column_type like 'STRUCT%' then 'struct'
         when column_type like 'TIMESTAMP%' then 'timestamp'
         when column_type = 'VARCHAR' then 'string' else lower(column_type) end as data_type,
    (select count(*) from shipment_landing) as row_count,
    (select count(*) from shipment_landing) - filled as null_count
from (describe shipment_landing)
join (unpivot (select count(columns(*)) from shipment_landing)
      on columns(*) into name column_name value filled) using (column_name)
"""


def landing_path_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that every known batch has a folder containing Parquet data.

    Recreates the landing area from the folder listing, then checks the file system to classify
    each listed, landed or logged batch as OK, EMPTY or MISSING, with its row and file counts.
    """
    listed_batches = read_table(spark, data_dir, "landing_folders").select("batch_id")
    expected_batches = listed_batches.union(
        read_batch_log(spark, data_dir).select("batch_id")
    )
    with landed_as_folders(spark, data_dir, as_listed=True) as landing_path:
        return materialize(
            housekeeping.check_paths(LandingArea(spark, landing_path), expected_batches)
        )


PATH_STATES_SQL = """
select batch_id,
    case when n > 0 then 'OK' when batch_id in (select batch_id from landing_folders) then 'EMPTY'
         else 'MISSING' end as state,
    coalesce(n, 0) as row_count
from (select batch_id from landing_folders union select batch_id from processed_batches)
full join (select batch_id, count(*) as n from shipment_landing group by all) using (batch_id)
"""


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the backlog of landed batches that have never been processed successfully.

    Returns each batch's landing time, failed attempts and row count. A failure after a success
    does not make a batch pending again. If there is no batch log, all batches are pending.
    """
    return batches.get_backlog(
        read_table(spark, data_dir, "landing_folders"),
        read_batch_log(spark, data_dir),
        read_table(spark, data_dir, "shipment_landing"),
    )


PENDING_BATCHES_SQL = f"""
select f.batch_id, f.landed_at, count(distinct processed_timestamp) as failed_attempts,
    max(processed_timestamp) as last_failed_at,
    (select count(*) from shipment_landing r where r.batch_id = f.batch_id) as row_count
from landing_folders f
left join processed_batches p on p.batch_id = f.batch_id and p.status = 'FAILED'
where f.batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}
group by f.batch_id, f.landed_at
"""


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broken exports from anomalies in batch row counts.

    A batch is expected every 12 hours. Its ``alert`` is MISSING, EMPTY, HIGH (over 1.5 times the
    median of the previous 14 non-empty batches), LOW (under half that median) or OK.
    """
    return batches.volume_alerts(
        read_table(spark, data_dir, "landing_folders"),
        read_table(spark, data_dir, "shipment_landing"),
    )


VOLUME_ALERTS_SQL = r"""
with listed as (
    select try_strptime(batch_id, '%Y%m%d%H%M') as due_at from landing_folders
    where regexp_full_match(batch_id, '\d{8}(0000|1200)')),
due as (
    select strftime(unnest(generate_series(min(due_at), max(due_at), interval 12 hour)),
        '%Y%m%d%H%M') as batch_id
    from listed),
sized as (
    select batch_id, count(record_id) as row_count
    from due left join shipment_landing using (batch_id) group by all),
compared as (
    select *, (select quantile_disc(row_count, 0.5) from (
        select e.row_count from sized e where e.batch_id < s.batch_id and e.row_count > 0
        order by e.batch_id desc limit 14)) as usual_rows
    from sized s)
select *,
    case when batch_id not in (select batch_id from landing_folders) then 'MISSING'
         when row_count = 0 then 'EMPTY' when 2 * row_count > 3 * usual_rows then 'HIGH'
         when 2 * row_count < usual_rows then 'LOW' else 'OK' end as alert
from compared
"""


def ingestion_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed attempts, pending batches and stale shipments per day.

    A batch is pending from the day it lands until the day of its first SUCCESS. A shipment is
    stale while a pending batch contains a newer version of it than any processed batch.
    """
    health_metrics = monitoring.daily_health(
        read_table(spark, data_dir, "landing_folders"),
        read_batch_log(spark, data_dir),
        read_table(spark, data_dir, "shipment_landing"),
    )
    return summaries.upsert_daily_health(
        health_metrics, make_scratch_path(spark, "monitoring")
    )


DAILY_HEALTH_SQL = f"""
with {VALID},
attempts as (select distinct *, {utc_date_sql("processed_timestamp")} as day from processed_batches),
listed as (select *, {utc_date_sql("landed_at")} as landed_on from landing_folders),
days as (
    select unnest(generate_series(min(landed_on), max(landed_on), interval 1 day))::date as day
    from listed),
states as (
    select d.day, l.*, exists (select 1 from attempts a
        where a.batch_id = l.batch_id and status = 'SUCCESS' and a.day <= d.day) as is_done
    from days d, listed l),
waiting as (select * from states where landed_on <= day and not is_done),
stale as (
    select day from states join valid using (batch_id) group by day, shipment_id
    having max(epoch_us(modified_at)) filter (landed_on <= day and not is_done)
        > coalesce(max(epoch_us(modified_at)) filter (is_done), -9e18::bigint))
select day,
    (select count(*) from attempts a semi join listed using (batch_id)
     where a.day = d.day and status = 'FAILED') as failed_attempts,
    (select count(*) from waiting w where w.day = d.day) as batches_waiting,
    (select count(*) from waiting w join landed using (batch_id)
     where w.day = d.day) as rows_waiting,
    (select min(landed_at) from waiting w where w.day = d.day) as oldest_waiting_at,
    (select count(*) from stale s where s.day = d.day) as stale_shipments
from days d
"""


def required_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches would pass strict validation and why the others would fail.

    Counts the rows per batch with a null shipment ID, a null modified timestamp or a malformed
    one. Raises ``ValidationError`` if a required column is missing from the schema.
    """
    return validation.required_fields_report(
        read_table(spark, data_dir, "shipment_landing")
    )


REQUIRED_FIELDS_SQL = f"""
with {VALID}
select batch_id, count(*) as row_count, count(*) filter (shipment_id is null) as null_ids,
    count(*) filter ({LAST_MODIFIED} is null) as null_times,
    count(*) filter ({LAST_MODIFIED} is not null and modified_at is null) as bad_times,
    count(*) filter (shipment_id is not null and modified_at is not null) as valid_rows,
    valid_rows = row_count as passed
from landed group by batch_id
"""


def validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that pass validation, with their modified timestamp parsed.

    These rows feed all downstream steps. Duplicates are retained and nothing is written.
    """
    valid_records = validation.get_valid_records(
        read_table(spark, data_dir, "shipment_landing")
    )
    return valid_records.select(
        "record_id", "batch_id", "shipment_id", "modified_at", "status"
    )


VALID_RECORDS_SQL = f"""
with {VALID} select record_id, batch_id, shipment_id, modified_at, status from valid
"""


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows separately, so invalid rows neither fail a job nor get lost.

    Valid rows get a parsed timestamp. Returns the stored quarantine table: each invalid row with
    its raw timestamp and a ``reason`` of NULL_ID, NULL_TIME or BAD_TIME.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    store = exports.split_by_validity(records, make_scratch_path(spark, "validated"))
    return store.read(exports.REJECTED_TABLE).selectExpr(
        "record_id", "batch_id", "shipment_id", f"{LAST_MODIFIED} as raw_time", "reason"
    )


INVALID_RECORDS_SQL = f"""
with {VALID}
select record_id, batch_id, shipment_id, {LAST_MODIFIED} as raw_time,
    case when shipment_id is null then 'NULL_ID' when raw_time is null then 'NULL_TIME'
         else 'BAD_TIME' end as reason
from landed where shipment_id is null or modified_at is null
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which rejected records could be recovered by reformatting their timestamp.

    Only unambiguous timestamps are recovered, so a UTC offset is required. ``is_newer`` indicates
    whether the record would change the snapshot. Nothing is written.
    """
    repaired = (
        validation.repair_rejected_records(
            read_table(spark, data_dir, "shipment_landing")
        )
        .selectExpr(
            "record_id", "shipment_id", f"{LAST_MODIFIED} as raw_time", "modified_at"
        )
        .distinct()
    )
    classified = changes.classify_changes_salted(
        repaired, read_table(spark, data_dir, "shipment_snapshot")
    )
    return classified.selectExpr(
        *repaired.columns, f"operation_type <> '{SKIP}' as is_newer"
    )


REPAIRED_RECORDS_SQL = f"""
with {VALID}, {REPAIRED_CTE}, {STORED_CTE}
select distinct r.record_id, shipment_id, {LAST_MODIFIED} as raw_time, r.modified_at,
    coalesce(s.modified_at < r.modified_at, true) as is_newer
from repaired r left join stored s using (shipment_id)
"""


def payload_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations, such as implausible weights or deliveries before booking.

    These records pass validation and reach the snapshot, so no other check flags them. Returns
    the violation count, its ``share`` of the batch and an example record for each batch and
    violated ``rule``.
    """
    return plausibility.summarize_rule_violations(
        read_table(spark, data_dir, "shipment_landing")
    )


RULE_VIOLATIONS_SQL = f"""
with tidied as (select *, {NORMALIZED_STATUS} as tidy from shipment_landing),
broken as (
    select batch_id, record_id, 'UNKNOWN_STATUS' as rule from tidied
    where coalesce(tidy, '') not in {OPEN_STATUSES + FINAL_STATUSES}
    union all select batch_id, record_id, 'UNTIDY_STATUS' from tidied where tidy <> status
    union all select batch_id, record_id, 'IMPLAUSIBLE_WEIGHT' from tidied
        where not (weight_kg > 0 and weight_kg <= {plausibility.MAX_WEIGHT_KG})
    union all select batch_id, record_id, 'DELIVERED_BEFORE_BOOKING' from tidied
        where delivered_at < created_at
    union all select batch_id, record_id, 'DELIVERED_WITHOUT_TIME' from tidied
        where tidy = 'DELIVERED' and delivered_at is null
    union all select batch_id, record_id, 'NO_PACKAGES' from tidied
        where packages is null or len(packages) = 0
    union all select batch_id, record_id, 'REPLACES_ITSELF' from tidied
        where replaces_shipment_id = shipment_id)
select batch_id, rule, count(*) as violations,
    count(*) / (select count(*) from tidied t where t.batch_id = b.batch_id) as share,
    min(record_id) as example_record_id
from broken b group by batch_id, rule
"""


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main columns of each batch to detect missing data or drift in an export.

    Returns the null count, exact distinct count and most frequent value (as a string) per batch
    and column. Invalid and duplicate rows are included.
    """
    return profile.profile_columns(read_table(spark, data_dir, "shipment_landing"))


COLUMN_PROFILE_SQL = """
with cells as (
    select batch_id,
        unnest(['shipment_id', 'account_id', 'status', 'carrier', 'service_level', 'origin_depot',
            'destination.city', 'destination.postcode', 'is_insured', 'notes']) as column_name,
        unnest([shipment_id::text, account_id::text, status, carrier, service_level, origin_depot,
            destination.city, destination.postcode, is_insured::text, notes]) as value
    from shipment_landing),
commonest as (
    select batch_id, column_name, value as top_value, count(*) as n from cells
    where value is not null group by batch_id, column_name, value
    qualify row_number() over (partition by batch_id, column_name order by n desc, value) = 1)
select batch_id, column_name, count(*) as row_count, count(*) - count(value) as null_count,
    count(distinct value) as distinct_count, top_value, coalesce(n, 0) as top_count
from cells left join commonest using (batch_id, column_name) group by all
"""


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact processed batches into one archive folder per day to keep the landing area small.

    Runs on a copy of the landing area. Archived records are deduplicated, and pending batches
    are left unchanged. Returns each batch's resulting location with its row and distinct record
    counts.
    """
    archive_path = make_scratch_path(spark, "archive")
    with landed_as_folders(spark, data_dir) as landing_path:
        batch_log = read_batch_log(spark, data_dir)
        housekeeping.archive_processed(
            LandingArea(spark, landing_path), archive_path, batch_log
        )
        return materialize(
            housekeeping.build_batch_inventory(
                LandingArea(spark, landing_path), archive_path
            )
        )


INVENTORY_AFTER_ARCHIVING_SQL = f"""
select batch_id, if(is_done, 'ARCHIVE', 'LANDING') as location,
    if(is_done, batch_id[1:8], null) as archive_day,
    if(is_done, count(distinct record_id), count(*)) as row_count,
    count(distinct record_id) as records
from (select batch_id, record_id, batch_id in {SUCCESSFUL_BATCHES_SUBQUERY} as is_done from shipment_landing)
group by batch_id, is_done
"""
