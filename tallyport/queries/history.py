"""Shipment history queries over all landed versions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import chains, history
from tallyport.queries.sql_parts import (
    LATEST_FIRST,
    NORMALIZED_STATUS,
    VALID,
    VERSIONS_CTE,
    utc_date_sql,
    parse_timestamp_sql,
)
from tallyport.sources.scratch import materialize, make_scratch_path
from tallyport.sources.tables import read_table

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def shipment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize an SCD Type 2 history with every shipment version and its validity period.

    Versions are numbered chronologically per shipment, and each is valid until the next begins. The
    stored table has all columns; the result shows each period with its record ID and status.
    """
    versions = history.build_version_history(
        read_table(spark, data_dir, "shipment_landing")
    )
    return materialize(versions, make_scratch_path(spark, "shipment-history")).select(
        "shipment_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "record_id",
        "status",
    )


VERSION_HISTORY_SQL = f"""
with {VERSIONS_CTE}
select shipment_id, row_number() over timeline as version_no, modified_at as valid_from,
    lead(modified_at) over timeline as valid_to, valid_to is null as is_current, record_id, status
from versions window timeline as (partition by shipment_id order by modified_at)
"""


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's actual state at ``AS_OF`` and the state known at that time.

    The ``known_*`` columns use only batches that had landed by ``AS_OF``, so differences explain
    why a historical report disagrees with current data.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return history.state_as_of(
        records, read_table(spark, data_dir, "landing_folders"), AS_OF
    )


STATE_AS_OF_SQL = f"""
with {VALID},
candidates as (select * from valid where modified_at <= timestamptz '{AS_OF}'),
actual as (
    select * from candidates
    qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1),
known as (
    select * from candidates join landing_folders using (batch_id)
    where landed_at <= timestamptz '{AS_OF}'
    qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1)
select shipment_id, a.modified_at, a.record_id, a.status,
    k.record_id as known_record_id, k.status as known_status
from actual a left join known k using (shipment_id)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipment status transitions and dwell times.

    For each status pair, returns the transition count and the exact median and maximum seconds
    spent in the source status. Statuses are trimmed and uppercased first.
    """
    return history.status_transitions(read_table(spark, data_dir, "shipment_landing"))


STATUS_TRANSITIONS_SQL = f"""
with {VERSIONS_CTE},
stays as (
    select * from (select shipment_id, modified_at, {NORMALIZED_STATUS} as state from versions)
    where state is not null
    qualify state is distinct from lag(state) over (partition by shipment_id order by modified_at)),
moves as (
    select state as from_status, lead(state) over timeline as to_status,
        (epoch_us(lead(modified_at) over timeline) - epoch_us(modified_at)) // 1000000 as seconds
    from stays window timeline as (partition by shipment_id order by modified_at))
select from_status, to_status, count(*) as transitions,
    list(seconds order by seconds)[(count(*) + 1) // 2] as median_seconds,
    max(seconds) as max_seconds
from moves where to_status is not null group by from_status, to_status
"""


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by carrier and status at the end of each day.

    Includes late-arriving records and carries each shipment's state forward until its next
    version. The date range runs from the first landing to the last.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return history.daily_status_counts(
        records, read_table(spark, data_dir, "landing_folders")
    )


DAILY_STATUS_COUNTS_SQL = f"""
with {VALID},
days as (
    select unnest(generate_series(min(day), max(day), interval 1 day))::date as day
    from (select {utc_date_sql("landed_at")} as day from landing_folders)),
states as (
    select day, carrier, status from days join valid on {utc_date_sql("modified_at")} <= day
    qualify row_number() over (partition by day, shipment_id order by {LATEST_FIRST}) = 1)
select day, carrier, status, count(*) as shipments from states group by all
"""


def scan_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scans across versions into a single scan history per shipment.

    Distinct scans are numbered chronologically. Each row includes the first batch the scan
    appeared in and the number of records that contain it.
    """
    return history.merge_scans(read_table(spark, data_dir, "shipment_landing"))


MERGED_SCANS_SQL = f"""
with seen as (
    select shipment_id, {parse_timestamp_sql("scan_time")} as scanned_at, code, depot,
        min(batch_id) as first_batch_id, count(distinct record_id) as records
    from (select shipment_id, batch_id, record_id, unnest(scans, recursive := true)
          from shipment_landing where shipment_id is not null)
    group by all)
select shipment_id,
    (row_number() over (partition by shipment_id
        order by scanned_at, code nulls last, depot nulls last))::int as scan_no,
    scanned_at, code, depot, first_batch_id, records
from seen where scanned_at is not null
"""


def reshipment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored shipment's replacement chain back to the original shipment.

    Returns each shipment's root and depth in the chain. ``outcome`` is ORIGINAL for a complete
    chain, BROKEN for a dangling reference, or LOOP for a cycle.
    """
    return chains.trace_replacements(read_table(spark, data_dir, "shipment_snapshot"))


RESHIPMENT_CHAINS_SQL = """
with recursive traced as (
    select shipment_id, if(replaces_shipment_id is null, 'ORIGINAL', 'BROKEN') as outcome,
        shipment_id as root_shipment_id, 0 as depth
    from shipment_snapshot
    where replaces_shipment_id is null
        or replaces_shipment_id not in (select shipment_id from shipment_snapshot)
    union all
    select s.shipment_id, outcome, root_shipment_id, depth + 1
    from shipment_snapshot s join traced t on s.replaces_shipment_id = t.shipment_id)
select shipment_id, coalesce(outcome, 'LOOP') as outcome, root_shipment_id, depth
from shipment_snapshot left join traced using (shipment_id)
"""
