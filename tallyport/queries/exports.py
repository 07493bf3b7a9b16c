"""Flattened, keyed and partitioned exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.records import fingerprint
from tallyport.operators import flatten
from tallyport.plans import exports
from tallyport.queries.sql_parts import STORED_CTE, utc_date_sql, parse_timestamp_sql
from tallyport.sources.scratch import make_scratch_path
from tallyport.sources.tables import read_table


def flatten_package_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed records into one row per item in each package.

    Packages and items are numbered from 1. Records with no items produce no rows.
    """
    return flatten.explode_contents(read_table(spark, data_dir, "shipment_landing"))


PACKAGE_CONTENTS_SQL = """
with packed as (
    select record_id, shipment_id, destination.city as destination_city,
        generate_subscripts(packages, 1)::int as package_no, unnest(packages) as package
    from shipment_landing),
entries as (
    select * exclude (package), package.barcode,
        generate_subscripts(package.contents, 1)::int as content_no,
        unnest(package.contents) as entry
    from packed)
select * exclude (entry), entry.sku, entry.quantity, entry.unit_price from entries
"""


def flatten_scans_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the snapshot into one row per scan, retaining shipments with no scans.

    A shipment with no scans produces one row with ``scan_no`` 0. Scans with a malformed timestamp
    are kept with a null ``scanned_at``.
    """
    return flatten.explode_scans(read_table(spark, data_dir, "shipment_snapshot"))


SNAPSHOT_SCANS_SQL = f"""
select shipment_id, coalesce(scan_no, 0) as scan_no, {parse_timestamp_sql("scan_time")} as scanned_at,
    code, depot
from shipment_snapshot
left join (select shipment_id, generate_subscripts(scans, 1)::int as scan_no,
               unnest(scans, recursive := true)
           from shipment_snapshot) using (shipment_id)
"""


def flatten_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nested records into flat warehouse tables, with a child table per array level.

    Tables are derived from the schema, so new fields or arrays need no code changes. Returns a
    manifest with each written table's parent, key, columns and row count.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return exports.export_files_flat(
        records, "shipment", make_scratch_path(spark, "flat")
    )


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 hash of each record's business fields for downstream change detection.

    A version that is resent or saved without changes keeps the same ``fingerprint``. Returns one
    row per ``record_id``, including invalid records.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return records.select(
        "record_id", "shipment_id", fingerprint().alias("fingerprint")
    ).distinct()


FINGERPRINTS_SQL = r"""
select distinct record_id, shipment_id,
    sha256(array_to_string(
        [coalesce(regexp_replace(value, '[\\|]', '\\\0', 'g'), '\N') for value in
            [shipment_id::text, account_id::text, status, carrier, service_level, origin_depot,
             destination.city, destination.postcode, is_insured::text, notes]],
        '|')) as fingerprint
from shipment_landing
"""


def landing_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records and their packages as two tables linked by a surrogate key.

    ``record_id`` cannot be the join key because a record can land more than once. Reads both tables
    back and returns each ``row_id`` with its copy number and package row count.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    store = exports.export_with_row_ids(records, make_scratch_path(spark, "linked"))
    return exports.summarize_linked_rows(store)


LINKED_ROWS_SQL = """
select record_id, (row_number() over (partition by record_id))::int as copy_no, shipment_id,
    coalesce(len(packages), 0) as package_rows
from shipment_landing
"""


def snapshot_export_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot partitioned by year, month and day, for consumers that load by date.

    Rows are partitioned by UTC modification date, and rows without one go to day 0. Returns a
    manifest with each partition's row count, latest modification time and maximum weight.
    """
    snapshot = read_table(spark, data_dir, "shipment_snapshot")
    return exports.build_daily_manifest(
        exports.export_by_day(snapshot, make_scratch_path(spark, "export"))
    )


EXPORT_MANIFEST_SQL = f"""
with {STORED_CTE}
select coalesce(year(date), 0)::int as year, coalesce(month(date), 0)::int as month,
    coalesce(day(date), 0)::int as day, count(*) as shipments, max(modified_at) as last_modified_at,
    max(weight_kg) filter (not isnan(weight_kg)) as max_weight_kg
from (select *, {utc_date_sql("modified_at")} as date from stored) group by date
"""
