"""Export jobs for downstream systems.

Each export is one transaction on a table store. Rerunning it fully overwrites the previous
export, and its tables are always consistent with each other.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    expr,
    lit,
    monotonically_increasing_id,
    month,
    shiftright,
    year,
    zeroifnull,
)

from tallyport.functions.time import utc_date
from tallyport.operators.flatten import FlatTable, flatten_to_tables, explode_packages
from tallyport.operators.skew import OrderedGroups, hot_key_condition
from tallyport.operators.validation import (
    get_rejected_records,
    get_valid_records,
    cast_modified_time,
)
from tallyport.schema import LAST_MODIFIED
from tallyport.session import concurrently
from tallyport.sources.memory import from_rows
from tallyport.sources.scratch import materialize, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.sources.tables import (
    rebalance_for_partitioned_write,
    reduce_output_files,
)

# Table names in the store.
DAILY_EXPORT_TABLE = "snapshot_by_day"
VALIDATED_TABLE = "validated_records"
REJECTED_TABLE = "rejected_records"
RECORDS_TABLE = "records"
RECORD_PACKAGES_TABLE = "record_packages"

_DATE_PARTITION_COLUMNS = ("year", "month", "day")
# Duplicates of a record are numbered in chunks of up to about a million consecutive rows.
_ROW_IDS_PER_PIECE_BITS = 20
_FLAT_MANIFEST_SCHEMA = """
    table_name string, parent_table string, key_columns string, columns string, row_count bigint
"""


def export_by_day(snapshot: DataFrame, location: str) -> TableStore:
    """Write the snapshot partitioned by UTC modification date, as ``year=/month=/day=``.

    Rows with a null timestamp go to the partition with year, month and day 0.
    """
    day = utc_date(LAST_MODIFIED)
    date_parts = zip(_DATE_PARTITION_COLUMNS, (year(day), month(day), dayofmonth(day)))
    with_date_parts = snapshot.withColumns(
        {name: zeroifnull(part) for name, part in date_parts}
    )
    store = TableStore(snapshot.sparkSession, location)
    store.replace(
        DAILY_EXPORT_TABLE,
        rebalance_for_partitioned_write(with_date_parts, *_DATE_PARTITION_COLUMNS),
        _DATE_PARTITION_COLUMNS,
    )
    store.commit()
    return store


def build_daily_manifest(store: TableStore) -> DataFrame:
    """Return one summary row per ``export_by_day`` partition, computed from the written files."""
    partitions = store.read(DAILY_EXPORT_TABLE).groupBy(*_DATE_PARTITION_COLUMNS)
    return partitions.agg(
        count("*").alias("shipments"),
        F.max(LAST_MODIFIED).alias("last_modified_at"),
        expr("max(nanvl(weight_kg, null)) as max_weight_kg"),
    )


def split_by_validity(records: DataFrame, location: str) -> TableStore:
    """Write valid rows with parsed timestamps to one table and raw rejected rows to another."""
    store = TableStore(records.sparkSession, location)
    concurrently(
        store.spark,
        partial(
            store.replace,
            VALIDATED_TABLE,
            cast_modified_time(get_valid_records(records)),
        ),
        partial(
            store.replace,
            REJECTED_TABLE,
            reduce_output_files(get_rejected_records(records)),
        ),
    )
    store.commit()
    return store


def export_with_row_ids(records: DataFrame, location: str) -> TableStore:
    """Write the records and their packages as two tables linked by the surrogate key ``row_id``.

    Generated ids are nondeterministic, so the packages are derived from the written records.
    """
    store = TableStore(records.sparkSession, location)
    written = store.replace(
        RECORDS_TABLE, records.withColumn("row_id", monotonically_increasing_id())
    )
    store.replace(RECORD_PACKAGES_TABLE, explode_packages(written, "row_id"))
    store.commit()
    return store


def summarize_linked_rows(store: TableStore) -> DataFrame:
    """Number the ``export_with_row_ids`` rows per ``record_id`` and count each row's packages."""
    records = store.read(RECORDS_TABLE).select("row_id", "record_id", "shipment_id")
    record_window = OrderedGroups(
        keys=["record_id"],
        order=["row_id"],
        piece=shiftright("row_id", _ROW_IDS_PER_PIECE_BITS),
        crowded=hot_key_condition(records, "record_id"),
    )
    package_counts = (
        store.read(RECORD_PACKAGES_TABLE)
        .groupBy("row_id")
        .agg(count("*").alias("package_rows"))
    )
    return (
        record_window.annotate(records, totals={"copy_no": lit(1)})
        .join(package_counts, "row_id", "left")
        .fillna(0, ["package_rows"])
        .selectExpr(
            "row_id", "record_id", "int(copy_no)", "shipment_id", "package_rows"
        )
    )


def _write_flattened_tables(
    rows: DataFrame, key_columns: Sequence[str], name: str, location: str
) -> DataFrame:
    spark = rows.sparkSession
    store = TableStore(spark, location)

    def write_table(table: FlatTable) -> tuple:
        written = store.replace(table.name, table.rows)
        keys = ", ".join(table.keys)
        columns = ", ".join(written.columns)
        return table.name, table.parent, keys, columns, written.count()

    tables = flatten_to_tables(rows, name, *key_columns)
    manifest = concurrently(spark, *(partial(write_table, table) for table in tables))
    store.commit()
    return from_rows(spark, manifest, _FLAT_MANIFEST_SCHEMA)


def export_flat(rows: DataFrame, name: str, location: str) -> DataFrame:
    """Write rows of any nested schema as linked flat tables, one for each array level.

    Every table has the generated ``_row_id`` of its source row, and child tables add their array
    positions. Returns a manifest with each table's parent, key, columns and row count.
    """
    with temporary_folder(rows.sparkSession, "numbered") as temp_dir:
        with_row_ids = materialize(
            rows.withColumn("_row_id", monotonically_increasing_id()), temp_dir
        )
        return _write_flattened_tables(with_row_ids, ["_row_id"], name, location)


def export_files_flat(scan: DataFrame, name: str, location: str) -> DataFrame:
    """Export a direct Parquet scan like ``export_flat``, without materializing it first.

    Rows are keyed by file path and row index: ``_source_file`` and ``_source_row``.
    """
    key_fields = {
        "_source_file": "_metadata.file_path",
        "_source_row": "_metadata.row_index",
    }
    with_keys = scan.withColumns(
        {column: col(field) for column, field in key_fields.items()}
    )
    return _write_flattened_tables(with_keys, list(key_fields), name, location)
