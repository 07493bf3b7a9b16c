"""Transactional updates to the snapshot and its log tables.

Every batch or streaming job that modifies the snapshot writes through ``SnapshotUpdate``.
"""

import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now
from pyspark.sql.types import StructType

from tallyport.operators.changes import count_operations
from tallyport.operators.validation import (
    missing_columns,
    get_rejected_records,
    cast_modified_time,
)
from tallyport.schema import (
    DELETE,
    FAILED,
    LAST_MODIFIED,
    MISSING_COLUMN,
    RESERVED_COLUMNS,
    SUCCESS,
    TYPE_CONFLICT,
    UNEXPECTED_COLUMN,
)
from tallyport.session import concurrently
from tallyport.sources.catalog import republish
from tallyport.sources.layouts import find_type_conflicts
from tallyport.sources.memory import from_rows
from tallyport.sources.store import TableStore
from tallyport.sources.tables import reduce_output_files

# Table names in the store.
SNAPSHOT_TABLE = "shipment_snapshot"
BATCH_LOG_TABLE = "processed_batches"
AUDIT_TRAIL_TABLE = "shipment_operations_log"
CHANGE_LOG_TABLE = "snapshot_change_log"
QUARANTINE_TABLE = "shipment_quarantine"
LOG_TABLES = (BATCH_LOG_TABLE, AUDIT_TRAIL_TABLE, CHANGE_LOG_TABLE, QUARANTINE_TABLE)

BATCH_LOG_SCHEMA = "batch_id string, processed_timestamp timestamp, status string"
_OUTCOME_DETAILS_SCHEMA = """rows_read bigint, rows_invalid bigint, records_written bigint,
                      fault string, reason string"""
_LOG_SCHEMAS = {
    BATCH_LOG_TABLE: f"{BATCH_LOG_SCHEMA}, {_OUTCOME_DETAILS_SCHEMA}",
    AUDIT_TRAIL_TABLE: "shipment_id bigint, operation_type string, batch_id string, logged_at timestamp",
    CHANGE_LOG_TABLE: """batch_id string, records_added bigint, records_updated bigint,
                   records_skipped bigint, batch_processed_timestamp timestamp""",
}


@dataclass
class BatchOutcome:
    """The result of one attempt to process a batch, as recorded in the batch log."""

    batch_id: str
    status: str = SUCCESS
    rows_read: int = 0
    rows_invalid: int = 0
    records_written: int = 0
    fault: str | None = None
    reason: str | None = None

    @classmethod
    def refusal(cls, batch_id: str, fault: str, *reasons: str) -> "BatchOutcome":
        """Build a FAILED outcome with the error category ``fault`` and human-readable reasons."""
        return cls(batch_id, FAILED, fault=fault, reason="; ".join(reasons))


def get_archive_table_name(table: str) -> str:
    """Return the name of the table that holds a snapshot's archived shipments."""
    return f"{table}_archive"


def get_passthrough_schema(schema: StructType) -> StructType:
    """Return the landed fields stored unchanged: all but the modification time and batch id."""
    return StructType(
        [field for field in schema if field.name not in (LAST_MODIFIED, "batch_id")]
    )


def read_log(store: TableStore, name: str, run_id: str | None = None) -> DataFrame:
    """Read the batch log, audit trail or change log with its fixed schema, optionally for one run.

    A log that does not exist yet is read as empty, and missing columns are filled with nulls.
    """
    schema = StructType.fromDDL(f"{_LOG_SCHEMAS[name]}, run_id string")
    stored_df = store.read(name, if_absent=schema)
    null_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in stored_df.columns
    }
    log_df = stored_df.withColumns(null_cols).select(*schema.names)
    return log_df.filter(col("run_id") == run_id) if run_id else log_df


def import_tables(
    spark: SparkSession, location: str, **tables: DataFrame
) -> TableStore:
    """Initialize a store by copying an existing snapshot and logs, keyed by table name."""
    store = TableStore(spark, location)
    if existing_tables := [name for name in tables if name in store]:
        raise ValueError(f"{location} already has {', '.join(existing_tables)}")

    def copy_table(name: str) -> None:
        if name in LOG_TABLES:
            store.append(name, tables[name])
        else:
            store.replace(name, tables[name], key=["shipment_id"])

    concurrently(spark, *(partial(copy_table, name) for name in tables))
    store.commit()
    return store


class SnapshotUpdate:
    """Stages one run's writes under its ``run_id``. None are visible until the store commits."""

    def __init__(
        self, store: TableStore, table: str = SNAPSHOT_TABLE, run_id: str | None = None
    ):
        self.store = store
        self.table = table
        self.run_id = run_id or uuid.uuid4().hex

    def snapshot(self, valid_df: DataFrame, only_theirs: bool = False) -> DataFrame:
        """Read the live and archived modification times to compare ``valid_df`` against.

        With ``only_theirs``, ``valid_df`` is scanned once to prune buckets without its keys.
        """
        keys_df = valid_df.select("shipment_id") if only_theirs else None
        fallback_schema = cast_modified_time(valid_df).schema
        live_df, archived_df = (
            self.store.read_by_key(name, keys_df, fallback_schema).select(
                "shipment_id", LAST_MODIFIED
            )
            for name in (self.table, get_archive_table_name(self.table))
        )
        return (
            live_df.union(archived_df)
            if get_archive_table_name(self.table) in self.store
            else live_df
        )

    def objection(self, batch_id: str, schema: StructType) -> BatchOutcome | None:
        """Return a FAILED outcome if ``schema`` is incompatible with the snapshot, else None."""
        if missing := [f"lacks {name}" for name in missing_columns(schema.names)]:
            return BatchOutcome.refusal(batch_id, MISSING_COLUMN, *missing)
        if reserved := [
            f"{n} is a reserved name" for n in schema.names if n in RESERVED_COLUMNS
        ]:
            return BatchOutcome.refusal(batch_id, UNEXPECTED_COLUMN, *reserved)
        if self.table in self.store:
            if conflicts := find_type_conflicts(
                get_passthrough_schema(schema), self.store.schema(self.table)
            ):
                return BatchOutcome.refusal(batch_id, TYPE_CONFLICT, *conflicts)
        return None

    def quarantine(self, df: DataFrame) -> None:
        """Append the invalid rows of ``df`` to the quarantine table with their rejection reason."""
        self._append(QUARANTINE_TABLE, reduce_output_files(get_rejected_records(df)))

    def upsert(
        self, changed_df: DataFrame, deletes: bool = False, logged: bool = False
    ) -> DataFrame:
        """Upsert classified records as full rows, one per shipment, without comparing them again.

        With ``deletes``, a row whose ``operation_type`` is DELETE removes its shipment. Returns
        the written rows so that the logs can be derived without repeating the comparison. Writing
        an archived shipment removes it from the archive. With ``logged``, ``log_written`` runs
        concurrently.
        """
        written_df = self.store.upsert(
            self.table,
            cast_modified_time(changed_df.drop("stored_modified_at")),
            key=["shipment_id"],
            delete_where=col("operation_type") == DELETE if deletes else None,
            remarks=["operation_type"],
            meanwhile=self.log_written if logged else None,
        )
        if (archive_table := get_archive_table_name(self.table)) in self.store:
            archived_df = self.store.read_by_key(archive_table).select("shipment_id")
            self.store.delete(
                archive_table, archived_df.join(written_df, "shipment_id", "left_semi")
            )
        return written_df

    def log_operations(self, written_df: DataFrame) -> None:
        """Append one audit row for each row of ``written_df``."""
        entries_df = written_df.selectExpr(
            "shipment_id",
            "operation_type",
            "batch_id",
            "current_timestamp() as logged_at",
        )
        self._append(AUDIT_TRAIL_TABLE, reduce_output_files(entries_df))

    def log_changes(self, counts_df: DataFrame) -> None:
        """Append the output of ``count_operations`` to the change log."""
        column_mapping = {
            "inserted": "records_added",
            "updated": "records_updated",
            "skipped": "records_skipped",
        }
        summary_df = counts_df.withColumnsRenamed(column_mapping)
        self._append(
            CHANGE_LOG_TABLE, summary_df.withColumn("batch_processed_timestamp", now())
        )

    def log_written(self, written_df: DataFrame) -> None:
        """Append the audit rows and one change-log summary for ``written_df``."""
        concurrently(
            self.store.spark,
            partial(self.log_operations, written_df),
            partial(
                self.log_changes, count_operations(written_df, by=()).drop("skipped")
            ),
        )

    def log_batches(self, outcomes: Iterable[BatchOutcome]) -> None:
        """Append one row per outcome to the batch log."""
        rows = [astuple(outcome) for outcome in outcomes]
        schema = f"batch_id string, status string, {_OUTCOME_DETAILS_SCHEMA}"
        entries_df = from_rows(self.store.spark, rows, schema).coalesce(1)
        self._append(
            BATCH_LOG_TABLE, entries_df.withColumn("processed_timestamp", now())
        )

    def commit(self) -> None:
        """Commit the run's writes and refresh any published catalog tables."""
        self.store.commit()
        republish(self.store)

    def _append(self, table: str, df: DataFrame) -> None:
        self.store.append(table, df.withColumn("run_id", lit(self.run_id)))
