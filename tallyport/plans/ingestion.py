"""Incrementally ingest pending batches into the shipment snapshot.

The steps of a run, as named in run summaries and passed to ``after_step``:

``find_pending``  list the batches and exclude those that the batch log marks as processed
``validate``      count total and invalid rows per batch; reject unusable batches
``quarantine``    write the invalid rows of the accepted batches to the quarantine table
``snapshot``      deduplicate to the latest record per shipment and upsert it if new or more recent
``audit``         log one row per written shipment
``change_log``    log the inserted and updated record counts
``batch_log``     log SUCCESS or FAILED for each batch
``commit``        commit all of the above atomically
``publish``       refresh the catalog entries, if the tables have been published

Corrupt data inside a file is only detected when it is read. The run then identifies the corrupt
batches, rejects them and restarts with the remaining ones.

No writes are visible before the commit. A run that fails at any step logs FAILED for its batches,
which stay pending, and the next run produces the same result as an uninterrupted run.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    input_file_name,
    lit,
    when,
)

from tallyport.functions.columns import quoted
from tallyport.operators import changes
from tallyport.operators.batches import filter_pending
from tallyport.operators.validation import (
    required_fields_report,
    get_valid_records,
    with_modified_at,
)
from tallyport.plans.snapshot import (
    BATCH_LOG_TABLE,
    LOG_TABLES,
    BatchOutcome,
    SnapshotUpdate,
    get_passthrough_schema,
    import_tables,
    read_log,
)
from tallyport.schema import FAILED, FLAWED_ROWS, SUCCESS, TYPE_CONFLICT, UNREADABLE
from tallyport.session import SPARK_ERRORS, concurrently, is_read_failure, labelled
from tallyport.sources.catalog import (
    DEFAULT_DATASET,
    publish,
    republish,
    get_store_location,
)
from tallyport.sources.landing import LandingArea, LandingTable, infer_file_schema
from tallyport.sources.layouts import find_incompatible_schemas
from tallyport.sources.memory import from_strings
from tallyport.sources.scratch import materialize, temporary_folder
from tallyport.sources.store import TableStore

log = logging.getLogger(__name__)


class IngestionError(RuntimeError):
    """Raised when a run fails or rejects batches that the caller expected it to accept."""


@dataclass
class RunSummary:
    """The result of a run. Counts cover the accepted batches and are 0 if the run failed.

    ``refused`` maps each rejected batch to its reason. These batches are logged as FAILED while
    the others are processed; a rejection alone does not fail the run.
    """

    run_id: str
    status: str = SUCCESS
    batches: int = 0
    rows_read: int = 0
    rows_invalid: int = 0
    records_added: int = 0
    records_updated: int = 0
    refused: dict[str, str] = field(default_factory=dict)
    failed_step: str | None = None
    error: str | None = None

    def check(self, allow_refusals: bool = False) -> "RunSummary":
        """Return the summary, or raise ``IngestionError`` on failure or disallowed rejections."""
        if self.status == FAILED:
            raise IngestionError(f"step {self.failed_step} failed: {self.error}")
        if self.refused and not allow_refusals:
            raise IngestionError(f"batches were refused: {self.refused}")
        return self


def ingest(
    spark: SparkSession,
    landing: str | DataFrame,
    target_table: str,
    log_location: str,
    *,
    strict: bool = False,
    batch_by_batch: bool = False,
    after_step: Callable[[str], None] | None = None,
) -> RunSummary:
    """Apply all pending batches to the snapshot. Failures are reported in the summary, not raised.

    Args:
        landing: The base path of the batch folders, a glob pattern that matches them, or a table
            of landed records with a ``batch_id`` column.
        target_table: The name of the snapshot table. It is created if it does not exist.
        log_location: The folder of the table store that holds the logs and the snapshot table.
        strict: Reject a batch that is empty or has any invalid row. By default invalid rows are
            quarantined, and an empty batch is skipped because its files may still be arriving.
        batch_by_batch: Apply batches in ascending order, each with its own audit rows and
            change-log row, instead of as a single change.
        after_step: Called with the name of each completed step except the commit. Raising an
            exception from it aborts the run.
    """
    source = (
        LandingArea(spark, landing)
        if isinstance(landing, str)
        else LandingTable(landing)
    )
    update = SnapshotUpdate(TableStore(spark, log_location), target_table)
    return _IngestionRun(source, update, strict, batch_by_batch, after_step).execute()


def ingest_and_publish(
    spark: SparkSession,
    landing: str | DataFrame,
    target_table: str,
    log_location: str,
    dataset: str = DEFAULT_DATASET,
    **options,
) -> RunSummary:
    """Run ``ingest``, then publish the snapshot and its logs as catalog tables in ``dataset``."""
    summary = ingest(spark, landing, target_table, log_location, **options)
    publish(TableStore(spark, log_location), dataset)
    return summary


def ingest_into_catalog(
    spark: SparkSession,
    landing: str | DataFrame,
    target_table: str,
    dataset: str = DEFAULT_DATASET,
    **options,
) -> RunSummary:
    """Run ``ingest`` on a snapshot and logs identified only by their names in ``dataset``.

    The first run migrates any that exist as regular tables into a store under the database
    location and takes over their names. The originals are kept as ``<name>_before_adoption``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset}")
    targets = {
        name: f"{dataset}.{quoted(name)}" for name in (target_table, *LOG_TABLES)
    }
    store_locations = {
        name: get_store_location(spark, target)
        for name, target in targets.items()
        if spark.catalog.tableExists(target)
    }
    default_location = f"{spark.catalog.getDatabase(dataset).locationUri}/table_store"
    store = TableStore(
        spark, next(filter(None, store_locations.values()), default_location)
    )
    if to_migrate := [
        name for name, location in store_locations.items() if location is None
    ]:
        if to_import := {
            name: spark.table(targets[name]) for name in to_migrate if name not in store
        }:
            store = import_tables(spark, store.location, **to_import)
        publish(store, dataset, take_over=to_migrate)
    elif not store_locations:
        publish(store, dataset)
    return ingest(spark, landing, target_table, store.location, **options)


def find_pending(landing: LandingArea | LandingTable, store: TableStore) -> list[str]:
    """Return the sorted ids of landed batches with no SUCCESS entry in the store's batch log."""
    landed_df = from_strings(store.spark, landing.batch_ids(), "batch_id")
    pending_df = filter_pending(landed_df, read_log(store, BATCH_LOG_TABLE))
    return sorted(row.batch_id for row in pending_df.collect())


def _summarize_error(error: Exception) -> str:
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return f"{type(error).__name__}: {text.strip()}".splitlines()[0]


def _build_unreadable_outcome(batch_id: str, error: Exception) -> BatchOutcome:
    """Build the FAILED outcome for a batch with unreadable files or a schema merge conflict."""
    lines = [line.strip() for line in str(error).splitlines()]
    if conflict := next((line for line in lines if "CANNOT_MERGE" in line), None):
        return BatchOutcome.refusal(
            batch_id, TYPE_CONFLICT, f"its files differ in type: {conflict}"
        )
    file_errors = (line for line in lines if "_READ_FILE" in line)
    reason = f"unreadable: {next(file_errors, _summarize_error(error))}"
    return BatchOutcome.refusal(batch_id, UNREADABLE, reason)


def find_damage(batch_id: str, read: Callable[[], DataFrame]) -> BatchOutcome | None:
    """Fully scan the DataFrame from ``read``; return a FAILED outcome on a read failure."""
    try:
        read().write.format("noop").mode("append").save()
    except SPARK_ERRORS as error:
        if is_read_failure(error):
            return _build_unreadable_outcome(batch_id, error)
    return None


class _IngestionRun:
    """A single attempt to ingest the pending batches."""

    def __init__(
        self,
        landing: LandingArea | LandingTable,
        update: SnapshotUpdate,
        strict: bool,
        batch_by_batch: bool,
        after_step: Callable[[str], None] | None,
    ):
        self.spark = landing.spark
        self.landing = landing
        self.update = update
        self.strict = strict
        self.batch_by_batch = batch_by_batch
        self.after_step = after_step
        self.summary = RunSummary(update.run_id)
        # Load the batches once so that every step sees exactly the files that were counted.
        self._opened_batches: list[str] = []
        self._opened_records: DataFrame | None = None
        self._damaged: dict[str, BatchOutcome] = {}

    def execute(self) -> RunSummary:
        pending: list[str] = []
        try:
            pending = self._step("find_pending", self._find_pending)
            outcomes = self._step("validate", partial(self._validate, pending))
            pending = [outcome.batch_id for outcome in outcomes]
            if accepted := {o.batch_id: o for o in outcomes if o.status == SUCCESS}:
                self._apply(accepted)
            if outcomes:
                self._step("batch_log", partial(self.update.log_batches, outcomes))
                self.update.store.commit()
            # The batches are committed, so they stay processed even if the run fails from here on.
            pending, self._opened_batches = [], []
            self._step("publish", partial(republish, self.update.store))
        except Exception as error:
            if isinstance(error, SPARK_ERRORS) and self._find_damage():
                return self._start_over()
            return self._fail(pending, self.summary.failed_step or "commit", error)
        self.summary.batches = len(accepted)
        self.summary.rows_read = sum(outcome.rows_read for outcome in accepted.values())
        self.summary.rows_invalid = sum(
            outcome.rows_invalid for outcome in accepted.values()
        )
        self.summary.refused = {
            o.batch_id: o.reason for o in outcomes if o.status == FAILED
        }
        log.info("%s", self.summary)
        return self.summary

    def _step(self, name: str, action: Callable):
        try:
            with labelled(self.spark, f"ingestion {self.update.run_id}: {name}"):
                result = action()
            log.info("run %s finished step %s", self.update.run_id, name)
            if self.after_step:
                self.after_step(name)
        except Exception:
            self.summary.failed_step = name
            raise
        return result

    def _steps(self, **actions: Callable) -> list:
        """Run independent steps concurrently."""
        return concurrently(
            self.spark, *(partial(self._step, *step) for step in actions.items())
        )

    def _find_pending(self) -> list[str]:
        pending = find_pending(self.landing, self.update.store)
        # Strict mode rejects empty batches individually, even if every batch is empty.
        if not (self.strict and pending):
            self.landing.check()
        return pending

    def _find_damage(self) -> bool:
        """Fully scan each loaded batch, record the corrupt ones and return whether any exist."""

        def scan_batch(batch_id: str) -> None:
            read_batch = partial(self.landing.read, [batch_id], with_modified_at)
            if rejection := find_damage(batch_id, read_batch):
                self._damaged[batch_id] = rejection

        concurrently(
            self.spark, *(partial(scan_batch, batch) for batch in self._opened_batches)
        )
        return not self._damaged.keys().isdisjoint(self._opened_batches)

    def _start_over(self) -> RunSummary:
        """Retry in a new transaction, discarding any writes from corrupt batches."""
        update = self.update
        store = TableStore(self.spark, update.store.location)
        self.update = SnapshotUpdate(store, update.table, update.run_id)
        self.summary, self._opened_batches = RunSummary(update.run_id), []
        return self.execute()

    def _inspect(self, batch_id: str) -> BatchOutcome | None:
        """Check a batch's readability and schema; return its outcome, or None if it has no files."""
        if batch_id in self._damaged:
            return self._damaged[batch_id]
        try:
            schema = self.landing.layout(batch_id)
        except SPARK_ERRORS as error:
            return _build_unreadable_outcome(batch_id, error)
        if schema is None:
            return None
        return self.update.objection(batch_id, schema) or BatchOutcome(batch_id)

    def _validate(self, pending: list[str]) -> list[BatchOutcome]:
        """Validate the pending batches using their schemas and one scan of the required columns."""
        inspected = concurrently(
            self.spark, *(partial(self._inspect, batch) for batch in pending)
        )
        outcomes = {o.batch_id: o for o in inspected if o and o.status == FAILED}
        usable = [o.batch_id for o in inspected if o and o.status == SUCCESS]
        schemas = {
            batch: get_passthrough_schema(self.landing.layout(batch))
            for batch in usable
        }
        for batch, conflicts in find_incompatible_schemas(schemas).items():
            outcomes[batch] = BatchOutcome.refusal(batch, TYPE_CONFLICT, *conflicts)
        self._opened_batches = [batch for batch in usable if batch not in outcomes]
        if self._opened_batches:
            self._opened_records = self.landing.read(
                self._opened_batches, with_modified_at
            )
            outcomes |= {
                report.batch_id: self._judge(report) for report in self._reports()
            }
        if self.strict:
            for batch in pending:
                outcomes.setdefault(
                    batch, BatchOutcome.refusal(batch, FLAWED_ROWS, "has no rows")
                )
        return [outcomes[batch] for batch in sorted(outcomes)]

    def _reports(self) -> list[Row]:
        """Return each batch's row counts and the files in which a required column is all null."""
        file_col = (
            input_file_name() if isinstance(self.landing, LandingArea) else lit(None)
        )
        records_df = self._opened_records.withColumn("_file", file_col.cast("string"))
        has_all_null_column = greatest("null_ids", "null_times") == col("row_count")
        per_batch = required_fields_report(
            records_df, by=["batch_id", "_file"]
        ).groupBy("batch_id")
        return per_batch.agg(
            F.sum("row_count").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
            collect_list(when(has_all_null_column, col("_file"))).alias("blank_files"),
        ).collect()

    def _judge(self, report: Row) -> BatchOutcome:
        # A column missing from only some of a batch's files is read as null in those files.
        for path in report.blank_files:
            if rejection := self.update.objection(
                report.batch_id, infer_file_schema(self.spark, path)
            ):
                return rejection
        outcome = BatchOutcome(report.batch_id)
        if self.strict and report.valid_rows < report.row_count:
            outcome = BatchOutcome.refusal(
                report.batch_id, FLAWED_ROWS, "has invalid rows"
            )
        outcome.rows_read = report.row_count
        outcome.rows_invalid = report.row_count - report.valid_rows
        return outcome

    def _records(self, batch_ids: Collection[str]) -> DataFrame:
        if len(batch_ids) == len(self._opened_batches):
            return self._opened_records
        return self._opened_records.filter(col("batch_id").isin(list(batch_ids)))

    def _quarantine(self, accepted: dict[str, BatchOutcome]) -> None:
        if batch_ids := [
            batch for batch, outcome in accepted.items() if outcome.rows_invalid
        ]:
            self.update.quarantine(self._records(batch_ids))

    def _apply(self, accepted: dict[str, BatchOutcome]) -> None:
        valid_df = get_valid_records(self._records(accepted))
        snapshot_df = self.update.snapshot(valid_df)
        deduplicate = (
            changes.latest_in_batch_order
            if self.batch_by_batch
            else changes.latest_records
        )
        changed_df = changes.drop_skipped(
            changes.classify_changes(deduplicate(valid_df), snapshot_df)
        )
        _, written_df = self._steps(
            quarantine=partial(self._quarantine, accepted),
            snapshot=partial(self.update.upsert, changed_df),
        )
        if self.batch_by_batch:
            self._log_each_batch(accepted, valid_df, snapshot_df)
        else:
            self._log(
                accepted,
                written_df,
                changes.count_operations(written_df, by=()).drop("skipped"),
            )

    def _log_each_batch(
        self,
        accepted: dict[str, BatchOutcome],
        valid_df: DataFrame,
        snapshot_df: DataFrame,
    ) -> None:
        """Log operations as if batches ran in order. Only a shipment's last write was stored."""
        versions_df = valid_df.select("shipment_id", "batch_id", "modified_at")
        batches_df = from_strings(self.spark, accepted, "batch_id")
        with temporary_folder(self.spark, "operations") as temp_dir:
            operations_df = materialize(
                changes.classify_changes_by_batch(versions_df, snapshot_df), temp_dir
            )
            counts_df = batches_df.join(
                changes.count_operations(operations_df), "batch_id", "left"
            )
            self._log(accepted, operations_df, counts_df.fillna(0))

    def _log(
        self,
        accepted: dict[str, BatchOutcome],
        operations_df: DataFrame,
        counts_df: DataFrame,
    ) -> None:
        def update_counts() -> None:
            for row in changes.count_operations(operations_df).collect():
                accepted[row.batch_id].records_written = row.inserted + row.updated
                self.summary.records_added += row.inserted
                self.summary.records_updated += row.updated

        self._steps(
            audit=partial(
                self.update.log_operations, changes.drop_skipped(operations_df)
            ),
            change_log=partial(
                concurrently,
                self.spark,
                update_counts,
                partial(self.update.log_changes, counts_df),
            ),
        )

    def _fail(self, pending: list[str], step: str, error: Exception) -> RunSummary:
        """Log FAILED in a separate transaction, leaving the run's writes uncommitted."""
        run_id = self.update.run_id
        reason = _summarize_error(error)
        log.error("run %s failed at step %s", run_id, step, exc_info=error)
        if pending:
            try:
                store = TableStore(self.spark, self.update.store.location)
                failure = SnapshotUpdate(store, run_id=run_id)
                failure.log_batches(
                    BatchOutcome(batch, FAILED, reason=reason) for batch in pending
                )
                store.commit()
            except Exception:
                log.exception(
                    "run %s could not log its failure; its batches stay pending", run_id
                )
        return RunSummary(run_id, FAILED, failed_step=step, error=reason)
