"""Streaming jobs that process new batch folders in the landing area."""

import math
import uuid
from contextlib import suppress
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyport.functions.records import normalize_status
from tallyport.functions.time import SECONDS_PER_HOUR, period_number
from tallyport.operators import changes
from tallyport.operators.batches import filter_success_entries
from tallyport.operators.ranking import drop_exact_duplicates
from tallyport.operators.skew import drop_existing_keys
from tallyport.operators.validation import (
    is_valid,
    get_rejected_records,
    get_valid_records,
    with_modified_at,
    cast_modified_time,
)
from tallyport.plans.corrections import get_withdrawn_batches
from tallyport.plans.ingestion import find_damage
from tallyport.plans.snapshot import (
    BATCH_LOG_TABLE,
    SNAPSHOT_TABLE,
    BatchOutcome,
    SnapshotUpdate,
    read_log,
)
from tallyport.schema import (
    FINAL_STATUSES,
    INSERT,
    LANDED_FILE_SCHEMA,
    LAST_MODIFIED,
    UNEXPECTED_COLUMN,
)
from tallyport.session import SPARK_ERRORS, cached, concurrently, is_read_failure
from tallyport.sources.landing import (
    LandingArea,
    get_base_path,
    infer_file_schema,
    read_files,
    read_file_arrival_stream,
)
from tallyport.sources.layouts import find_new_fields
from tallyport.sources.scratch import materialize, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.streaming.delivery import for_each_micro_batch

# Table names in the store.
ROUTED_VALID_TABLE = "routed_valid"
ROUTED_INVALID_TABLE = "routed_invalid"
CURRENT_STATUS_TABLE = "held_status"
STATUS_FEED_TABLE = "status_feed"
ACTIVITY_TABLE = "shipment_activity"
MONITORED_SHIPMENTS_TABLE = "awaited_shipments"
INACTIVITY_ALERTS_TABLE = "silence_alerts"

# The only input columns needed by the status feed and the inactivity alerts.
STATUS_COLUMNS = ("batch_id", "record_id", "shipment_id", LAST_MODIFIED, "status")

_INACTIVITY_CLOCK_KEY = "silence_clock_seconds"
_PARTIAL_BATCHES = "partly_read_batches"
_STREAM_RUN_PREFIX = "stream-"
_SOURCE_FILE_COLUMN = "_landed_in"


def _find_externally_resolved_batches(
    store: TableStore, batch_ids: list[str]
) -> set[str]:
    """Return the IDs of batches that were withdrawn, written off or applied outside a stream.

    A SUCCESS logged by a stream does not resolve a batch, because streams also read files added later.
    """
    successes = filter_success_entries(read_log(store, BATCH_LOG_TABLE)).filter(
        col("batch_id").isin(batch_ids)
    )
    external = successes.filter(
        ~col("run_id").startswith(_STREAM_RUN_PREFIX).eqNullSafe(True)
    )
    return {
        *get_withdrawn_batches(store),
        *(row.batch_id for row in external.collect()),
    }


def _reject_undeclared_fields(
    spark: SparkSession, batch_stats: list[Row], schema: StructType
) -> list[BatchOutcome]:
    """Return a rejection for each batch whose files contain fields outside the declared schema."""

    def check_schema(stats: Row) -> BatchOutcome | None:
        if undeclared := find_new_fields(
            infer_file_schema(spark, *stats.files), schema
        ):
            reasons = (f"{path} is not declared" for path in undeclared)
            return BatchOutcome.refusal(stats.batch_id, UNEXPECTED_COLUMN, *reasons)
        return None

    # Fast path: the files almost always share a schema, so one combined check is usually enough.
    with suppress(Py4JJavaError):
        merged_schema = infer_file_schema(
            spark, *(file for stats in batch_stats for file in stats.files)
        )
        if not find_new_fields(merged_schema, schema):
            return []
    return list(
        filter(
            None,
            concurrently(
                spark, *(partial(check_schema, stats) for stats in batch_stats)
            ),
        )
    )


def _count_landed_rows(landing: LandingArea, batch_ids: list[str]) -> dict[str, int]:
    """Return the row count per batch, omitting batches where a corrupt file prevents counting."""
    try:
        return dict(landing.sizes(batch_ids).select("batch_id", "row_count").collect())
    except SPARK_ERRORS as error:
        if not is_read_failure(error):
            raise
    if not (mid := len(batch_ids) // 2):
        return {}
    return _count_landed_rows(landing, batch_ids[:mid]) | _count_landed_rows(
        landing, batch_ids[mid:]
    )


def _accumulate_batch_outcomes(
    store: TableStore, batch_stats: list[Row]
) -> list[BatchOutcome]:
    """Accumulate row counts across micro-batches and return the outcomes of fully read batches."""
    landing = LandingArea(
        store.spark, get_base_path(batch_stats[0].files[0], batch_stats[0].batch_id)
    )
    landed_counts = _count_landed_rows(
        landing, [stats.batch_id for stats in batch_stats]
    )
    outcomes = []
    partial_counts = store.marks.setdefault(_PARTIAL_BATCHES, {})
    for stats in batch_stats:
        rows_read, rows_invalid = partial_counts.pop(stats.batch_id, (0, 0))
        rows_read = rows_read + stats.rows
        rows_invalid = rows_invalid + stats.invalid
        if rows_read < landed_counts.get(stats.batch_id, math.inf):
            partial_counts[stats.batch_id] = rows_read, rows_invalid
        else:
            outcomes.append(
                BatchOutcome(
                    stats.batch_id, rows_read=rows_read, rows_invalid=rows_invalid
                )
            )
    return outcomes


def _with_source_file(records: DataFrame) -> DataFrame:
    return records.withColumn(_SOURCE_FILE_COLUMN, col("_metadata.file_path"))


def _create_stream_update(store: TableStore, target_table: str) -> SnapshotUpdate:
    return SnapshotUpdate(
        store, target_table, f"{_STREAM_RUN_PREFIX}{uuid.uuid4().hex}"
    )


def _upsert_micro_batch(parsed: DataFrame, update: SnapshotUpdate) -> None:
    """Upsert the valid records of accepted batches and quarantine the invalid ones.

    ``parsed`` must be materialized and include ``modified_at`` and the source file column.
    """
    store = update.store
    records = parsed.drop(_SOURCE_FILE_COLUMN)
    stats_df = parsed.groupBy("batch_id").agg(
        collect_set(_SOURCE_FILE_COLUMN).alias("files"),
        count("*").alias("rows"),
        count_if(~is_valid()).alias("invalid"),
    )
    read_snapshot = partial(
        update.snapshot, get_valid_records(records), only_theirs=True
    )
    batch_stats, snapshot = concurrently(store.spark, stats_df.collect, read_snapshot)
    accepted = {stats.batch_id: stats for stats in batch_stats}
    for batch_id in _find_externally_resolved_batches(store, list(accepted)):
        accepted.pop(batch_id, None)
    declared_schema = records.drop("modified_at").schema
    if accepted and (
        rejections := _reject_undeclared_fields(
            store.spark, [*accepted.values()], declared_schema
        )
    ):
        update.log_batches(rejections)
        for rejection in rejections:
            del accepted[rejection.batch_id]
    if not accepted:
        return
    accepted_rows = records.filter(col("batch_id").isin(*accepted))

    def upsert_changes() -> None:
        classified = changes.classify_changes(
            changes.latest_in_batch_order(get_valid_records(accepted_rows)), snapshot
        )
        update.upsert(changes.drop_skipped(classified), logged=True)

    def log_completed() -> None:
        if outcomes := _accumulate_batch_outcomes(store, list(accepted.values())):
            update.log_batches(outcomes)

    concurrently(
        store.spark,
        upsert_changes,
        log_completed,
        partial(update.quarantine, accepted_rows),
    )


def keep_snapshot_current(
    records: DataFrame, location: str, target_table: str = SNAPSHOT_TABLE
) -> DataStreamWriter:
    """Upsert each micro-batch from ``watch_batches``, with quarantine, audit rows and change summary.

    A batch is logged as complete once all its rows have been read, and can then be archived or
    withdrawn like any other. Batches resolved outside the stream are skipped. A batch with an
    undeclared field is rejected and stays pending for ``ingest``, which can evolve the snapshot
    schema. An unreadable file fails this job; use ``stream_landing_to_snapshot`` to tolerate it.
    """

    def process_micro_batch(micro_batch: DataFrame, store: TableStore) -> None:
        with temporary_folder(store.spark, "delivery") as folder:
            parsed = materialize(with_modified_at(micro_batch), folder)
            _upsert_micro_batch(parsed, _create_stream_update(store, target_table))

    return for_each_micro_batch(
        _with_source_file(records), location, target_table, process_micro_batch
    )


def stream_landing_to_snapshot(
    spark: SparkSession,
    landing_path: str,
    location: str,
    target_table: str = SNAPSHOT_TABLE,
    schema: StructType | str = LANDED_FILE_SCHEMA,
    **options: str | int,
) -> DataStreamWriter:
    """Upsert landed records like ``keep_snapshot_current``, isolating read failures per batch.

    The stream contains only the paths of new files, so the job can choose which to read with the
    declared ``schema`` and never opens externally resolved batches. A batch with a corrupt file or
    a type mismatch is logged as failed and stays pending for ``ingest``, while the others proceed.
    Both jobs use the same checkpoint, and ``options`` are the same as for ``watch_batches``.
    """

    def read_batches(*uri_lists: list[str]) -> DataFrame:
        return _with_source_file(
            read_files(spark, landing_path, chain(*uri_lists), schema)
        )

    def upsert(uris: dict[str, list[str]], update: SnapshotUpdate) -> None:
        if not uris:
            return
        with temporary_folder(spark, "delivery") as folder:
            try:
                parsed = materialize(
                    with_modified_at(read_batches(*uris.values())), folder
                )
            except SPARK_ERRORS:
                read_checks = (
                    partial(find_damage, batch, partial(read_batches, uris[batch]))
                    for batch in uris
                )
                rejections = {
                    r.batch_id: r for r in concurrently(spark, *read_checks) if r
                }
                if not rejections:
                    raise
                update.log_batches(rejections.values())
                upsert(
                    {batch: uris[batch] for batch in uris.keys() - rejections}, update
                )
            else:
                _upsert_micro_batch(parsed, update)

    def process_micro_batch(new_files: DataFrame, store: TableStore) -> None:
        uris = dict(new_files.groupBy("batch_id").agg(collect_list("uri")).collect())
        unresolved = uris.keys() - _find_externally_resolved_batches(store, list(uris))
        upsert(
            {batch: uris[batch] for batch in unresolved},
            _create_stream_update(store, target_table),
        )

    arrivals = read_file_arrival_stream(spark, landing_path, **options)
    return for_each_micro_batch(arrivals, location, target_table, process_micro_batch)


def route_by_validity(records: DataFrame, location: str) -> DataStreamWriter:
    """Deduplicate records and append each to the valid or the invalid table.

    The output tables also serve as deduplication state. Duplicates of a record always belong to
    the same batch, so only stored rows in the micro-batch's batch ID range need to be checked.
    """

    def route(micro_batch: DataFrame, store: TableStore) -> None:
        min_batch_id, max_batch_id = micro_batch.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()

        def append_new(table: str, df: DataFrame) -> None:
            stored = store.read(table, if_absent=df.schema)
            existing = stored.filter(
                col("batch_id").between(min_batch_id, max_batch_id)
            )
            deduplicated = drop_exact_duplicates(df, "record_id")
            store.append(table, drop_existing_keys(deduplicated, existing, "record_id"))

        invalid = get_rejected_records(micro_batch).withColumnRenamed(
            "reason", "outcome"
        )
        concurrently(
            store.spark,
            partial(
                append_new,
                ROUTED_VALID_TABLE,
                cast_modified_time(get_valid_records(micro_batch)),
            ),
            partial(append_new, ROUTED_INVALID_TABLE, invalid),
        )

    return for_each_micro_batch(records, location, "routing", route)


def build_routing_report(store: TableStore) -> DataFrame:
    """Summarize the records written by ``route_by_validity`` per batch and outcome."""
    valid = store.read(
        ROUTED_VALID_TABLE, if_absent=f"batch_id string, {LAST_MODIFIED} timestamp"
    )
    invalid = store.read(
        ROUTED_INVALID_TABLE, if_absent="batch_id string, outcome string"
    )
    return (
        valid.selectExpr("batch_id", "'VALID' as outcome", LAST_MODIFIED)
        .unionByName(invalid.select("batch_id", "outcome"), allowMissingColumns=True)
        .groupBy("batch_id", "outcome")
        .agg(
            count("*").alias("records"),
            F.max(LAST_MODIFIED).alias("latest_modified_at"),
        )
    )


def read_status_feed(store: TableStore) -> DataFrame:
    """Read the events appended by ``emit_status_changes``."""
    schema = """shipment_id bigint, batch_id string, modified_at timestamp,
                old_status string, new_status string, is_first boolean"""
    return store.read(STATUS_FEED_TABLE, if_absent=schema)


def emit_status_changes(records: DataFrame, location: str) -> DataStreamWriter:
    """Append an event whenever a batch sets a shipment's initial status or changes it.

    Records no newer than the stored version are stale and ignored. Batches within a micro-batch
    are applied in ascending order, so the feed does not depend on how many arrive together. A
    batch must not be split across micro-batches.
    """
    state_schema = f"shipment_id bigint, status string, {LAST_MODIFIED} timestamp"
    shipment_window = Window.partitionBy("shipment_id").orderBy("batch_id")

    def emit_events(micro_batch: DataFrame, store: TableStore) -> None:
        current_status = store.read_by_key(
            CURRENT_STATUS_TABLE, micro_batch.select("shipment_id"), state_schema
        )
        updates = changes.drop_skipped(
            changes.classify_changes_by_batch(micro_batch, current_status, ["status"])
        )
        window_columns = {
            "earlier": lag(struct("status")).over(shipment_window),
            "is_last": lead("batch_id").over(shipment_window).isNull(),
        }
        with cached(updates.withColumns(window_columns)) as versions:
            events = versions.selectExpr(
                "shipment_id",
                "batch_id",
                "modified_at",
                "if(earlier is null, stored_status, earlier.status) as old_status",
                "status as new_status",
                f"operation_type = '{INSERT}' as is_first",
            ).filter("is_first or old_status is distinct from new_status")
            store.append(STATUS_FEED_TABLE, events)
            latest = versions.filter("is_last").select(
                "shipment_id", "status", "modified_at"
            )
            store.upsert(
                CURRENT_STATUS_TABLE, cast_modified_time(latest), key=["shipment_id"]
            )

    valid = get_valid_records(records, "record_id", "batch_id", "status")
    return for_each_micro_batch(valid, location, STATUS_FEED_TABLE, emit_events)


def read_inactivity_alerts(store: TableStore) -> DataFrame:
    """Read the current alerts maintained by ``watch_for_silence``."""
    schema = "shipment_id bigint, silent_since timestamp, resumed_at timestamp, record_id bigint"
    return store.read(INACTIVITY_ALERTS_TABLE, if_absent=schema)


def _merge_periods(activity: DataFrame) -> DataFrame:
    return (
        activity.groupBy("shipment_id", "period")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max(struct("last_at", "record_id", "is_unfinished")).alias("last"),
        )
        .select("shipment_id", "period", "first_at", "last.*")
    )


def watch_for_silence(
    records: DataFrame, location: str, timeout_seconds: int = 48 * SECONDS_PER_HOUR
) -> DataStreamWriter:
    """Maintain an alert for each non-final shipment version not updated within ``timeout_seconds``.

    Inactivity is measured up to the next version or, if there is none, the event-time clock: the
    latest modified time seen on any shipment. Late records are never dropped, and one that fills
    a gap retracts its alert.

    Time is bucketed into periods as long as the timeout. A longer gap cannot fit inside a period,
    so only the first and last version of each are kept, and frequent updates need no extra state.
    A micro-batch recomputes only the shipments it contains and those that have just timed out as
    the clock advanced. The latter are looked up in a separate table that holds only unfinished
    shipments still within the timeout.
    """
    shipment_window = Window.partitionBy("shipment_id").orderBy("period")

    def process_micro_batch(micro_batch: DataFrame, store: TableStore) -> None:
        with cached(_merge_periods(micro_batch)) as incoming:
            max_time = incoming.agg(F.max("last_at")).first()[0]
            if max_time is None:
                return
            clock = store.marks[_INACTIVITY_CLOCK_KEY] = max(
                store.marks.get(_INACTIVITY_CLOCK_KEY, max_time), max_time
            )
            is_overdue = col("last_at") < clock - timeout_seconds
            monitored = store.read(
                MONITORED_SHIPMENTS_TABLE,
                if_absent=incoming.select("shipment_id", "last_at").schema,
            )
            overdue = monitored.filter(is_overdue)
            affected_ids = incoming.select("shipment_id").union(
                overdue.select("shipment_id")
            )
            stored = store.read_by_key(
                ACTIVITY_TABLE, affected_ids, if_absent=incoming.schema
            )
            history = stored.join(affected_ids, "shipment_id", "left_semi").unionByName(
                incoming
            )
            merged = _merge_periods(history).withColumn(
                "next_at", lead("first_at").over(shipment_window)
            )
            updated_activity = store.upsert(
                ACTIVITY_TABLE, merged, key=["shipment_id"], remarks=["next_at"]
            )
        active = updated_activity.filter(
            isnull("next_at") & col("is_unfinished") & ~is_overdue
        )
        unchanged = monitored.join(updated_activity, "shipment_id", "left_anti")
        concurrently(
            store.spark,
            partial(
                store.replace,
                MONITORED_SHIPMENTS_TABLE,
                unchanged.union(active.select(monitored.columns)),
            ),
            partial(upsert_alerts, updated_activity, clock, store),
        )

    def upsert_alerts(
        updated_activity: DataFrame, clock: int, store: TableStore
    ) -> None:
        exceeds_timeout = f"coalesce(next_at, {clock}) - last_at > {timeout_seconds}"
        gaps = updated_activity.selectExpr(
            "shipment_id",
            "timestamp_seconds(last_at) as silent_since",
            "timestamp_seconds(next_at) as resumed_at",
            "record_id",
            f"is_unfinished and {exceeds_timeout} as alerts",
        )
        # Always include a shipment's last period, so stale alerts are deleted even if none remain.
        store.upsert(
            INACTIVITY_ALERTS_TABLE,
            gaps.filter("alerts or resumed_at is null"),
            key=["shipment_id"],
            delete_where=~col("alerts"),
            remarks=["alerts"],
        )

    is_final = normalize_status("status").isin(*FINAL_STATUSES).eqNullSafe(True)
    activity = get_valid_records(records).select(
        "shipment_id",
        period_number("modified_at", timeout_seconds).alias("period"),
        unix_seconds("modified_at").alias("first_at"),
        unix_seconds("modified_at").alias("last_at"),
        "record_id",
        (~is_final).alias("is_unfinished"),
    )
    return for_each_micro_batch(
        activity, location, INACTIVITY_ALERTS_TABLE, process_micro_batch
    )
