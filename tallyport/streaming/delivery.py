"""Run streaming jobs and apply each micro-batch to stored tables exactly once."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyport.session import session_settings
from tallyport.sources.catalog import republish
from tallyport.sources.store import TableStore

log = logging.getLogger(__name__)

# Keep state on local disk instead of the heap, and upload only the changelog on commit.
# Merge session windows in each task before the shuffle, so a hot key is reduced to a few rows.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. The state store defaults to RocksDB."""
    with session_settings(spark, _STATE_STORE_CONFIG):
        return writer.start()


def _log_progress(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        log.info(
            "%s: delivery %d took %d ms",
            query.name,
            progress.batchId,
            progress.batchDuration,
        )
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            log.warning(
                "%s: delivery %d dropped late lines", query.name, progress.batchId
            )


@contextmanager
def running(
    spark: SparkSession,
    writer: DataStreamWriter,
    flush: bool = True,
    default_conf: Mapping[str, str] | None = None,
) -> Iterator[StreamingQuery]:
    """Run a query for the duration of a ``with`` block.

    With ``flush``, windows closed by new rows are emitted immediately, at the cost of an extra
    pass over the state. Otherwise they are emitted with the next micro-batch. ``default_conf``
    supplies settings for the query that the session does not already define.
    """
    flush_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower()}
    with session_settings(spark, default_conf or {}), session_settings(
        spark, flush_conf, override=True
    ):
        query = start(spark, writer)
    try:
        yield query
    finally:
        query.stop()
    _log_progress(query)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, flush: bool = True
) -> None:
    """Process all available data, then stop the query."""
    with running(spark, writer.trigger(availableNow=True), flush) as query:
        query.awaitTermination()


def run_until_input_ends(
    spark: SparkSession,
    writer: DataStreamWriter,
    interval_seconds: int,
    has_ended: Callable[[], bool],
) -> None:
    """Trigger a query at a fixed interval until ``has_ended()`` and all input is processed."""
    with running(
        spark, writer.trigger(processingTime=f"{interval_seconds} seconds")
    ) as query:
        while not has_ended():
            if query.awaitTermination(max(interval_seconds, 1)):
                return
        query.processAllAvailable()


def create_checkpointed_writer(
    stream_df: DataFrame, location: str, name: str
) -> DataStreamWriter:
    """Create a writer for ``stream_df`` that checkpoints to ``location`` under ``name``."""
    writer = stream_df.writeStream.queryName(f"{name} in {location}")
    return writer.option("checkpointLocation", f"{location}/_checkpoints/{name}")


def for_each_micro_batch(
    stream_df: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[DataFrame, TableStore], None],
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, store)`` for each micro-batch in one store transaction.

    Spark replays the last micro-batch after a failure. The batch ID is committed with its writes,
    so replays are detected and each micro-batch is applied exactly once. An earlier batch ID means
    the checkpoint was lost, so the query fails rather than skipping new rows.
    """
    last_batch_key, version = f"{name}_last_delivery", 0

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal version
        store = TableStore(batch_df.sparkSession, location, likely_version=version)
        last_batch_id = store.marks.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is at delivery {batch_id}, but the tables in {location} "
                f"already hold delivery {last_batch_id}; restore it or start in a new location"
            )
        if batch_id == last_batch_id:
            # Upstream stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            republish(store)
            return
        process_batch(batch_df, store)
        store.marks[last_batch_key] = batch_id
        store.commit()
        republish(store)
        version = store.version

    return create_checkpointed_writer(stream_df, location, name).foreachBatch(
        process_batch_once
    )
