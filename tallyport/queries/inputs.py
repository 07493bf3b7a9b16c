"""Helpers to read input tables from a data directory and stage them for jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators.batches import filter_pending
from tallyport.plans.snapshot import BATCH_LOG_TABLE, BATCH_LOG_SCHEMA, import_tables
from tallyport.session import concurrently
from tallyport.sources.landing import write_success_markers, write_batches
from tallyport.sources.scratch import make_scratch_path, temporary_folder
from tallyport.sources.tables import read_optional_table, read_table


def _create_landing_area(
    spark: SparkSession, data_dir: str, landing_path: str, as_listed: bool
) -> None:
    write_batches(read_table(spark, data_dir, "shipment_landing"), landing_path)
    if as_listed:
        listed_batches = (
            read_table(spark, data_dir, "landing_folders").select("batch_id").collect()
        )
        write_success_markers(
            spark, landing_path, [row.batch_id for row in listed_batches]
        )


@contextmanager
def landed_as_folders(
    spark: SparkSession, data_dir: str, as_listed: bool = False
) -> Iterator[str]:
    """Yield the path to a temporary copy of ``shipment_landing`` with one folder per batch.

    With ``as_listed``, every batch in ``landing_folders`` gets a folder, even if it has no records,
    containing the success marker of a completed export.
    """
    with temporary_folder(spark, "landing") as landing_path:
        _create_landing_area(spark, data_dir, landing_path, as_listed)
        yield landing_path


@contextmanager
def folders_and_store(
    spark: SparkSession, data_dir: str, *names: str, as_listed: bool = False
) -> Iterator[tuple[str, str]]:
    """Yield the ``landed_as_folders`` and ``stored_copies`` paths, writing both concurrently."""
    with temporary_folder(spark, "landing") as landing_path:
        _, location = concurrently(
            spark,
            partial(_create_landing_area, spark, data_dir, landing_path, as_listed),
            partial(stored_copies, spark, data_dir, *names),
        )
        yield landing_path, location


def read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch log with its fixed schema; the result is empty if nothing is logged yet."""
    return read_optional_table(spark, data_dir, BATCH_LOG_TABLE, BATCH_LOG_SCHEMA)


def stored_copies(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Copy the named input tables into a new table store and return its location."""
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return import_tables(spark, make_scratch_path(spark, "store"), **tables).location


def read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed records from batches that have not yet been processed successfully."""
    records = read_table(spark, data_dir, "shipment_landing")
    return filter_pending(records, read_batch_log(spark, data_dir))
