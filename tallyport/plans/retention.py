"""Data retention jobs: archive finished shipments and erase account data."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyport.functions.columns import quoted
from tallyport.functions.records import normalize_status
from tallyport.operators.skew import flag_matching_keys, anti_join_keys
from tallyport.plans.snapshot import SnapshotUpdate, get_archive_table_name
from tallyport.schema import FINAL_STATUSES, LAST_MODIFIED
from tallyport.session import concurrently
from tallyport.sources import files
from tallyport.sources.catalog import PUBLISHED_DATASETS_KEY
from tallyport.sources.landing import (
    LandingArea,
    write_success_markers,
    time_as_text,
    write_batches,
)
from tallyport.sources.scratch import materialize, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.sources.tables import union_by_name

# Key for the batch folders in the erasure report.
LANDING = "landing"

_LINK_COLUMN = "replaces_shipment_id"


def archive_finished(
    spark: SparkSession, target_table: str, log_location: str, cutoff: datetime
) -> DataFrame:
    """Move the shipments that reached a final status before ``cutoff`` to the snapshot's archive.

    Both tables change in one commit. Later runs also compare records with the archive, so a stale
    record cannot restore a shipment, while a newer one reopens it. Returns the archived rows.
    """
    store = TableStore(spark, log_location)
    is_finished = normalize_status("status").isin(*FINAL_STATUSES) & (
        col(LAST_MODIFIED) < cutoff
    )
    finished_df = store.read(target_table).filter(is_finished)
    archived_df = store.upsert(
        get_archive_table_name(target_table), finished_df, key=["shipment_id"]
    )
    store.delete(target_table, archived_df.select("shipment_id"))
    SnapshotUpdate(store).commit()
    return archived_df


def _exclude_erased_rows(
    df: DataFrame, erased_ids_df: DataFrame, account_ids: list[int]
) -> DataFrame:
    """Drop the rows of erased shipments and accounts, and null out links to those shipments."""
    retained_df = (
        anti_join_keys(df, erased_ids_df) if "shipment_id" in df.columns else df
    )
    if "account_id" in df.columns:
        retained_df = retained_df.filter(
            ~col("account_id").isin(account_ids).eqNullSafe(True)
        )
    if _LINK_COLUMN in df.columns:
        flagged_df = flag_matching_keys(
            retained_df, erased_ids_df.toDF(_LINK_COLUMN), "_is_erased"
        )
        retained_df = flagged_df.withColumn(
            _LINK_COLUMN, when(~col("_is_erased"), col(_LINK_COLUMN))
        )
    return retained_df.select(*map(quoted, df.columns))


def erase_accounts(
    spark: SparkSession,
    account_ids: Collection[int],
    landing_path: str,
    log_location: str,
    new_landing_path: str,
    new_location: str,
) -> dict[str, int]:
    """Rebuild the batch folders and all stored tables without the given accounts' data.

    A shipment is erased entirely if any of its rows ever referenced one of the accounts. The new
    locations hold no earlier versions and keep the batch log, so ingestion can resume there. The
    old locations are only read; the erasure is complete once you have deleted them. An interrupted
    run can be retried. Returns the number of rows removed per table and from the ``landing`` area.
    """
    account_ids, landing = list(account_ids), LandingArea(
        spark, landing_path, include_retired=True
    )
    old_store = TableStore(spark, log_location)
    new_store = TableStore(spark, new_location)
    for old_path, new_path in (
        (landing_path, new_landing_path),
        (log_location, new_location),
    ):
        if files.qualify_path(spark, old_path) == files.qualify_path(spark, new_path):
            raise ValueError(
                f"{new_path} would keep earlier versions; name a new place"
            )
    tables = {name: old_store.read(name) for name in old_store} | {
        LANDING: landing.read(prepare=time_as_text)
    }
    account_shipments_df = union_by_name(
        df.filter(col("account_id").isin(account_ids)).select("shipment_id")
        for df in tables.values()
        if {"account_id", "shipment_id"} <= set(df.columns)
    )

    def write_landing(retained_df: DataFrame) -> DataFrame:
        if not files.exists(spark, new_landing_path):
            parent, _, name = files.qualify_path(spark, new_landing_path).rpartition(
                "/"
            )
            staging_dir = files.ManagedFolder(spark, parent, f"_{name}")
            try:
                write_batches(retained_df, staging_dir.path)
                write_success_markers(spark, staging_dir.path, landing.batch_ids())
                files.move(spark, staging_dir.path, new_landing_path)
            finally:
                staging_dir.remove()
        written_df = spark.read.schema("_none int").parquet(
            files.escape_glob(new_landing_path)
        )
        if written_df.count() != retained_df.count():
            raise ValueError(
                f"{new_landing_path} exists, but is not the result of this erasure"
            )
        return written_df

    def rebuild_table(name: str, erased_ids_df: DataFrame) -> int:
        retained_df = _exclude_erased_rows(tables[name], erased_ids_df, account_ids)
        if name == LANDING:
            written_df = write_landing(retained_df)
        elif name in new_store:
            written_df = new_store.read(name)
        elif old_store.is_log(name):
            written_df = new_store.append(name, retained_df)
        else:
            written_df = new_store.replace(name, retained_df, key=old_store.key(name))
        return tables[name].count() - written_df.count()

    provenance = [
        files.qualify_path(spark, log_location),
        old_store.version,
        sorted(account_ids),
    ]
    if new_store.version and new_store.marks.get("erased_from") != provenance:
        raise ValueError(
            f"{new_location} exists, but is not the result of this erasure"
        )
    with temporary_folder(spark, "erased") as temp_dir:
        erased_ids_df = materialize(account_shipments_df.dropna().distinct(), temp_dir)
        removed_counts = concurrently(
            spark, *(partial(rebuild_table, name, erased_ids_df) for name in tables)
        )
    if not new_store.version:
        new_store.marks = {
            **old_store.marks,
            PUBLISHED_DATASETS_KEY: [],
            "erased_from": provenance,
        }
        new_store.commit()
    return dict(zip(tables, removed_counts))
