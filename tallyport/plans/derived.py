"""Tables derived from the snapshot and maintained incrementally from each run's changes.

The functions write within the caller's transaction, so their writes can be committed atomically
with the snapshot update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, isnull

from tallyport.operators.flatten import explode_packages
from tallyport.schema import UPDATE
from tallyport.sources.memory import from_strings
from tallyport.sources.store import TableStore

PACKAGES_TABLE = "shipment_packages"
STATUS_TOTALS_TABLE = "status_totals"
TOTALS_KEY = ("account_id", "status")

_MERGED_RUNS_KEY = "runs_in_status_totals"


def drop_package_contents(records: DataFrame) -> DataFrame:
    """Prune ``packages`` to the fields the package table needs, so the others are not read."""
    return records.withColumn(
        "packages", arrays_zip("packages.barcode", "packages.weight_kg")
    )


def _explode_packages(shipments: DataFrame, keep_empty: bool = False) -> DataFrame:
    packages = explode_packages(
        shipments, "shipment_id", "record_id", keep_empty=keep_empty
    )
    return packages.select(
        "shipment_id", "package_no", "barcode", "weight_kg", "record_id"
    )


def create_package_table(store: TableStore, snapshot: DataFrame) -> None:
    """Write one row for each package in the snapshot."""
    store.replace(
        PACKAGES_TABLE,
        _explode_packages(drop_package_contents(snapshot)),
        key=["shipment_id"],
    )


def sync_package_table(store: TableStore, changes: DataFrame) -> None:
    """Replace each changed shipment's package rows, or delete them if it no longer has packages.

    This is idempotent: reapplying the same changes produces the same table.
    """
    packages = _explode_packages(changes, keep_empty=True)
    store.upsert(
        PACKAGES_TABLE, packages, key=["shipment_id"], delete_where=isnull("package_no")
    )


def create_status_totals(store: TableStore, snapshot: DataFrame) -> None:
    """Write the shipment count per account and status."""
    counts = snapshot.groupBy(*TOTALS_KEY).agg(count("*").alias("shipments_before"))
    totals = counts.selectExpr(
        "*", "0L as entered", "0L as removed", "shipments_before as shipments_after"
    )
    store.replace(STATUS_TOTALS_TABLE, totals)


def refresh_status_totals(store: TableStore, changes: DataFrame, run_id: str) -> bool:
    """Merge a run's changes into the totals without reading the snapshot.

    ``changes`` holds the run's upserts, computed with ``stored_columns=TOTALS_KEY``. Adding deltas
    is not idempotent, so ``run_id`` is recorded in the store. Returns False without writing if
    the run has already been merged.
    """
    merged_runs = store.read(_MERGED_RUNS_KEY, if_absent="run_id string")
    if not merged_runs.filter(col("run_id") == run_id).isEmpty():
        return False
    deltas = changes.selectExpr(f"""stack(2, account_id, status, 0L, 1L, 0L,
                     stored_account_id, stored_status, 0L, 0L, bigint(operation_type = '{UPDATE}'))
            as (account_id, status, shipments_before, entered, removed)""").filter(
        "entered + removed > 0"
    )
    totals = (
        store.read(STATUS_TOTALS_TABLE)
        .selectExpr(
            *TOTALS_KEY,
            "shipments_after as shipments_before",
            "0L entered",
            "0L removed",
        )
        .unionByName(deltas)
        .groupBy(*TOTALS_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("shipments_before", "entered", "removed")
            )
        )
        .withColumn("shipments_after", expr("shipments_before + entered - removed"))
    )
    store.replace(STATUS_TOTALS_TABLE, totals)
    store.append(_MERGED_RUNS_KEY, from_strings(store.spark, [run_id], "run_id"))
    return True
