"""Register stored tables in the catalog so SQL queries and other jobs can read them.

The catalog tables are external: they reference the store's folders and do not own the data.
"""

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallyport.functions.columns import quoted, sql_string_literal
from tallyport.sources import files
from tallyport.sources.store import TableStore

DEFAULT_DATASET = "shipments_landing"
# When a store takes over a table name, the original table is kept and renamed with this suffix.
ADOPTED_SUFFIX = "_before_adoption"
# Store metadata key listing the datasets the store is published to.
PUBLISHED_DATASETS_KEY = "published_datasets"

_STORE_PROPERTY = "tallyport.store"
_PARTITION_COLUMN = "log_part"


def publish(
    store: TableStore, dataset: str = DEFAULT_DATASET, take_over: Collection[str] = ()
) -> None:
    """Register or update a store's committed tables in the catalog as ``<dataset>.<table>``.

    ``dataset`` is a database name, optionally catalog-qualified. Each table is updated atomically,
    so readers never see partial data. Log tables gain one partition per appended folder and never
    drop partitions; other tables are repointed to a single new folder. Raises ``ValueError`` if a
    target table exists and is not owned by this store, unless it is listed in ``take_over``.
    """
    spark = store.spark
    store_location = files.qualify_path(spark, store.location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {dataset} LOCATION {sql_string_literal(store_location)}"
    )
    targets = {name: f"{dataset}.{quoted(name)}" for name in store}
    existing = {
        name for name, target in targets.items() if spark.catalog.tableExists(target)
    }
    conflicting = {
        name
        for name in existing
        if get_store_location(spark, targets[name]) != store_location
    }
    for name in conflicting.difference(take_over):
        raise ValueError(
            f"{targets[name]} exists and does not belong to {store.location}"
        )
    _prepare_for_publish(store, dataset)
    for name, target in targets.items():
        if name in existing - conflicting:
            _update_catalog_table(store, name, target)
            continue
        staging_table = f"{dataset}.draft_{uuid.uuid4().hex}"
        _create_catalog_table(store, name, staging_table)
        if name in conflicting:
            spark.sql(
                f"ALTER TABLE {target} RENAME TO {dataset}.{quoted(name + ADOPTED_SUFFIX)}"
            )
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target}")


def republish(store: TableStore) -> None:
    """Update every dataset the store was previously published to."""
    for dataset in store.marks.get(PUBLISHED_DATASETS_KEY, []):
        publish(store, dataset)


def get_store_location(spark: SparkSession, table_name: str) -> str | None:
    """Return the location of a catalog table's backing store, or None if it has none."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        _STORE_PROPERTY
    )


def open_backing_store(spark: SparkSession, table_name: str) -> tuple[TableStore, str]:
    """Return a published table's backing store and the table's name within that store."""
    store_location = get_store_location(spark, table_name)
    if store_location is None:
        raise ValueError(f"{table_name} was not published from a table store")
    return TableStore(spark, store_location), spark.catalog.getTable(table_name).name


def get_unique_dataset_name(
    spark: SparkSession, base_name: str = DEFAULT_DATASET
) -> str:
    """Return ``base_name``, adding a unique suffix if a database with that name exists."""
    return (
        f"{base_name}_{uuid.uuid4().hex[:12]}"
        if spark.catalog.databaseExists(base_name)
        else base_name
    )


def _prepare_for_publish(store: TableStore, dataset: str) -> None:
    """Commit the storage layout that the catalog tables will reference."""
    changes = [
        store.pin(name) if store.is_log(name) else store.compact(name) for name in store
    ]
    datasets = store.marks.get(PUBLISHED_DATASETS_KEY, [])
    if any(changes) or dataset not in datasets:
        store.marks[PUBLISHED_DATASETS_KEY] = sorted({*datasets, dataset})
        store.commit()


def _to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()


def _get_qualified_paths(store: TableStore, name: str) -> list[str]:
    return [files.qualify_path(store.spark, folder) for folder in store.folders(name)]


def _create_catalog_table(store: TableStore, name: str, target: str) -> None:
    store_location = files.qualify_path(store.spark, store.location)
    partition_clause = (
        f"PARTITIONED BY ({_PARTITION_COLUMN} string)" if store.is_log(name) else ""
    )
    table_location = (
        f"{store_location}/{name}"
        if store.is_log(name)
        else _get_qualified_paths(store, name)[0]
    )
    store.spark.sql(
        f"CREATE TABLE {target} ({_to_ddl(store.schema(name))}) USING parquet {partition_clause} "
        f"LOCATION {sql_string_literal(table_location)} TBLPROPERTIES ('{_STORE_PROPERTY}' = {sql_string_literal(store_location)})"
    )
    if store.is_log(name):
        _add_partitions(store.spark, target, _get_qualified_paths(store, name))


def _update_catalog_table(store: TableStore, name: str, target: str) -> None:
    existing_columns = set(store.spark.table(target).columns)
    if new_fields := [
        field for field in store.schema(name) if field.name not in existing_columns
    ]:
        store.spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({_to_ddl(new_fields)})")
    if store.is_log(name):
        _add_partitions(store.spark, target, _get_qualified_paths(store, name))
    else:
        store.spark.sql(
            f"ALTER TABLE {target} SET LOCATION {sql_string_literal(_get_qualified_paths(store, name)[0])}"
        )


def _add_partitions(spark: SparkSession, target: str, folders: list[str]) -> None:
    partition_paths = {folder.rsplit("/", 1)[1]: folder for folder in folders}
    existing_partitions = {
        row[0].split("=")[1] for row in spark.sql(f"SHOW PARTITIONS {target}").collect()
    }
    partition_clauses = [
        f"PARTITION ({_PARTITION_COLUMN} = '{partition}') LOCATION {sql_string_literal(partition_paths[partition])}"
        for partition in partition_paths.keys() - existing_partitions
    ]
    if partition_clauses:
        spark.sql(f"ALTER TABLE {target} ADD {' '.join(partition_clauses)}")
