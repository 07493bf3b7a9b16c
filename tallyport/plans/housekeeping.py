"""Landing area maintenance: validating paths and archiving processed batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    substring,
)

from tallyport.operators.batches import filter_processed
from tallyport.operators.profile import log_schema, profile_schema
from tallyport.operators.ranking import drop_exact_duplicates
from tallyport.operators.skew import drop_existing_keys, anti_join_keys
from tallyport.session import concurrently
from tallyport.sources import files
from tallyport.sources.landing import LandingArea, LandingError, time_as_text
from tallyport.sources.memory import from_strings, create_empty_df
from tallyport.sources.tables import rebalance_for_partitioned_write, union_by_name

_ARCHIVE_KEY_SCHEMA = "batch_id string, record_id bigint, archive_day string"
_DATE_PREFIX_LENGTH = len("yyyyMMdd")


def _list_batches(landing: LandingArea) -> DataFrame:
    return from_strings(landing.spark, landing.batch_ids(), "batch_id")


def inspect_landing(spark: SparkSession, base_path: str) -> DataFrame:
    """Read everything under a path as one dataset, log its schema and list its columns.

    Raises ``LandingError`` if the path is missing or contains no Parquet files.
    """
    records = LandingArea(spark, base_path).read()
    log_schema(records)
    return profile_schema(records)


def check_paths(landing: LandingArea, expected: DataFrame) -> DataFrame:
    """Report the file system state of each ``batch_id`` that is ``expected`` or has a folder.

    ``state`` is MISSING without a folder, EMPTY without a Parquet file and OK otherwise. Marker
    files do not count as data. Spark lists the files and counts the rows from metadata only. To
    validate a single path or pattern and raise on failure, use ``landing.require_parquet``.
    """
    return (
        expected.select("batch_id")
        .distinct()
        .join(
            _list_batches(landing).withColumn("has_folder", lit(True)),
            "batch_id",
            "full",
        )
        .join(landing.sizes(), "batch_id", "left")
        .fillna(0, ["row_count", "file_count"])
        .selectExpr(
            "batch_id",
            """case when file_count > 0 then 'OK'
                    when has_folder then 'EMPTY'
                    else 'MISSING' end as state""",
            "row_count",
            "file_count",
        )
    )


def _ensure_record_id(records: DataFrame) -> DataFrame:
    if "record_id" in records.columns:
        return records
    return records.withColumn("record_id", lit(None).cast("bigint"))


def _read_archive_keys(spark: SparkSession, archive_path: str) -> DataFrame:
    if not files.exists(spark, archive_path):
        return create_empty_df(spark, _ARCHIVE_KEY_SCHEMA)
    return spark.read.schema(_ARCHIVE_KEY_SCHEMA).parquet(archive_path)


def _count_records_by_batch(records: DataFrame) -> dict[str, int]:
    """Count each batch's distinct record ids plus its rows with a null id."""
    count = count_distinct("record_id") + count_if(isnull("record_id"))
    return dict(records.groupBy("batch_id").agg(count).collect())


def _get_unarchived_records(records: DataFrame, archive_keys: DataFrame) -> DataFrame:
    """Return the records not yet archived, deduplicated by batch and record id.

    Rows with a null id cannot be deduplicated, so all are returned unless the archive already
    has null-id rows for their batch.
    """
    key = struct("batch_id", "record_id").alias("_record")
    deduplicated = drop_exact_duplicates(
        records.dropna(subset="record_id").select("*", key), "_record"
    )
    unarchived = drop_existing_keys(
        deduplicated, archive_keys.dropna(subset="record_id").select(key), "_record"
    )
    null_id_batches = (
        archive_keys.filter("record_id is null").select("batch_id").distinct()
    )
    null_id_records = anti_join_keys(
        records.filter("record_id is null"), null_id_batches
    )
    return unarchived.drop("_record").unionByName(null_id_records)


def archive_processed(
    landing: LandingArea, archive_path: str, batch_log: DataFrame
) -> list[str]:
    """Copy processed batches to an archive partitioned by day, and mark their folders as retired.

    The archive keeps all columns and includes invalid records. Each batch is deduplicated by
    ``record_id``, and all rows with a null id are kept. Already archived records are skipped, and
    folders are retired only after their record counts are verified against the archive, so an
    interrupted run is safe to retry. Returns the ids of the retired batches.
    """
    spark = landing.spark
    processed_batches = sorted(
        row.batch_id
        for row in filter_processed(_list_batches(landing), batch_log).collect()
    )
    if nonempty_batches := landing.with_data(processed_batches):
        days = sorted({batch[:_DATE_PREFIX_LENGTH] for batch in nonempty_batches})
        partition_filter = coalesce("archive_day", lit("")).isin(days)
        records = _ensure_record_id(landing.read(nonempty_batches, time_as_text))
        unarchived = _get_unarchived_records(
            records, _read_archive_keys(spark, archive_path).filter(partition_filter)
        )
        unarchived = unarchived.withColumn(
            "archive_day", substring("batch_id", 1, _DATE_PREFIX_LENGTH)
        )
        if len(days) > 1:
            unarchived = rebalance_for_partitioned_write(unarchived, "archive_day")
        write_archive = partial(
            unarchived.write.parquet, archive_path, "append", partitionBy="archive_day"
        )
        _, landing_counts = concurrently(
            spark, write_archive, partial(_count_records_by_batch, records)
        )
        archive_counts = _count_records_by_batch(
            _read_archive_keys(spark, archive_path).filter(partition_filter)
        )
        if incomplete := sorted(
            batch
            for batch, count in landing_counts.items()
            if archive_counts.get(batch, 0) < count
        ):
            raise LandingError(
                f"the archive lacks records of {', '.join(incomplete)}; none is retired"
            )
    landing.retire(processed_batches)
    return processed_batches


def read_all_records(
    spark: SparkSession, landing_path: str, archive_path: str | None
) -> DataFrame:
    """Read all retained records, with timestamps as strings, for jobs that need the full history.

    Retired batches are read from ``archive_path`` if given. Otherwise they are read from their
    landing folders, so the result is complete only if none of those folders has been deleted.
    """
    landing = LandingArea(spark, landing_path, include_retired=archive_path is None)
    if archive_path is None:
        return landing.read(prepare=time_as_text)
    sources = [spark.read.parquet(archive_path, mergeSchema=True).drop("archive_day")]
    if nonempty_batches := landing.with_data(landing.batch_ids()):
        sources.append(landing.read(nonempty_batches, time_as_text))
    return union_by_name(sources)


def build_batch_inventory(landing: LandingArea, archive_path: str) -> DataFrame:
    """Return each batch's location (LANDING or ARCHIVE), row count and distinct record count."""
    record_keys = _read_archive_keys(landing.spark, archive_path).fillna(
        "", ["archive_day"]
    )
    if nonempty_batches := landing.with_data(landing.batch_ids()):
        landing_keys = landing.read(
            nonempty_batches,
            lambda df: _ensure_record_id(df).select("batch_id", "record_id"),
        )
        record_keys = record_keys.unionByName(landing_keys, allowMissingColumns=True)
    location = expr("if(archive_day is null, 'LANDING', 'ARCHIVE') as location")
    return record_keys.groupBy("batch_id", location, "archive_day").agg(
        F.count("*").alias("row_count"), count_distinct("record_id").alias("records")
    )
