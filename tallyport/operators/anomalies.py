"""Detect anomalies in landed records that affect last-write-wins deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, rank, struct

from tallyport.functions.records import payload_digest
from tallyport.operators.changes import latest_records
from tallyport.operators.history import group_shipment_timelines, get_versions
from tallyport.operators.ranking import top_n_per_group
from tallyport.operators.skew import prefilter_by_keys, semi_join_keys, salted_join
from tallyport.operators.validation import get_valid_records
from tallyport.sources.scratch import materialize


def find_unchanged_versions(records: DataFrame) -> DataFrame:
    """Return versions whose payload is identical to that of the previous version.

    Payloads are hashed as they are read to avoid shuffling wide rows.
    """
    timelines = group_shipment_timelines(records)
    digests = timelines.settled(
        get_versions(records, payload_digest(records).alias("digest"))
    )
    version = struct("digest", "record_id", "modified_at")
    return (
        timelines.annotate(digests, previous={"before": version})
        .filter("digest = before.digest")
        .selectExpr(
            "shipment_id",
            "modified_at",
            "record_id",
            "before.record_id as previous_record_id",
            "before.modified_at as previous_modified_at",
        )
    )


def find_timestamp_conflicts(records: DataFrame) -> DataFrame:
    """Return the (shipment, timestamp) keys that have more than one distinct payload.

    Only keys with multiple records can conflict. These candidates are found from three narrow
    columns, and if there are few of them, only their payloads need to be hashed.
    """
    key_columns = ["shipment_id", "modified_at"]
    valid_records = get_valid_records(records)
    duplicate_keys = materialize(
        valid_records.groupBy(*key_columns)
        .agg(expr("min(record_id) < max(record_id) as is_contested"))
        .filter("is_contested")
        .select(*key_columns)
    )
    return (
        prefilter_by_keys(valid_records, duplicate_keys)
        .withColumn("digest", payload_digest(records))
        .groupBy(*key_columns)
        .agg(
            count_distinct("digest").alias("payloads"),
            count_distinct("record_id").alias("records"),
            count_distinct("batch_id").alias("batches"),
            F.max("record_id").alias("highest_record_id"),
        )
        .filter("payloads > 1")
    )


def find_late_records(records: DataFrame) -> DataFrame:
    """Return late-arriving records: those older than their shipment's record in an earlier batch.

    The window runs over one row per shipment and batch. Only the few groups that contain a late
    record are joined back to the records.
    """
    valid_records = get_valid_records(records, "record_id", "batch_id")
    window = Window.partitionBy("shipment_id").orderBy("batch_id")
    prior_max_timestamp = F.max("newest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    late_groups = (
        valid_records.groupBy("shipment_id", "batch_id")
        .agg(F.min("modified_at").alias("oldest"), F.max("modified_at").alias("newest"))
        .withColumn("newest_before", prior_max_timestamp)
        .filter("oldest < newest_before")
    )
    candidates = salted_join(
        valid_records,
        late_groups,
        ["shipment_id", "batch_id"],
        spread_by=["record_id"],
        sample_from=records,
    )
    return (
        candidates.filter("modified_at < newest_before")
        .selectExpr(
            "record_id",
            "shipment_id",
            "batch_id",
            "modified_at",
            "newest_before",
            "unix_seconds(newest_before) - unix_seconds(modified_at) as seconds_behind",
        )
        .distinct()
    )


def find_future_dated_shipments(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Return shipments whose latest record has a timestamp later than its landing time.

    Such a timestamp is wrong, but it blocks every legitimate update until that time has passed.
    ``blocked_batches`` counts the later batches that it blocked. The windows run over one row
    per shipment and batch. Batches missing from ``folders`` cannot be checked.
    """
    latest_per_batch = latest_records(
        get_valid_records(records, "record_id", "batch_id"), ["shipment_id", "batch_id"]
    )
    landing_times = folders.select("batch_id", "landed_at")
    joined = salted_join(
        latest_per_batch,
        landing_times,
        ["batch_id"],
        "left",
        spread_by=["shipment_id"],
        sample_from=records,
    )
    shipment_window = Window.partitionBy("shipment_id")
    version = struct("modified_at", "record_id")
    return (
        joined.withColumns(
            {
                "is_winner": version == F.max(version).over(shipment_window),
                "blocked_batches": rank().over(
                    shipment_window.orderBy(desc("landed_at"))
                )
                - 1,
            }
        )
        .filter("is_winner and modified_at > landed_at")
        .select(
            "shipment_id",
            "record_id",
            "batch_id",
            "modified_at",
            "landed_at",
            "blocked_batches",
        )
    )


def top_shipments_by_row_count(records: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` shipments by row count, with their ``share`` of all rows.

    Distinct records and batches are counted for those shipments only.
    """
    sort_order = [desc("row_count"), "shipment_id"]
    top_shipments = (
        records.filter("shipment_id is not null")
        .groupBy("shipment_id")
        .agg(count("*").alias("row_count"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    # Duplicates of a record are always in the same batch, so distinct counts can be summed.
    shipment_stats = (
        semi_join_keys(records, top_shipments.select("shipment_id"))
        .groupBy("shipment_id", "batch_id")
        .agg(
            count("*").alias("row_count"), count_distinct("record_id").alias("records")
        )
        .groupBy("shipment_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("records").alias("records"),
            count("*").alias("batches"),
        )
    )
    share = col("row_count") / records.agg(count("*")).scalar()
    return top_n_per_group(shipment_stats, [], sort_order, limit).select(
        "position",
        "shipment_id",
        "row_count",
        "records",
        "batches",
        share.alias("share"),
    )
