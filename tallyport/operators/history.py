"""Shipment history, reconstructed from all landed records.

A *version* is the valid record with the highest ``record_id`` for a shipment and timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
)

from tallyport.functions.columns import with_pushdown_barrier
from tallyport.functions.records import normalize_status
from tallyport.functions.time import (
    SECONDS_PER_HOUR,
    parse_timestamp,
    period_number,
    utc_date,
)
from tallyport.operators.changes import latest_records
from tallyport.operators.ranking import median_of_histogram
from tallyport.operators.skew import (
    OrderedGroups,
    hot_key_condition,
    flag_matching_keys,
)
from tallyport.operators.validation import get_valid_records
from tallyport.schema import LAST_MODIFIED
from tallyport.sources.scratch import materialize


def get_versions(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate valid records to one row per version.

    If ``columns`` is given, select only those plus the id, ``modified_at`` and ``record_id``.
    """
    valid = (
        get_valid_records(records, "record_id", *columns)
        if columns
        else get_valid_records(records)
    )
    return latest_records(valid, ["shipment_id", "modified_at"])


def group_shipment_timelines(
    df: DataFrame, time_col: str = "modified_at", *tiebreakers: Column | str
) -> OrderedGroups:
    """Build a time-ordered window per shipment, splitting hot keys into hourly buckets.

    Export timestamps have second precision, so a bucket holds at most 3600 versions of a shipment.
    """
    return OrderedGroups(
        keys=["shipment_id"],
        order=[time_col, *tiebreakers],
        piece=period_number(time_col, SECONDS_PER_HOUR),
        crowded=hot_key_condition(df, "shipment_id"),
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version with its payload, number and validity period.

    Validity periods are computed from ids and timestamps only, then joined to the full rows on
    the deduplication key, so the payload is shuffled only once.
    """
    version_keys = ["shipment_id", "modified_at"]
    shipment_window = group_shipment_timelines(records)
    validity_periods = shipment_window.annotate(
        shipment_window.settled(
            get_valid_records(records).select(*version_keys).distinct()
        ),
        totals={"version_no": lit(1)},
        following={"valid_to": col("modified_at")},
    )
    return (
        get_versions(records)
        .drop(LAST_MODIFIED)
        .join(validity_periods, version_keys)
        .withColumnRenamed("modified_at", "valid_from")
        .withColumn("is_current", isnull("valid_to"))
    )


def state_as_of(records: DataFrame, folders: DataFrame, as_of: datetime) -> DataFrame:
    """Return each shipment's state at ``as_of``, including late-arriving records.

    The ``known_*`` columns use only the batches that had landed by then.
    """
    landed_batches = folders.filter(col("landed_at") <= as_of).select("batch_id")
    state_sql = "struct(modified_at, record_id, status)"
    order_sql = "struct(modified_at, record_id)"
    return (
        get_valid_records(
            flag_matching_keys(records, landed_batches, "known"),
            "record_id",
            "status",
            "known",
        )
        .filter(col("modified_at") <= as_of)
        .groupBy("shipment_id")
        .agg(
            expr(f"max_by({state_sql}, {order_sql}) as actual"),
            expr(f"max_by({state_sql}, if(known, {order_sql}, null)) as seen"),
        )
        .selectExpr(
            "shipment_id",
            "actual.*",
            "seen.record_id as known_record_id",
            "seen.status as known_status",
        )
    )


def status_transitions(records: DataFrame) -> DataFrame:
    """Return the count and the median and maximum duration in seconds of each status transition.

    Consecutive versions with the same normalized status form a run, and a transition lasts from
    the start of one run to the start of the next. Versions with a null status are ignored.
    """
    shipment_window = group_shipment_timelines(records)
    statuses = shipment_window.settled(
        get_versions(records, "status")
        .filter("status is not null")
        .select(
            "shipment_id", "modified_at", normalize_status("status").alias("status")
        )
    )
    with_previous = shipment_window.annotate(
        statuses, previous={"status_before": col("status")}
    )
    status_changes = shipment_window.settled(
        with_previous.filter("status_before is distinct from status")
    )
    durations = (
        shipment_window.annotate(
            status_changes, previous={"began_before": col("modified_at")}
        )
        .filter("began_before is not null")
        .groupBy(
            expr("status_before as from_status"),
            expr("status as to_status"),
            expr("unix_seconds(modified_at) - unix_seconds(began_before) as value"),
        )
        .agg(count("*").alias("n"))
    )
    medians = median_of_histogram(materialize(durations), ["from_status", "to_status"])
    return medians.toDF(
        "from_status", "to_status", "transitions", "median_seconds", "max_seconds"
    )


def daily_status_counts(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Count shipments by carrier and status at the end of each UTC day in the landing date range.

    To avoid exploding each shipment into days, each state emits +1 on its start date and -1 on
    its end date. Only the running totals of these deltas are forward-filled.
    """
    date_range = folders.agg(
        F.min(utc_date("landed_at")), F.max(utc_date("landed_at"))
    ).first()
    first_day, last_day = (lit(day).cast("date") for day in date_range)
    in_range = (
        get_valid_records(records, "record_id", "carrier", "status")
        .withColumn("day", greatest(utc_date("modified_at"), first_day))
        .filter(col("day") <= last_day)
    )
    shipment_window = Window.partitionBy("shipment_id").orderBy("day")
    deltas = (
        latest_records(in_range, ["shipment_id", "day"])
        .withColumn("ends", lead("day").over(shipment_window))
        .selectExpr("carrier", "status", "stack(2, day, 1, ends, -1) as (day, step)")
        .filter("day is not null")
        .groupBy("carrier", "status", "day")
        .agg(F.sum("step").alias("step"))
    )
    status_window = Window.partitionBy("carrier", "status").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "shipments": F.sum("step").over(status_window),
            "through": coalesce(date_sub(lead("day").over(status_window), 1), last_day),
        }
    )
    return running_totals.filter("shipments > 0").selectExpr(
        "explode(sequence(day, through)) as day", "carrier", "status", "shipments"
    )


def merge_scans(records: DataFrame) -> DataFrame:
    """Deduplicate each shipment's scans and number them in time order.

    Each scan gets its first batch id and the number of records that contain it. The record's own
    modified time is ignored. Scans with a null or malformed timestamp are dropped.
    """
    exploded_scans = records.filter("shipment_id is not null").selectExpr(
        "shipment_id", "record_id", "batch_id", "inline(scans)"
    )
    nulls_last = (isnull("code"), "code", isnull("depot"), "depot")
    scan_keys = records.select("shipment_id", explode("scans.code"))
    shipment_window = group_shipment_timelines(scan_keys, "scanned_at", *nulls_last)
    scans = shipment_window.settled(
        exploded_scans.withColumn(
            "scanned_at", with_pushdown_barrier(parse_timestamp("scan_time"))
        )
        .filter("scanned_at is not null")
        .drop("scan_time")
        .distinct()
        .groupBy("shipment_id", "scanned_at", "code", "depot")
        .agg(F.min("batch_id").alias("first_batch_id"), count("*").alias("records"))
    )
    return shipment_window.annotate(scans, totals={"scan_no": lit(1)}).selectExpr(
        "shipment_id",
        "int(scan_no)",
        "scanned_at",
        "code",
        "depot",
        "first_batch_id",
        "records",
    )
