"""Daily ingestion health metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tallyport.functions.time import utc_date
from tallyport.operators.batches import filter_success_entries
from tallyport.operators.skew import salted_join
from tallyport.operators.validation import get_valid_records
from tallyport.schema import FAILED


def _explode_days_until(end: Column | str, last_day: Column) -> Column:
    """Emit a row per day from ``landed_on`` through ``last_day``, stopping before ``end`` if set."""
    inclusive_end = least(date_sub(end, 1), last_day)
    return explode(
        when(col("landed_on") <= inclusive_end, sequence("landed_on", inclusive_end))
    )


def _stale_shipments(
    records: DataFrame, batches: DataFrame, last_day: Column
) -> DataFrame:
    """Count, per day, the shipments whose latest landed version is not in a processed batch.

    A shipment is stale from when a version lands until one at least as recent is processed. Each
    window partition holds one row per batch, however many records the shipment has.
    """
    valid = get_valid_records(records, "batch_id")
    latest_per_batch = valid.groupBy("shipment_id", "batch_id").agg(
        F.max("modified_at").alias("modified_at")
    )
    with_batch_dates = salted_join(
        latest_per_batch, batches, ["batch_id"], "inner", ["shipment_id"], records
    )
    latest_first_window = Window.partitionBy("shipment_id").orderBy(desc("modified_at"))
    return (
        with_batch_dates.withColumn(
            "settled_on", F.min("done_on").over(latest_first_window)
        )
        .select("shipment_id", _explode_days_until("settled_on", last_day).alias("day"))
        .groupBy("day")
        .agg(count_distinct("shipment_id").alias("stale_shipments"))
    )


def daily_health(
    folders: DataFrame, batch_log: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ingestion metrics for each UTC day from the first landing to the last.

    Reports failed attempts, the end-of-day backlog of unprocessed batches (batch count, row count
    and oldest landing time), and the shipments left stale by that backlog. Only the batches in
    ``folders`` are included.
    """
    landed_batches = folders.select(
        "batch_id", "landed_at", utc_date("landed_at").alias("landed_on")
    )
    date_range = landed_batches.agg(
        F.min("landed_on").alias("first"), F.max("landed_on").alias("last")
    )
    last_day = lit(date_range.first().last).cast("date")
    log_day = utc_date("processed_timestamp")
    processed = (
        filter_success_entries(batch_log)
        .groupBy("batch_id")
        .agg(F.min(log_day).alias("done_on"))
    )
    batches = landed_batches.join(processed, "batch_id", "left")
    failures = (
        batch_log.filter(col("status") == FAILED)
        .join(landed_batches, "batch_id", "left_semi")
        .groupBy(log_day.alias("day"))
        .agg(count_distinct("batch_id", "processed_timestamp").alias("failed_attempts"))
    )
    backlog = (
        batches.join(records.groupBy("batch_id").count(), "batch_id", "left")
        .withColumn("day", _explode_days_until("done_on", last_day))
        .groupBy("day")
        .agg(
            count("*").alias("batches_waiting"),
            F.sum("count").alias("rows_waiting"),
            F.min("landed_at").alias("oldest_waiting_at"),
        )
    )
    report = date_range.select(explode(sequence("first", "last")).alias("day"))
    for metrics in (failures, backlog, _stale_shipments(records, batches, last_day)):
        report = report.join(metrics, "day", "left")
    return report.fillna(0)
