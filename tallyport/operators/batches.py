"""Track processed, pending and overdue batches.

The batch log is append-only. A batch is processed once it has a SUCCESS row, regardless of later
entries; all other batches are pending. The log has a few rows per export, whatever its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    last,
    sort_array,
    when,
)

from tallyport.operators.skew import semi_join_keys, anti_join_keys
from tallyport.schema import FAILED, SUCCESS


def filter_success_entries(batch_log: DataFrame) -> DataFrame:
    """Return the SUCCESS rows of the batch log. A batch may have more than one."""
    return batch_log.filter(f"status = '{SUCCESS}'")


def filter_pending(df: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` has no SUCCESS entry in the batch log."""
    return anti_join_keys(df, filter_success_entries(batch_log).select("batch_id"))


def filter_processed(df: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` has a SUCCESS entry in the batch log."""
    return semi_join_keys(df, filter_success_entries(batch_log).select("batch_id"))


def _count_rows_by_batch(records: DataFrame) -> DataFrame:
    return records.groupBy("batch_id").agg(count("*").alias("row_count"))


def get_backlog(
    folders: DataFrame, batch_log: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the pending batches in ``folders`` with their failed attempts and row counts."""
    failures = (
        batch_log.filter(f"status = '{FAILED}'")
        .groupBy("batch_id")
        .agg(
            count_distinct("processed_timestamp").alias("failed_attempts"),
            F.max("processed_timestamp").alias("last_failed_at"),
        )
    )
    return (
        filter_pending(folders.select("batch_id", "landed_at"), batch_log)
        .join(failures, "batch_id", "left")
        .join(_count_rows_by_batch(records), "batch_id", "left")
        .fillna(0, ["failed_attempts", "row_count"])
    )


def _expected_batches(folders: DataFrame) -> DataFrame:
    """Generate every 00:00 and 12:00 batch ID from the first scheduled folder to the last."""
    scheduled = folders.filter(col("batch_id").rlike(r"\A(?!0000)\d{8}(00|12)00\z"))
    date_sql = (
        r"try_cast(regexp_replace(batch_id, '(....)(..)(..).*', '$1-$2-$3') as date)"
    )
    batch_id_sql = (
        "format_string('%04d%02d%02d%02d00', year(day), month(day), day(day), hour)"
    )
    return (
        scheduled.selectExpr(
            f"unix_date({date_sql}) * 2 + int(batch_id like '%1200') as half_day"
        )
        .agg(expr("sequence(min(half_day), max(half_day)) as half_days"))
        .selectExpr("explode(half_days) as half_day")
        .selectExpr(
            "date_from_unix_date(half_day >> 1) as day", "(half_day & 1) * 12 as hour"
        )
        .selectExpr(f"{batch_id_sql} as batch_id")
    )


def volume_alerts(
    folders: DataFrame,
    records: DataFrame,
    lookback: int = 14,
    low: float = 0.5,
    high: float = 1.5,
) -> DataFrame:
    """Classify the volume of each expected batch as MISSING, EMPTY, HIGH, LOW or OK.

    The ``usual_rows`` baseline is the lower median row count of the previous ``lookback``
    non-empty batches, so an outage does not lower it. The windows run after aggregation, over
    just two rows per day.
    """
    batch_volumes = (
        _expected_batches(folders)
        .join(folders.selectExpr("batch_id", "true as landed"), "batch_id", "left")
        .join(_count_rows_by_batch(records), "batch_id", "left")
        .fillna(0, ["row_count"])
    )
    # Compute a rolling median over non-empty batches; each batch uses the last preceding median.
    has_rows = col("row_count") > 0
    rolling_window = (
        Window.partitionBy(has_rows).orderBy("batch_id").rowsBetween(1 - lookback, 0)
    )
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    median = when(has_rows, expr("sizes[(size(sizes) - 1) div 2]"))
    return (
        batch_volumes.withColumn(
            "sizes", sort_array(collect_list("row_count").over(rolling_window))
        )
        .withColumn("usual_rows", last(median, ignorenulls=True).over(preceding_window))
        .selectExpr(
            "batch_id",
            "row_count",
            "usual_rows",
            f"""case when landed is null then 'MISSING'
                     when row_count = 0 then 'EMPTY'
                     when row_count > {high} * usual_rows then 'HIGH'
                     when row_count < {low} * usual_rows then 'LOW'
                     else 'OK' end as alert""",
        )
    )
