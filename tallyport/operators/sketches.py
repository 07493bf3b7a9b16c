"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from tallyport.functions.time import utc_date
from tallyport.operators.validation import get_valid_records
from tallyport.operators.words import tokenize

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def daily_word_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact count of ``words`` and their HLL ``sketch`` per UTC day of ``event_time``."""
    dated_lines = lines.filter("event_time is not null").select(
        utc_date("event_time").alias("day"), "line"
    )
    return (
        tokenize(dated_lines)
        .groupBy("day")
        .agg(
            count("*").alias("words"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Combine rows of ``daily_word_sketches`` that belong to the same day."""
    return sketches.groupBy("day").agg(
        F.sum("words").alias("words"), hll_union_agg("sketch").alias("sketch")
    )


def vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from one sketch per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day"))
    return sketches.select(
        "day",
        "words",
        hll_sketch_estimate("sketch").alias("distinct_words"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def active_shipments(records: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct modified shipments per carrier, for each UTC day and its trailing ``days``.

    The rolling estimate is a union of daily sketches, so the records are read once.
    """
    rolling_window = (
        Window.partitionBy("carrier")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        get_valid_records(records, "carrier")
        .groupBy("carrier", utc_date("modified_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("shipment_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumns(
            {
                "shipments": hll_sketch_estimate("sketch"),
                f"shipments_{days}d": hll_sketch_estimate(
                    hll_union_agg("sketch").over(rolling_window)
                ),
            }
        )
        .drop("sketch")
    )


def landing_lag(records: DataFrame, folders: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the landing lag for each batch.

    Lag is the number of seconds from modification to landing. All rows in a batch share a landing
    time, so quantiles are computed on the negated modified times and the landing time is added
    afterwards. That leaves only one row per batch to join.
    """
    return (
        get_valid_records(
            records, "batch_id", expr("-unix_seconds(modified_at) as age")
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("n"),
            percentile_approx("age", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "ages"
            ),
            F.max("age").alias("max_age"),
        )
        .join(
            folders.selectExpr("batch_id", "unix_seconds(landed_at) as landed"),
            "batch_id",
        )
        .selectExpr(
            "batch_id",
            "n",
            "landed + ages[0] as p50",
            "landed + ages[1] as p95",
            "landed + ages[2] as p99",
            "landed + max_age as max_lag",
        )
    )
