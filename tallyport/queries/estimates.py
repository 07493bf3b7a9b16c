"""Approximate aggregations and model predictions.

The reference SQL computes the exact values that the tests use to measure error.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyport.operators import sketches
from tallyport.plans import models, summaries
from tallyport.queries.inputs import read_pending_records
from tallyport.queries.sql_parts import (
    STREAM_WORDS_CTE,
    SUCCESSFUL_BATCHES_SUBQUERY,
    VALID,
    utc_date_sql,
)
from tallyport.sources.scratch import make_scratch_path
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tallyport.streaming import word_tables
from tallyport.streaming.replay import replay_lines

TRAINING_ENDS_AT = datetime(2024, 12, 22, tzinfo=UTC)


def approx_vocabulary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth from one compact stored sketch per day.

    Returns each day's exact word count and its approximate daily and cumulative distinct word
    counts. The standard error is under 1%.
    """
    location = make_scratch_path(spark, "word-sketches")
    summaries.update_word_sketches(read_table(spark, data_dir, "line_stream"), location)
    return summaries.estimate_daily_vocabulary(spark, location)


EXACT_VOCABULARY_SQL = f"""
with {STREAM_WORDS_CTE},
dated as (select {utc_date_sql("event_time")} as day, word from stream_words where event_time is not null)
select day, count(*) as words, count(distinct word) as distinct_words,
    (select count(distinct word) from dated e where e.day <= d.day) as distinct_so_far
from dated d group by day
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a stream's most frequent words using 1000 counters, regardless of vocabulary size.

    Returns every word with a frequency of at least 0.2% and none below 0.1%. Each ``estimate``
    undercounts by at most 0.1% of ``total_words``, which is exact.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    replay_lines(lines, word_tables.track_frequent_words, location)
    return word_tables.get_frequent_words(TableStore(spark, location))


def approx_active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shipments modified per carrier, daily and over a trailing 7-day window.

    Row counts are exact. The daily and 7-day distinct shipment counts are approximate, with a
    standard error under 1%.
    """
    return sketches.active_shipments(read_table(spark, data_dir, "shipment_landing"))


EXACT_ACTIVE_SHIPMENTS_SQL = f"""
with {VALID}, dated as (select carrier, {utc_date_sql("modified_at")} as day, shipment_id from valid)
select carrier, day, count(*) as row_count, count(distinct shipment_id) as shipments,
    (select count(distinct shipment_id) from dated e
     where e.carrier is not distinct from d.carrier and e.day between d.day - 6 and d.day)
        as shipments_7d
from dated d group by carrier, day
"""


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data freshness per batch as the lag in seconds from modification to landing.

    The median, p95 and p99 are observed lag values with a rank error of at most 0.1%. The maximum
    is exact.
    """
    records = read_table(spark, data_dir, "shipment_landing")
    return sketches.landing_lag(records, read_table(spark, data_dir, "landing_folders"))


SORTED_LAGS_SQL = f"""
with {VALID}
select batch_id,
    list_sort(list(floor(epoch(landed_at))::bigint - epoch(modified_at)::bigint)) as lags
from valid join landing_folders using (batch_id) group by batch_id
"""


def approx_known_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending shipments that may already be stored, without rescanning the snapshot.

    Writes a Bloom filter of the snapshot's IDs and probes it for each pending shipment.
    ``maybe_stored`` has no false negatives and a false positive rate of about 1 in 800.
    """
    location = make_scratch_path(spark, "key-filter")
    summaries.write_bloom_filter(
        read_table(spark, data_dir, "shipment_snapshot"), location
    )
    pending_shipments = (
        read_pending_records(spark, data_dir)
        .filter("shipment_id is not null")
        .groupBy("shipment_id")
        .agg(count("*").alias("row_count"))
    )
    return summaries.mark_possibly_stored(pending_shipments, location)


EXACT_KNOWN_SHIPMENTS_SQL = f"""
select shipment_id, count(*) as row_count,
    shipment_id in (select shipment_id from shipment_snapshot) as is_stored
from shipment_landing where shipment_id is not null and batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}
group by shipment_id
"""


def _split_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = read_table(spark, data_dir, "shipment_snapshot")
    is_training = col("created_at") < TRAINING_ENDS_AT
    return snapshot.filter(is_training), snapshot.filter(~is_training)


def transit_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shipment's transit time in hours from its booking details.

    Trains and saves a model on shipments created before ``TRAINING_ENDS_AT``, then scores all
    later shipments. Includes ``actual_hours`` where known. Predictions are null if the training
    set has no deliveries.
    """
    train_df, test_df = _split_train_test(spark, data_dir)
    model_path = make_scratch_path(spark, "transit-model")
    if models.train_transit_time(train_df, model_path):
        predictions = models.predict_transit_time(test_df, model_path)
    else:
        predictions = test_df.withColumn("predicted_hours", lit(None).cast("double"))
    actual_hours = models.actual_hours().alias("actual_hours")
    return predictions.select("shipment_id", "predicted_hours", actual_hours)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shipment's probability of late delivery, to allow early intervention.

    Trains and saves a model on shipments created before ``TRAINING_ENDS_AT``, then scores all
    later shipments. Includes ``was_late`` where known. ``risk`` defaults to 0.5 if there is no
    usable training data.
    """
    train_df, test_df = _split_train_test(spark, data_dir)
    model_path = make_scratch_path(spark, "risk-model")
    if models.train_late_risk(train_df, model_path):
        predictions = models.score_late_risk(test_df, model_path)
    else:
        predictions = test_df.withColumn("risk", lit(0.5))
    return predictions.select(
        "shipment_id", "risk", models.was_late().alias("was_late")
    )


DELIVERY_OUTCOMES_SQL = f"""
select shipment_id, created_at < timestamptz '{TRAINING_ENDS_AT}' as is_training,
    if(delivered_at > created_at, (epoch_us(delivered_at) - epoch_us(created_at)) / 3600e6, null)
        as actual_hours,
    delivered_at > promised_at as was_late
from shipment_snapshot where created_at is not null
"""
