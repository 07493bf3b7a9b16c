"""Persisted sketches, Bloom filters and health metrics, queryable without the source data."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import bloom, sketches
from tallyport.sources.store import TableStore

# Table names in the store.
WORD_SKETCHES_TABLE = "daily_word_sketches"
BLOOM_FILTER_TABLE = "shipment_id_filter"
DAILY_HEALTH_TABLE = "ingestion_daily_health"

_BLOOM_FILTER_BLOCKS = "shipment_id_filter_blocks"


def update_word_sketches(lines_df: DataFrame, location: str) -> None:
    """Merge new lines into the stored daily sketches. Late data updates its original day."""
    store = TableStore(lines_df.sparkSession, location)
    daily_df = sketches.daily_word_sketches(lines_df)
    if WORD_SKETCHES_TABLE in store:
        daily_df = sketches.merge_daily_sketches(
            daily_df.unionByName(store.read(WORD_SKETCHES_TABLE))
        )
    store.replace(WORD_SKETCHES_TABLE, daily_df)
    store.commit()


def estimate_daily_vocabulary(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the daily and cumulative vocabulary size using only the stored sketches."""
    return sketches.vocabulary_growth(
        TableStore(spark, location).read(WORD_SKETCHES_TABLE)
    )


def write_bloom_filter(snapshot_df: DataFrame, location: str) -> None:
    """Write a Bloom filter of the snapshot's shipment ids, using about 20 bits per id."""
    store = TableStore(snapshot_df.sparkSession, location)
    num_blocks = store.marks[_BLOOM_FILTER_BLOCKS] = bloom.blocks_for(
        snapshot_df.count()
    )
    store.replace(
        BLOOM_FILTER_TABLE,
        bloom.build_bloom_filter(snapshot_df, "shipment_id", num_blocks),
    )
    store.commit()


def mark_possibly_stored(shipments_df: DataFrame, location: str) -> DataFrame:
    """Add ``maybe_stored`` from the Bloom filter. False means the shipment is definitely new."""
    store = TableStore(shipments_df.sparkSession, location)
    filter_df = store.read(BLOOM_FILTER_TABLE)
    num_blocks = store.marks[_BLOOM_FILTER_BLOCKS]
    return bloom.might_contain(
        shipments_df, "shipment_id", filter_df, num_blocks, "maybe_stored"
    )


def upsert_daily_health(health_df: DataFrame, location: str) -> DataFrame:
    """Upsert health metrics by day, so reruns are idempotent, and return the monitoring table."""
    store = TableStore(health_df.sparkSession, location)
    store.upsert(DAILY_HEALTH_TABLE, health_df, key=["day"])
    store.commit()
    return store.read(DAILY_HEALTH_TABLE)
