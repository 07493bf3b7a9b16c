"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyport.functions.columns import with_pushdown_barrier
from tallyport.operators.skew import hot_key_condition, salted_join
from tallyport.session import session_settings
from tallyport.sources.scratch import materialize, temporary_folder

# Maximum size of a lookup table, measured as JSON, for a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20

# Limit the batch size because the JVM and Python each hold several off-heap copies of a batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for the rest of the session, unless a size is already configured."""
    for name, value in _SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, with_pushdown_barrier(struct_col))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 16-byte digest of the ``text`` column, treating null as an empty string."""
    return unhex(sha2(text_or_empty(), 256)).substr(1, 16)


def hash_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Deterministically sample up to ``limit`` rows by taking the lowest hashes of ``keys``.

    Rows with high hashes are filtered out before the shuffle, so few reach the final sort.
    """
    hash_fraction = pmod(xxhash64(*keys), lit(1 << 62)) / (1 << 62)
    candidates = df.filter(hash_fraction * df.count() <= 2 * limit + 50)
    return candidates.orderBy(hash_fraction).limit(limit)


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a materialized ``lookup`` with one row per key.

    Measures the lookup and broadcasts it if it is small enough. Otherwise uses a salted join.
    """
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, "left")
    return salted_join(df, lookup, [key], "left")


def with_distribution_hash(docs: DataFrame, name: str, seed: int) -> DataFrame:
    """Add a seeded hash of ``doc_id`` that distributes rows evenly, even if the ids are skewed.

    Rows with a hot key, which may be null, are salted by row position. Positions can change when
    a task is retried, so the result is materialized in that case.
    """
    hashed = docs.withColumn(name, xxhash64(lit(seed), "doc_id"))
    is_hot_key = hot_key_condition(hashed, name)
    if is_hot_key is None:
        return hashed
    salted = xxhash64(name, monotonically_increasing_id())
    return materialize(
        hashed.withColumn(name, when(is_hot_key, salted).otherwise(col(name)))
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that checkpoints DataFrames to shared storage until the context exits.

    A checkpointed result no longer needs its upstream shuffle files, so they are freed immediately.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        with session_settings(spark, _SMALL_ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF):
            return materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")

    with temporary_folder(spark, label) as temp_dir:
        yield checkpoint
