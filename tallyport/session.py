"""Spark session utilities."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 16
SPARK_ERRORS = (Py4JJavaError, PySparkException)

_SETTINGS_LOCK = threading.RLock()


def is_read_failure(error: Exception) -> bool:
    """Return whether the error was caused by a corrupt file or one with unexpected types."""
    return "FAILED_READ_FILE" in str(error)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Temporarily apply ``settings``, preserving user-set values unless ``override`` is true.

    A lock serializes these blocks so they do not see other threads' temporary settings. Keep them
    short: start a query inside the block, but await it outside.
    """
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in settings}
        keys_to_set = [
            key for key in settings if override or original_values[key] is None
        ]
        try:
            for key in keys_to_set:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in keys_to_set:
                if original_values[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_values[key])


@contextmanager
def labelled(spark: SparkSession, description: str) -> Iterator[None]:
    """Temporarily set this thread's Spark job description for the event log and monitoring."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``df``. Lineage is preserved, so executor loss only causes recomputation.

    Small partitions are coalesced first to avoid writing many small files.
    """
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job
    group, so cancelling the caller also cancels them.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
