"""Per-group ranking and deduplication without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    floor,
    max_by,
    min_by,
    row_number,
    struct,
)

from tallyport.functions.columns import quoted

_MEDIAN_BUCKET_WIDTH = 4096


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(*(quoted(name) for name in df.columns if name not in keys))
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_row"), *extra_aggs
    )
    return aggregated.select(*keys, "_row.*", *aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row by ``order`` for each key, with all columns plus named ``aggregates``.

    Nulls sort first. Partial aggregation keeps one row per key in each task before the shuffle,
    so a hot key costs no more than any other. Select the columns you need beforehand.
    """
    return _one_per_key(df, keys, order, max_by, aggregates)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row by ``order`` for each key. See ``last_per_key``."""
    return _one_per_key(df, keys, order, min_by, aggregates)


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows with the same key are identical in all columns.

    Equivalent to ``dropDuplicates``, but packs the row into a struct, which is faster for wide rows.
    """
    row_struct = struct(*map(quoted, df.columns))
    deduplicated = df.groupBy(key).agg(first(row_struct).alias("_row"))
    columns = [key if name == key else f"_row.{quoted(name)}" for name in df.columns]
    return deduplicated.selectExpr(*columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    For limits below 1000, Spark applies the group limit in each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def median_of_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``count``, lower ``median`` and ``max`` per group from a histogram.

    Each input row has an integer ``value`` and its frequency ``n``. Totals per bucket of 4096
    values locate the bucket containing the median, and only that bucket is sorted. Keys must not
    be null. The histogram is read twice.
    """
    bucketed = histogram.withColumn("band", floor(col("value") / _MEDIAN_BUCKET_WIDTH))
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("n").alias("in_band"), F.max("value").alias("max"))
        .withColumns(
            {
                "before": F.sum("in_band").over(group_window.orderBy("band"))
                - col("in_band"),
                "count": F.sum("in_band").over(group_window),
                "max": F.max("max").over(group_window),
            }
        )
        .withColumn("place_in_band", expr("(count + 1) div 2 - before"))
        .filter("place_in_band between 1 and in_band")
    )
    return (
        bucketed.join(median_buckets, [*keys, "band"])
        .withColumn("reached", F.sum("n").over(group_window.orderBy("value")))
        .filter("reached >= place_in_band and reached - n < place_in_band")
        .select(*keys, "count", col("value").alias("median"), "max")
    )
