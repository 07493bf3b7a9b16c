"""Skew-aware joins and windows for data with hot keys.

Aggregations need no skew handling, because each task partially aggregates before the shuffle. A
plain join or window, however, sends all rows of a key to one task. The thresholds here only
affect the execution strategy, never the results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyport.operators.bloom import blocks_for, build_bloom_filter, might_contain
from tallyport.sources.scratch import materialize

# Approximate row count at which a key is considered hot and is spread over several tasks.
CROWDED_GROUP_ROWS = 20_000
# Maximum number of keys collected to the driver for an IN filter.
MAX_LISTED_KEYS = 10_000
# Maximum number of keys or key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum total size of broadcast keys in bytes, measured as strings.
MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of Bloom filter blocks (40 bytes each) to broadcast.
MAX_BROADCAST_BLOCKS = 800_000
# Number of salts per hot key in a join, which caps the number of tasks that share the key.
JOIN_SALTS = 1024

_HOT_KEY_SAMPLE_ROWS = 25


def _type_aligned_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``df``, so hashes match across integer types."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _sample_hot_key_hashes(df: DataFrame, keys: Sequence[str], limit: int) -> list[int]:
    """Sample ``df`` and return the hashes of up to ``limit`` hot keys, most frequent first."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / CROWDED_GROUP_ROWS)
    sample = df.select(*keys).sample(fraction, seed=0).dropna()
    hot_keys = (
        sample.groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .filter(col("count") >= fraction * CROWDED_GROUP_ROWS)
        .orderBy(desc("count"), "hash")
        .limit(limit)
    )
    return [row.hash for row in hot_keys.collect()]


def may_have_hot_keys(row_count: int) -> bool:
    """Return whether ``row_count`` is large enough to warrant hot key detection."""
    return row_count >= CROWDED_GROUP_ROWS


def hot_key_condition(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    If there are more than ``MAX_LISTED_KEYS`` hot keys, the predicate matches every key.
    """
    hashes = _sample_hot_key_hashes(df, [key], MAX_LISTED_KEYS + 1)
    if len(hashes) > MAX_LISTED_KEYS:
        return lit(True)
    return xxhash64(key).isin(hashes) if hashes else None


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large ``df`` to a ``lookup`` that has one row per key.

    Rows with a hot key are salted, and the matching lookup row is replicated for every salt. The
    top ``MAX_LISTED_KEYS`` hot keys are salted, so any other holds at most about
    ``1 / MAX_LISTED_KEYS`` of the rows. Salts do not depend on row order, so task retries are safe.

    Args:
        spread_by: Columns that distinguish rows with the same key. The salt is a hash of these
            and the input partition id, which also spreads exact duplicates.
        sample_from: DataFrame to sample for hot keys if ``df`` is expensive to compute.
    """
    hashes = _sample_hot_key_hashes(
        df if sample_from is None else sample_from, keys, MAX_LISTED_KEYS
    )
    if not hashes:
        return df.join(lookup, list(keys), how)
    is_hot_key = _type_aligned_hash(df, keys).isin(hashes)
    salt = pmod(F.hash(spark_partition_id(), *spread_by), lit(JOIN_SALTS))
    salts = sequence(lit(0), when(is_hot_key, JOIN_SALTS - 1).otherwise(0))
    return (
        df.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
        .join(lookup.withColumn("_salt", explode(salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_total(df: DataFrame, key: str, weight: str, member: str) -> DataFrame:
    """Add a ``total`` column with the sum of ``weight``, a positive count, per ``key``.

    Totals for up to ``MAX_LISTED_KEYS`` hot keys are pre-aggregated and broadcast, and their rows
    are distributed by ``member``. Only the remaining keys get a single window partition each.
    """
    hot_key_totals = (
        df.groupBy(key)
        .agg(F.sum(weight).alias("total"))
        .filter(col("total") >= CROWDED_GROUP_ROWS)
        .orderBy(desc("total"), key)
        .limit(MAX_LISTED_KEYS)
    )
    group_window = Window.partitionBy(key, when(isnotnull("total"), col(member)))
    return df.join(broadcast(hot_key_totals), key, "left").withColumn(
        "total", coalesce("total", F.sum(weight).over(group_window))
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches, without shuffling it.

    The Bloom filter is sized for ``count`` lookup keys, up to ``MAX_BROADCAST_BLOCKS``. Beyond
    that cap, the false positive rate increases.
    """
    (key,) = lookup_keys.columns
    key_hash = _type_aligned_hash(df.select(key).union(lookup_keys), [key]).alias(
        "_hash"
    )
    num_blocks = min(blocks_for(count), MAX_BROADCAST_BLOCKS)
    bloom = broadcast(
        build_bloom_filter(lookup_keys.select(key_hash), "_hash", num_blocks)
    )
    # Pack the row into a struct to avoid name collisions with the Bloom filter's columns.
    packed = df.select(
        struct("*").alias("_row"), key_hash, isnotnull(key).alias("_has_key")
    )
    probed = might_contain(packed, "_hash", bloom, num_blocks, "_is_found")
    may_match = col("_has_key") & col("_is_found")
    return probed.filter(~may_match).select("_row.*"), probed.filter(may_match).select(
        "_row.*"
    )


def flag_matching_keys(df: DataFrame, lookup_keys: DataFrame, flag: str) -> DataFrame:
    """Add a non-null boolean column ``flag`` indicating whether a row's key is in ``lookup_keys``.

    ``lookup_keys`` has one column, named after the join key. A small key set, such as batch ids,
    becomes an IN list, so filtering on the flag allows partition pruning. A larger one is
    broadcast. Neither shuffles ``df``. If the set is too large to broadcast, ``df`` is read twice,
    and only rows that pass a Bloom filter are shuffled for an exact join.
    """
    (key,) = lookup_keys.columns
    lookup_keys = lookup_keys.dropna()
    collected_keys = lookup_keys.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) <= MAX_LISTED_KEYS:
        is_match = col(key).isin(sorted({row[0] for row in collected_keys}))
        return df.withColumn(flag, isnotnull(key) & is_match)
    flagged_keys = lookup_keys.distinct().withColumn(flag, lit(True))
    count, size_bytes = lookup_keys.agg(
        F.count(key), F.sum(octet_length(col(key).cast("string")))
    ).first()
    if count <= MAX_BROADCAST_KEYS and size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(flagged_keys), key, "left").fillna(False, [flag])
    unmatched, candidates = _split_by_bloom_filter(df, lookup_keys, count)
    joined = salted_join(candidates, flagged_keys, [key], "left")
    return unmatched.unionByName(joined, allowMissingColumns=True).fillna(False, [flag])


def semi_join_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``lookup_keys`` (a semi join via ``flag_matching_keys``)."""
    return (
        flag_matching_keys(df, lookup_keys, "_is_listed")
        .filter("_is_listed")
        .drop("_is_listed")
    )


def anti_join_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``lookup_keys`` (an anti join via ``flag_matching_keys``)."""
    return (
        flag_matching_keys(df, lookup_keys, "_is_listed")
        .filter("not _is_listed")
        .drop("_is_listed")
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match none of ``keys``, on a best-effort basis and without a shuffle.

    ``keys`` is counted first, and its hashes are broadcast only if within ``MAX_BROADCAST_KEYS``.
    Otherwise ``df`` is returned unchanged. Use this to reduce the input to an exact match.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return df
    key_hash = _type_aligned_hash(df, keys.columns)
    lookup_hashes = broadcast(keys.select(key_hash.alias("_wanted")))
    return df.join(lookup_hashes, key_hash == col("_wanted"), "left_semi")


def drop_existing_keys(
    deduplicated: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return rows whose ``key`` is not in ``existing``, for input just deduplicated on that key.

    Spark would push an anti join below the deduplication and so shuffle every duplicate of a key
    to one task. An outer join stays above it and reuses its shuffle.
    """
    existing_keys = existing.select(key, lit(True).alias("_is_known"))
    return (
        deduplicated.join(existing_keys, key, "left")
        .filter("_is_known is null")
        .drop("_is_known")
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Running totals, lag and lead over groups that may be too large for one task.

    Groups matching ``crowded`` are split into buckets that are sorted independently. One summary
    row per bucket then propagates totals and boundary values across buckets. All other groups, and
    all groups when ``crowded`` is None, use only a regular window.

    Attributes:
        keys: The partition columns. They must not be null.
        order: Ascending sort expressions, unique within a group.
        piece: An integer bucket id, non-decreasing along ``order``, such as a timestamp's day.
        crowded: A hot key predicate on ``keys``, as returned by ``hot_key_condition``.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    piece: Column
    crowded: Column | None

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if ``annotate`` will read it twice."""
        return df if self.crowded is None else materialize(df)

    def annotate(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns, each given as ``{new name: expression}``.

        ``totals`` are running sums that include the current row, so summing 1 gives a row number.
        ``previous`` (lag) and ``following`` (lead) are null at the group boundaries. Expressions
        must not evaluate to null; wrap nullable ones in a struct.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}

        def apply_window(
            window: WindowSpec, exprs: Mapping[str, Column], frame_end: int
        ) -> dict[str, Column]:
            running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return (
                {name: F.sum(exprs[name]).over(running_window) for name in totals}
                | {name: lag(exprs[name]).over(window) for name in previous}
                | {name: lead(exprs[name]).over(window) for name in following}
            )

        exprs = {**totals, **previous, **following}
        group_window = Window.partitionBy(*self.keys)
        if self.crowded is None:
            return df.withColumns(
                apply_window(group_window.orderBy(*self.order), exprs, 0)
            )

        bucket_keys = [*self.keys, "_piece"]
        bucketed = df.withColumn("_piece", when(self.crowded, self.piece).otherwise(0))
        in_bucket_cols = apply_window(
            Window.partitionBy(*bucket_keys).orderBy(*self.order), exprs, 0
        )

        # Summarize each hot key bucket: its totals, last value and first value.
        sort_key = struct(*self.order)
        summaries = (
            bucketed.filter(self.crowded)
            .groupBy(*bucket_keys)
            .agg(
                *(F.sum(expr).alias(name) for name, expr in totals.items()),
                *(
                    max_by(expr, sort_key).alias(name)
                    for name, expr in previous.items()
                ),
                *(
                    min_by(expr, sort_key).alias(name)
                    for name, expr in following.items()
                ),
            )
        )
        # Take running total offsets from earlier buckets and boundary values from adjacent ones.
        cross_bucket_cols = apply_window(
            group_window.orderBy("_piece"), {name: col(name) for name in exprs}, -1
        )
        carryover = summaries.withColumns(cross_bucket_cols).select(
            *bucket_keys, struct(*exprs).alias("_in")
        )
        merged_cols = {
            name: col(name) + zeroifnull(f"_in.{name}") for name in totals
        } | {name: coalesce(name, f"_in.{name}") for name in (*previous, *following)}
        return (
            bucketed.withColumns(in_bucket_cols)
            .join(carryover, bucket_keys, "left")
            .withColumns(merged_cols)
            .drop("_piece", "_in")
        )
