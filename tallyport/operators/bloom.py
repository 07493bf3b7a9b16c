"""A distributed Bloom filter, stored as a table so it can exceed a single machine's memory.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key hashes to one row of four
64-bit lanes and sets two bits in each. It is built by aggregation and probed with an equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A block takes 320 bits including its index: 20 bits per key, for a ~0.13% false positive rate.
KEYS_PER_BLOCK = 16

_LANES = range(4)


def blocks_for(num_keys: int) -> int:
    """Return the number of blocks needed for ``num_keys`` keys."""
    return num_keys // KEYS_PER_BLOCK + 1


def _block(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64(bigint({key})), {num_blocks})"


def _bits(key: str, lane: int) -> str:
    """Return SQL for the key's mask in a lane: two bits, each from six bits of a second hash."""
    second_hash = f"xxhash64(bigint({key}), 1)"
    masks = [
        f"1L << int(({second_hash} >> {12 * lane + offset}) & 63)" for offset in (0, 6)
    ]
    return f"(({masks[0]}) | ({masks[1]}))"


def build_bloom_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter on an integer column, with one row per non-empty block."""
    return df.groupBy(expr(f"{_block(key, num_blocks)} as block")).agg(
        *(expr(f"bit_or({_bits(key, lane)}) as lane_{lane}") for lane in _LANES)
    )


def might_contain(
    df: DataFrame, key: str, bloom: DataFrame, num_blocks: int, output_column: str
) -> DataFrame:
    """Add ``output_column``, which is false only if the key is definitely not in the filter."""
    all_bits_set = " and ".join(
        f"({_bits(key, lane)} & ~lane_{lane}) <=> 0" for lane in _LANES
    )
    return (
        df.withColumn("block", expr(_block(key, num_blocks)))
        .join(bloom, "block", "left")
        .withColumn(output_column, expr(all_bits_set))
        .drop(*bloom.columns)
    )
