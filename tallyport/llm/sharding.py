"""Shuffle a corpus into training shards in two passes.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of the corpus without a global sort, which is then split into equally sized shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, zeroifnull
from pyspark.sql.types import StructType

from tallyport.llm.frames import temp_column_name, with_distribution_hash
from tallyport.llm.words import lengths_to_offsets
from tallyport.sources import files

# Estimated size of a record, excluding its text.
_RECORD_OVERHEAD_BYTES = 100
_ROWS_PER_OUTPUT_BATCH = 2048


def fisher_yates(count: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    swap_indices = rng.integers(np.arange(count), count).tolist()
    for i, j in enumerate(swap_indices):
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 48 << 20,
) -> DataFrame:
    """Write all rows in random order to new ``<path>/shard=<n>`` partitions and read them back.

    Adds ``shard`` and ``slot``, a contiguous row index within the shard, replacing any existing
    columns with those names. Shard row counts differ by at most one, and a shard's files are in
    slot order when sorted by name. The order depends on the rows and the arguments, not on the
    input partitioning.

    All rows are kept, including nulls and duplicates; rows that share a ``doc_id`` are
    distinguished by their text. An oversized text just makes its bucket larger. If there are fewer
    rows than shards, some shards are empty. ``docs`` is read three times and must be deterministic.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    hash_col = temp_column_name()
    records = with_distribution_hash(docs.drop("shard", "slot"), hash_col, seed)
    row_bytes = zeroifnull(octet_length("text")).cast("long") + _RECORD_OVERHEAD_BYTES
    num_buckets = max(
        shards, (records.agg(F.sum(row_bytes)).first()[0] or 0) // bucket_bytes + 1
    )
    bucket = pmod(hash_col, lit(num_buckets)).cast("int")

    bucket_counts = records.groupBy(bucket.alias("bucket")).count().toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_starts = lengths_to_offsets(counts)
    shard_starts = np.array(
        [int(counts.sum()) * shard // shards for shard in range(shards)]
    )

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered).combine_chunks()
        buffered.clear()
        bucket_id = table[hash_col][0].as_py() % num_buckets
        positions = np.arange(*bucket_starts[bucket_id : bucket_id + 2])
        if len(positions) != table.num_rows:
            raise RuntimeError("the input changed between counting and scattering")
        # Rows arrive in arbitrary order, so sort first to make task retries deterministic.
        sorted_indices = pc.sort_indices(
            table, [(hash_col, "ascending"), ("text", "ascending")]
        )
        rng = np.random.default_rng([seed % (1 << 64), bucket_id])
        order = sorted_indices.to_numpy()[fisher_yates(len(positions), rng)]
        shard = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        slot = positions - shard_starts[shard]
        for start in range(0, len(order), _ROWS_PER_OUTPUT_BATCH):
            chunk = slice(start, start + _ROWS_PER_OUTPUT_BATCH)
            rows = table.drop_columns(hash_col).take(order[chunk])
            rows = rows.append_column("slot", [slot[chunk]]).append_column(
                "shard", [shard[chunk]]
            )
            yield from rows.to_batches()

    # mapInArrow does not support every column name, so alias pass-through columns by position.
    columns = records.drop(hash_col).columns
    renamed = records.toDF(
        *(c if c == "text" else f"_{i}" for i, c in enumerate(columns)), hash_col
    )
    shard_fields = StructType.fromDDL("slot long, shard int")
    schema = StructType([*renamed.drop(hash_col).schema, *shard_fields])
    shuffled = renamed.repartitionById(num_buckets, bucket).mapInArrow(
        shuffle_bucket, schema
    )
    sharded = shuffled.toDF(*columns, *shard_fields.names).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(
        files.escape_glob(path)
    )
