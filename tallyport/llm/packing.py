"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Documents are hashed into buckets (the ``wave`` column). Consecutive waves form a lane, a logical
partition that is packed independently as a stream of pieces. Each piece goes into the open sequence
with the tightest fit. The number of open sequences is bounded, and the fullest is closed first. See
Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001). Each wave
is sorted by descending length so that short pieces fill the gaps left by long ones.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyport.llm.frames import with_distribution_hash
from tallyport.llm.words import iter_text_chunks, get_bytes_and_offsets, split_words
from tallyport.sources import files

DOCUMENTS_PER_WAVE = 4096
WAVES_PER_LANE = 4
# Limits on the word-to-token-ids cache that a worker keeps between chunks. The byte limit covers
# both words and ids, and is needed because a word can be a whole paragraph in scripts without spaces.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_BYTES = 48 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
# A rare word used as a delimiter so that many words can be tokenized in one call.
_SEPARATOR = " \x01 "
_WORDS_PER_CALL = 512
_PIECE_ARROW_TYPE = pa.struct(
    {"piece": "int32", "start": "int64", "length": "int64", "ids": "binary"}
)


class BestFitPacker:
    """A best-fit bin packer with at most ``limit`` open bins.

    Bit ``n`` of a bitmask is set when an open bin has exactly ``n`` free slots, so the tightest
    fit for a piece is the lowest set bit at or above the piece's length.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bits = self._open = self._started = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if self._bits >> length:
            free_space = length + _lowest_set_bit(self._bits >> length)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bits))
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bits |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bits ^= 1 << free_space
        self._open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _TokenEncoder:
    """Encodes texts as little-endian 32-bit token ids on a single core."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts)
        cache_indices = self._learn(words.vocabulary)
        data, offsets = get_bytes_and_offsets(
            self._ids.take(cache_indices).take(words.codes)
        )
        return [
            part.tobytes() for part in np.split(data, offsets[words.bounds[1:]])[:-1]
        ]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Tokenize and cache new words, and return the cache index of each word in ``vocabulary``.

        Frequent words tend to appear early, so the newest entries are evicted first.
        """
        cumulative_bytes = (
            get_bytes_and_offsets(self._words)[1] + get_bytes_and_offsets(self._ids)[1]
        )[1:]
        cached_words = self._words[
            : min(MAX_CACHED_WORDS, np.searchsorted(cumulative_bytes, MAX_CACHED_BYTES))
        ]
        encoded = pa.concat_arrays([cached_words, vocabulary]).dictionary_encode()
        ids = [self._ids[: len(cached_words)]]
        for start in range(len(cached_words), len(encoded.dictionary), _WORDS_PER_CALL):
            new_words = encoded.dictionary[start : start + _WORDS_PER_CALL].to_pylist()
            ids.append(pa.array(self._encode_words(new_words), pa.large_binary()))
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(ids)
        return encoded.indices.to_numpy()[len(cached_words) :]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        joined, separator = self._encode_each([_SEPARATOR.join(words), _SEPARATOR])
        if len(separator) == _TOKEN_ID_DTYPE.itemsize:
            splits = np.flatnonzero(
                np.frombuffer(joined, _TOKEN_ID_DTYPE)
                == np.frombuffer(separator, _TOKEN_ID_DTYPE)
            )
            if len(splits) == len(words) - 1:
                bounds = [
                    -_TOKEN_ID_DTYPE.itemsize,
                    *(splits * _TOKEN_ID_DTYPE.itemsize).tolist(),
                    len(joined),
                ]
                return [
                    joined[offset + _TOKEN_ID_DTYPE.itemsize : end]
                    for offset, end in pairwise(bounds)
                ]
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
            for batch in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def word_tokenizer_file(folder: str | None = None) -> str:
    """Return the word-level BPE tokenizer's URI in a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return f"file:{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/word_bpe_49k.json"


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split only those that exceed ``capacity``.

    Returns one row per piece with ``doc_id``, ``wave`` (the hash bucket used by ``pack``), ``piece``
    (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text produces one piece containing only the EOS token.
    Each input row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.

    Args:
        tokenizer_file: A ``tokenizers`` JSON file, at any path that Spark can read.
        by_word: Tokenize each distinct word only once, which is several times faster. This gives
            the same ids only if the tokenizer drops whitespace and never merges across it.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs_df.sparkSession
    # Each worker loads a broadcast value once, so an encoder cached in it is reused across tasks.
    worker_cache = spark.sparkContext.broadcast(
        {"json": files.read_text(spark, tokenizer_file)}
    )
    eos_bytes = np.array(eos_token_id, _TOKEN_ID_DTYPE).tobytes()
    stride = capacity * _TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _TokenEncoder(
                worker_cache.value["json"], by_word
            )
        for batch in batches:
            encoder = worker_cache.value["encoder"]
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], scale=3):
                row_indices, pieces = [], []
                for row_index, ids in enumerate(encoder.encode(texts), row_offset):
                    ids += eos_bytes
                    for piece, start in enumerate(range(0, len(ids), stride)):
                        piece_ids = ids[start : start + stride]
                        row_indices.append(row_index)
                        pieces.append(
                            (
                                piece,
                                piece * capacity,
                                len(piece_ids) // _TOKEN_ID_DTYPE.itemsize,
                                piece_ids,
                            )
                        )
                row_offset += len(texts)
                doc_keys = batch.select(["doc_id", "wave"]).take(
                    pa.array(row_indices, pa.int64())
                )
                columns = [
                    *doc_keys.columns,
                    *pa.array(pieces, _PIECE_ARROW_TYPE).flatten(),
                ]
                yield pa.record_batch(
                    columns, [*doc_keys.column_names, *_PIECE_ARROW_TYPE.names]
                )

    hashed_df = with_distribution_hash(docs_df.select("doc_id", "text"), "hash", seed)
    num_buckets = docs_df.count() // DOCUMENTS_PER_WAVE + 1
    bucketed_df = hashed_df.select(
        "doc_id", pmod("hash", lit(num_buckets)).alias("wave"), "text"
    )
    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, wave long, piece int, start long, length long, ids binary"
    )
    return bucketed_df.mapInArrow(tokenize_partition, schema)


def pack(
    pieces_df: DataFrame, capacity: int = 2048, open_bins: int = 2048
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from ``tokenize_and_split``.

    Pieces in a sequence are contiguous from offset 0. Columns other than ``wave`` are passed
    through, so drop ``ids`` first if only the packing plan is needed. Ties in length are broken by
    ``doc_id``, which makes the result independent of input partitioning. Each task holds one batch
    and up to ``open_bins`` bin ids in memory. Empty input produces no sequences.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, packer = None, None
        for batch in batches:
            if pc.any(pc.greater(batch["length"], capacity)).as_py():
                raise ValueError(f"a piece is longer than the capacity of {capacity}")
            lanes = batch["wave"].to_numpy() // WAVES_PER_LANE
            assignments = np.empty((batch.num_rows, 2), np.int64)
            for row_index, (lane, length) in enumerate(
                zip(lanes.tolist(), batch["length"].to_pylist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                assignments[row_index] = packer.place(length)
            batch = batch.append_column(
                "sequence_id", pa.array(lanes << 32 | assignments[:, 0])
            )
            yield batch.append_column("offset", pa.array(assignments[:, 1]))

    input_df = pieces_df.drop("sequence_id", "offset")
    schema = StructType(
        [*input_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    num_partitions = int(
        pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = input_df.repartitionById(
        num_partitions, (col("wave") / WAVES_PER_LANE).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "wave", desc("length"), "doc_id", "piece"
    )
    return sorted_df.mapInArrow(pack_partition, schema).drop("wave")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
