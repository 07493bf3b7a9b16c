"""Tokenize and hash batches of texts within a task.

Words repeat often, so each batch is dictionary-encoded as a vocabulary and an array of codes.
Expensive work then runs once per distinct word, and NumPy maps the results back to the texts.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at once. Texts are never split, so a long one enlarges its chunk.
CHUNK_BYTES = 3 << 20

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary code, over the words of each text."""
        return np.bincount(self.owners(), values[self.codes], len(self.bounds) - 1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and count of each text's distinct words, ordered by text."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_chunks(texts: pa.Array, scale: float = 1) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``scale * CHUNK_BYTES``, with nulls as empty strings.

    After the last chunk, unused memory in Arrow's pool is released to the operating system.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(offsets // (scale * CHUNK_BYTES))) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]
    pa.default_memory_pool().release_unused()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    @arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return map_chunks("text")


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a large string or large binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate_ascii(texts: pa.Array, table: bytes) -> pa.Array:
    """Translate texts with a ``bytes.maketrans`` table, which must change only ASCII bytes."""
    data, offsets = get_bytes_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(table)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space and U+0009 to U+000D."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Like ``split_words``, but lowercase each word and strip leading and trailing punctuation."""
    vocabulary, codes, offsets = split_words(texts)
    normalized = pc.ascii_trim(
        pc.utf8_lower(vocabulary), string.punctuation
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[codes], offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def character_ngrams(
    vocabulary: pa.Array, sizes: range, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield every n-gram's word index and hash bucket. Words are space-padded."""
    padded = "".join([f" {word} " for word in vocabulary.to_pylist()])
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = hashes[:-1]
        hashes = (
            (hashes ^ (hashes >> np.uint64(29))) + code_points[size - 1 :]
        ) * _GOLDEN_GAMMA
        if size in sizes:
            end_word_ids = word_ids[size - 1 :]
            within_word = word_ids[: len(hashes)] == end_word_ids
            yield end_word_ids[within_word], (
                hashes[within_word] >> np.uint64(64 - bucket_bits)
            ).astype(np.int32)
