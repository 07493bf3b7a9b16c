"""Detect benchmark contamination in training documents by n-gram overlap.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII punctuation and whitespace. Benchmark n-grams are the patterns for a Wu-Manber search
that each task runs over its own partition. No shuffle is needed unless the benchmark is too large
for one block, and even then only the matches are materialized.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyport.llm.frames import (
    join_lookup,
    text_digest,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from tallyport.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    apply_text_udf,
    split_words,
    translate_ascii,
)
from tallyport.llm.wu_manber import WuManberMatcher
from tallyport.sources.scratch import materialize
from tallyport.sources.tables import union_by_name

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCHES_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)
_MATCH_ARRAY_FIELDS = ("hit_words", "item_ids")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        translate_ascii(texts.cast(pa.large_string()), _NORMALIZATION_TABLE)
    )


def _distinct_ngrams(
    token_ids: np.ndarray, starts: np.ndarray, length: int, item_indices: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct n-grams at ``starts`` and the indices of the items containing each."""
    ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
    order = np.argsort(ngrams.view(f"V{length * ngrams.itemsize}").ravel())
    ngrams = ngrams[order]
    group_starts = np.flatnonzero(np.r_[True, (ngrams[1:] != ngrams[:-1]).any(axis=1)])
    return ngrams[group_starts], pa.ListArray.from_arrays(
        np.r_[group_starts, len(order)], item_indices[order]
    )


class _NgramIndex:
    """N-gram index over a block of benchmark items, with one matcher per n-gram length."""

    def __init__(self, items: pa.Table, ngram_size: int):
        tokens = _tokenize(items["text"].combine_chunks())
        self._numbers = {
            word: token_id
            for token_id, word in enumerate(tokens.vocabulary.to_pylist(), 1)
        }
        self._item_ids = items["item_id"].to_pylist()
        token_ids = tokens.codes.astype(np.uint32) + 1
        rows = tokens.owners().astype(np.int32)
        lengths = np.minimum(np.diff(tokens.bounds), ngram_size)[rows]
        in_bounds = np.arange(len(token_ids)) + lengths <= tokens.bounds[rows + 1]
        self._matchers = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero(in_bounds & (lengths == length))
            patterns, items_by_pattern = _distinct_ngrams(
                token_ids, starts, length, rows[starts]
            )
            self._matchers.append((WuManberMatcher(patterns), items_by_pattern))

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        tokens = _tokenize(texts)
        vocab_ids = [
            self._numbers.get(word, 0) for word in tokens.vocabulary.to_pylist()
        ]
        # No pattern contains 0, so a 0 sentinel after each text stops matches from spanning texts.
        token_ids = np.insert(
            np.array(vocab_ids, np.uint32)[tokens.codes], tokens.bounds[1:], 0
        )
        offsets = tokens.bounds + np.arange(len(tokens.bounds))
        is_hit = np.zeros(len(token_ids), bool)
        matched_items = [set() for _ in range(len(texts))]
        for matcher, items_by_pattern in self._matchers:
            starts, pattern_ids = matcher.find(token_ids)
            for i in range(matcher.length):
                is_hit[starts + i] = True
            packed_pairs = np.unique(
                (np.searchsorted(offsets, starts, "right") - 1) << 32 | pattern_ids
            )
            for row, indices in zip(
                packed_pairs >> 32,
                items_by_pattern.take(packed_pairs & 0xFFFFFFFF).to_pylist(),
            ):
                matched_items[row].update(indices)
        item_ids = [
            sorted({self._item_ids[idx] for idx in indices} - {None})
            for indices in matched_items
        ]
        hits = np.flatnonzero(is_hit)
        hits_per_text = np.diff(np.searchsorted(hits, offsets))
        positions = (hits - np.repeat(offsets[:-1], hits_per_text)).astype(np.int32)
        columns = {
            "n_words": pa.array(np.diff(tokens.bounds), pa.int64()),
            "hit_words": pa.ListArray.from_arrays(
                lengths_to_offsets(hits_per_text), positions
            ),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def _build_ngram_indexes(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[_NgramIndex]:
    """Split the benchmark into blocks of roughly ``block_bytes`` and yield an index for each."""
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    num_blocks = (items.distinct().agg(total_bytes).first()[0] or 0) // block_bytes + 1
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        yield _NgramIndex(block_items.distinct().toArrow(), ngram_size)


def _find_matches(docs: DataFrame, index: _NgramIndex) -> DataFrame:
    """Return the ``digest`` and matches of each distinct text that has a match in ``index``."""
    annotated = with_struct_fields(
        docs.select("text"), apply_text_udf(index.findings, _MATCHES_SCHEMA)
    )
    matched = annotated.filter(size("hit_words") > 0)
    return matched.select(
        text_digest().alias("digest"), *_MATCH_ARRAY_FIELDS
    ).distinct()


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, name: str, ngram_size: int, block_bytes: int
) -> DataFrame:
    """Add the benchmark matches as a struct column called ``name``.

    A task holds only one block in memory, so each additional block requires another scan. Matches
    from those scans (at most one row per text and block) are merged and joined to ``docs`` once.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    indexes = _build_ngram_indexes(benchmark, ngram_size, block_bytes)
    annotated = docs.withColumn(
        name, apply_text_udf(next(indexes).findings, _MATCHES_SCHEMA)
    )
    digest_col = temp_column_name()
    extra_matches_col = temp_column_name()
    with workspace(docs.sparkSession, "decontamination") as checkpoint:
        if not (
            block_matches := [
                checkpoint(_find_matches(docs, index)) for index in indexes
            ]
        ):
            return annotated
        by_digest = union_by_name(block_matches).groupBy(
            col("digest").alias(digest_col)
        )
        array_aggs = (
            flatten(collect_list(field)).alias(field) for field in _MATCH_ARRAY_FIELDS
        )
        lookup = materialize(
            by_digest.agg(struct(*array_aggs).alias(extra_matches_col))
        )
    matches = col(name)
    for field in _MATCH_ARRAY_FIELDS:
        merged = array_union(
            col(name)[field], coalesce(col(extra_matches_col)[field], array())
        )
        matches = matches.withField(field, sort_array(merged))
    joined = join_lookup(
        annotated.withColumn(digest_col, text_digest()), lookup, digest_col
    )
    return joined.withColumn(name, matches).drop(digest_col, extra_matches_col)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate documents with their benchmark overlap: ``n_words``, ``hit_words``, ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``hit_words`` holds the zero-based positions
    of the words in any n-gram shared with an item. An item shorter than ``ngram_size`` words counts
    as a single n-gram. ``item_ids`` holds the ids of the matched items, as sorted strings.

    Null and empty texts have no words in either input. Duplicate item ids are listed once; an item
    with a null id contributes only to ``hit_words``. Every document row gets its own result,
    regardless of length or duplicates. The benchmark is loaded about ``block_bytes`` at a time.
    """
    matches_col = temp_column_name()
    annotated = _with_matches(docs, benchmark, matches_col, ngram_size, block_bytes)
    return with_struct_fields(annotated, col(matches_col)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop rows where ``find_benchmark_overlap`` finds a match, leaving the columns unchanged."""
    matches_col = temp_column_name()
    annotated = _with_matches(docs, benchmark, matches_col, ngram_size, block_bytes)
    return annotated.filter(size(col(matches_col)["hit_words"]) == 0).drop(matches_col)
