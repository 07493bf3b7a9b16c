"""Tests for Wu-Manber matching and benchmark decontamination against a brute-force search."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyport.llm import decontamination, frames
from tallyport.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tallyport.llm.wu_manber import WuManberMatcher
from tallyport.sources.memory import from_rows
from tallyport.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag


def create_benchmark_items_df(spark, rows):
    return from_rows(spark, rows, "item_id long, text string")


def find_contamination_brute_force(text, items, ngram_size):
    def tokenize(value):
        lowercased = (value or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        length = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if length
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@settings(database=None, deadline=None)
@given(st.integers(0, 1000), st.integers(1, 10), st.integers(0, 700))
def test_wu_manber_finds_all_matches_over_binary_alphabet(
    seed, pattern_length, num_symbols
):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, 2, (5, pattern_length)).astype(np.uint32)
    symbols = rng.integers(0, 2, num_symbols).astype(np.uint32)
    expected = [
        (start, pattern_index)
        for start in range(num_symbols)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if symbols[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManberMatcher(patterns).find(symbols))) == expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one block", "several blocks"]
)
def test_benchmark_overlap_matches_brute_force(spark, block_bytes):
    items = [(n, generate_text(n, 16)) for n in (2, 9, 10, 100)]
    items += [
        (3, "Short, Item!"),
        (3, "Ünï cöde"),
        (4, None),
        (5, "?!"),
        (None, "unnamed"),
    ]
    items += [(11, generate_text(2, 16)), items[0], (12, generate_text(903, 30))]
    rng = random.Random(0)
    rows = [*EDGE_CASE_ROWS, (1, "ends short"), (2, "item starts; unnamed")]
    for doc_id in range(10, 50):
        excerpt = rng.choice(items[:5])[1].upper().split()[rng.randrange(9) :]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1000, 20)} {'-- '.join(excerpt)}. short_item",
            )
        )
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "n_words item_ids item_id"
    )
    overlap_df = find_benchmark_overlap(
        docs_df, create_benchmark_items_df(spark, items), block_bytes=block_bytes
    )
    assert Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in overlap_df.collect()
    ) == Counter(
        (doc_id, *find_contamination_brute_force(text, items, 10))
        for doc_id, text in rows
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, generate_text(1))]),
        "hit_words n_words",
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_items_df(spark, [(1, generate_text(1, 10))])
    )
    assert bag(clean_df) == bag(docs_df.filter("not doc_id <=> 1"))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["few hits", "many hits"])
def test_large_benchmark_materializes_only_matches(spark, monkeypatch, broadcast_bytes):
    def materialize_spy(df, path=None):
        materialized_df = materialize(df, path)
        writes.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    writes = []
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for module in (frames, decontamination):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    items = [(n, generate_text(n, 12)) for n in range(6)]
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *items * 20])
    assert bag(
        drop_contaminated(
            docs_df, create_benchmark_items_df(spark, items), block_bytes=200
        )
    ) == make_bag(*EDGE_CASE_ROWS)
    assert writes and all(
        "text" not in columns and row_count <= len(items)
        for columns, row_count in writes
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_benchmark_overlap(
        create_documents_df(spark, []), create_benchmark_items_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, EDGE_CASE_ROWS),
            create_benchmark_items_df(spark, []),
        ).count()
        == 10
    )
