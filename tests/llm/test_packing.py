"""Tests for best-fit sequence packing, using a brute-force reference and token round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyport.llm import packing
from tallyport.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack,
    word_tokenizer_file,
)
from tallyport.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag


def compute_offsets_brute_force(lengths, capacity, limit):
    bin_loads, offsets = [], []
    for length in lengths:
        candidates = [load for load in bin_loads if load + length <= capacity]
        offsets.append(max(candidates, default=0))
        if candidates:
            bin_loads.remove(offsets[-1])
        elif len(bin_loads) == limit and length < capacity:
            bin_loads.remove(max(bin_loads))
        if offsets[-1] + length < capacity:
            bin_loads.append(offsets[-1] + length)
    return offsets


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_best_fit_packer_matches_brute_force(lengths, limit):
    packer = BestFitPacker(20, limit)
    assert [
        packer.place(length)[1] for length in lengths
    ] == compute_offsets_brute_force(lengths, 20, limit)


def test_closes_fullest_bin_first():
    packer = BestFitPacker(10, limit=2)
    assert [packer.place(n) for n in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


def count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("by_word", [True, False])
def test_packing_preserves_token_ids_of_edge_case_documents(
    spark, monkeypatch, by_word
):
    monkeypatch.setattr("tallyport.llm.words.CHUNK_BYTES", 500)
    monkeypatch.setattr(packing, "MAX_CACHED_WORDS", 50)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "It's 2024!  ΟΔΟΣ ́x a<|endoftext|>b   don 't"),
        (2, "a \x01 b"),
    ]
    tokenizer = Tokenizer.from_file(word_tokenizer_file().removeprefix("file:"))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(token_ids), 128)):
            expected[doc_id, piece_index, start, *token_ids[start : start + 128]] += 1
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "hash wave piece length ids offset"
    )
    pieces = pack(
        tokenize_and_split(docs_df, word_tokenizer_file(), 128, by_word=by_word), 128
    ).collect()
    actual = Counter(
        (p.doc_id, p.piece, p.start, *np.frombuffer(p.ids, "<u4")) for p in pieces
    )
    assert actual == expected
    assert count_sequences(pieces, 128)


def test_parallel_packing_is_efficient_and_independent_of_input_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_WAVE", 100)
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(n, int(rng.expovariate(1 / 30)))) for n in range(1000)],
    )
    packed_dfs = [
        pack(
            tokenize_and_split(df, word_tokenizer_file(), 256, by_word=True),
            256,
            open_bins=32,
        )
        for df in (docs_df, docs_df.repartition(5))
    ]
    pieces = packed_dfs[0].collect()
    assert bag(packed_dfs[1]) == Counter(map(tuple, pieces))
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 3
    assert (
        count_sequences(pieces, 256)
        <= 1.02 * sum(piece.length for piece in pieces) / 256
    )


def test_rows_with_skewed_doc_id_are_distributed_across_waves(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_WAVE", 20)
    monkeypatch.setattr(skew, "CROWDED_GROUP_ROWS", 20)
    pieces_df = tokenize_and_split(
        create_documents_df(spark, [(None, "same")] * 400), word_tokenizer_file()
    )
    assert max(bag(pieces_df, "wave").values()) < 60


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "a a")])
    (sequence,) = assemble_sequences(
        pack(tokenize_and_split(docs_df, word_tokenizer_file()))
    ).collect()
    first_token, *rest = np.frombuffer(sequence.ids, "<u4")
    assert (rest, sequence.doc_ids, sequence.offsets) == (
        [first_token, 0, 0],
        [2, 1],
        [0, 3],
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokenize_and_split(create_documents_df(spark, []), word_tokenizer_file())
    ).isEmpty()


def test_word_cache_is_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(packing, "MAX_CACHED_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(word_tokenizer_file().removeprefix("file:"))
    encoder = packing._TokenEncoder(tokenizer.to_str(), by_word=True)
    for seed in range(40):
        text = generate_text(seed, 200).replace(" ", "")
        (token_ids,) = encoder.encode(pa.array([text], pa.large_string()))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids, "<u4").tolist() == expected
    assert len(encoder._words) < 10
