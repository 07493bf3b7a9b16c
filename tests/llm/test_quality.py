"""Tests for quality metrics against a pure-Python reference, and for per-group thresholds."""

import random
import re
from collections import Counter

import pytest

from tallyport.llm import frames
from tallyport.llm.quality import (
    derive_thresholds,
    evaluate_quality,
    with_quality_metrics,
    sketch_signals,
)
from tallyport.sources.memory import from_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_documents_with_source_df(spark, rows):
    return from_rows(
        spark, rows, "doc_id long, text string, lang string, source string"
    )


def table(seed):
    return generate_text(seed).replace(" ", " | ", 40)


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\r\n",
        "#\U0001d433",
        " ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(300)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), "n_words words"
    )
    expected = Counter(
        (n, *compute_expected_counts(text or ""))
        for n, text in [*rows, *EDGE_CASE_ROWS]
    )
    assert bag(with_quality_metrics(docs_df), "doc_id", *COUNT_COLUMNS) == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_applies_thresholds_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(0, generate_text(n), "north", "news") for n in range(300)]
    rows += [(0, table(n), "north", None) for n in range(60)]
    rows += [
        (1, table(1), "north", "news"),
        (2, table(1), "north", None),
        (3, table(1), "north", "tiny"),
        (4, table(1), None, None),
        (5, generate_text(1).upper(), "north", "news"),
    ]
    result_df = evaluate_quality(
        add_conflicting_columns(
            create_documents_with_source_df(spark, rows), "group limits kept symbols"
        )
    )
    assert bag(
        result_df, "doc_id", "kept", "array_join(broken_rules, ',')"
    ) == make_bag(
        *[(0, True, "")] * 360,
        (1, False, "word_length,symbols"),
        (2, True, ""),
        (3, False, "symbols"),
        (4, False, "symbols"),
        (5, False, "capitals"),
    )


def test_rejects_low_quality_text_when_language_groups_and_corpus_are_small(spark):
    langs = ["north", "south", None]
    rows = [(0, generate_text(n), langs[n % 3], "news") for n in range(30)]
    # Synthetic low-quality documents: all-uppercase prose.
    rows += [(1, generate_text(1).upper(), lang, "news") for lang in [*langs, "rare"]]
    result_df = evaluate_quality(create_documents_with_source_df(spark, rows))
    assert bag(
        result_df, "doc_id", "kept", "array_join(broken_rules, ',')"
    ) == make_bag(*[(0, True, "")] * 30, *[(1, False, "capitals")] * 4)


def test_merged_sketches_give_same_thresholds_as_full_dataset(spark):
    metrics_df = with_quality_metrics(
        create_documents_with_source_df(
            spark, [(n, generate_text(n), "north", "news") for n in range(100)]
        )
    )
    sketch_dfs = [
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {n}")) for n in (0, 1)
    ]
    expected_df = derive_thresholds(sketch_signals(metrics_df))
    assert (
        bag(derive_thresholds(sketch_dfs[0].union(sketch_dfs[1])))
        == bag(expected_df)
        != make_bag()
    )


def test_base_rule_handles_boundary_values_and_edge_case_rows(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    repeated_words = [f"r{n}" for n in range(25)] * 2
    word_lists = [
        distinct_words[:49],
        distinct_words,
        distinct_words + repeated_words,
        distinct_words[:49] + repeated_words,
    ]
    rows = [
        *((n, " ".join(words)) for n, words in enumerate(word_lists)),
        *EDGE_CASE_ROWS,
    ]
    result_df = evaluate_quality(
        create_documents_with_source_df(spark, [(*row, None, None) for row in rows])
    )
    assert result_df.count() == 14
    base_passed_df = result_df.filter("not base_failed")
    assert bag(base_passed_df, "doc_id") == make_bag(
        *zip([1, 2, 903, 904, 904, 904, None])
    )
    # A text with 50% repeated words passes the base rule but is an outlier in this corpus.
    overridden_df = result_df.filter("kept = base_failed")
    assert bag(overridden_df, "doc_id", "array_join(broken_rules, ',')") == make_bag(
        (2, "repeated_words")
    )
    assert bag(result_df.filter("kept"), "doc_id") == make_bag(
        *zip([1, 903, 904, 904, 904, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_with_source_df(spark, [])).isEmpty()
