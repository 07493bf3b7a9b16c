"""Tests for the partition-based Jaccard similarity join against a brute-force comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallyport.llm import components, frames, jaccard, verification
from tallyport.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyport.operators import skew
from tallyport.sources.memory import from_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def compute_classes_brute_force(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min({rows[member][0] for member in cluster} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, cluster in zip(rows, shingle_sets, clusters)
    )


def families(seed):
    """Generate near-duplicate chains and stars around each threshold, many sharing a passage."""
    rng, texts = random.Random(seed), []
    for family in range(30):
        shared_prefix = generate_text(0, 40).split() * (family % 3 == 0)
        variants = [
            shared_prefix
            + generate_text(family + 1, rng.choice([1, 3, 8, 20, 45, 90, 200])).split()
        ]
        for _ in range(rng.choice([1, 5, 30])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 2)] = ["X", "y"][
                    : rng.randint(0, 2)
                ]
            variants.append(words)
        texts += [rng.choice([" ", "\n"]).join(words) for words in variants]
    return list(zip(rng.sample(range(1000, 9000), len(texts)), texts))


def collect_similarity_classes(docs_df, shingle_size, threshold):
    return bag(
        cluster_near_duplicates(docs_df, shingle_size, threshold),
        "doc_id",
        "n_shingles",
        "component_id",
    )


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1)])
def test_clusters_match_brute_force(spark, size, threshold):
    rows = [*families(size), *EDGE_CASE_ROWS]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "owner node size component_id first"
    )
    assert collect_similarity_classes(
        docs_df, size, threshold
    ) == compute_classes_brute_force(rows, size, threshold)


def test_clusters_match_brute_force_when_size_limits_are_exceeded(spark, monkeypatch):
    monkeypatch.setattr("tallyport.llm.words.CHUNK_BYTES", 5000)
    monkeypatch.setattr(verification, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 6)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    monkeypatch.setattr(skew, "CROWDED_GROUP_ROWS", 25)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 50)
    monkeypatch.setattr(skew, "JOIN_SALTS", 4)
    rows = [*families(7), *((n, generate_text(1, 200)) for n in range(100))]
    assert collect_similarity_classes(
        create_documents_df(spark, rows), 4, 0.85
    ) == compute_classes_brute_force(rows, 4, 0.85)


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, threshold):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 10)
    rows = families(11)
    docs_by_text = {
        text: (doc_id, shingles(text, 3)) for doc_id, text in sorted(rows, reverse=True)
    }
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(
            sorted(docs_by_text.values()), 2
        )
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    docs_df = create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    assert (
        bag(find_similar_pairs(docs_df, 3, threshold))
        == make_bag(*expected)
        != make_bag()
    )


def test_candidate_pair_shares_pivot_when_most_posting_list_members_have_none(spark):
    # Nodes 1 and 2 share only posting list 100 and have pivots 8 and 9. Probes of 3-5 match nothing.
    rows = [(1, 1, [100], [100, 200]), (2, 1, [100], [100, 300])]
    rows += [(8, 9, [200], [200]), (9, 9, [300], [300])]
    rows += [(node, 0, [100], [400 + node]) for node in (3, 4, 5)]
    schema = "node long, centrality long, listed array<long>, probes array<long>"
    with frames.workspace(spark, "test") as materialize:
        members = jaccard._group_candidates_by_pivot(
            from_rows(spark, rows, schema), materialize
        ).collect()
    left_pivots, right_pivots = (
        {row.pivot for row in members if row.node == node} for node in (1, 2)
    )
    assert left_pivots & right_pivots


def test_threshold_is_inclusive_in_every_size_band(spark):
    rows, expected = [], []
    for n in range(1, 30):
        for offset, overlap in enumerate([17 * n, 17 * n - 1]):
            words = [f"w{n}-{offset}-{i}" for i in range(20 * n)]
            base_id = 10 * n + 2 * offset
            rows += [
                (base_id, " ".join(words)),
                (base_id + 1, " ".join(words[:overlap])),
            ]
            expected += [
                (base_id, 20 * n, base_id),
                (base_id + 1, overlap, base_id + offset),
            ]
    assert collect_similarity_classes(
        create_documents_df(spark, rows), 1, 0.85
    ) == make_bag(*expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (4, text.upper()),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "text_digest is_first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, "doc_id", "text") == make_bag(
        *set(EDGE_CASE_ROWS), (2, f"{text} more")
    )


def test_empty_input_returns_no_documents_or_pairs(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
    assert find_similar_pairs(create_documents_df(spark, [])).isEmpty()


def test_connected_components_resolves_path_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    edges_df = from_rows(spark, edges, "node long, root long")
    with frames.workspace(spark, "test") as materialize:
        roots_df = components.connected_components(edges_df, materialize)
        assert bag(roots_df) == make_bag(
            *((node, 0 if node < 100 else 100) for node in range(201))
        )
