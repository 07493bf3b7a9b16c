"""Tests for the external shuffle: round-trip integrity, shard balance and randomness."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyport.llm.frames import with_distribution_hash
from tallyport.llm.sharding import fisher_yates, write_shards
from tallyport.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.rows import bag


def collect_ordered_doc_ids(shards_df):
    return [
        row.doc_id
        for row in sorted(shards_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(counts) == 6 and all(900 < count < 1100 for count in counts.values())


def test_edge_case_rows_round_trip_in_balanced_shards_with_contiguous_slots(
    spark, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((n, "copy") for n in range(93))]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "shard slot bucket count"
    )
    shards_df = write_shards(docs, str(tmp_path / "out"), shards=4, bucket_bytes=50_000)
    assert bag(shards_df.drop("shard", "slot")) == bag(docs.drop("shard", "slot"))
    for shard in range(4):
        part_files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots in (list(range(25)), list(range(26)))


def test_order_is_random_and_depends_only_on_rows_and_seed(spark, tmp_path):
    docs = create_documents_df(spark, [(n, "text") for n in range(2000)])
    baseline_ids, repartitioned_ids, reseeded_ids = (
        collect_ordered_doc_ids(
            write_shards(df, str(tmp_path / str(n)), shards=3, seed=seed)
        )
        for n, (df, seed) in enumerate(
            [(docs, 1), (docs.repartition(7), 1), (docs, -2)]
        )
    )
    assert baseline_ids == repartitioned_ids
    correlations = np.corrcoef([baseline_ids, reseeded_ids, range(2000)])[
        np.triu_indices(3, 1)
    ]
    assert np.abs(correlations).max() < 0.08


def test_skewed_id_is_distributed_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_GROUP_ROWS", 20)
    hashed_df = with_distribution_hash(
        create_documents_df(spark, [(7, "same")] * 400), "hash", seed=0
    )
    assert max(bag(hashed_df, "pmod(hash, 8)").values()) < 80


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    shards_df = write_shards(
        create_documents_df(spark, EDGE_CASE_ROWS[:count]),
        str(tmp_path / "out"),
        shards=5,
    )
    assert [row.slot for row in shards_df.collect()] == [0] * count


def test_existing_path_is_never_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(create_documents_df(spark, [(1, "a")]), str(tmp_path))
