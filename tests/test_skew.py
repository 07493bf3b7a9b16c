"""Tests for skew handling against reference results, and for the main queries' physical plans."""

import random
import re
from statistics import median_low

import pytest
from pyspark.sql.functions import col, expr, floor, spark_partition_id

from tallyport.operators import skew, word_stats
from tallyport.operators.chains import trace_replacements
from tallyport.operators.ranking import median_of_histogram
from tallyport.queries import (
    audits,
    exports,
    history,
    ingestion,
    landing,
    maintenance,
    streams,
    text,
)
from tallyport.schema import LAST_MODIFIED
from tallyport.sources import store
from tallyport.sources.memory import from_lines, from_rows
from tests.compare import assert_matches
from tests.rows import bag, make_bag


def test_hot_key_condition_matches_only_hot_keys(spark, monkeypatch):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) as key")
    assert bag(df.filter(skew.hot_key_condition(df, "key")).distinct()) == make_bag(
        (-1,)
    )
    assert skew.hot_key_condition(df.filter("key >= 0"), "key") is None
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    assert df.filter(skew.hot_key_condition(df, "key")).count() == 300_000


def get_max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(at_scale, how):
    df = at_scale.range(120_000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 999, 5)) as key", "id"
    )
    lookup_df = at_scale.range(900).selectExpr("int(id) as key", "-id as value")
    salted_df = skew.salted_join(df, lookup_df, ["key"], how, spread_by=["id"])
    plain_df = df.join(lookup_df, "key", how)
    assert bag(salted_df) == bag(plain_df)
    assert (
        get_max_partition_share(salted_df)
        < 0.1
        < 0.5
        < get_max_partition_share(plain_df)
    )


def test_quarantine_repair_balances_partitions_for_hot_shipment(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    at_scale.range(120_000).selectExpr(
        "id as record_id",
        "if(id % 2 = 0, 0, id) as shipment_id",
        f"'2025-01-01T00:00:00Z' as {LAST_MODIFIED}",
    ).write.parquet(f"{tmp_path}/shipment_landing.parquet")
    snapshot_df = at_scale.sql(
        f"select 0L as shipment_id, timestamp'2030-01-01' as {LAST_MODIFIED}"
    )
    snapshot_df.write.parquet(f"{tmp_path}/shipment_snapshot.parquet")
    repairs_df = landing.quarantine_repair(at_scale, str(tmp_path))
    assert bag(repairs_df, "is_newer") == {(True,): 60_000, (False,): 60_000}
    assert get_max_partition_share(repairs_df) < 0.1


def test_salted_join_distributes_duplicate_rows(at_scale):
    duplicates_df = at_scale.range(100_000, numPartitions=64).selectExpr(
        "id div 1000000 as key"
    )
    joined_df = skew.salted_join(duplicates_df, at_scale.range(3).toDF("key"), ["key"])
    assert get_max_partition_share(joined_df) < 0.2


def test_group_total_keeps_hot_key_distributed(at_scale):
    df = at_scale.range(60_000).selectExpr(
        "if(id < 30000, -1, id div 3) as key", "id", "2L as n"
    )
    totals_df = skew.with_group_total(df, "key", weight="n", member="id")
    assert bag(totals_df, "total") == {(60_000,): 30_000, (6,): 30_000}
    assert get_max_partition_share(totals_df.filter("total > 0")) < 0.1


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "listed"])
@pytest.mark.parametrize("values", [[], ["a", "a", None, "z"]], ids=["none", "some"])
def test_null_key_never_matches(spark, monkeypatch, limit, values):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", limit)
    df = from_lines(spark, ["a", "b", None])
    keys_df = from_lines(spark, values)
    flagged_df = skew.flag_matching_keys(df, keys_df, "is_listed")
    assert bag(flagged_df) == make_bag(("a", bool(values)), ("b", False), (None, False))


def flag_skewed_rows(session, key: str = "id"):
    """Flag 60,000 rows against a lookup, verify the flags and return the collected rows.

    10% of the rows have a null key. The lookup holds nulls and two copies each of 15,000 keys.
    """
    df = session.range(60_000, numPartitions=5).selectExpr(
        f"if(id % 10 = 0, null, {key}) as key",
        "id as block",
        "spark_partition_id() as task",
    )
    keys_df = session.range(0, 60_000, 4).selectExpr(
        f"explode(array({key}, {key}, null)) as key"
    )
    flagged_df = skew.flag_matching_keys(df, keys_df, "is_listed")
    rows = flagged_df.withColumn("moved", spark_partition_id() != col("task")).collect()
    expected = [(n, n % 4 == 0 and n % 10 != 0) for n in range(60_000)]
    assert sorted((row.block, row.is_listed) for row in rows) == expected
    return rows


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_rows_are_not_shuffled_above_key_list_limit(at_scale, key):
    assert not any(row.moved for row in flag_skewed_rows(at_scale, key))


@pytest.mark.parametrize(
    ("limit", "key"),
    [("MAX_BROADCAST_KEYS", "id"), ("MAX_BROADCAST_BYTES", "string(id)")],
)
def test_only_candidate_matches_are_shuffled_above_broadcast_limit(
    at_scale, monkeypatch, limit, key
):
    monkeypatch.setattr(skew, limit, 0)
    shuffled_rows = [row for row in flag_skewed_rows(at_scale, key) if row.moved]
    assert 12_000 <= len(shuffled_rows) < 12_500


def test_saturated_filter_preserves_flags_and_does_not_shuffle_null_keys(
    at_scale, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BLOCKS", 1)
    assert all(row.moved == (row.key is not None) for row in flag_skewed_rows(at_scale))


@pytest.mark.parametrize("limit", [0, 1_000_000], ids=["joined", "broadcast"])
def test_account_erasure_matches_sql_above_key_list_limit(
    spark, awkward_dir, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    remaining_df = maintenance.account_erasure(spark, awkward_dir)
    assert_matches(remaining_df, maintenance.ROWS_AFTER_ERASURE_SQL, awkward_dir)


@pytest.mark.parametrize("crowded", [None, "key = 0", "true"])
def test_splitting_window_partitions_preserves_results(spark, crowded):
    rng, expected = random.Random(2), []
    for key, size in enumerate([150, 1, 9]):
        positions = sorted(rng.sample(range(-300, 300), size))
        padded = [None, *positions, None]
        expected += [
            (key, position, sum(positions[: n + 1]), padded[n], padded[n + 2])
            for n, position in enumerate(positions)
        ]
    df = from_rows(spark, [row[:2] for row in expected], "key int, place long")
    position = col("place")
    window = skew.OrderedGroups(
        ["key"], [position], floor(position / 7), crowded and expr(crowded)
    )
    annotated_df = window.annotate(
        df, {"total": position}, {"before": position}, {"after": position}
    )
    assert bag(annotated_df) == make_bag(*expected)


@pytest.mark.parametrize(
    ("query", "sql", "open_columns"),
    [
        (history.shipment_version_history, history.VERSION_HISTORY_SQL, []),
        (history.status_transitions, history.STATUS_TRANSITIONS_SQL, []),
        (history.scan_history_merge, history.MERGED_SCANS_SQL, []),
        (audits.unchanged_updates, audits.UNCHANGED_VERSIONS_SQL, []),
        (audits.same_time_conflicts, audits.CONFLICTING_TIMESTAMPS_SQL, []),
        (audits.out_of_order_records, audits.LATE_RECORDS_SQL, []),
        (audits.future_dated_shipments, audits.FUTURE_DATED_LATEST_RECORDS_SQL, []),
        (text.word_pair_counts, text.WORD_PAIR_COUNTS_SQL, []),
        (exports.landing_row_ids, exports.LINKED_ROWS_SQL, ["row_id"]),
        (
            maintenance.snapshot_withdraw_batch,
            maintenance.SNAPSHOT_WITHOUT_BATCH_SQL,
            [],
        ),
        (text.word_frequency_law_fit, text.POWER_LAW_FIT_SQL, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_above_size_thresholds(
    spark, awkward_dir, monkeypatch, query, sql, open_columns
):
    monkeypatch.setattr(skew, "CROWDED_GROUP_ROWS", 15)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(word_stats, "_RANKS_PER_CHUNK", 2)
    monkeypatch.setattr("tallyport.plans.exports._ROW_IDS_PER_PIECE_BITS", 5)
    assert_matches(query(spark, awkward_dir), sql, awkward_dir, open_columns)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.records_to_update, ingestion.RECORDS_TO_UPDATE_SQL),
        (history.snapshot_as_of, history.STATE_AS_OF_SQL),
        (history.reshipment_chains, history.RESHIPMENT_CHAINS_SQL),
        (audits.audit_trail_check, audits.AUDIT_FINDINGS_SQL),
        (audits.busiest_shipments, audits.BUSIEST_SHIPMENTS_SQL),
        (text.word_pair_counts, text.WORD_PAIR_COUNTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_above_key_list_limit(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "CROWDED_GROUP_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    assert_matches(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (text.word_count_incremental, text.WORD_TOTALS_BY_RUN_SQL),
        (streams.stream_word_count_once, streams.DEDUPLICATED_WORD_COUNT_SQL),
        (streams.stream_status_changes, streams.STATUS_CHANGES_SQL),
        (streams.stream_silent_shipments, streams.INACTIVITY_GAPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_with_large_stored_tables(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(store, "MIN_BUCKETS", 40)
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    assert_matches(query(spark, awkward_dir), sql, awkward_dir)


def test_ranks_are_continuous_across_range_partitions(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = text.word_rank_coverage(session, sample_dir)
    assert_matches(ranked_df, text.WORD_RANK_COVERAGE_SQL, sample_dir)


def test_medians_are_exact(spark):
    rng, rows, expected = random.Random(3), [], []
    for key, size in enumerate([1, 2, 2, 7, 200]):
        distinct_values = rng.sample(range(-9000, 30_000), size)
        counts = {value: rng.randint(1, 3) for value in distinct_values}
        values = [value for value, n in counts.items() for _ in range(n)]
        rows += [(key, *item) for item in counts.items()]
        expected.append((key, len(values), median_low(values), max(values)))
    histogram_df = from_rows(spark, rows, "key int, value long, n long")
    assert bag(median_of_histogram(histogram_df, ["key"])) == make_bag(*expected)


def test_trace_replacements_handles_long_chains_and_cycles(spark):
    length = 300
    chain = [(n, n - 1 if n else None) for n in range(length)]
    cycle = [(1000 + n, 1000 + (n + 1) % length) for n in range(length)]
    edges_df = from_rows(
        spark, chain + cycle, "shipment_id long, replaces_shipment_id long"
    )
    assert bag(trace_replacements(edges_df)) == make_bag(
        *((n, "ORIGINAL", 0, n) for n, _ in chain),
        *((n, "LOOP", None, None) for n, _ in cycle),
    )


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (text.word_count, 1),
        (text.line_counts, 1),
        (text.words_per_file, 0),
        (ingestion.dedup_within_batch, 1),
        (exports.flatten_package_contents, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_core_queries_avoid_unnecessary_shuffles(
    spark, sample_dir, capsys, query, shuffles
):
    plan = capture_query_plan(query(spark, sample_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert ("partial_" in plan) == bool(shuffles) and "Python" not in plan


def test_records_to_update_prunes_payload_columns(spark, sample_dir, capsys):
    plan = capture_query_plan(ingestion.records_to_update(spark, sample_dir), capsys)
    assert "packages" not in plan and "partial_max_by" in plan


@pytest.mark.parametrize(
    "query",
    [ingestion.records_to_update, audits.snapshot_drift_check, history.snapshot_as_of],
    ids=lambda query: query.__name__,
)
def test_records_are_parsed_once_and_not_shuffled_by_batch_id(
    at_scale, sample_dir, capsys, query
):
    plan = capture_query_plan(query(at_scale, sample_dir), capsys)
    assert "hashpartitioning(batch_id" not in plan and plan.count("RLIKE") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "20, Partial" in capture_query_plan(
        text.top_words_per_folder(spark, sample_dir), capsys
    )
