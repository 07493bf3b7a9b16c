"""Tests for approximate queries against exact results, and for models on held-out shipments."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tallyport.plans import models, summaries
from tallyport.queries import estimates
from tallyport.queries.streams import STREAM_WORD_COUNT_SQL
from tallyport.sources import files
from tallyport.sources.tables import read_table
from tests.compare import to_records, run_sql


def pair_with_exact_rows(result_df, sql, data_dir, *key_columns):
    """Pair result rows with exact SQL rows by key. Both sides must have the same keys."""
    rows = to_records(result_df.toArrow())
    exact_rows = to_records(run_sql(sql, data_dir))
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows) == len(rows_by_key) == len(exact_rows) > 0
    return [
        (rows_by_key[tuple(exact[name] for name in key_columns)], exact)
        for exact in exact_rows
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_vocabulary_estimate_is_within_five_percent(spark, data_dir):
    result_df = estimates.approx_vocabulary_by_day(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        result_df, estimates.EXACT_VOCABULARY_SQL, data_dir, "day"
    ):
        assert row["words"] == exact["words"]
        assert row["distinct_words"] == approx_count(exact["distinct_words"])
        assert row["distinct_so_far"] == approx_count(exact["distinct_so_far"])


def test_word_sketches_support_incremental_updates(spark, sample_dir, tmp_path):
    lines_df = read_table(spark, sample_dir, "line_stream")
    for condition in ("arrived_at < '2025-01-02'", "arrived_at >= '2025-01-02'"):
        summaries.update_word_sketches(lines_df.filter(condition), str(tmp_path))
    result_df = summaries.estimate_daily_vocabulary(spark, str(tmp_path))
    for row, exact in pair_with_exact_rows(
        result_df, estimates.EXACT_VOCABULARY_SQL, sample_dir, "day"
    ):
        assert row["words"] == exact["words"]
        assert row["distinct_words"] == approx_count(exact["distinct_words"])


def test_active_shipment_estimate_is_within_five_percent(spark, data_dir):
    result_df = estimates.approx_active_shipments(spark, data_dir)
    sql = estimates.EXACT_ACTIVE_SHIPMENTS_SQL
    for row, exact in pair_with_exact_rows(result_df, sql, data_dir, "carrier", "day"):
        assert row["row_count"] == exact["row_count"]
        assert row["shipments"] == approx_count(exact["shipments"])
        assert row["shipments_7d"] == approx_count(exact["shipments_7d"])


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = {
        row["word"]: row["n"]
        for row in to_records(run_sql(STREAM_WORD_COUNT_SQL, data_dir))
    }
    total = sum(exact_counts.values())
    rows = estimates.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in exact_counts.items() if n >= total / 500
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact_counts[word] >= total / 1000 >= abs(exact_counts[word] - estimate)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result_df = estimates.approx_landing_lag(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        result_df, estimates.SORTED_LAGS_SQL, data_dir, "batch_id"
    ):
        lags, n = exact["lags"], len(exact["lags"])
        assert (row["n"], row["max_lag"]) == (n, lags[-1])
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            tolerance = n / 200 + 1
            acceptable_lags = [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - quantile * n) <= tolerance
            ]
            assert row[name] in acceptable_lags


def test_known_shipment_lookup_has_no_false_negatives(spark, data_dir):
    result_df = estimates.approx_known_shipments(spark, data_dir)
    pairs = pair_with_exact_rows(
        result_df, estimates.EXACT_KNOWN_SHIPMENTS_SQL, data_dir, "shipment_id"
    )
    assert all(row["row_count"] == exact["row_count"] for row, exact in pairs)
    assert all(row["maybe_stored"] for row, exact in pairs if exact["is_stored"])
    false_positive_flags = [
        row["maybe_stored"] for row, exact in pairs if not exact["is_stored"]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_keys = 400_000
    summaries.write_bloom_filter(
        spark.range(num_keys).toDF("shipment_id"), str(tmp_path)
    )
    probe_df = spark.range(2 * num_keys).toDF("shipment_id")
    marked_df = summaries.mark_possibly_stored(probe_df, str(tmp_path))
    hits = dict(
        marked_df.filter("maybe_stored")
        .groupBy(col("shipment_id") < num_keys)
        .count()
        .collect()
    )
    assert hits[True] == num_keys and hits[False] < 0.005 * num_keys
    assert files.total_size(spark, str(tmp_path)) * 8 < 24 * num_keys


def build_outcomes_sql(condition):
    return f"select * from ({estimates.DELIVERY_OUTCOMES_SQL}) where {condition}"


def test_transit_time_model_beats_mean_baseline_on_held_out_shipments(
    spark, sample_dir
):
    training = run_sql(
        build_outcomes_sql("is_training and actual_hours is not null"), sample_dir
    )
    training_mean = fmean(training["actual_hours"].to_pylist())
    rows = estimates.transit_time_model(spark, sample_dir).dropna().collect()
    model_mae = fmean(abs(row.predicted_hours - row.actual_hours) for row in rows)
    assert model_mae <= 0.7 * fmean(
        abs(training_mean - row.actual_hours) for row in rows
    )


def test_late_risk_model_meets_auc_threshold(spark, sample_dir):
    rows = estimates.late_delivery_risk(spark, sample_dir).collect()
    late_scores, on_time_scores = (
        [row.risk for row in rows if row.was_late is label] for label in (True, False)
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in late_scores for b in on_time_scores)
        >= 0.75
    )


def test_models_learn_synthetic_pattern_despite_edge_case_values(spark, tmp_path):
    """Carrier 0 takes 20 hours and carrier 1 takes 60; the promised transit time is 36 hours."""
    shipments_df = spark.range(600).selectExpr(
        "id",
        "string(id % 2) as carrier",
        "array('EXPRESS', '', null)[int(id % 3)] as service_level",
        "if(id < 500, string(id % 7), 'never seen') as origin_depot",
        "if(id % 11 = 0, null, named_struct('depot', 'Q1')) as destination",
        "double(array('2.5', '0', '-1', 'NaN', null)[int(id % 5)]) as weight_kg",
        "timestamp_seconds(id * 3600) as created_at",
        "timestamp_seconds((id + 36) * 3600) as promised_at",
        "timestamp_seconds((id + 20 + id % 2 * 40) * 3600) as delivered_at",
    )
    train_df = shipments_df.filter("id < 400")
    test_df = shipments_df.filter("id >= 400")
    assert models.train_transit_time(train_df, f"{tmp_path}/hours")
    assert models.train_late_risk(train_df, f"{tmp_path}/risk")
    predictions_df = models.predict_transit_time(test_df, f"{tmp_path}/hours")
    for row in models.score_late_risk(predictions_df, f"{tmp_path}/risk").collect():
        is_slow = row.carrier == "1"
        assert row.predicted_hours == pytest.approx(60 if is_slow else 20, rel=0.1)
        assert row.risk == pytest.approx(float(is_slow), abs=0.1)


def test_every_held_out_shipment_gets_a_prediction(spark, awkward_dir):
    holdout_args = build_outcomes_sql("not is_training"), awkward_dir, "shipment_id"
    for row, exact in pair_with_exact_rows(
        estimates.transit_time_model(spark, awkward_dir), *holdout_args
    ):
        assert (
            0 < row["predicted_hours"] < 1000
            and row["actual_hours"] == exact["actual_hours"]
        )
    for row, exact in pair_with_exact_rows(
        estimates.late_delivery_risk(spark, awkward_dir), *holdout_args
    ):
        assert 0 <= row["risk"] <= 1 and row["was_late"] == exact["was_late"]


@pytest.mark.parametrize(
    ("train", "predict"),
    [
        (models.train_transit_time, models.predict_transit_time),
        (models.train_late_risk, models.score_late_risk),
    ],
    ids=["transit time", "late risk"],
)
def test_models_handle_empty_and_single_row_training_sets(
    spark, sample_dir, tmp_path, train, predict
):
    snapshot_df = read_table(spark, sample_dir, "shipment_snapshot")
    model_path = str(tmp_path / "model")
    assert not train(snapshot_df.filter("delivered_at is null"), model_path)
    on_time_df = snapshot_df.filter(
        "created_at < delivered_at and delivered_at < promised_at"
    )
    assert train(on_time_df.orderBy("shipment_id").limit(1), model_path)
    (prediction,) = (
        predict(snapshot_df, model_path).drop(*snapshot_df.columns).distinct().collect()
    )
    assert 0 <= prediction[0] < 1000
