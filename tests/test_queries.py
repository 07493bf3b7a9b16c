"""Compare each exact query with its reference SQL on the sample and edge-case tables."""

from pathlib import Path

import pytest

from tallyport.queries import (
    audits,
    get_queries_by_name,
    exports,
    history,
    ingestion,
    landing,
    maintenance,
    streams,
    text,
)
from tests.compare import assert_matches, run_sql

REFERENCE_SQL = {
    text.word_count: text.WORD_COUNT_SQL,
    text.word_count_files: text.WORD_COUNT_SQL,
    text.text_lines_copy: text.ALL_LINES_SQL,
    text.words_per_file: text.WORDS_PER_FILE_SQL,
    text.line_counts: text.LINE_COUNTS_SQL,
    text.word_count_custom_splitter: text.NORMALIZED_WORD_COUNT_SQL,
    text.word_counts_files_and_stream: text.WORD_COUNT_BY_SOURCE_SQL,
    text.word_count_incremental: text.WORD_TOTALS_BY_RUN_SQL,
    text.top_words_per_folder: text.TOP_WORDS_PER_FOLDER_SQL,
    text.word_frequency_law_fit: text.POWER_LAW_FIT_SQL,
    text.word_rank_coverage: text.WORD_RANK_COVERAGE_SQL,
    text.word_pair_counts: text.WORD_PAIR_COUNTS_SQL,
    text.daily_rising_words: text.DAILY_RISING_WORDS_SQL,
    landing.landing_schema_inventory: landing.SCHEMA_INVENTORY_SQL,
    landing.pending_batches: landing.PENDING_BATCHES_SQL,
    landing.batch_volume_alerts: landing.VOLUME_ALERTS_SQL,
    landing.required_fields_report: landing.REQUIRED_FIELDS_SQL,
    landing.validated_records: landing.VALID_RECORDS_SQL,
    landing.quarantine_invalid_records: landing.INVALID_RECORDS_SQL,
    landing.quarantine_repair: landing.REPAIRED_RECORDS_SQL,
    landing.payload_rule_violations: landing.RULE_VIOLATIONS_SQL,
    landing.landing_column_profile: landing.COLUMN_PROFILE_SQL,
    landing.landing_archive: landing.INVENTORY_AFTER_ARCHIVING_SQL,
    ingestion.snapshot_ingest: ingestion.INGESTED_SNAPSHOT_SQL,
    ingestion.snapshot_first_load: ingestion.FIRST_SNAPSHOT_SQL,
    ingestion.snapshot_ingest_rerun: ingestion.TWO_RUN_SUMMARIES_SQL,
    ingestion.snapshot_ingest_restart: ingestion.AUDIT_TRAIL_AFTER_RUN_SQL,
    ingestion.dedup_within_batch: ingestion.LATEST_PER_BATCH_SQL,
    ingestion.records_to_update: ingestion.RECORDS_TO_UPDATE_SQL,
    ingestion.record_outcomes_by_batch: ingestion.RECORD_OUTCOMES_SQL,
    ingestion.snapshot_version_diff: ingestion.FIELD_DIFFERENCES_SQL,
    maintenance.snapshot_backfill: maintenance.BACKFILLED_SNAPSHOT_SQL,
    maintenance.snapshot_apply_repairs: maintenance.SNAPSHOT_WITH_REPAIRS_SQL,
    maintenance.snapshot_withdraw_batch: maintenance.SNAPSHOT_WITHOUT_BATCH_SQL,
    maintenance.snapshot_replace_upsert: maintenance.REPLACED_SNAPSHOT_SQL,
    maintenance.package_table_sync: maintenance.SYNCED_PACKAGES_SQL,
    maintenance.status_totals_refresh: maintenance.STATUS_TOTALS_SQL,
    exports.flatten_package_contents: exports.PACKAGE_CONTENTS_SQL,
    exports.flatten_scans_outer: exports.SNAPSHOT_SCANS_SQL,
    exports.record_fingerprints: exports.FINGERPRINTS_SQL,
    exports.snapshot_export_by_day: exports.EXPORT_MANIFEST_SQL,
    history.shipment_version_history: history.VERSION_HISTORY_SQL,
    history.snapshot_as_of: history.STATE_AS_OF_SQL,
    history.status_transitions: history.STATUS_TRANSITIONS_SQL,
    history.daily_status_backlog: history.DAILY_STATUS_COUNTS_SQL,
    history.scan_history_merge: history.MERGED_SCANS_SQL,
    history.reshipment_chains: history.RESHIPMENT_CHAINS_SQL,
    audits.unchanged_updates: audits.UNCHANGED_VERSIONS_SQL,
    audits.same_time_conflicts: audits.CONFLICTING_TIMESTAMPS_SQL,
    audits.out_of_order_records: audits.LATE_RECORDS_SQL,
    audits.future_dated_shipments: audits.FUTURE_DATED_LATEST_RECORDS_SQL,
    audits.busiest_shipments: audits.BUSIEST_SHIPMENTS_SQL,
    audits.snapshot_drift_check: audits.SNAPSHOT_DRIFT_SQL,
    audits.audit_trail_check: audits.AUDIT_FINDINGS_SQL,
    audits.change_log_from_audit: audits.REBUILT_CHANGE_LOG_SQL,
    streams.stream_word_count: streams.STREAM_WORD_COUNT_SQL,
    streams.stream_daily_word_count: streams.DAILY_WORD_COUNT_SQL,
    streams.stream_source_sessions: streams.SOURCE_SESSIONS_SQL,
    streams.stream_sliding_top_words: streams.SLIDING_TOP_WORDS_SQL,
    streams.stream_word_panes: streams.WORD_PANES_SQL,
    streams.stream_late_lines: streams.HOURLY_LATENESS_SQL,
    streams.stream_word_count_once: streams.DEDUPLICATED_WORD_COUNT_SQL,
    streams.stream_snapshot_upsert: streams.STREAMED_SNAPSHOT_SQL,
    streams.stream_landing_validation: streams.ROUTED_RECORDS_SQL,
    streams.stream_status_changes: streams.STATUS_CHANGES_SQL,
    streams.stream_silent_shipments: streams.INACTIVITY_GAPS_SQL,
    streams.stream_word_count_live: streams.RUNNING_WORD_TOTALS_SQL,
    ingestion.catalog_scheduled_ingest: ingestion.SNAPSHOT_AFTER_EACH_RUN_SQL,
    landing.ingestion_daily_monitor: landing.DAILY_HEALTH_SQL,
    maintenance.snapshot_retention: maintenance.LIVE_AND_ARCHIVED_SQL,
    maintenance.account_erasure: maintenance.ROWS_AFTER_ERASURE_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert assert_matches(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, query in get_queries_by_name().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in readme


def test_path_check_counts_files_only_for_paths_with_data(spark, data_dir):
    result_df = landing.landing_path_check(spark, data_dir)
    rows = assert_matches(result_df, landing.PATH_STATES_SQL, data_dir, ["file_count"])
    assert {row["state"] for row in rows} == {"OK", "EMPTY", "MISSING"}
    assert all((row["file_count"] > 0) == (row["state"] == "OK") for row in rows)


def test_strict_ingestion_logs_every_pending_batch(spark, data_dir):
    result_df = ingestion.snapshot_ingest_strict(spark, data_dir)
    rows = assert_matches(
        result_df, ingestion.STRICT_OUTCOMES_SQL, data_dir, ["processed_timestamp"]
    )
    assert {row["status"] for row in rows} == {"SUCCESS", "FAILED"}
    assert all(row["processed_timestamp"] for row in rows)


def test_catch_up_logs_every_batch(spark, data_dir):
    result_df = ingestion.snapshot_catch_up_by_batch(spark, data_dir)
    timestamp_col = "batch_processed_timestamp"
    rows = assert_matches(
        result_df, ingestion.CHANGES_PER_BATCH_SQL, data_dir, [timestamp_col]
    )
    assert rows and all(row[timestamp_col] for row in rows)


def test_row_ids_are_unique_and_order_duplicates_by_copy_number(spark, data_dir):
    result_df = exports.landing_row_ids(spark, data_dir)
    rows = assert_matches(result_df, exports.LINKED_ROWS_SQL, data_dir, ["row_id"])
    assert len({row["row_id"] for row in rows if row["row_id"] >= 0}) == len(rows)
    sorted_by_id = sorted(rows, key=lambda row: (row["record_id"], row["row_id"]))
    assert sorted_by_id == sorted(
        rows, key=lambda row: (row["record_id"], row["copy_no"])
    )


def test_flattened_tables_contain_every_array_element(spark, data_dir):
    manifest = exports.flatten_any_schema(spark, data_dir).collect()
    row_counts_sql = """
        select count(*) as shipment, sum(len(packages))::bigint as shipment_packages,
            sum(list_sum([len(p.contents) for p in packages]))::bigint
                as shipment_packages_contents,
            sum(len(scans))::bigint as shipment_scans
        from shipment_landing"""
    assert [{t.table_name: t.row_count for t in manifest}] == run_sql(
        row_counts_sql, data_dir
    ).to_pylist()
