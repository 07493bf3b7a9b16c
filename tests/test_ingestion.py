"""Tests for ingestion output and the state left after a failed run.

All records, malformed timestamps and corrupt files here are synthetic test data.
"""

import random
import uuid
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyport.operators.changes import get_upserts, latest_records
from tallyport.operators.validation import get_valid_records
from tallyport.plans import corrections, derived, housekeeping, retention
from tallyport.plans.ingestion import IngestionError, ingest, ingest_and_publish
from tallyport.plans.snapshot import (
    AUDIT_TRAIL_TABLE,
    BATCH_LOG_TABLE,
    CHANGE_LOG_TABLE,
    QUARANTINE_TABLE,
    read_log,
)
from tallyport.schema import LAST_MODIFIED
from tallyport.sources import store as store_module
from tallyport.sources.landing import LandingArea
from tallyport.sources.memory import from_rows
from tallyport.sources.store import TableStore
from tests.rows import (
    RECORD_COLUMNS,
    make_timestamp_str,
    bag,
    write_landing_batch,
    make_bag,
    write_parquet_file,
)

TABLE = "current"


class IngestionHarness:
    """A landing area and a table store in a test's temporary directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landing"
        self.location = str(folder / "store")
        self.arguments = spark, str(self.landing), TABLE, self.location
        self.ingest = partial(ingest, *self.arguments)

    def store(self):
        return TableStore(self.spark, self.location)

    def records(self):
        return LandingArea(self.spark, str(self.landing)).read()

    def snapshot(self):
        return bag(self.store().read(TABLE), "shipment_id", "status")

    def log(self, name, *columns, run=None):
        return bag(read_log(self.store(), name, run and run.run_id), *columns)


@pytest.fixture
def site(spark, tmp_path):
    """Return a harness with one landing batch containing shipments 1 to 3."""
    harness = IngestionHarness(spark, tmp_path)
    write_landing_batch(
        harness.landing / "b1",
        (1, 1, make_timestamp_str(2), "A"),
        (2, 2, make_timestamp_str(2), "A"),
        (3, 3, make_timestamp_str(2), "A"),
    )
    return harness


def test_failure_after_any_step_only_logs_failure_and_retry_succeeds(site):
    site.ingest().check()
    write_landing_batch(
        site.landing / "b2",
        *[(4, 1, make_timestamp_str(3), "later")] * 2,
        (5, 2, make_timestamp_str(2), "same time"),
        (6, 3, make_timestamp_str(1), "earlier"),
        (7, 4, make_timestamp_str(1), "new"),
        (8, None, make_timestamp_str(1), "no id"),
    )
    initial_snapshot = site.snapshot()
    steps = ["validate", "quarantine", "snapshot", "audit", "change_log", "batch_log"]
    for failing_step in steps:

        def inject_failure(step, failing_step=failing_step):
            if step == failing_step:
                raise RuntimeError("power cut")

        failed_run = site.ingest(after_step=inject_failure)
        assert (
            failed_run.status,
            failed_run.failed_step,
            failed_run.records_added,
        ) == ("FAILED", failing_step, 0)
        assert (
            site.snapshot() == initial_snapshot and QUARANTINE_TABLE not in site.store()
        )
    with pytest.raises(IngestionError, match="power cut"):
        failed_run.check()

    run = site.ingest().check()
    assert (run.batches, run.rows_read, run.rows_invalid) == (1, 6, 1)
    assert site.snapshot() == make_bag((1, "later"), (2, "A"), (3, "A"), (4, "new"))
    assert site.log(
        AUDIT_TRAIL_TABLE, "shipment_id", "operation_type", "batch_id"
    ) == make_bag(
        *((n, "INSERT", "b1") for n in (1, 2, 3)),
        (1, "UPDATE", "b2"),
        (4, "INSERT", "b2"),
    )
    assert site.log(CHANGE_LOG_TABLE, "records_added", "records_updated") == make_bag(
        (3, 0), (1, 1)
    )
    assert site.log(BATCH_LOG_TABLE, "batch_id", "status") == make_bag(
        ("b1", "SUCCESS"), ("b2", "SUCCESS"), *[("b2", "FAILED")] * len(steps)
    )
    assert bag(site.store().read(QUARANTINE_TABLE), "record_id", "reason") == make_bag(
        (8, "NULL_ID")
    )


def test_randomized_runs_match_reference_model(site, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    site.ingest().check()
    rng, expected = random.Random(8), {
        n: (make_timestamp_str(2), "A") for n in (1, 2, 3)
    }
    record_ids = iter(rng.sample(range(10, 1000), 200))
    for batch_number in range(2, 7):
        rows = [
            (
                record_id,
                rng.randrange(6 * batch_number),
                make_timestamp_str(rng.randint(1, batch_number)),
                f"v{record_id}",
            )
            for record_id in islice(record_ids, 30)
        ]
        write_landing_batch(
            site.landing / f"b{batch_number}", *rng.sample(rows * 2, len(rows) * 2)
        )
        latest = {
            row[1]: row[2:] for row in sorted(rows, key=lambda row: (row[2], row[0]))
        }
        upserts = {
            key: row
            for key, row in latest.items()
            if key not in expected or expected[key][0] < row[0]
        }
        operations = {key: "UPDATE" if key in expected else "INSERT" for key in upserts}
        expected |= upserts

        run = site.ingest().check()
        counts = Counter(operations.values())
        assert (run.records_added, run.records_updated) == (
            counts["INSERT"],
            counts["UPDATE"],
        )
        assert site.snapshot() == make_bag(
            *((key, status) for key, (_, status) in expected.items())
        )
        audit = site.log(AUDIT_TRAIL_TABLE, "shipment_id", "operation_type", run=run)
        assert audit == make_bag(*operations.items())


def test_run_without_pending_batches_is_noop(site):
    site.ingest().check()
    (site.landing / "b1/part-0.parquet").write_bytes(b"no longer Parquet")
    (site.landing / "still filling").mkdir()
    version = site.store().version
    assert site.ingest().check().batches == 0
    assert site.store().version == version


def test_run_ignores_files_added_after_validation(site):
    def write_late_file(step):
        if step == "validate":
            write_landing_batch(
                site.landing / "b1/straggler",
                (9, 9, make_timestamp_str(1), "unchecked"),
            )

    run = site.ingest(strict=True, after_step=write_late_file).check()
    assert run.rows_read == run.records_added == site.snapshot().total() == 3


def test_missing_landing_path_fails_run(spark, tmp_path):
    run = IngestionHarness(spark, tmp_path).ingest()
    assert run.status == "FAILED" and "does not exist" in run.error


def test_landing_area_with_only_empty_batches_reports_failure(spark, tmp_path):
    site = IngestionHarness(spark, tmp_path)
    (site.landing / "b1").mkdir(parents=True)
    assert "holds no Parquet file" in site.ingest().error
    assert site.ingest(strict=True).refused == {"b1": "has no rows"}


def test_invalid_batches_are_rejected_individually_and_ingested_once_fixed(site):
    id_columns = {"record_id": pa.int64(), "shipment_id": pa.int64()}
    write_landing_batch(site.landing / "no time", (9, 9), columns=id_columns)
    (site.landing / "torn").mkdir()
    (site.landing / "torn/part-0.parquet").write_bytes(b"PAR1 and nothing more")
    run = site.ingest()
    assert run.status == "SUCCESS" and run.records_added == 3
    assert (
        LAST_MODIFIED in run.refused["no time"] and "unreadable" in run.refused["torn"]
    )
    write_landing_batch(site.landing / "torn", (4, 4, make_timestamp_str(1), "A"))
    assert site.ingest().records_added == 1


def test_incompatible_schema_does_not_block_other_batches(site):
    site.ingest().check()
    batches = {
        "narrow": ({"shipment_id": pa.int32()}, (4, 4, make_timestamp_str(3), "B")),
        "retyped": (
            {"status": pa.list_(pa.string())},
            (5, 5, make_timestamp_str(3), ["B"]),
        ),
        "reserved": (
            {"modified_at": pa.string()},
            (6, 6, make_timestamp_str(3), "B", "some day"),
        ),
    }
    for batch_id, (columns, row) in batches.items():
        write_landing_batch(
            site.landing / batch_id, row, columns=RECORD_COLUMNS | columns
        )
    assert site.ingest().refused == {
        "retyped": "status is array, not string",
        "reserved": "modified_at is a reserved name",
    }
    assert site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"), (4, "B"))


def test_every_data_file_is_read_or_its_batch_rejected(site):
    write_parquet_file(
        site.landing / "b1/000001_0",
        [(4, 4, make_timestamp_str(1), "A")],
        RECORD_COLUMNS,
    )
    (site.landing / "b1/READY").touch()
    write_landing_batch(site.landing / "b2", (5, 5, make_timestamp_str(1), "A"))
    (site.landing / "b2/more.csv").write_text("6,6,2025-01-01T00:00:00+0000,A")
    run = site.ingest(strict=True)
    assert run.records_added == 4 and "more.csv" in run.refused["b2"]


@pytest.mark.parametrize("odd_batch", ["b2", "b4"])
def test_initial_load_does_not_coerce_conflicting_types(site, odd_batch):
    for batch_id, dtype, row in [
        ("b3", pa.string(), (4, 4, make_timestamp_str(1), "A", "00123")),
        (odd_batch, pa.int64(), (5, 5, make_timestamp_str(1), "A", 456)),
    ]:
        write_landing_batch(
            site.landing / batch_id, row, columns=RECORD_COLUMNS | {"postcode": dtype}
        )
    with pytest.raises(ValueError, match="postcode is bigint"):
        site.records()
    assert site.ingest().refused == {odd_batch: "postcode is bigint, not string"}
    assert bag(site.store().read(TABLE).dropna(), "postcode") == make_bag(("00123",))


@pytest.mark.parametrize("column", ["shipment_id", "status"])
def test_corrupt_parquet_page_fails_only_its_batch(site, column):
    write_landing_batch(site.landing / "b2", (4, 4, make_timestamp_str(1), "damaged"))
    write_landing_batch(
        site.landing / "b2/sound",
        (5, 5, make_timestamp_str(1), "sound"),
        (6, None, make_timestamp_str(1), "sound"),
    )
    path = site.landing / "b2/part-0.parquet"
    chunk = (
        pq.read_metadata(path).row_group(0).column(list(RECORD_COLUMNS).index(column))
    )
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
    assert list(site.ingest().check(allow_refusals=True).refused) == ["b2"]
    assert (
        site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"))
        and QUARANTINE_TABLE not in site.store()
    )
    assert site.log(BATCH_LOG_TABLE, "batch_id", "fault") == make_bag(
        ("b1", None), ("b2", "UNREADABLE")
    )


def test_file_missing_required_column_fails_batch_but_nulls_do_not(site):
    write_landing_batch(
        site.landing / "b1/nulls", (4, None, make_timestamp_str(1), "A")
    )
    write_landing_batch(site.landing / "b2", (5, 5, make_timestamp_str(1), "A"))
    write_landing_batch(
        site.landing / "b2/no ids",
        (make_timestamp_str(1),),
        columns={LAST_MODIFIED: pa.string()},
    )
    run = site.ingest()
    assert (run.refused, run.records_added, run.rows_invalid) == (
        {"b2": "lacks shipment_id"},
        3,
        1,
    )


def test_only_newer_record_restores_archived_shipment(spark, site):
    write_landing_batch(
        site.landing / "b2",
        *((n, n, make_timestamp_str(3), " delivered") for n in (4, 5, 6)),
    )
    site.ingest().check()
    cutoff = datetime(2025, 1, 4, tzinfo=UTC)
    archive = partial(retention.archive_finished, spark, TABLE, site.location, cutoff)
    assert [archive().count(), archive().count()] == [3, 0]
    write_landing_batch(
        site.landing / "b3",
        (7, 4, make_timestamp_str(3), "stale"),
        (8, 5, make_timestamp_str(5), "RETURNED"),
    )
    assert site.ingest().check().records_updated == 1
    assert site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"), (5, "RETURNED"))
    assert bag(site.store().read(f"{TABLE}_archive"), "shipment_id") == make_bag(
        (4,), (6,)
    )


def test_retrying_interrupted_erasure_removes_all_account_data(
    spark, tmp_path, monkeypatch
):
    def fail_commit(store):
        raise OSError("stopped between the folders and the tables")

    source = IngestionHarness(spark, tmp_path / "old")
    target = IngestionHarness(spark, tmp_path / "new")
    columns = RECORD_COLUMNS | {
        "account_id": pa.int64(),
        "replaces_shipment_id": pa.int64(),
    }
    rows = [
        (1, 1, make_timestamp_str(1), "A", 7, None),
        (2, 1, make_timestamp_str(2), "A", 8, None),
        (3, 2, make_timestamp_str(1), "A", 8, 1),
    ]
    write_landing_batch(
        source.landing / "b1",
        *rows,
        (4, None, make_timestamp_str(1), "A", 7, None),
        columns=columns,
    )
    source.ingest().check()
    paths = str(source.landing), source.location, str(target.landing), target.location
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_commit)
        retention.erase_accounts(spark, [7], *paths)
    removed_counts = {
        TABLE: 1,
        "landing": 3,
        AUDIT_TRAIL_TABLE: 1,
        QUARANTINE_TABLE: 1,
        BATCH_LOG_TABLE: 0,
        CHANGE_LOG_TABLE: 0,
    }
    assert [retention.erase_accounts(spark, [7], *paths) for _ in range(2)] == [
        removed_counts
    ] * 2
    assert target.ingest().check().batches == 0
    reader = spark.read.schema("shipment_id long, replaces_shipment_id long")
    all_rows_df = reader.parquet(str(tmp_path / "new"), recursiveFileLookup=True)
    assert set(bag(all_rows_df.dropna("all"))) == {(2, None)}


def test_strict_mode_writes_nothing_from_invalid_batch(site):
    write_landing_batch(
        site.landing / "b2",
        (4, 1, make_timestamp_str(9), "fine"),
        (5, 5, "bad", "flawed"),
    )
    write_landing_batch(site.landing / "b3")
    run = site.ingest(strict=True)
    assert run.refused == {"b2": "has invalid rows", "b3": "has no rows"}
    assert (
        site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"))
        and QUARANTINE_TABLE not in site.store()
    )
    assert site.ingest(strict=True).refused == run.refused


def test_batch_by_batch_audits_every_write_and_keeps_first_on_timestamp_tie(site):
    write_landing_batch(site.landing / "b2", (4, 1, make_timestamp_str(3), "first"))
    write_landing_batch(
        site.landing / "b3",
        (5, 1, make_timestamp_str(3), "second"),
        (6, 2, make_timestamp_str(4), "B"),
    )
    site.ingest(batch_by_batch=True).check()
    assert site.snapshot() == make_bag((1, "first"), (2, "B"), (3, "A"))
    assert site.log(AUDIT_TRAIL_TABLE, "shipment_id", "batch_id") == make_bag(
        (1, "b1"), (2, "b1"), (3, "b1"), (1, "b2"), (2, "b3")
    )


def test_batch_with_different_columns_evolves_snapshot_schema(site):
    site.ingest().check()
    columns = {
        name: dtype for name, dtype in RECORD_COLUMNS.items() if name != "status"
    }
    write_landing_batch(
        site.landing / "b2",
        (True, 4, 1, make_timestamp_str(3)),
        columns={"flag": pa.bool_()} | columns,
    )
    site.ingest().check()
    assert bag(site.store().read(TABLE), "shipment_id", "status", "flag") == make_bag(
        (1, None, True), (2, "A", None), (3, "A", None)
    )


def test_accepts_minimal_schema_with_string_ids(spark, tmp_path):
    site = IngestionHarness(spark, tmp_path)
    columns = {"shipment_id": pa.string(), LAST_MODIFIED: pa.string()}
    for batch_id, day in (("b1", 1), ("b2", 2)):
        write_landing_batch(
            site.landing / batch_id,
            ("S-1", make_timestamp_str(day)),
            ("S-2", make_timestamp_str(1)),
            columns=columns,
        )
        site.ingest().check()
    assert site.log(AUDIT_TRAIL_TABLE, "shipment_id", "operation_type") == make_bag(
        ("S-1", "INSERT"), ("S-2", "INSERT"), ("S-1", "UPDATE")
    )


def test_tie_breaking_without_record_ids_is_independent_of_row_order(spark):
    rows = [(1, make_timestamp_str(1), status) for status in ("A", None, "C", "D")]
    schema = f"shipment_id long, {LAST_MODIFIED} string, status string"
    input_dfs = [
        from_rows(spark, ordered_rows, schema) for ordered_rows in (rows, rows[::-1])
    ]
    results = [bag(latest_records(get_valid_records(df))) for df in input_dfs]
    assert results[0] == results[1] and results[0].total() == 1


def test_initial_load_registers_all_tables_and_replace_ignores_timestamps(spark, site):
    dataset = f"d_{uuid.uuid4().hex}"
    ingest_and_publish(*site.arguments, dataset).check()
    tables = {t.name: t.tableType for t in spark.catalog.listTables(dataset)}
    assert tables == dict.fromkeys(
        [TABLE, AUDIT_TRAIL_TABLE, BATCH_LOG_TABLE, CHANGE_LOG_TABLE], "EXTERNAL"
    )
    write_landing_batch(site.landing / "b2", (4, 1, make_timestamp_str(1), "earlier"))
    for _ in range(2):
        corrections.replace_rows(
            site.records().filter("batch_id = 'b2'"), f"{dataset}.{TABLE}"
        )
        stored_rows = bag(spark.table(f"{dataset}.{TABLE}"), "shipment_id", "status")
        assert stored_rows == make_bag((1, "earlier"), (2, "A"), (3, "A"))


def test_backfill_reads_only_its_range_and_is_idempotent(site):
    (site.landing / "b9").mkdir()
    (site.landing / "b9/part-0.parquet").write_bytes(b"outside the range")
    assert corrections.backfill(*site.arguments, "b0", "b1").count() == 3
    version = site.store().version
    assert corrections.backfill(*site.arguments, "b0", "b1").isEmpty()
    assert corrections.backfill(*site.arguments, "b2", "b3").isEmpty()
    assert (
        site.store().version == version
        and site.log(AUDIT_TRAIL_TABLE, "shipment_id").total() == 3
    )


def test_withdrawal_never_restores_from_withdrawn_batch(site):
    write_landing_batch(
        site.landing / "b2",
        (4, 1, make_timestamp_str(3), "bad"),
        (5, 4, make_timestamp_str(3), "bad"),
    )
    write_landing_batch(site.landing / "b3", (6, 1, make_timestamp_str(4), "worse"))
    site.ingest().check()
    withdraw = partial(corrections.withdraw_batch, site.records(), TABLE, site.location)
    rollback_dfs = [withdraw("b2"), withdraw("b3")]
    assert list(map(bag, rollback_dfs)) == [
        make_bag((4, "DELETE")),
        make_bag((1, "RESTORE")),
    ]
    assert site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"))
    audit = site.log(AUDIT_TRAIL_TABLE, "shipment_id", "operation_type", "batch_id")
    assert (
        audit >= make_bag((4, "DELETE", "b2"), (1, "RESTORE", "b1"))
        and audit.total() == 6
    )


@pytest.mark.parametrize(
    "from_archive", [False, True], ids=["retired folders", "archive"]
)
def test_withdrawal_restores_from_archived_batches(spark, site, tmp_path, from_archive):
    landing_path = str(site.landing)
    archive_path = str(tmp_path / "archive")
    site.ingest().check()
    batch_log_df = read_log(site.store(), BATCH_LOG_TABLE)
    housekeeping.archive_processed(
        LandingArea(spark, landing_path), archive_path, batch_log_df
    )
    write_landing_batch(site.landing / "b2", (4, 1, make_timestamp_str(3), "bad"))
    site.ingest().check()
    records_df = housekeeping.read_all_records(
        spark, landing_path, archive_path if from_archive else None
    )
    corrections.withdraw_batch(records_df, TABLE, site.location, "b2")
    assert site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"))


def test_skipped_batch_is_excluded_from_retries_and_restores(spark, site):
    write_landing_batch(
        site.landing / "b2",
        (4, 1, make_timestamp_str(3), "doubtful"),
        (5, None, make_timestamp_str(3), "flawed"),
    )
    write_landing_batch(site.landing / "b3", (6, 1, make_timestamp_str(4), "bad"))
    assert list(site.ingest(strict=True).refused) == ["b2"]
    with pytest.raises(ValueError, match="b3 is not pending"):
        corrections.skip_batches(spark, site.location, ["b2", "b3"], "never resent")
    corrections.skip_batches(spark, site.location, ["b2"], "never resent")
    assert site.ingest(strict=True).check().batches == 0
    corrections.withdraw_batch(site.records(), TABLE, site.location, "b3")
    assert site.snapshot() == make_bag((1, "A"), (2, "A"), (3, "A"))


def test_backfill_includes_retired_folders(spark, site):
    LandingArea(spark, str(site.landing)).retire(["b1"])
    assert corrections.backfill(*site.arguments, "b1", "b1").count() == 3


def test_repairs_are_idempotent_and_exclude_withdrawn_batches(spark, site):
    repair = partial(corrections.apply_repairs, spark, TABLE, site.location)
    assert repair().isEmpty()
    write_landing_batch(
        site.landing / "b2",
        (4, 1, "2025-01-03 00:00:00Z", "later"),
        (5, 2, "2025-01-01T00:00:00Z", "overtaken"),
        (6, 3, "2025-01-03T00:00:00", "ambiguous"),
        (7, None, "2025-01-03T00:00:00Z", "no id"),
    )
    write_landing_batch(
        site.landing / "b3", (8, 5, "2025-01-03T00:00:00Z", "withdrawn")
    )
    site.ingest().check()
    corrections.withdraw_batch(site.records(), TABLE, site.location, "b3")
    columns = site.store().schema(TABLE).names
    assert bag(repair()) == make_bag((1, "UPDATE"))
    assert repair().isEmpty()
    assert site.snapshot() == make_bag((1, "later"), (2, "A"), (3, "A"))
    assert site.store().schema(TABLE).names == columns
    assert site.log(AUDIT_TRAIL_TABLE, "batch_id") == make_bag(*[("b1",)] * 3, ("b2",))


def test_derived_table_updates_are_idempotent(spark, awkward_dir, tmp_path):
    snapshot_df = spark.read.parquet(f"{awkward_dir}/shipment_snapshot.parquet")
    valid_df = get_valid_records(
        spark.read.parquet(f"{awkward_dir}/shipment_landing.parquet")
    )
    upserts_df = get_upserts(valid_df, snapshot_df, derived.TOTALS_KEY)
    store, states = TableStore(spark, str(tmp_path)), []
    derived.create_package_table(store, snapshot_df)
    derived.create_status_totals(store, snapshot_df)
    for is_first in (True, False):
        derived.sync_package_table(store, upserts_df)
        assert derived.refresh_status_totals(store, upserts_df, "run-1") == is_first
        store.commit()
        store = TableStore(spark, str(tmp_path))
        states.append([bag(store.read(name), "to_json(struct(*))") for name in store])
    assert states[0] == states[1]
