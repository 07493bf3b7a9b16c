"""Tests for discovering, reading, validating and archiving batch folders."""

from copy import copy
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tallyport.operators.validation import (
    ValidationError,
    require_valid,
    with_modified_at,
)
from tallyport.plans import housekeeping
from tallyport.plans.snapshot import BATCH_LOG_SCHEMA
from tallyport.queries.inputs import read_batch_log
from tallyport.schema import LAST_MODIFIED
from tallyport.sources.landing import (
    LandingArea,
    LandingError,
    require_parquet,
    write_batches,
)
from tallyport.sources.memory import from_rows
from tallyport.sources.tables import is_clustered_by
from tests.rows import (
    RECORD_COLUMNS,
    make_timestamp_str,
    bag,
    write_landing_batch,
    make_bag,
    write_parquet_file,
)


def test_missing_and_empty_paths_raise(spark, tmp_path):
    write_landing_batch(tmp_path / "full/deep/er", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(
        tmp_path / "unfinished/_temporary", (1, 1, make_timestamp_str(1), "A")
    )
    for marker in ("_SUCCESS", "READY", "empty.parquet"):
        (tmp_path / "unfinished" / marker).touch()
    assert require_parquet(spark, str(tmp_path)) and require_parquet(
        spark, f"{tmp_path}/f*/*"
    )
    expected_errors = {
        "absent": "not exist",
        "x*": "not exist",
        "unfinished": "no Parq",
        "u*": "no Parq",
    }
    for pattern, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            require_parquet(spark, f"{tmp_path}/{pattern}")


def test_batch_ids_come_from_folder_names_at_any_depth(spark, tmp_path):
    write_landing_batch(tmp_path / "0001", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(
        tmp_path / "batch_id=0002/hour=3/x", (2, 1, make_timestamp_str(1), "A")
    )
    write_landing_batch(
        tmp_path / "odd [name] +50%", (3, 1, make_timestamp_str(1), "A")
    )
    write_parquet_file(
        tmp_path / "loose.parquet", [(4, 1, make_timestamp_str(1), "A")], RECORD_COLUMNS
    )
    (tmp_path / "0003").mkdir()
    landing = LandingArea(spark, str(tmp_path))
    assert landing.batch_ids() == [
        "0001",
        "0002",
        "0003",
        "loose.parquet",
        "odd [name] +50%",
    ]
    assert bag(landing.read(), "record_id", "batch_id") == make_bag(
        (1, "0001"), (2, "0002"), (3, "odd [name] +50%"), (4, "loose.parquet")
    )
    assert (
        LandingArea(spark, f"file://{tmp_path}/000*").read().first().batch_id == "0001"
    )


def test_arbitrary_batch_ids_round_trip_through_folder_names(spark, tmp_path):
    batch_ids = ["", "007", "a/b=c", "100% *", "é+{x}"]
    write_batches(
        from_rows(spark, enumerate(batch_ids), "n int, batch_id string"),
        str(tmp_path / "l"),
    )
    landing = LandingArea(spark, str(tmp_path / "l"))
    assert landing.batch_ids() == sorted(batch_ids)
    assert bag(landing.read()) == make_bag(*enumerate(batch_ids))


@pytest.mark.parametrize(
    ("batch", "is_ordered"), [("id div 100", True), ("id % 12", False)]
)
def test_write_batches_shuffles_only_unclustered_records(
    spark, tmp_path, batch, is_ordered
):
    records_df = spark.range(1200, numPartitions=32).selectExpr(
        "id", f"string({batch}) as batch_id"
    )
    assert is_clustered_by(records_df, "batch_id") == is_ordered
    write_batches(records_df, str(tmp_path / "l"))
    assert bag(LandingArea(spark, str(tmp_path / "l")).read()) == bag(records_df)
    assert len(list(tmp_path.glob("l/*/*.parquet"))) <= 12 * 4


def test_multi_file_batches_are_copied_without_shuffle(at_scale, tmp_path):
    at_scale.conf.set("spark.sql.files.minPartitionNum", "8")
    for batch in range(8):
        for part in range(8):
            rows = [(n, n, make_timestamp_str(1), "A") for n in range(50 * (part + 1))]
            write_parquet_file(
                tmp_path / f"b{batch}/part-{part}.parquet", rows, RECORD_COLUMNS
            )
    assert is_clustered_by(LandingArea(at_scale, str(tmp_path)).read(), "batch_id")


def test_clustering_check_does_not_evaluate_other_columns(spark):
    columns = (
        "id",
        "string(id % 12) as batch_id",
        "string(raise_error('computed')) as payload",
    )
    records_df = spark.range(1200).selectExpr(*columns).repartition(32, "id")
    assert not is_clustered_by(records_df, "batch_id")


def test_base_path_supports_special_characters(spark, tmp_path):
    base_path = tmp_path / "läng 100% \U0001d433+"
    write_landing_batch(base_path / "batch_id=b1", (1, 1, make_timestamp_str(1), "A"))
    assert bag(LandingArea(spark, f"{base_path}/").read(), "batch_id") == make_bag(
        ("b1",)
    )


def test_batch_id_filter_prunes_files(spark, tmp_path):
    write_landing_batch(tmp_path / "b1", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(tmp_path / "b2", (2, 1, make_timestamp_str(1), "A"))
    records_df = LandingArea(spark, str(tmp_path)).read(prepare=with_modified_at)
    # Corrupt on purpose: opening this file would fail the read.
    (tmp_path / "b2/part-0.parquet").write_bytes(b"made up for the test")
    assert bag(records_df.filter("batch_id <> 'b2'"), "record_id") == make_bag((1,))


def test_folders_with_duplicate_batch_id_raise(spark, tmp_path):
    write_landing_batch(tmp_path / "7", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(tmp_path / "batch_id=7", (2, 1, make_timestamp_str(1), "A"))
    with pytest.raises(LandingError, match="same batch id"):
        LandingArea(spark, str(tmp_path)).read()


def test_schemas_are_merged_by_column_name(spark, tmp_path):
    timestamp_type = pa.timestamp("us", "UTC")
    typed_columns = {
        "flag": pa.bool_(),
        LAST_MODIFIED: timestamp_type,
        "shipment_id": pa.int32(),
    }
    write_landing_batch(
        tmp_path / "old", (1, 1, make_timestamp_str(1), "A"), (2, 2, "bad", "B")
    )
    write_landing_batch(
        tmp_path / "new",
        (True, datetime(2025, 1, 1, 0, 0, 0, 5, UTC), 3),
        columns=typed_columns,
    )
    landing = LandingArea(spark, str(tmp_path))
    base_micros = 1_735_689_600_000_000
    normalized_df = landing.read(prepare=with_modified_at)
    assert bag(
        normalized_df, "shipment_id", "unix_micros(modified_at)", "status", "flag"
    ) == make_bag(
        (1, base_micros, "A", None),
        (2, None, "B", None),
        (3, base_micros + 5, None, True),
    )
    expected_strings = make_bag(
        (make_timestamp_str(1),), ("bad",), ("2025-01-01T00:00:00.000005+0000",)
    )
    assert bag(landing.read(), LAST_MODIFIED) == expected_strings


def test_matching_column_types_skip_per_batch_schema_reads(
    spark, tmp_path, monkeypatch
):
    write_landing_batch(tmp_path / "b1", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(
        tmp_path / "b2",
        (2, 2, make_timestamp_str(1), "A", 7),
        columns=RECORD_COLUMNS | {"new": pa.int8()},
    )
    (tmp_path / "b3").mkdir()
    monkeypatch.delattr(LandingArea, "layout")
    records_df = LandingArea(spark, str(tmp_path)).read()
    assert bag(records_df, "batch_id", "new") == make_bag(("b1", None), ("b2", 7))


def test_inventory_reports_exact_column_names(spark, tmp_path, caplog):
    write_landing_batch(
        tmp_path / "1",
        (1, None),
        columns={" a.b ": pa.int64(), "x`y": pa.list_(pa.string())},
    )
    with caplog.at_level("INFO", "tallyport"):
        inventory_df = housekeeping.inspect_landing(spark, str(tmp_path))
    assert bag(inventory_df) == make_bag(
        (" a.b ", "bigint", 1, 0), ("x`y", "array", 1, 1), ("batch_id", "string", 1, 0)
    )
    assert "' a.b '" in caplog.text and "element: string" in caplog.text


def test_validation_error_names_missing_or_invalid_required_fields(spark):
    schema = f"shipment_id long, {LAST_MODIFIED} string"
    valid_df = from_rows(spark, [(1, make_timestamp_str(1))], schema)
    assert dict(require_valid(valid_df).dtypes) == {
        "shipment_id": "bigint",
        LAST_MODIFIED: "timestamp",
    }
    with pytest.raises(ValidationError, match=LAST_MODIFIED):
        require_valid(valid_df.drop(LAST_MODIFIED))
    with pytest.raises(
        ValidationError, match="1 have no shipment_id.*1 have a bad one"
    ):
        require_valid(
            from_rows(spark, [(None, make_timestamp_str(1)), (2, "bad")], schema)
        )


def test_missing_batch_log_reads_as_empty(spark, tmp_path):
    batch_log_df = read_batch_log(spark, str(tmp_path))
    assert (
        batch_log_df.columns == ["batch_id", "processed_timestamp", "status"]
        and batch_log_df.isEmpty()
    )


def test_interrupted_archiving_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_retire(landing, batch_ids):
        raise OSError("stopped before retiring")

    def run_archive():
        return housekeeping.archive_processed(
            LandingArea(spark, landing_path), archive_path, batch_log_df
        )

    landing_path = str(tmp_path / "landing")
    archive_path = str(tmp_path / "archive")
    write_landing_batch(
        tmp_path / "landing/202501010000",
        *[(1, 1, make_timestamp_str(1), "A")] * 2,
        (2, None, "bad", "B"),
    )
    write_landing_batch(
        tmp_path / "landing/202501011200", *[(3, 1, make_timestamp_str(1), "A")] * 2
    )
    batch_log_df = from_rows(
        spark, [("202501010000", datetime.now(UTC), "SUCCESS")], BATCH_LOG_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LandingArea, "retire", fail_retire)
        run_archive()
    assert run_archive() == ["202501010000"]
    assert run_archive() == []
    assert bag(
        housekeeping.build_batch_inventory(
            LandingArea(spark, landing_path), archive_path
        )
    ) == make_bag(
        ("202501010000", "ARCHIVE", "20250101", 2, 2),
        ("202501011200", "LANDING", None, 2, 1),
    )
    assert set(spark.read.parquet(archive_path).columns) >= set(RECORD_COLUMNS)
    assert (tmp_path / "landing/202501010000/part-0.parquet").exists()


@pytest.fixture
def archiving(spark, tmp_path):
    """Return a callable that archives three records with a record ID and three without."""
    columns_without_id = {
        name: dtype for name, dtype in RECORD_COLUMNS.items() if name != "record_id"
    }
    write_landing_batch(
        tmp_path / "landing/b1", *((n, n, make_timestamp_str(1), "A") for n in range(3))
    )
    write_landing_batch(
        tmp_path / "landing/b2",
        *[(1, make_timestamp_str(1), "A")] * 3,
        columns=columns_without_id,
    )
    log_rows = [(batch_id, datetime.now(UTC), "SUCCESS") for batch_id in ("b1", "b2")]
    landing = LandingArea(spark, str(tmp_path / "landing"), include_retired=True)
    batch_log_df = from_rows(spark, log_rows, BATCH_LOG_SCHEMA)
    return lambda: housekeeping.archive_processed(
        copy(landing), str(tmp_path / "archive"), batch_log_df
    )


def test_records_without_id_are_archived_exactly_once(spark, tmp_path, archiving):
    for _ in range(2):
        assert archiving() == ["b1", "b2"]
        assert spark.read.parquet(str(tmp_path / "archive")).count() == 6


def test_no_folder_is_retired_when_archive_is_incomplete(tmp_path, archiving):
    write_parquet_file(
        tmp_path / "archive/archive_day=b2/0.parquet",
        [("b2",)],
        {"batch_id": pa.string()},
    )
    with pytest.raises(LandingError, match="lacks records of b2"):
        archiving()
    assert not list(tmp_path.glob("landing/*/_RETIRED"))
