"""Tests for recovery from executor loss: scratch data locations and task retries."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tallyport.plans import exports
from tallyport.plans.ingestion import ingest
from tallyport.plans.snapshot import SNAPSHOT_TABLE
from tallyport.queries.exports import LINKED_ROWS_SQL
from tallyport.queries.ingestion import FIRST_SNAPSHOT_SQL, SNAPSHOT_COLUMNS
from tallyport.sources.scratch import materialize, make_scratch_path, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tests.compare import assert_matches


def test_scratch_folders_use_checkpoint_dir_and_only_temporary_ones_are_deleted(spark):
    scratch_path = make_scratch_path(spark, "kept")
    materialize(spark.range(1), scratch_path)
    with temporary_folder(spark, "gone") as temp_path:
        materialize(spark.range(1), temp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch_path).parent == Path(temp_path).parent == checkpoint_dir
    assert Path(scratch_path).exists() and not Path(temp_path).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(mock_spark, "stage")


@pytest.fixture
def unsteady_records(spark, awkward_dir):
    """Return landing records whose read tasks always fail at the end of their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    records_df = read_table(spark, awkward_dir, "shipment_landing")
    return records_df.mapInArrow(fail_first_attempt, records_df.schema)


def test_task_retries_do_not_drop_or_duplicate_shipments(
    spark, unsteady_records, awkward_dir, tmp_path
):
    run = ingest(spark, unsteady_records, SNAPSHOT_TABLE, str(tmp_path)).check()
    snapshot_df = (
        TableStore(spark, str(tmp_path))
        .read(SNAPSHOT_TABLE)
        .selectExpr(*SNAPSHOT_COLUMNS)
    )
    assert run.records_added == len(
        assert_matches(snapshot_df, FIRST_SNAPSHOT_SQL, awkward_dir)
    )
    assert run.rows_read == read_table(spark, awkward_dir, "shipment_landing").count()


def test_generated_ids_keep_referential_integrity_after_task_retries(
    unsteady_records, awkward_dir, tmp_path
):
    linked_df = exports.summarize_linked_rows(
        exports.export_with_row_ids(unsteady_records, str(tmp_path))
    )
    assert_matches(linked_df, LINKED_ROWS_SQL, awkward_dir, ["row_id"])
