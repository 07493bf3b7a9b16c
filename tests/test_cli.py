"""End-to-end tests for the CLI commands."""

import json
from pathlib import Path
from threading import Timer

import pyarrow as pa
import pytest

from tallyport.cli import EXIT_BATCHES_REFUSED, EXIT_FAILED, main
from tallyport.plans.snapshot import BATCH_LOG_TABLE, SNAPSHOT_TABLE
from tallyport.schema import LAST_MODIFIED
from tallyport.sources.store import TableStore
from tallyport.streaming.lines import close_stream
from tests.rows import (
    make_timestamp_str,
    bag,
    write_landing_batch,
    make_bag,
    write_parquet_file,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> tuple[int, str]:
        return main(command_line.split()), capsys.readouterr().out.replace(" ", "")

    return run_command


def test_text_commands(run, tmp_path):
    (tmp_path / "in.txt").write_text("tick tock\ntick")
    assert run(f"copy-lines --input {tmp_path}/in.txt --output {tmp_path}/copy")[0] == 0
    assert "|tick|2|\n|tock|1|" in run(f"word-count --input {tmp_path}/copy")[1]


def test_missing_path_is_reported_without_traceback(run, tmp_path, caplog):
    assert run(f"inspect --landing {tmp_path}/absent")[0] == EXIT_FAILED
    assert "absent does not exist" in caplog.text and "Traceback" not in caplog.text


def test_snapshot_commands(spark, run, tmp_path):
    path_args = f"--landing {tmp_path}/landing --location {tmp_path}/store"
    assert run(f"ingest {path_args}")[0] == EXIT_FAILED
    write_landing_batch(tmp_path / "landing/b1", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(
        tmp_path / "landing/b2",
        (2, 1, make_timestamp_str(2), "B"),
        (3, None, make_timestamp_str(2), "B"),
    )
    assert "|shipment_id|bigint|3|1|" in run(f"inspect --landing {tmp_path}/landing")[1]
    assert run(f"ingest {path_args} --strict")[0] == EXIT_BATCHES_REFUSED
    exit_code, output = run(f"ingest {path_args}")
    assert exit_code == 0 and json.loads(output)["records_updated"] == 1
    assert "|RESTORE|1|" in run(f"withdraw {path_args} --batch b2")[1]
    assert (
        "|UPDATE|1|" in run(f"backfill {path_args} --first-batch b2 --last-batch b2")[1]
    )
    assert json.loads(run(f"archive {path_args} --archive {tmp_path}/archive")[1]) == [
        "b1",
        "b2",
    ]
    run(f"publish --location {tmp_path}/store --dataset from_command_line")
    assert spark.table(f"from_command_line.{SNAPSHOT_TABLE}").first().status == "B"


def test_existing_snapshot_is_adopted_repaired_and_exported(spark, run, tmp_path):
    location_arg = f"--location {tmp_path}/store"
    path_args = f"--landing {tmp_path}/landing {location_arg}"
    snapshot_schema = {
        "shipment_id": pa.int64(),
        LAST_MODIFIED: pa.timestamp("us", "UTC"),
    }
    write_parquet_file(tmp_path / "old.parquet", [(1, None)], snapshot_schema)
    batch_log_schema = {"batch_id": pa.string(), "status": pa.string()}
    write_parquet_file(tmp_path / "log.parquet", [("b1", "SUCCESS")], batch_log_schema)
    run(
        f"adopt {location_arg} --snapshot {tmp_path}/old.parquet --batch-log {tmp_path}/log.parquet"
    )
    write_landing_batch(
        tmp_path / "landing/b1", (1, 5, make_timestamp_str(1), "done before")
    )
    write_landing_batch(tmp_path / "landing/b2", (2, 2, "2025-01-02T00:00:00Z", "A"))
    (tmp_path / "landing/b3").mkdir()
    assert run(f"write-off {location_arg} --reason empty b3")[0] == 0
    assert json.loads(run(f"pending {path_args}")[1]) == ["b2"]
    assert json.loads(run(f"ingest {path_args}")[1])["rows_invalid"] == 1
    assert "|INSERT|1|" in run(f"repair {location_arg}")[1]
    exported_df = spark.read.parquet(
        run(f"export {location_arg} --output {tmp_path}/out")[1].strip()
    )
    assert bag(exported_df, "shipment_id", "day") == make_bag((1, 0), (2, 2))
    unused_folders = json.loads(run(f"unused-folders {location_arg}")[1])
    active_folders = TableStore(spark, f"{tmp_path}/store").folders(SNAPSHOT_TABLE)
    assert unused_folders and not {
        f"file:{folder}" for folder in active_folders
    }.intersection(unused_folders)


def test_queries_are_listed_and_run_by_name(spark, run, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "pending_batches: List the backlog" in capsys.readouterr().out
    assert (
        run(f"query pending_batches --data {awkward_dir} --output {tmp_path}/out")[0]
        == 0
    )
    assert "failed_attempts" in spark.read.parquet(f"{tmp_path}/out").columns


def test_stream_commands(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "inbox/1.parquet", [("tick tick",)], {"line": pa.string()}
    )
    path_args = f"--inbox {tmp_path}/inbox --location {tmp_path}/words"
    run(f"send --inbox {tmp_path}/inbox tock")
    assert "|tick|2|\n|tock|1|" in run(f"stream-word-count {path_args} --close")[1]
    write_landing_batch(tmp_path / "landing/b1", (1, 1, make_timestamp_str(1), "A"))
    run(f"stream-ingest --landing {tmp_path}/landing --location {tmp_path}/store")
    assert TableStore(spark, f"{tmp_path}/store").read(SNAPSHOT_TABLE).count() == 1


@pytest.fixture
def dataset(spark, tmp_path):
    """Create a database with a managed snapshot table and a batch log marking b1 as processed."""
    database = f"d_{tmp_path.name}"
    spark.sql(f"CREATE DATABASE {database}")
    for table, sql in {
        SNAPSHOT_TABLE: f"select 1L shipment_id, timestamp(null) {LAST_MODIFIED}, 'old' status",
        BATCH_LOG_TABLE: "select 'b1' batch_id, 'SUCCESS' status",
    }.items():
        spark.sql(sql).write.saveAsTable(f"{database}.{table}")
    write_landing_batch(
        tmp_path / "landing/b1", (1, 9, make_timestamp_str(1), "done before")
    )
    return database


def test_ingest_adopts_and_updates_catalog_tables(spark, run, dataset, tmp_path):
    for day in (2, 3):
        write_landing_batch(
            tmp_path / f"landing/b{day}",
            (day, 1, make_timestamp_str(day), f"day {day}"),
        )
        assert run(f"ingest --landing {tmp_path}/landing --dataset {dataset}")[0] == 0
        assert bag(spark.table(f"{dataset}.{SNAPSHOT_TABLE}"), "status") == make_bag(
            (f"day {day}",)
        )
        assert spark.table(f"{dataset}.{BATCH_LOG_TABLE}").count() == day
    assert (
        spark.table(f"{dataset}.{SNAPSHOT_TABLE}_before_adoption").first().status
        == "old"
    )


def test_adopted_catalog_tables_are_republished_on_subsequent_runs(
    spark, run, dataset, tmp_path
):
    location_arg = f"--location {tmp_path}/store"
    run(
        f"adopt {location_arg} --snapshot {dataset}.{SNAPSHOT_TABLE} --batch-log {dataset}.{BATCH_LOG_TABLE}"
    )
    run(f"ingest --landing {tmp_path}/landing {location_arg} --dataset {dataset}_new")
    write_landing_batch(tmp_path / "landing/b2", (2, 2, make_timestamp_str(2), "new"))
    run(f"ingest --landing {tmp_path}/landing {location_arg}")
    assert bag(spark.table(f"{dataset}_new.{SNAPSHOT_TABLE}"), "status") == make_bag(
        ("old",), ("new",)
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [("stream-word-count", "|tick|3|"), ("live-word-count", "tick\t3")],
)
def test_streaming_word_count_prints_and_exits_on_close(
    spark, run, tmp_path, command, printed
):
    for lines in ("tick", "tick tick"):
        run(f"send --inbox {tmp_path}/inbox {lines}")
    Timer(2, close_stream, [spark, f"{tmp_path}/inbox"]).start()
    path_args = f"--inbox {tmp_path}/inbox --location {tmp_path}/words"
    exit_code, output = run(f"{command} {path_args} --every 1 --delivery-bytes 1")
    assert exit_code == 0 and printed in output
    assert ("tick\t1" in output) == (command == "live-word-count")


def test_commands_clean_up_checkpoint_data(spark, run, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    for name in ("reshipment_chains", "snapshot_ingest"):
        assert run(f"query {name} --data {awkward_dir}")[0] == 0
    assert set(checkpoint_dir.glob("*")) == paths_before
