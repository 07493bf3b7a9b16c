"""Tests for streaming output timing and failure recovery across micro-batches."""

import os
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import expr

from tallyport.operators.words import count_words
from tallyport.plans.corrections import withdraw_batch
from tallyport.plans.ingestion import ingest
from tallyport.plans.snapshot import (
    AUDIT_TRAIL_TABLE,
    BATCH_LOG_TABLE,
    CHANGE_LOG_TABLE,
    QUARANTINE_TABLE,
    SNAPSHOT_TABLE,
)
from tallyport.queries.streams import INACTIVITY_GAPS_SQL
from tallyport.sources.landing import LandingArea, watch_batches
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tallyport.streaming import shipments, windows, word_tables
from tallyport.streaming.delivery import create_checkpointed_writer, run_available_now
from tallyport.streaming.lines import close_stream, send_lines, watch_lines
from tallyport.streaming.replay import replay_batches
from tests.compare import assert_matches
from tests.rows import (
    RECORD_COLUMNS,
    make_timestamp_str,
    bag,
    write_landing_batch,
    make_bag,
    write_parquet_file,
)

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
HOUR_OFFSET_SQL = f"(unix_seconds({{}}) - {int(BASE_TIME.timestamp())}) div 3600".format
MESSAGE_COLUMNS = {
    "line_id": pa.int64(),
    "source_id": pa.int64(),
    "event_time": pa.timestamp("us", "UTC"),
    "arrived_at": pa.timestamp("us", "UTC"),
    "line": pa.string(),
}


class StreamingHarness:
    """Write test data to a source directory and rerun the streaming job after each write."""

    def __init__(self, spark, folder, job, read_stream=watch_lines):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.location = str(folder / "out")
        self.inbox.mkdir()
        self.run = lambda: run_available_now(
            spark, job(read_stream(spark, str(self.inbox)), self.location)
        )
        self.numbers, self.arrivals = count(), {}

    def lines(self, *messages):
        """Write ``(line_id, hours after BASE_TIME, line)`` messages and run the job.

        Each call advances the arrival time by one day. A redelivered message keeps its original
        arrival time, so it is an exact duplicate.
        """
        batch_index = next(self.numbers)
        arrived_at = BASE_TIME + timedelta(days=batch_index)
        rows = [
            (
                line_id,
                1,
                BASE_TIME + timedelta(hours=hours),
                self.arrivals.setdefault(line_id, arrived_at),
                line,
            )
            for line_id, hours, line in messages
        ]
        write_parquet_file(self.inbox / f"{batch_index}.parquet", rows, MESSAGE_COLUMNS)
        self.run()

    def batch(self, batch_path, *records):
        write_landing_batch(self.inbox / batch_path, *records)
        self.run()

    def close(self):
        close_stream(self.spark, str(self.inbox))
        self.run()

    def store(self):
        return TableStore(self.spark, self.location)

    def emitted(self, table_name, *columns):
        return bag(windows.emitted(self.spark, self.location, table_name), *columns)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamingHarness, spark, tmp_path)


def test_unwindowed_count_rejects_append_mode(spark, tmp_path):
    counts_df = count_words(watch_lines(spark, str(tmp_path)))
    with pytest.raises(AnalysisException, match="STREAMING_OUTPUT_MODE"):
        run_available_now(
            spark,
            create_checkpointed_writer(counts_df, str(tmp_path), "bad")
            .outputMode("append")
            .format("noop"),
        )


def test_global_window_emits_once_at_end_of_stream(feed):
    stream = feed(windows.count_to_the_end)
    stream.lines((1, 900, "tick tock"))
    stream.lines((2, 0, "tick tick"))
    assert not stream.emitted(windows.TOTALS_TABLE)
    stream.close()
    stream.run()
    assert stream.emitted(windows.TOTALS_TABLE) == make_bag(("tick", 3), ("tock", 1))


def test_emits_totals_with_no_data_batches_disabled_and_preserves_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    original_conf = session.conf.getAll
    stream = StreamingHarness(session, tmp_path, windows.count_to_the_end)
    send_lines(session, str(stream.inbox), ["tick tick"])
    stream.close()
    assert stream.emitted(windows.TOTALS_TABLE) == make_bag(("tick", 2))
    assert session.conf.getAll == original_conf


def test_backlog_can_be_processed_one_file_per_trigger(spark, feed):
    stream = feed(word_tables.fire_panes, partial(watch_lines, maxFilesPerTrigger=1))
    for line in ("tick tock", "tick tick"):
        send_lines(spark, str(stream.inbox), [line])
    stream.run()
    panes_df = word_tables.fired_panes(stream.store())
    assert bag(panes_df, "word", "n") == make_bag(("tick", 1), ("tock", 1), ("tick", 2))


def test_same_day_micro_batches_merge_into_one_daily_pane(feed):
    stream = feed(word_tables.fire_panes)
    for name in ("first", "second"):
        write_parquet_file(
            stream.inbox / name, [(1, 1, BASE_TIME, BASE_TIME, "tick")], MESSAGE_COLUMNS
        )
        stream.run()
    assert bag(word_tables.fired_panes(stream.store()), "pane_no", "n") == make_bag(
        (1, 1), (2, 1)
    )
    assert bag(word_tables.read_daily_panes(stream.store())) == make_bag(
        (BASE_TIME.date(), "tick", 2)
    )


def test_send_lines_spaces_event_times_one_second_apart(spark, feed):
    stream = feed(partial(windows.count_per_window, lateness_seconds=0))
    send_lines(
        spark,
        str(stream.inbox),
        ["a", "a b", "a"],
        start=BASE_TIME - timedelta(seconds=2),
    )
    stream.close()
    stream.close()
    daily_counts = stream.emitted(
        windows.WINDOW_COUNTS_TABLE, HOUR_OFFSET_SQL("window_start"), "word", "n"
    )
    assert daily_counts == make_bag((-24, "a", 2), (-24, "b", 1), (0, "a", 1))


def test_watermark_finalizes_daily_window_and_drops_late_lines(feed, caplog):
    stream = feed(partial(windows.count_per_window, lateness_seconds=3600))
    read_daily_counts = partial(
        stream.emitted,
        windows.WINDOW_COUNTS_TABLE,
        HOUR_OFFSET_SQL("window_start"),
        "word",
        "n",
    )
    stream.lines((1, 23, "a"), (2, 24.5, "b"))
    assert not read_daily_counts()
    stream.lines((3, 23, "a"), (4, 26, "b"))
    assert read_daily_counts() == make_bag((0, "a", 2))
    assert "dropped late lines" not in caplog.text
    stream.lines((5, 23, "late"))
    assert "dropped late lines" in caplog.text
    stream.close()
    assert read_daily_counts() == make_bag((0, "a", 2), (24, "b", 2))


def test_late_line_merges_two_session_windows(feed):
    stream = feed(partial(windows.count_per_session, lateness_seconds=86_400))
    stream.lines((1, 0, "a"), (2, 1, "b c"), (3, 2, None))
    stream.lines((4, 0.5, "d"))
    stream.close()
    sessions = stream.emitted(
        windows.SESSIONS_TABLE, HOUR_OFFSET_SQL("first_at"), "lines", "words"
    )
    assert sessions == make_bag((0, 3, 4), (2, 1, 0))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
@pytest.mark.parametrize(
    ("job", "read", "expected"),
    [
        (word_tables.fire_panes, word_tables.fired_panes, [("a", 2), *[("b", 1)] * 3]),
        (
            partial(windows.keep_sliding_top_words, lateness_seconds=0, limit=1),
            windows.sliding_top_words,
            [("b", 3)] * 3,
        ),
    ],
    ids=["panes", "top words"],
)
def test_retried_micro_batch_is_counted_once(
    feed, monkeypatch, job, read, expected, committed
):
    stream = feed(job)
    original_commit = TableStore.commit

    def crash_on_commit(store):
        if committed:
            original_commit(store)
        raise OSError("machine lost")

    stream.lines((1, 0, "a a b"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", crash_on_commit)
        stream.lines((2, 0, "b"))
    stream.lines((3, 0, "b"))
    assert bag(read(stream.store()), "word", "n") == make_bag(*expected)


def test_lost_checkpoint_fails_job_instead_of_skipping_lines(spark, feed, tmp_path):
    stream = feed(word_tables.fire_panes)
    stream.lines((1, 0, "a"))
    stream.lines((2, 0, "b"))
    writer = word_tables.fire_panes(
        watch_lines(spark, str(stream.inbox)), stream.location
    )
    with pytest.raises(StreamingQueryException, match="already hold delivery 1"):
        run_available_now(
            spark, writer.option("checkpointLocation", str(tmp_path / "blank"))
        )


def test_late_lines_are_stored_with_all_columns(feed):
    stream = feed(word_tables.divert_late_lines)
    stream.lines((1, 5, "first"), (2, 1, "not late yet"))
    stream.lines((3, 4.9, "window just closed"), (4, 5, "on time"))
    late_df = stream.store().read(word_tables.LATE_LINES_TABLE)
    assert bag(late_df, "line_id", "line") == make_bag((3, "window just closed"))
    assert set(late_df.columns) >= set(MESSAGE_COLUMNS)


def test_redelivered_message_is_deduplicated_after_long_delay(feed):
    stream = feed(word_tables.count_each_message_once)
    stream.lines((1, 0, "a a"), (1, 0, "a a"))
    stream.lines((9, 5000, "a a"))
    stream.lines((1, 0, "a a"))
    totals_df = word_tables.read_running_totals(stream.store())
    assert bag(totals_df, "word", "n", "lines") == make_bag(("a", 4, 2))


def test_small_micro_batch_writes_seen_ids_to_single_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    stream = StreamingHarness(session, tmp_path, word_tables.count_each_message_once)
    stream.lines(*((n, 0, "a") for n in range(300)))
    assert len(stream.store().read(word_tables.SEEN_LINES_TABLE).inputFiles()) == 1


def test_bounded_counters_find_heavy_hitter_never_ranked_first_in_a_micro_batch(feed):
    capacity = 4
    stream = feed(partial(word_tables.track_frequent_words, capacity=capacity))
    for day in range(3):
        words = (
            ["steady"] * 9 + [f"burst{day}"] * 10 + [f"rare{day}-{n}" for n in range(5)]
        )
        stream.lines((day, 0, " ".join(words)))
        assert stream.store().read(word_tables.COUNTERS_TABLE).count() <= capacity + 1
    (heavy_hitter,) = word_tables.get_frequent_words(
        stream.store(), min_share=0.17
    ).collect()
    assert (heavy_hitter.word, heavy_hitter.total_words) == ("steady", 72)
    assert 27 - 72 / (capacity + 1) <= heavy_hitter.estimate <= 27


def test_each_micro_batch_is_upserted_and_logged_once(feed):
    stream = feed(shipments.keep_snapshot_current, watch_batches)
    stream.batch("b2", (1, 1, make_timestamp_str(2), "A"), (2, 2, "bad", "A"))
    stream.batch(
        "b1", (3, 1, make_timestamp_str(1), "stale"), (4, 2, make_timestamp_str(1), "B")
    )
    stream.run()
    read = stream.store().read
    assert bag(read(SNAPSHOT_TABLE), "shipment_id", "status") == make_bag(
        (1, "A"), (2, "B")
    )
    assert bag(read(AUDIT_TRAIL_TABLE), "shipment_id", "batch_id") == make_bag(
        (1, "b2"), (2, "b1")
    )
    assert bag(read(CHANGE_LOG_TABLE), "records_added", "records_updated") == make_bag(
        (1, 0), (1, 0)
    )
    assert bag(read(QUARANTINE_TABLE), "record_id", "reason") == make_bag(
        (2, "BAD_TIME")
    )


def test_batch_with_old_modification_time_is_not_skipped(feed):
    stream = feed(shipments.emit_status_changes, watch_batches)
    stream.batch("b2", (1, 1, make_timestamp_str(2), "A"))
    write_landing_batch(stream.inbox / "b1", (2, 2, make_timestamp_str(1), "A"))
    old_mtime = (datetime.now(UTC) - timedelta(days=400)).timestamp()
    os.utime(stream.inbox / "b1/part-0.parquet", (old_mtime, old_mtime))
    stream.run()
    assert bag(shipments.read_status_feed(stream.store()), "shipment_id") == make_bag(
        (1,), (2,)
    )


def test_batch_jobs_treat_streamed_batches_as_processed(spark, feed):
    stream = feed(shipments.keep_snapshot_current, watch_batches)
    stream.batch(
        "b1", (1, 1, make_timestamp_str(1), "A"), (2, None, make_timestamp_str(1), "A")
    )
    stream.batch("b2", (3, 1, make_timestamp_str(2), "bad"))
    assert (
        ingest(spark, str(stream.inbox), SNAPSHOT_TABLE, stream.location)
        .check()
        .batches
        == 0
    )
    records_df = LandingArea(spark, str(stream.inbox)).read()
    assert bag(
        withdraw_batch(records_df, SNAPSHOT_TABLE, stream.location, "b2")
    ) == make_bag((1, "RESTORE"))


def test_stream_skips_batches_already_ingested_or_withdrawn(spark, feed):
    stream = feed(shipments.keep_snapshot_current, watch_batches)
    write_landing_batch(
        stream.inbox / "b1",
        (1, 1, make_timestamp_str(1), "A"),
        (2, None, make_timestamp_str(1), "A"),
    )
    write_landing_batch(stream.inbox / "b2", (3, 1, make_timestamp_str(2), "bad"))
    ingest(spark, str(stream.inbox), SNAPSHOT_TABLE, stream.location).check()
    withdraw_batch(
        LandingArea(spark, str(stream.inbox)).read(),
        SNAPSHOT_TABLE,
        stream.location,
        "b2",
    )
    stream.batch("b3", (4, 2, make_timestamp_str(1), "B"))
    read = stream.store().read
    assert bag(read(SNAPSHOT_TABLE), "shipment_id", "status") == make_bag(
        (1, "A"), (2, "B")
    )
    assert bag(read(BATCH_LOG_TABLE), "batch_id") == make_bag(("b1",), ("b2",), ("b3",))
    assert read(QUARANTINE_TABLE).count() == 1
    stream.batch("b3/rest", (5, 3, make_timestamp_str(1), "C"))
    assert stream.store().read(SNAPSHOT_TABLE).count() == 3


def test_batch_spanning_micro_batches_is_logged_when_complete(feed):
    stream = feed(
        shipments.keep_snapshot_current, partial(watch_batches, maxFilesPerTrigger=1)
    )
    write_landing_batch(
        stream.inbox / "b1/first",
        (1, 1, make_timestamp_str(1), "A"),
        (2, None, make_timestamp_str(1), "A"),
    )
    stream.batch("b1/second", (3, 2, make_timestamp_str(1), "A"))
    read = stream.store().read
    assert read(CHANGE_LOG_TABLE).count() == 2
    assert bag(
        read(BATCH_LOG_TABLE), "status", "rows_read", "rows_invalid"
    ) == make_bag(("SUCCESS", 3, 1))


def test_batch_with_undeclared_column_is_deferred_to_batch_job(spark, feed):
    stream = feed(shipments.keep_snapshot_current, watch_batches)
    write_landing_batch(
        stream.inbox / "b 1",
        (1, 1, make_timestamp_str(1), "A", 7),
        columns=RECORD_COLUMNS | {"new": pa.int8()},
    )
    stream.batch("b2", (2, 2, make_timestamp_str(1), "A"))
    outcomes = bag(stream.store().read(BATCH_LOG_TABLE), "batch_id", "reason")
    assert outcomes == make_bag(("b 1", "new is not declared"), ("b2", None))
    ingest(spark, str(stream.inbox), SNAPSHOT_TABLE, stream.location).check()
    assert bag(stream.store().read(SNAPSHOT_TABLE), "shipment_id", "new") == make_bag(
        (1, 7), (2, None)
    )


def cut_short(path):
    path.write_bytes(path.read_bytes()[:-20])


def overwrite_first_page(path):
    path.write_bytes(b"PAR1" + b"\xff" * 30 + path.read_bytes()[34:])


def retype_status(path):
    write_parquet_file(
        path,
        [(2, 2, make_timestamp_str(1), 7)],
        RECORD_COLUMNS | {"status": pa.int64()},
    )


@pytest.mark.parametrize("spoil", [cut_short, overwrite_first_page, retype_status])
def test_unreadable_batch_fails_in_isolation_and_is_ingested_after_repair(
    spark, feed, spoil
):
    stream = feed(shipments.keep_snapshot_current, watch_batches)
    stream.batch("b1", (1, 1, make_timestamp_str(1), "A"))
    write_landing_batch(stream.inbox / "b 2", (2, 2, make_timestamp_str(1), "A"))
    # Simulate an unreadable file.
    spoil(stream.inbox / "b 2" / "part-0.parquet")
    with pytest.raises(StreamingQueryException):
        stream.batch(
            "b 3",
            (3, 3, make_timestamp_str(1), "A"),
            (4, None, make_timestamp_str(1), "A"),
        )
    run_available_now(
        spark,
        shipments.stream_landing_to_snapshot(spark, str(stream.inbox), stream.location),
    )
    outcomes = bag(stream.store().read(BATCH_LOG_TABLE), "batch_id", "status")
    assert outcomes == make_bag(
        ("b1", "SUCCESS"), ("b 2", "FAILED"), ("b 3", "SUCCESS")
    )
    assert bag(stream.store().read(SNAPSHOT_TABLE), "shipment_id") == make_bag(
        (1,), (3,)
    )
    write_landing_batch(stream.inbox / "b 2", (2, 2, make_timestamp_str(1), "A"))
    ingest(spark, str(stream.inbox), SNAPSHOT_TABLE, stream.location).check()
    assert bag(stream.store().read(AUDIT_TRAIL_TABLE), "shipment_id") == make_bag(
        (1,), (2,), (3,)
    )
    assert bag(stream.store().read(QUARANTINE_TABLE), "record_id") == make_bag((4,))


def test_batch_fails_when_its_corrupt_file_is_in_another_micro_batch(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    location = str(tmp_path / "out")
    for index, folder in enumerate(["b1/sound", "b1/cut", "b2"]):
        write_landing_batch(
            landing_dir / folder, (index, index, make_timestamp_str(1), "A")
        )
    # Simulate a truncated file.
    cut_short(landing_dir / "b1/cut/part-0.parquet")
    (landing_dir / "b2" / "marker").touch()
    run_available_now(
        spark,
        shipments.stream_landing_to_snapshot(
            spark, str(landing_dir), location, maxFilesPerTrigger=1
        ),
    )
    outcomes = bag(
        TableStore(spark, location).read(BATCH_LOG_TABLE), "batch_id", "status"
    )
    assert outcomes == make_bag(("b1", "FAILED"), ("b2", "SUCCESS"))


def corrupt_data_pages(uris):
    """Overwrite the pages of Parquet files, but not their footers, so that reading rows fails."""
    for path in (uri.removeprefix("file://") for uri in uris):
        size = os.path.getsize(path) - pq.read_metadata(path).serialized_size - 12
        with open(path, "r+b") as file:
            file.write(b"PAR1" + b"\xff" * size)
        os.remove(f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc")


def test_small_micro_batch_does_not_scan_seen_ids_or_unrelated_word_totals(feed):
    stream = feed(word_tables.count_each_message_once)
    stream.lines(*((2 * n, 0, f"word{n}") for n in range(100)))
    totals_df = word_tables.read_running_totals(stream.store())
    (target_file,) = (
        totals_df.filter("word = 'word1'").select("_metadata.file_name").first()
    )
    corrupt_data_pages(stream.store().read(word_tables.SEEN_LINES_TABLE).inputFiles())
    corrupt_data_pages(
        uri for uri in totals_df.inputFiles() if not uri.endswith(target_file)
    )
    stream.lines((51, 0, "word1"))
    keys_df = stream.spark.sql("select 'word1' as word")
    totals_df = stream.store().read_by_key(word_tables.RUNNING_TOTALS_TABLE, keys_df)
    assert bag(totals_df.filter("n > 1"), "word", "n") == make_bag(("word1", 2))


def test_small_micro_batch_does_not_scan_unrelated_shipment_activity(feed):
    stream = feed(shipments.watch_for_silence, watch_batches)
    stream.batch(
        "b1",
        (0, 0, make_timestamp_str(1), "A"),
        *((n, n, make_timestamp_str(1), "DELIVERED") for n in range(1, 100)),
    )
    activity_df = stream.store().read(shipments.ACTIVITY_TABLE)
    (target_file,) = (
        activity_df.filter("shipment_id = 0").select("_metadata.file_name").first()
    )
    corrupt_data_pages(
        uri for uri in activity_df.inputFiles() if not uri.endswith(target_file)
    )
    stream.batch("b2", (100, 0, make_timestamp_str(9), "DELIVERED"))
    assert bag(
        shipments.read_inactivity_alerts(stream.store()), "shipment_id"
    ) == make_bag((0,))


def test_redelivered_records_are_routed_once(feed):
    stream = feed(shipments.route_by_validity, watch_batches)
    records = [(1, 1, make_timestamp_str(1), "A"), (2, 1, None, "A")]
    stream.batch("b1", *records)
    stream.batch("b1/again", *records, (3, 1, make_timestamp_str(1), "A"))
    report_df = shipments.build_routing_report(stream.store())
    assert bag(report_df, "outcome", "records") == make_bag(
        ("VALID", 2), ("NULL_TIME", 1)
    )


def test_inactivity_alert_fires_on_event_time_and_is_retracted_by_late_record(feed):
    stream = feed(shipments.watch_for_silence, watch_batches)

    def read_alerts():
        return bag(
            shipments.read_inactivity_alerts(stream.store()),
            "record_id",
            HOUR_OFFSET_SQL("resumed_at"),
        )

    stream.batch(
        "b1",
        (1, 1, make_timestamp_str(1), None),
        (2, 2, make_timestamp_str(1), " delivered"),
        (3, 3, make_timestamp_str(3), "RETURNED"),
    )
    assert not read_alerts()
    stream.batch("b2", (4, 3, make_timestamp_str(3, 1), "RETURNED"))
    assert read_alerts() == make_bag((1, None))
    stream.batch("b3", (5, 1, make_timestamp_str(4), "DELIVERED"))
    assert read_alerts() == make_bag((1, 72))
    stream.batch("b4", (6, 1, make_timestamp_str(2), "IN_TRANSIT"))
    assert not read_alerts()


def test_alerts_are_independent_of_micro_batch_assignment(spark, sample_dir, tmp_path):
    records_df = read_table(spark, sample_dir, "shipment_landing").select(
        *shipments.STATUS_COLUMNS
    )
    rebatched_df = records_df.withColumn(
        "batch_id", expr("string(pmod(hash(record_id), 5))")
    )
    replay_batches(
        rebatched_df, shipments.watch_for_silence, str(tmp_path), deliveries=None
    )
    alerts_df = shipments.read_inactivity_alerts(TableStore(spark, str(tmp_path)))
    assert assert_matches(alerts_df, INACTIVITY_GAPS_SQL, sample_dir)
