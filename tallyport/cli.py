"""Command-line interface. Run with ``python -m tallyport <command>`` or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyport import queries
from tallyport.operators.words import count_words
from tallyport.plans import corrections, exports, housekeeping, retention, text_jobs
from tallyport.plans.ingestion import (
    find_pending,
    ingest,
    ingest_and_publish,
    ingest_into_catalog,
)
from tallyport.plans.snapshot import (
    AUDIT_TRAIL_TABLE,
    BATCH_LOG_TABLE,
    SNAPSHOT_TABLE,
    import_tables,
    read_log,
)
from tallyport.schema import FAILED
from tallyport.sources import files
from tallyport.sources.catalog import DEFAULT_DATASET, publish
from tallyport.sources.landing import LandingArea
from tallyport.sources.scratch import materialize, scratch_scope
from tallyport.sources.store import TableStore
from tallyport.sources.text import read_lines
from tallyport.streaming import delivery, lines, live, shipments, windows

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_BATCHES_REFUSED = 3

CommandHandler = Callable[[SparkSession, argparse.Namespace], int | None]


def word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words in text files."""
    if args.output:
        counts = text_jobs.count_text_files(
            spark, args.input, args.output, args.skip_hidden
        )
    else:
        counts = count_words(
            read_lines(spark, args.input, skip_hidden=args.skip_hidden)
        )
    counts.orderBy(counts.n.desc(), "word").show(args.show, truncate=False)


def copy_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy lines from text files to an output prefix."""
    text_jobs.copy_lines(spark, args.input, args.output, args.skip_hidden)


def inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the columns of all data in the landing area."""
    inventory = housekeeping.inspect_landing(spark, args.landing)
    inventory.show(args.show, truncate=False)


def _read_table_or_path(spark: SparkSession, source: str) -> DataFrame:
    is_path = "/" in source or files.exists(spark, source)
    return spark.read.parquet(source) if is_path else spark.table(source)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a table store by importing a snapshot and its logs from paths or table names."""
    sources = {
        args.table: args.snapshot,
        BATCH_LOG_TABLE: args.batch_log,
        AUDIT_TRAIL_TABLE: args.audit_trail,
    }
    tables = {
        name: _read_table_or_path(spark, source)
        for name, source in sources.items()
        if source
    }
    import_tables(spark, args.location, **tables)


def pending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the ids of the batches that the next run would process, as JSON."""
    landing = LandingArea(spark, args.landing)
    landing.check()
    print(json.dumps(find_pending(landing, TableStore(spark, args.location))))


def ingest_pending(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest pending batches into the snapshot and print the run summary as JSON."""
    if args.location is None:
        ingest_fn = partial(
            ingest_into_catalog, dataset=args.dataset or DEFAULT_DATASET
        )
    elif args.dataset:
        ingest_fn = partial(
            ingest_and_publish, log_location=args.location, dataset=args.dataset
        )
    else:
        ingest_fn = partial(ingest, log_location=args.location)
    options = {"strict": args.strict, "batch_by_batch": args.batch_by_batch}
    summary = ingest_fn(spark, args.landing, args.table, **options)
    print(json.dumps(asdict(summary)))
    if summary.status == FAILED:
        return EXIT_FAILED
    return EXIT_BATCHES_REFUSED if summary.refused else 0


def write_off(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mark batches as processed without applying them, so later runs do not retry them."""
    corrections.skip_batches(spark, args.location, args.batches, args.reason)


def publish_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored tables in the catalog."""
    publish(TableStore(spark, args.location), args.dataset)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess a range of batches."""
    repairs = corrections.backfill(
        spark,
        args.landing,
        args.table,
        args.location,
        args.first_batch,
        args.last_batch,
    )
    repairs.groupBy("operation_type").count().show()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply quarantined records whose timestamps can be recovered."""
    repairs = corrections.apply_repairs(spark, args.table, args.location)
    repairs.groupBy("operation_type").count().show()


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a bad batch from the snapshot."""
    records = housekeeping.read_all_records(spark, args.landing, args.archive)
    rollback_ops = corrections.withdraw_batch(
        records, args.table, args.location, args.batch
    )
    rollback_ops.groupBy("operation_type").count().show()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the processed batches and print their ids as JSON."""
    batch_log = read_log(TableStore(spark, args.location), BATCH_LOG_TABLE)
    landing = LandingArea(spark, args.landing)
    print(json.dumps(housekeeping.archive_processed(landing, args.archive, batch_log)))


def archive_finished(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move shipments finished before the cutoff out of the live snapshot and print the count."""
    cutoff = args.before if args.before.tzinfo else args.before.replace(tzinfo=UTC)
    print(retention.archive_finished(spark, args.table, args.location, cutoff).count())


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite landing data and tables without the given accounts and report removals as JSON."""
    paths = args.landing, args.location, args.new_landing, args.new_location
    print(json.dumps(retention.erase_accounts(spark, args.accounts, *paths)))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the snapshot partitioned by day and print the output path."""
    snapshot = TableStore(spark, args.location).read(args.table)
    print(
        *exports.export_by_day(snapshot, args.output).folders(
            exports.DAILY_EXPORT_TABLE
        )
    )


def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print directories left by old versions and failed attempts as JSON. Nothing is deleted."""
    print(json.dumps(TableStore(spark, args.location).unused_folders()))


def _rate_limit_options(args: argparse.Namespace) -> dict[str, int]:
    return {"maxBytesPerTrigger": args.delivery_bytes} if args.delivery_bytes else {}


def _run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    interval_seconds: int | None,
    has_input_ended: Callable[[], bool] = lambda: False,
) -> None:
    if interval_seconds is None:
        delivery.run_available_now(spark, writer)
    else:
        delivery.run_until_input_ends(spark, writer, interval_seconds, has_input_ended)


def stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert newly landed files into the snapshot."""
    rate_limit = _rate_limit_options(args)
    writer = shipments.stream_landing_to_snapshot(
        spark, args.landing, args.location, args.table, **rate_limit
    )
    _run_stream(spark, writer, args.every)


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send lines to the message stream or close it, whether or not a consumer is running."""
    if args.lines:
        lines.send_lines(spark, args.inbox, args.lines)
    if args.close:
        lines.close_stream(spark, args.inbox)


def _run_message_count_stream(
    spark: SparkSession,
    args: argparse.Namespace,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    if args.close:
        lines.close_stream(spark, args.inbox)
    writer = build_writer(
        lines.watch_lines(spark, args.inbox, **_rate_limit_options(args)), args.location
    )
    _run_stream(spark, writer, args.every, partial(lines.is_closed, spark, args.inbox))


def stream_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words in new messages and emit the totals once the stream is closed."""
    _run_message_count_stream(spark, args, windows.count_to_the_end)
    totals = windows.emitted(spark, args.location, windows.TOTALS_TABLE)
    totals.orderBy(totals.n.desc(), "word").show(args.show, truncate=False)


def live_word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """After each micro-batch, print running totals for its words, until the stream is closed."""
    _run_message_count_stream(
        spark, args, partial(live.print_running_totals, output_prefix=args.output)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    result = queries.get_queries_by_name()[args.name](spark, args.data)
    if args.output:
        result = materialize(result, args.output)
    result.show(args.show)


_SHARED_OPTIONS = {
    "input": {"required": True, "help": "a text file, a folder or a glob pattern"},
    "landing": {"required": True, "help": "the base path of the batch folders"},
    "location": {
        "required": True,
        "help": "the folder of the stored tables, logs and checkpoints",
    },
    "inbox": {"required": True, "help": "the folder in which messages arrive"},
    "close": {"action": "store_true", "help": "end the stream"},
    "table": {"default": SNAPSHOT_TABLE, "help": "the name of the snapshot table"},
    "show": {"type": int, "default": 50, "help": "how many result rows to print"},
    "every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running, at this interval",
    },
    "delivery-bytes": {
        "type": int,
        "metavar": "N",
        "help": "take in about so much at a time",
    },
    "skip-hidden": {"action": "store_true", "help": "pass over files named _* or .*"},
}


def _format_query_help() -> str:
    summaries = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in queries.get_queries_by_name().items()
    }
    return "\n".join(
        ["queries:", *(f"  {name}: {summaries[name]}" for name in sorted(summaries))]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyport", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="turn Spark's web page on"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, *shared_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in shared_options:
            command.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return command

    command = add_command("word-count", word_count, "input", "skip-hidden", "show")
    command.add_argument("--output", help="a new prefix for word<TAB>count lines")
    command = add_command("copy-lines", copy_lines, "input", "skip-hidden")
    command.add_argument("--output", required=True, help="a new prefix for the lines")
    add_command("inspect", inspect, "landing", "show")
    command = add_command("adopt", adopt, "location", "table")
    command.add_argument("--snapshot", required=True, help="one row per shipment")
    command.add_argument("--batch-log", help="the attempts at earlier batches")
    command.add_argument("--audit-trail", help="the operations of earlier runs")
    add_command("pending", pending, "landing", "location")
    command = add_command("ingest", ingest_pending, "landing", "table")
    command.add_argument(
        "--location", help="the stored tables; by default those of the dataset"
    )
    command.add_argument(
        "--dataset", help=f"[catalog.]database, by default {DEFAULT_DATASET}"
    )
    command.add_argument(
        "--strict", action="store_true", help="refuse empty and flawed batches"
    )
    command.add_argument(
        "--batch-by-batch", action="store_true", help="log each batch on its own"
    )
    command = add_command("write-off", write_off, "location")
    command.add_argument("--reason", required=True, help="why, for the batch log")
    command.add_argument("batches", nargs="+", metavar="batch")
    command = add_command("publish", publish_tables, "location")
    command.add_argument(
        "--dataset", default=DEFAULT_DATASET, help="[catalog.]database"
    )
    command = add_command("backfill", backfill, "landing", "location", "table")
    command.add_argument("--first-batch", required=True)
    command.add_argument("--last-batch", required=True)
    add_command("repair", repair, "location", "table")
    command = add_command("withdraw", withdraw, "landing", "location", "table")
    command.add_argument("--batch", required=True)
    command.add_argument(
        "--archive", help="needed once retired folders have been cleared away"
    )
    command = add_command("archive", archive, "landing", "location")
    command.add_argument(
        "--archive", required=True, help="the base path of the daily folders"
    )
    command = add_command("archive-finished", archive_finished, "location", "table")
    command.add_argument(
        "--before", required=True, type=datetime.fromisoformat, help="in UTC"
    )
    command = add_command("erase", erase, "landing", "location")
    command.add_argument(
        "--new-landing", required=True, help="a new base path for the batches"
    )
    command.add_argument(
        "--new-location", required=True, help="a new folder for the tables"
    )
    command.add_argument("accounts", nargs="+", type=int, metavar="account")
    command = add_command("export", export, "location", "table")
    command.add_argument(
        "--output", required=True, help="the folder that keeps the exports"
    )
    add_command("unused-folders", unused_folders, "location")
    add_command(
        "stream-ingest",
        stream_ingest,
        "landing",
        "location",
        "table",
        "every",
        "delivery-bytes",
    )
    command = add_command("send", send, "inbox", "close")
    command.add_argument("lines", nargs="*", metavar="line")
    message_options = "inbox", "close", "location", "every", "delivery-bytes"
    add_command("stream-word-count", stream_word_count, *message_options, "show")
    command = add_command("live-word-count", live_word_count, *message_options)
    command.add_argument(
        "--output", help="a prefix to print under instead of standard output"
    )
    command = add_command("query", query, "show")
    command.epilog = _format_query_help()
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.add_argument(
        "name", choices=queries.get_queries_by_name(), metavar="name", help="see below"
    )
    command.add_argument(
        "--data", required=True, help="the folder of the <table>.parquet inputs"
    )
    command.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Other Spark settings are set at submit time."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyport").setLevel(args.log_level)
    builder = SparkSession.builder.appName("tallyport").config(
        "spark.ui.enabled", args.spark_ui
    )
    spark = builder.getOrCreate()
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or 0
    except (ValueError, KeyError, AnalysisException) as error:
        # The message is enough for an invalid path, name or column; log tracebacks only at DEBUG.
        log.error("%s", error, exc_info=log.isEnabledFor(logging.DEBUG))
        return EXIT_FAILED
