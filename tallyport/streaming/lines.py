"""Sources, watermarks and end-of-stream handling for the stream of text lines."""

import secrets
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tallyport.functions.time import SECONDS_PER_DAY
from tallyport.schema import LINE_SCHEMA
from tallyport.sources import files
from tallyport.sources.memory import from_rows
from tallyport.sources.tables import read_file_stream

# Spark's watermark starts at 1970 and would drop older events, so windows use a ``clock`` column
# that shifts event time forward by a whole number of days, about two thousand years.
_CLOCK_OFFSET_MICROS = 730_000 * SECONDS_PER_DAY * 1_000_000
_END_OF_STREAM_MICROS = 40 * _CLOCK_OFFSET_MICROS

_CLOSED_MARKER = "_CLOSED"


def watch_lines(spark: SparkSession, inbox: str, **options: str | int) -> DataFrame:
    """Read the Parquet message files under ``inbox`` as a stream.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    return read_file_stream(spark, inbox, LINE_SCHEMA, **options)


def _write_messages(
    spark: SparkSession, inbox: str, messages: list[tuple], schema: str
) -> None:
    """Write messages to a new subfolder as a single file, so that they arrive together."""
    from_rows(spark, messages, schema).coalesce(1).write.parquet(
        f"{inbox}/{secrets.token_hex(16)}"
    )


def send_lines(
    spark: SparkSession,
    inbox: str,
    texts: Iterable[str],
    start: datetime | None = None,
    source_id: int | None = None,
) -> None:
    """Publish in-memory lines to the stream, each with a random message ID.

    Event times are one second apart, beginning at ``start``, which defaults to now.
    """
    now = datetime.now(UTC)
    messages = [
        (
            secrets.randbits(63),
            source_id,
            (start or now) + timedelta(seconds=i),
            now,
            text,
            None,
        )
        for i, text in enumerate(texts)
    ]
    _write_messages(spark, inbox, messages, LINE_SCHEMA)


def close_stream(spark: SparkSession, inbox: str) -> None:
    """Publish an end-of-stream message and mark the stream as closed.

    The message advances the watermark far into the future, so that every open window fires. Lines
    in any later micro-batch are treated as late. It is safe to call this more than once.
    """
    _write_messages(spark, inbox, [(True,)], "end_of_stream boolean")
    if not is_closed(spark, inbox):
        files.create(spark, f"{inbox}/{_CLOSED_MARKER}")


def is_closed(spark: SparkSession, inbox: str) -> bool:
    """Return whether the stream has been marked as closed."""
    return files.exists(spark, f"{inbox}/{_CLOSED_MARKER}")


def _with_watermarked_clock(
    lines: DataFrame, micros: Column, lateness_seconds: int
) -> DataFrame:
    if "end_of_stream" in lines.columns:
        micros = when(col("end_of_stream"), _END_OF_STREAM_MICROS).otherwise(micros)
    return (
        lines.withColumn("clock", timestamp_micros(micros))
        .filter("clock is not null")
        .withWatermark("clock", f"{lateness_seconds} seconds")
    )


def with_event_time_watermark(lines: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add a watermarked ``clock`` column from ``event_time``, dropping lines where that is null."""
    return _with_watermarked_clock(
        lines, unix_micros("event_time") + _CLOCK_OFFSET_MICROS, lateness_seconds
    )


def with_global_window(lines: DataFrame) -> DataFrame:
    """Add a watermarked ``clock`` that is constant until the stream ends, so no line is late."""
    return _with_watermarked_clock(lines, lit(1_000_000), lateness_seconds=1)


def as_event_time(clock: Column | str) -> Column:
    """Convert a ``clock`` value, such as a window start, back to event time."""
    return timestamp_micros(unix_micros(clock) - _CLOCK_OFFSET_MICROS)


def compute_allowed_lateness(lines: DataFrame) -> int:
    """Return a watermark delay, in seconds, at which no line processed in arrival order is late.

    A line's event time cannot lag an earlier arrival's by more than the range of arrival delays.
    """
    delay_expr = "unix_micros(arrived_at) - unix_micros(event_time)"
    delay_range = lines.selectExpr(
        f"(max({delay_expr}) - min({delay_expr})) div 1000000"
    ).first()[0]
    return (delay_range or 0) + 2
