"""Windowed counts on the line stream, backed by Spark's state store.

The first three jobs append each result once, when the watermark passes the end of its window.
All jobs use partial aggregation before the shuffle, so frequent words and high-volume sources do
not cause skew. ``lateness_seconds`` is how far a line may lag the latest one without being dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, session_window
from pyspark.sql.streaming import DataStreamWriter

from tallyport.functions.text import word_count
from tallyport.operators.ranking import top_n_per_group
from tallyport.operators.words import count_words
from tallyport.session import cached
from tallyport.sources.store import TableStore
from tallyport.streaming.delivery import (
    create_checkpointed_writer,
    for_each_micro_batch,
)
from tallyport.streaming.lines import (
    as_event_time,
    with_global_window,
    with_event_time_watermark,
)

# Output table names under a job's location, and their schemas.
TOTALS_TABLE = "final_word_counts"
WINDOW_COUNTS_TABLE = "window_word_counts"
SESSIONS_TABLE = "source_sessions"
TOP_WORDS_TABLE = "window_top_words"

_SCHEMAS = {
    TOTALS_TABLE: "word string, n bigint",
    WINDOW_COUNTS_TABLE: "window_start timestamp, word string, n bigint",
    SESSIONS_TABLE: "source_id bigint, first_at timestamp, last_at timestamp, lines bigint, words bigint",
    TOP_WORDS_TABLE: "window_start timestamp, position int, word string, n bigint",
}


def _create_parquet_writer(
    results: DataFrame, location: str, table: str
) -> DataStreamWriter:
    writer = create_checkpointed_writer(results, location, table).outputMode("append")
    return writer.format("parquet").option("path", f"{location}/{table}")


def emitted(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the rows appended to ``TOTALS_TABLE``, ``WINDOW_COUNTS_TABLE`` or ``SESSIONS_TABLE``."""
    return spark.read.schema(_SCHEMAS[table]).parquet(f"{location}/{table}")


def count_to_the_end(lines: DataFrame, location: str) -> DataStreamWriter:
    """Count words in a global window that fires once, when the stream is closed."""
    counts = count_words(with_global_window(lines), by=["clock"])
    return _create_parquet_writer(counts.drop("clock"), location, TOTALS_TABLE)


def _count_words_by_window(
    lines: DataFrame, lateness_seconds: int, length: str, slide: str | None = None
) -> DataFrame:
    window = F.window("clock", length, slide)
    counts = count_words(
        with_event_time_watermark(lines, lateness_seconds), by=[window]
    )
    return counts.select(
        as_event_time("window.start").alias("window_start"), "word", "n"
    )


def count_per_window(
    lines: DataFrame, location: str, lateness_seconds: int, length: str = "1 day"
) -> DataStreamWriter:
    """Count words in tumbling event-time windows aligned to UTC midnight."""
    return _create_parquet_writer(
        _count_words_by_window(lines, lateness_seconds, length),
        location,
        WINDOW_COUNTS_TABLE,
    )


def count_per_session(
    lines: DataFrame, location: str, lateness_seconds: int, gap: str = "30 minutes"
) -> DataStreamWriter:
    """Count lines and words per source in sessions that close after inactivity longer than ``gap``.

    Open sessions are kept in the state store, and a late line can merge two of them.
    """
    is_end_marker = "end_of_stream" if "end_of_stream" in lines.columns else "false"
    sessions = (
        with_event_time_watermark(
            lines.filter(f"source_id is not null or {is_end_marker}"), lateness_seconds
        )
        .withColumn("words", word_count("line"))
        .groupBy("source_id", session_window("clock", gap))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            count("*").alias("lines"),
            F.sum("words").alias("words"),
        )
    )
    return _create_parquet_writer(
        sessions.drop("session_window"), location, SESSIONS_TABLE
    )


def sliding_top_words(store: TableStore) -> DataFrame:
    """Read the per-window rankings maintained by ``keep_sliding_top_words``."""
    return store.read(TOP_WORDS_TABLE, if_absent=_SCHEMAS[TOP_WORDS_TABLE])


def keep_sliding_top_words(
    lines: DataFrame,
    location: str,
    lateness_seconds: int,
    length: str = "6 hours",
    slide: str = "2 hours",
    limit: int = 10,
) -> DataStreamWriter:
    """Incrementally maintain the ``limit`` most frequent words in each sliding window.

    Counts only increase, so a window's new top words are either in its stored ranking or among
    the words whose count just changed. No other words need to be re-ranked.
    """
    rank_order = [desc("n"), "word"]

    def update_top_words(updated_counts: DataFrame, store: TableStore) -> None:
        with cached(
            top_n_per_group(updated_counts, ["window_start"], rank_order, limit)
        ) as candidates:
            stored = sliding_top_words(store).join(
                candidates, "window_start", "left_semi"
            )
            merged_counts = (
                stored.unionByName(candidates)
                .groupBy("window_start", "word")
                .agg(F.max("n").alias("n"))
            )
            top_words = top_n_per_group(
                merged_counts, ["window_start"], rank_order, limit
            )
            store.upsert(
                TOP_WORDS_TABLE, top_words.select(stored.columns), key=["window_start"]
            )

    counts = _count_words_by_window(lines, lateness_seconds, length, slide)
    return for_each_micro_batch(
        counts, location, TOP_WORDS_TABLE, update_top_words
    ).outputMode("update")
