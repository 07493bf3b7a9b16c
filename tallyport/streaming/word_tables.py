"""Word and line count tables, updated on each micro-batch of the line stream."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    collect_set,
    desc,
    expr,
    greatest,
    lit,
    nth_value,
    posexplode,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyport.functions.text import word_count, words
from tallyport.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    period_start,
    utc_date,
)
from tallyport.operators.skew import drop_existing_keys
from tallyport.operators.words import count_with_doc_frequency, count_words
from tallyport.session import cached, concurrently
from tallyport.sources.store import TableStore
from tallyport.sources.tables import reduce_output_files
from tallyport.streaming.delivery import for_each_micro_batch

# Table names in the store.
PANES_TABLE = "word_panes"
LATE_LINES_TABLE = "late_lines"
WINDOW_METRICS_TABLE = "window_tallies"
SEEN_LINES_TABLE = "seen_line_ids"
RUNNING_TOTALS_TABLE = "running_word_totals"
COUNTERS_TABLE = "frequent_word_counters"

_PANES_FIRED_KEY = "panes_fired"
_WATERMARK_KEY = "watermark_micros"
_TOTALS_SCHEMA = "word string, n bigint, lines bigint, last_event_at timestamp"


def fired_panes(store: TableStore) -> DataFrame:
    """Read all panes written by ``fire_panes``, numbered from 1 in firing order."""
    return store.read(
        PANES_TABLE, if_absent="pane_no int, pane_day date, word string, n bigint"
    )


def read_daily_panes(store: TableStore) -> DataFrame:
    """Return one pane per day, summing word counts across micro-batches."""
    return fired_panes(store).groupBy("pane_day", "word").agg(F.sum("n").alias("n"))


def fire_panes(lines: DataFrame, location: str) -> DataStreamWriter:
    """Emit each micro-batch's word counts as a discarding pane, with no aggregation state.

    A pane is labelled with the UTC arrival date of its lines. Summing over all panes gives the
    counts for the whole stream.
    """

    def append_pane(micro_batch: DataFrame, store: TableStore) -> None:
        pane_no = store.marks[_PANES_FIRED_KEY] = (
            store.marks.get(_PANES_FIRED_KEY, 0) + 1
        )
        counts = count_words(micro_batch, by=["pane_day"])
        store.append(PANES_TABLE, counts.select(lit(pane_no).alias("pane_no"), "*"))

    dated_lines = lines.select(utc_date("arrived_at").alias("pane_day"), "line")
    return for_each_micro_batch(dated_lines, location, PANES_TABLE, append_pane)


def read_window_metrics(store: TableStore) -> DataFrame:
    """Return the per-window counts from ``divert_late_lines``, summed across micro-batches."""
    metric_columns = ("on_time_lines", "on_time_words", "late_lines")
    schema = ", ".join(
        ["window_start timestamp", *(f"{name} bigint" for name in metric_columns)]
    )
    metrics = store.read(WINDOW_METRICS_TABLE, if_absent=schema)
    return metrics.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def divert_late_lines(
    lines: DataFrame, location: str, window_seconds: int = SECONDS_PER_HOUR
) -> DataStreamWriter:
    """Count lines and words per event-time window, and write late lines in full to a side table.

    The watermark is the maximum event time of all previous micro-batches, and a line is late if
    its window ends at or before it. Spark's built-in watermark would silently drop such lines, so
    this one is committed to the store, where it also survives restarts.
    """

    def process_micro_batch(micro_batch: DataFrame, store: TableStore) -> None:
        watermark = lit(store.marks.get(_WATERMARK_KEY)).cast("long")
        window_end = unix_micros("window_start") + window_seconds * 1_000_000
        flagged = micro_batch.withColumn(
            "is_late", (window_end <= watermark).eqNullSafe(True)
        )
        metrics = flagged.groupBy("window_start").agg(
            expr("count_if(not is_late) as on_time_lines"),
            F.sum(when(col("is_late"), 0).otherwise(word_count("line"))).alias(
                "on_time_words"
            ),
            expr("count_if(is_late) as late_lines"),
        )
        late_lines = reduce_output_files(flagged.filter("is_late").drop("is_late"))
        next_watermark = micro_batch.agg(
            greatest(F.max(unix_micros("event_time")), watermark)
        )
        _, _, watermark_row = concurrently(
            store.spark,
            partial(store.append, WINDOW_METRICS_TABLE, metrics),
            partial(store.append, LATE_LINES_TABLE, late_lines),
            next_watermark.first,
        )
        store.marks[_WATERMARK_KEY] = watermark_row[0]

    windowed = (
        lines.drop("end_of_stream")
        .filter("event_time is not null")
        .withColumn("window_start", period_start("event_time", window_seconds))
    )
    return for_each_micro_batch(
        windowed, location, WINDOW_METRICS_TABLE, process_micro_batch
    )


def read_running_totals(store: TableStore) -> DataFrame:
    """Read the running word totals maintained by ``count_each_message_once``."""
    return store.read(RUNNING_TOTALS_TABLE, if_absent=_TOTALS_SCHEMA)


def count_each_message_once(lines: DataFrame, location: str) -> DataStreamWriter:
    """Maintain word totals from an at-least-once queue, deduplicating arbitrarily late redeliveries.

    Seen IDs are kept in a table rather than in streaming state, so duplicates can be dropped
    before the shuffle. Duplicates share an arrival time, so only the IDs for the micro-batch's
    arrival days are read. Only the totals in buckets that contain its words are rewritten.
    """

    def process_micro_batch(micro_batch: DataFrame, store: TableStore) -> None:
        new_lines = micro_batch.dropDuplicates(["line_id"])
        if SEEN_LINES_TABLE in store:
            (days,) = micro_batch.agg(collect_set("arrival_day")).first()
            seen_ids = store.read(SEEN_LINES_TABLE).filter(
                col("arrival_day").isin(days)
            )
            new_lines = drop_existing_keys(new_lines, seen_ids, "line_id")
        with cached(new_lines):
            append_seen_ids = partial(
                store.append,
                SEEN_LINES_TABLE,
                new_lines.select("line_id", "arrival_day"),
            )
            concurrently(
                store.spark,
                append_seen_ids,
                partial(_update_running_totals, new_lines, store),
            )

    arrival_day = zeroifnull(period_number("arrived_at", SECONDS_PER_DAY)).alias(
        "arrival_day"
    )
    messages = lines.dropna(subset="line_id").select(
        "line_id", arrival_day, "event_time", "line"
    )
    return for_each_micro_batch(
        messages, location, RUNNING_TOTALS_TABLE, process_micro_batch
    )


def _update_running_totals(lines: DataFrame, store: TableStore) -> None:
    max_event_time = F.max("event_time")
    counts = count_with_doc_frequency(
        lines, words("line"), "word", "lines", last_event_at=max_event_time
    )
    with cached(counts) as increments:
        stored = store.read_by_key(
            RUNNING_TOTALS_TABLE, increments.select("word"), _TOTALS_SCHEMA
        )
        previous_totals = stored.selectExpr("word", "struct(* except (word)) as before")
        updated_totals = increments.join(previous_totals, "word", "left").selectExpr(
            "word",
            "n + coalesce(before.n, 0) as n",
            "lines + coalesce(before.lines, 0) as lines",
            "greatest(last_event_at, before.last_event_at) as last_event_at",
        )
        store.upsert(RUNNING_TOTALS_TABLE, updated_totals, key=["word"])


def _read_counters(store: TableStore) -> DataFrame:
    return store.read(COUNTERS_TABLE, if_absent="word string, n bigint")


def get_frequent_words(store: TableStore, min_share: float = 0.001) -> DataFrame:
    """Return words that ``track_frequent_words`` guarantees make up at least ``min_share`` of the total.

    Every word with a true share of at least ``min_share + 1 / capacity`` is included.
    """
    total = _read_counters(store).filter("word is null").agg(F.max("n")).scalar()
    return (
        _read_counters(store)
        .filter("word is not null")
        .select("word", col("n").alias("estimate"), total.alias("total_words"))
        .filter(col("estimate") >= min_share * col("total_words"))
    )


def track_frequent_words(
    lines: DataFrame, location: str, capacity: int = 1000
) -> DataStreamWriter:
    """Track the most frequent words with at most ``capacity`` counters, regardless of input size.

    The counters form a mergeable Misra-Gries summary (Agarwal et al., 2012): each micro-batch's
    counts are added, then the count of the first word beyond ``capacity`` is subtracted from every
    counter. Estimates never overcount, and undercount by at most ``total / (capacity + 1)``
    regardless of arrival order. An extra row with a null word holds the exact total.
    """
    row_limit = capacity + 2
    rank_order = [desc("n"), asc_nulls_first("word")]
    unbounded_window = Window.orderBy(*rank_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def update_counters(micro_batch: DataFrame, store: TableStore) -> None:
        # Compute the total in the same pass: append a null sentinel to each line's words, so that
        # its position equals the line's word count.
        weighted = micro_batch.select(
            posexplode(array_append(words("line"), None)).alias("place", "word")
        ).selectExpr("word", "bigint(if(word is null, place, 1)) as n")
        summary = (
            weighted.unionByName(_read_counters(store))
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .orderBy(*rank_order)
            .limit(row_limit)
            .withColumn(
                "cut", zeroifnull(nth_value("n", row_limit).over(unbounded_window))
            )
            .selectExpr("word", "if(word is null, n, n - cut) as n")
            .filter("n > 0")
        )
        store.replace(COUNTERS_TABLE, summary)

    return for_each_micro_batch(
        lines.select("line"), location, COUNTERS_TABLE, update_counters
    )
