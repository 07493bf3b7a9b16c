"""Streaming jobs, run by replaying a table in micro-batches with a mid-stream restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyport.plans.snapshot import AUDIT_TRAIL_TABLE, SNAPSHOT_TABLE, read_log
from tallyport.queries.inputs import stored_copies
from tallyport.queries.sql_parts import (
    LATEST_FIRST,
    STORED_CTE,
    STREAM_WORDS_CTE,
    NORMALIZED_STATUS,
    VALID,
    VERSIONS_CTE,
    utc_date_sql,
    floor_to_hours_sql,
    tokenize_sql,
)
from tallyport.schema import LAST_MODIFIED
from tallyport.sources.scratch import make_scratch_path
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tallyport.streaming import live, shipments, windows, word_tables
from tallyport.streaming.lines import compute_allowed_lateness
from tallyport.streaming.replay import replay_batches, replay_lines


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across the whole stream and emit each total once when the stream ends.

    All lines share a global window, so none is late. The result matches a batch word count of the
    same lines.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    replay_lines(lines, windows.count_to_the_end, location, close=True)
    return windows.emitted(spark, location, windows.TOTALS_TABLE)


STREAM_WORD_COUNT_SQL = f"""
with {STREAM_WORDS_CTE} select word, count(*) as n from stream_words group by word
"""


def stream_daily_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in daily event-time windows, appending each window once when it closes.

    The allowed lateness is computed from the input so that no line is dropped. Closing the stream
    flushes the windows that are still open.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    job = partial(
        windows.count_per_window, lateness_seconds=compute_allowed_lateness(lines)
    )
    replay_lines(lines, job, location, close=True)
    return windows.emitted(spark, location, windows.WINDOW_COUNTS_TABLE)


DAILY_WORD_COUNT_SQL = f"""
with {STREAM_WORDS_CTE}
select {floor_to_hours_sql("event_time", 24)} as window_start, word, count(*) as n
from stream_words where event_time is not null group by all
"""


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and words per session window for each source.

    A session ends after an event-time gap of more than 30 minutes. A late-arriving line can still
    merge two sessions.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    job = partial(
        windows.count_per_session, lateness_seconds=compute_allowed_lateness(lines)
    )
    replay_lines(lines, job, location, close=True)
    return windows.emitted(spark, location, windows.SESSIONS_TABLE)


SOURCE_SESSIONS_SQL = f"""
with instants as (
    select source_id, event_time, count(*) as lines, sum(len({tokenize_sql("line")})) as words
    from line_stream where source_id is not null and event_time is not null group by all),
paused as (
    select *, epoch_us(event_time)
        - lag(epoch_us(event_time)) over (partition by source_id order by event_time) as pause
    from instants),
numbered as (
    select *, count(*) filter (pause > 1800000000)
        over (partition by source_id order by event_time) as session_no
    from paused)
select source_id, min(event_time) as first_at, max(event_time) as last_at,
    sum(lines)::bigint as lines, coalesce(sum(words), 0)::bigint as words
from numbered group by source_id, session_no
"""


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most frequent words per six-hour window, sliding every two hours.

    Windows use event time. A ranking is written as soon as its window contains words and updated
    when later micro-batches change it.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    job = partial(
        windows.keep_sliding_top_words, lateness_seconds=compute_allowed_lateness(lines)
    )
    replay_lines(lines, job, location)
    return windows.sliding_top_words(TableStore(spark, location))


SLIDING_TOP_WORDS_SQL = f"""
with {STREAM_WORDS_CTE},
counts as (
    select make_timestamptz(epoch_us({floor_to_hours_sql("event_time", 2)}) - steps * 7200000000)
        as window_start, word, count(*) as n
    from (select *, unnest([0, 1, 2]) as steps from stream_words where event_time is not null)
    group by all)
select window_start,
    (row_number() over (partition by window_start order by n desc, word))::int as position, word, n
from counts qualify position <= 10
"""


def stream_word_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit word counts in discarding panes, each covering only arrivals since the previous one.

    A pane fires after each UTC arrival day and the counts then reset, so consumers must sum the
    panes to get the totals.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    replay_lines(lines, word_tables.fire_panes, location, deliveries=None)
    return word_tables.read_daily_panes(TableStore(spark, location))


WORD_PANES_SQL = f"""
with {STREAM_WORDS_CTE}
select {utc_date_sql("arrived_at")} as pane_day, word, count(*) as n from stream_words group by all
"""


def stream_word_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print running word totals after each micro-batch, without waiting for the stream to end.

    A single job processes one micro-batch per arrival day. Returns all printed output: each day's
    words with their cumulative totals up to and including that day.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    job = partial(live.print_running_totals, output_prefix=f"{location}/printed")
    replay_lines(lines, job, location, deliveries=None, close=True, restart=False)
    return live.read_printed_totals(spark, f"{location}/printed")


RUNNING_WORD_TOTALS_SQL = f"""
with {STREAM_WORDS_CTE}
select delivery_day, word,
    (sum(count(*)) over (partition by word order by delivery_day))::bigint as n
from (select {utc_date_sql("arrived_at")} as delivery_day, word from stream_words)
group by delivery_day, word
"""


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of zero allowed lateness, routing late lines to a side table.

    Runs one micro-batch per UTC arrival day. For each hourly event-time window, returns the
    on-time line and word counts and the number of lines that arrived after it closed.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    replay_lines(lines, word_tables.divert_late_lines, location, deliveries=None)
    return word_tables.read_window_metrics(TableStore(spark, location))


HOURLY_LATENESS_SQL = f"""
with timed as (
    select line, event_time, {floor_to_hours_sql("event_time", 1)} as window_start,
        {utc_date_sql("arrived_at")} as delivery
    from line_stream where event_time is not null),
watermarks as (
    select delivery, max(max(event_time))
        over (order by delivery rows between unbounded preceding and 1 preceding) as watermark
    from timed group by delivery),
judged as (
    select *, coalesce(epoch_us(window_start) + 3600000000 <= epoch_us(watermark), false) as is_late
    from timed join watermarks using (delivery))
select window_start, count(*) filter (not is_late) as on_time_lines,
    coalesce(sum(len({tokenize_sql("line")})) filter (not is_late), 0)::bigint as on_time_words,
    count(*) filter (is_late) as late_lines
from judged group by window_start
"""


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word totals, deduplicating messages that the queue redelivers.

    Each ``line_id`` is counted once. Returns each word's occurrence count, the number of lines
    containing it and its latest event time.
    """
    lines = read_table(spark, data_dir, "line_stream")
    location = make_scratch_path(spark, "stream")
    replay_lines(lines, word_tables.count_each_message_once, location)
    return word_tables.read_running_totals(TableStore(spark, location))


DEDUPLICATED_WORD_COUNT_SQL = f"""
select word, count(*) as n, count(distinct line_id) as lines, max(event_time) as last_event_at
from (select line_id, event_time, unnest({tokenize_sql("line")}) as word
      from (select distinct * from line_stream))
group by word
"""


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the snapshot as batch folders land, instead of waiting for a scheduled run.

    Each micro-batch is upserted into a copy of the snapshot, and its quarantined records, audit
    rows and change summary are stored. Returns that snapshot, with ``changed`` flagging the rows
    written at least once.
    """
    location = stored_copies(spark, data_dir, SNAPSHOT_TABLE)
    records = read_table(spark, data_dir, "shipment_landing")
    replay_batches(records, shipments.keep_snapshot_current, location)
    store = TableStore(spark, location)
    write_counts = (
        read_log(store, AUDIT_TRAIL_TABLE)
        .groupBy("shipment_id")
        .agg(count("*").alias("writes"))
    )
    return (
        store.read(SNAPSHOT_TABLE)
        .join(write_counts, "shipment_id", "left")
        .selectExpr(
            "shipment_id",
            f"{LAST_MODIFIED} as modified_at",
            "writes is not null as changed",
            "record_id",
            "status",
        )
    )


STREAMED_SNAPSHOT_SQL = f"""
with {VALID}, {STORED_CTE}
select shipment_id, modified_at, changed, record_id, status
from (select shipment_id, modified_at, false as changed, batch_id, record_id, status from stored
      union all
      select shipment_id, modified_at, true, batch_id, record_id, status from valid)
qualify row_number() over (partition by shipment_id
    order by modified_at desc nulls last, changed, batch_id, record_id desc) = 1
"""


def stream_landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records as they land, writing each once to the valid or the quarantine table.

    Returns record counts from both tables per batch and ``outcome``, with the latest modified
    timestamp of the valid records.
    """
    location = make_scratch_path(spark, "stream")
    records = read_table(spark, data_dir, "shipment_landing")
    replay_batches(records, shipments.route_by_validity, location)
    return shipments.build_routing_report(TableStore(spark, location))


ROUTED_RECORDS_SQL = f"""
with {VALID}
select batch_id,
    case when shipment_id is null then 'NULL_ID' when {LAST_MODIFIED} is null then 'NULL_TIME'
         when modified_at is null then 'BAD_TIME' else 'VALID' end as outcome,
    count(distinct record_id) as records,
    max(modified_at) filter (shipment_id is not null) as latest_modified_at
from landed group by all
"""


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for downstream systems whenever a landed batch changes a shipment's status.

    Stale records emit no event, and a shipment's first status always emits one. Returns the
    stored change feed with the old and new status.
    """
    location = make_scratch_path(spark, "stream")
    records = read_table(spark, data_dir, "shipment_landing").select(
        *shipments.STATUS_COLUMNS
    )
    replay_batches(records, shipments.emit_status_changes, location)
    return shipments.read_status_feed(TableStore(spark, location))


STATUS_CHANGES_SQL = f"""
with {VALID},
offered as (
    select * from valid
    qualify row_number() over (partition by shipment_id, batch_id order by {LATEST_FIRST}) = 1),
held as (
    select * from offered o where not exists (
        select 1 from offered e where e.shipment_id = o.shipment_id and e.batch_id < o.batch_id
            and e.modified_at >= o.modified_at))
select shipment_id, batch_id, modified_at, lag(status) over batches as old_status,
    status as new_status, row_number() over batches = 1 as is_first
from held window batches as (partition by shipment_id order by batch_id)
qualify is_first or old_status is distinct from new_status
"""


def stream_silent_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on unfinished shipments that go more than 48 hours without a new version.

    Inactivity is measured in event time, and a late record that fills the gap retracts its alert.
    Returns the alert table after all batches; ``resumed_at`` is null while the shipment is still
    inactive.
    """
    location = make_scratch_path(spark, "stream")
    records = read_table(spark, data_dir, "shipment_landing").select(
        *shipments.STATUS_COLUMNS
    )
    replay_batches(records, shipments.watch_for_silence, location)
    return shipments.read_inactivity_alerts(TableStore(spark, location))


INACTIVITY_GAPS_SQL = f"""
with {VERSIONS_CTE},
gaps as (
    select shipment_id, modified_at as silent_since,
        lead(modified_at) over (partition by shipment_id order by modified_at) as resumed_at,
        record_id, status, max(modified_at) over () as clock
    from versions)
select shipment_id, silent_since, resumed_at, record_id from gaps
where coalesce({NORMALIZED_STATUS} not in ('DELIVERED', 'RETURNED', 'CANCELLED'), true)
    and epoch_us(coalesce(resumed_at, clock)) - epoch_us(silent_since) > 48 * 3600000000
"""
