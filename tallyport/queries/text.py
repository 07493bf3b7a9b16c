"""Batch word and line count queries over ``text_files`` and ``line_stream``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallyport.functions.text import fold_spelling, letter_runs, lines
from tallyport.functions.time import utc_date
from tallyport.operators import word_stats
from tallyport.operators.words import (
    compare_word_counts,
    count_with_doc_frequency,
    count_words,
)
from tallyport.plans import text_jobs
from tallyport.queries.sql_parts import (
    FILE_LINES_CTE,
    FILE_WORDS_CTE,
    STREAM_WORDS_CTE,
    utc_date_sql,
    tokenize_sql,
)
from tallyport.sources.scratch import make_scratch_path, temporary_folder
from tallyport.sources.store import TableStore
from tallyport.sources.tables import read_table
from tallyport.sources.text import write_texts

FIRST_COUNT_AT = datetime(2025, 1, 4, tzinfo=UTC)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in the ``text_files`` table.

    Runs only the core transformation and writes no output. Returns one row per ``word`` with its
    count, ``n``. Tokenization preserves case and punctuation.
    """
    return count_words(read_table(spark, data_dir, "text_files"), "body")


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in a folder of text files and write the counts as text.

    The stored texts are first exported as UTF-8 files so the job runs end to end, from input path
    to output prefix. Returns the ``word, n`` pairs read back from the output.
    """
    with temporary_folder(spark, "texts") as input_path:
        write_texts(read_table(spark, data_dir, "text_files"), "body", input_path)
        return text_jobs.count_text_files(
            spark, input_path, make_scratch_path(spark, "word-counts")
        )


WORD_COUNT_SQL = (
    f"with {FILE_WORDS_CTE} select word, count(*) as n from file_words group by word"
)


def text_lines_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all lines from a folder of text files to an output prefix.

    Line endings are normalized to LF; the content is otherwise unchanged. Returns one ``line`` row
    per line written, including empty and duplicate lines.
    """
    with temporary_folder(spark, "texts") as input_path:
        write_texts(read_table(spark, data_dir, "text_files"), "body", input_path)
        return text_jobs.copy_lines(
            spark, input_path, make_scratch_path(spark, "lines")
        )


ALL_LINES_SQL = f"with {FILE_LINES_CTE} select line from file_lines"


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-file statistics to help identify empty, oversized or non-prose files.

    Returns the ``lines``, ``blank_lines``, ``words`` and ``distinct_words`` counts and the
    ``longest_word`` length for each ``file_id``. All metrics are zero for a file with no text.
    """
    return word_stats.file_statistics(read_table(spark, data_dir, "text_files"))


WORDS_PER_FILE_SQL = f"""
with {FILE_LINES_CTE}, {FILE_WORDS_CTE},
by_line as (
    select file_id, count(*) as lines, count(*) filter (len({tokenize_sql("line")}) = 0) as blank
    from file_lines group by file_id),
by_word as (
    select file_id, count(*) as words, count(distinct word) as kinds, max(length(word)) as longest
    from file_words group by file_id)
select file_id, coalesce(lines, 0) as lines, coalesce(blank, 0) as blank_lines,
    coalesce(words, 0) as words, coalesce(kinds, 0) as distinct_words,
    coalesce(longest, 0)::int as longest_word
from text_files left join by_line using (file_id) left join by_word using (file_id)
"""


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line occurrences to identify boilerplate shared across files.

    Returns each distinct ``line`` (exact match), its count ``n`` and the number of ``files`` that
    contain it.
    """
    text_files_df = read_table(spark, data_dir, "text_files")
    return count_with_doc_frequency(
        text_files_df, lines("body"), name="line", holders="files"
    )


LINE_COUNTS_SQL = f"""
with {FILE_LINES_CTE}
select line, count(*) as n, count(distinct file_id) as files from file_lines group by line
"""


def word_count_custom_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, ignoring punctuation, case and Unicode normalization form.

    Passes a custom tokenizer and normalizer to the standard word count, as any caller can.
    ``spellings`` is the number of distinct variants normalized to each ``word``.
    """
    text_files_df = read_table(spark, data_dir, "text_files")
    lines_df = text_files_df.select(explode(lines("body")).alias("line"))
    return count_words(lines_df, split=letter_runs, mapping=fold_spelling)


# DuckDB lowercases one character at a time, so handle the dotted I and final sigma first.
NORMALIZED_WORD_COUNT_SQL = r"""
with spelled as (
    select unnest(regexp_extract_all(body, '[\pL\pM\pN]+')) as spelling from text_files)
select nfc_normalize(lower(regexp_replace(replace(spelling, chr(304), 'i' || chr(775)),
        '([\p{Lu}\p{Ll}]\pM*)Σ(\pM*($|[^\p{Lu}\p{Ll}\pM]))', '\1ς\2', 'g'))) as word,
    count(*) as n, count(distinct spelling) as spellings
from spelled group by all
"""


def word_counts_files_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts between the text files and the line stream.

    Both sources use the same tokenizer. Returns each ``word`` with its per-source counts,
    ``n_files`` and ``n_stream``, and their total ``n``.
    """
    return compare_word_counts(
        {
            "files": read_table(spark, data_dir, "text_files").withColumnRenamed(
                "body", "line"
            ),
            "stream": read_table(spark, data_dir, "line_stream"),
        }
    )


WORD_COUNT_BY_SOURCE_SQL = f"""
with {FILE_WORDS_CTE}, {STREAM_WORDS_CTE}
select word, coalesce(f.n, 0) as n_files, coalesce(s.n, 0) as n_stream, n_files + n_stream as n
from (select word, count(*) as n from file_words group by word) f
full join (select word, count(*) as n from stream_words group by word) s using (word)
"""


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored word totals incrementally, processing only new files.

    Run 1 receives the files added before ``FIRST_COUNT_AT``, run 2 receives all files, and run 3
    is a no-op. Returns the stored table, with the first and last run that incremented each word.
    """
    text_files_df = read_table(spark, data_dir, "text_files")
    initial_files_df = text_files_df.filter(col("added_at") < FIRST_COUNT_AT)
    location = make_scratch_path(spark, "word-totals")
    for run_no, input_df in enumerate(
        [initial_files_df, text_files_df, text_files_df], start=1
    ):
        text_jobs.update_word_totals(input_df, location, run_no)
    return text_jobs.read_word_totals(TableStore(spark, location))


WORD_TOTALS_BY_RUN_SQL = f"""
with {FILE_WORDS_CTE}
select word, count(*) as n, min(run_no) as first_run, max(run_no) as last_run
from (select word, if(added_at < timestamptz '{FIRST_COUNT_AT}', 1, 2) as run_no from file_words)
group by word
"""


def _count_words_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(read_table(spark, data_dir, "text_files"), "body", by=["folder"])


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each folder.

    ``position`` is 1-based, with ties broken by code point order. ``share`` is the word's fraction
    of all word occurrences in the folder. Top-level files are grouped as a separate folder.
    """
    return word_stats.top_words(
        _count_words_by_folder(spark, data_dir), "folder", limit=20
    )


TOP_WORDS_PER_FOLDER_SQL = f"""
with {FILE_WORDS_CTE}
select folder, (row_number() over (partition by folder order by n desc, word))::int as position,
    word, n, n / sum(n) over (partition by folder) as share
from (select folder, word, count(*) as n from file_words group by all)
qualify position <= 20
"""


def word_frequency_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each folder's word frequencies to compare vocabulary concentration.

    A higher ``exponent`` means fewer words dominate the text, and ``r_squared`` measures goodness
    of fit. The fit is undefined when all words in a folder are equally frequent.
    """
    return word_stats.fit_power_law(_count_words_by_folder(spark, data_dir), "folder")


POWER_LAW_FIT_SQL = f"""
with {FILE_WORDS_CTE},
points as (
    select folder, ln(n) as y, ln(row_number() over (partition by folder order by n desc)) as x
    from (select folder, word, count(*) as n from file_words group by all))
select folder, count(*) as distinct_words,
    if(min(y) < max(y), -regr_slope(y, x), null) as exponent,
    if(min(y) < max(y), regr_intercept(y, x), null) as intercept,
    if(min(y) < max(y), regr_r2(y, x), null) as r_squared
from points group by folder
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the text.

    Each word has a unique ``position``. ``running_n`` is the cumulative count through that
    position, and ``coverage`` is that count as a fraction of all occurrences.
    """
    return word_stats.rank_coverage(word_count(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
select word, n, row_number() over ranks as position, (sum(n) over ranks)::bigint as running_n,
    running_n / sum(n) over () as coverage
from ({WORD_COUNT_SQL}) window ranks as (order by n desc, word)
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, without crossing line boundaries.

    Returns each bigram's count ``n`` and its ``share`` among bigrams with the same first word,
    i.e. the conditional probability of the second word given the first.
    """
    return word_stats.count_bigrams(read_table(spark, data_dir, "text_files"), "body")


WORD_PAIR_COUNTS_SQL = f"""
with {FILE_LINES_CTE},
pairs as (
    select unnest(found[1:len(found) - 1]) as first_word, unnest(found[2:]) as second_word
    from (select {tokenize_sql("line")} as found from file_lines) where len(found) > 1)
select *, n / sum(n) over (partition by first_word) as share
from (select first_word, second_word, count(*) as n from pairs group by all)
"""


def daily_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 trending words by day-over-day growth.

    Redelivered messages are deduplicated. Days are UTC dates based on event time, and ``growth``
    is ``(n + 1) / (n_before + 1)``.
    """
    messages_df = (
        read_table(spark, data_dir, "line_stream")
        .filter("event_time is not null")
        .select("line_id", utc_date("event_time").alias("day"), "line")
        .distinct()
    )
    return word_stats.trending_words(count_words(messages_df, by=["day"]), limit=20)


DAILY_RISING_WORDS_SQL = f"""
with daily as (
    select day, word, count(*) as n
    from (select {utc_date_sql("event_time")} as day, unnest({tokenize_sql("line")}) as word
          from (select distinct * from line_stream where event_time is not null))
    group by all),
risen as (
    select a.day, a.word, a.n, coalesce(b.n, 0) as n_before, (a.n + 1) / (n_before + 1) as growth
    from daily a left join daily b on a.word = b.word and a.day = b.day + 1
    where a.n > coalesce(b.n, 0))
select day,
    (row_number() over (partition by day order by growth desc, n desc, word))::int as position,
    word, n, n_before, growth
from risen qualify position <= 20
"""
