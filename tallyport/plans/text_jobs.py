"""Batch jobs on text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from tallyport.operators.words import count_words
from tallyport.session import cached
from tallyport.sources.store import TableStore
from tallyport.sources.text import read_lines, write_lines

# Table names in the store.
WORD_TOTALS_TABLE = "word_totals"
COUNTED_FILES_TABLE = "counted_files"

_TOTALS_SCHEMA = "word string, n bigint, first_run int, last_run int"


def count_text_files(
    spark: SparkSession, input_path: str, output_prefix: str, skip_hidden: bool = False
) -> DataFrame:
    """Count the words in text files and write ``word<TAB>count`` lines under a new prefix.

    Returns the written pairs as ``word, n``.
    """
    counts_df = count_words(read_lines(spark, input_path, skip_hidden=skip_hidden))
    write_lines(
        counts_df.select(concat_ws("\t", "word", "n").alias("line")), output_prefix
    )
    return read_lines(spark, output_prefix, crlf=False).select(
        substring_index("line", "\t", 1).alias("word"),
        substring_index("line", "\t", -1).cast("long").alias("n"),
    )


def copy_lines(
    spark: SparkSession, input_path: str, output_prefix: str, skip_hidden: bool = False
) -> DataFrame:
    """Copy every input line unchanged, with LF line endings, and return the written lines."""
    write_lines(read_lines(spark, input_path, skip_hidden=skip_hidden), output_prefix)
    return read_lines(spark, output_prefix, crlf=False)


def read_word_totals(store: TableStore) -> DataFrame:
    """Read the table maintained by ``update_word_totals``; it is empty before the first run."""
    return store.read(WORD_TOTALS_TABLE, if_absent=_TOTALS_SCHEMA)


def update_word_totals(files_df: DataFrame, location: str, run_no: int) -> int:
    """Add word counts from unprocessed files to the stored totals; return the new file count.

    Files are tracked by ``file_id``, so a late-arriving file with an old date is still counted. The
    updated totals and the ids are committed atomically, so a retry never double-counts a file. Each
    word records the first and last ``run_no`` that contributed to it.
    """
    store = TableStore(files_df.sparkSession, location)
    processed_df = store.read(COUNTED_FILES_TABLE, if_absent="file_id bigint").select(
        "file_id"
    )
    pending_df = files_df.select("file_id", "added_at").join(
        processed_df, "file_id", "left_anti"
    )
    new_files_df = store.append(
        COUNTED_FILES_TABLE, pending_df.withColumn("run_no", lit(run_no))
    )
    new_file_count, min_added_at = new_files_df.agg(
        count("*"), F.min(unix_micros("added_at"))
    ).first()
    if not new_file_count:
        return 0
    # Filtering on added_at lets the scan skip old file bodies. Usually only the new files remain,
    # which avoids passing the bodies through a join.
    recent_df = files_df.filter(col("added_at") >= timestamp_micros(lit(min_added_at)))
    if recent_df.count() > new_file_count:
        recent_df = recent_df.join(new_files_df, "file_id", "left_semi")
    with cached(count_words(recent_df, "body")) as new_counts_df:
        stored_df = store.read_by_key(
            WORD_TOTALS_TABLE, new_counts_df.select("word"), if_absent=_TOTALS_SCHEMA
        )
        previous_totals_df = stored_df.selectExpr("word", "n as n_before", "first_run")
        updated_totals_df = new_counts_df.join(
            previous_totals_df, "word", "left"
        ).select(
            "word",
            expr("n + coalesce(n_before, 0) as n"),
            coalesce("first_run", lit(run_no)).alias("first_run"),
            lit(run_no).alias("last_run"),
        )
        store.upsert(WORD_TOTALS_TABLE, updated_totals_df, key=["word"])
    store.commit()
    return new_file_count
