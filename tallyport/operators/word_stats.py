"""Reports built on word counts. Ties between words are broken by code point order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    octet_length,
    regexp_count,
    replace,
    spark_partition_id,
    split,
    when,
)

from tallyport.functions.text import WORD_CHAR_PATTERN, zip_with_next, words
from tallyport.operators.ranking import top_n_per_group
from tallyport.operators.skew import OrderedGroups, with_group_total
from tallyport.operators.words import count_values
from tallyport.sources.scratch import materialize

_RANKS_PER_CHUNK = 50_000


def file_statistics(text_files: DataFrame) -> DataFrame:
    """Count the lines, blank lines, words and distinct words in each file, without a shuffle."""
    body = coalesce("body", lit(""))
    newline_count = octet_length(body) - octet_length(replace(body, lit("\n")))
    has_unterminated_line = (body != "") & ~body.endswith("\n")
    # Match from a line's first word to its end. The (?d) flag makes LF the only line terminator.
    line_pattern = lit(f"(?d){WORD_CHAR_PATTERN}.*")
    return text_files.select(
        "file_id",
        (newline_count.cast("long") + has_unterminated_line.cast("long")).alias(
            "lines"
        ),
        regexp_count(body, line_pattern).alias("lines_with_words"),
        words(body).alias("found"),
    ).selectExpr(
        "file_id",
        "lines",
        "lines - lines_with_words as blank_lines",
        "bigint(size(found)) as words",
        "bigint(size(array_distinct(found))) as distinct_words",
        "coalesce(array_max(transform(found, word -> length(word))), 0) as longest_word",
    )


def top_words(counts: DataFrame, group_column: str, limit: int = 20) -> DataFrame:
    """Return the most frequent words per group, with their ``share`` of the group's total count.

    The totals are joined in because a window would send a group's whole vocabulary to one task.
    """
    totals = counts.groupBy(col(group_column).alias("_group")).agg(
        F.sum("n").alias("total")
    )
    return (
        top_n_per_group(counts, [group_column], [desc("n"), "word"], limit)
        .join(totals, col(group_column).eqNullSafe(col("_group")))
        .selectExpr(group_column, "position", "word", "n", "n / total as share")
    )


def count_bigrams(texts: DataFrame, column: str) -> DataFrame:
    """Count the ordered pairs of adjacent words within lines.

    ``share`` is a bigram's relative frequency among all bigrams with the same first word.
    """
    bigrams = (
        texts.select(explode(split(column, "\n")).alias("line"))
        .select(words("line").alias("found"))
        .select(inline(zip_with_next("found")).alias("first_word", "second_word"))
        .filter("second_word is not null")
    )
    counts = count_values(bigrams, "first_word", "second_word")
    with_totals = with_group_total(
        counts, "first_word", weight="n", member="second_word"
    )
    return with_totals.selectExpr(
        "first_word", "second_word", "n", "n / total as share"
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency and compute the cumulative share of occurrences at each rank.

    The vocabulary is split into range partitions of similar size, which are ranked in parallel.
    They are materialized first because Spark resamples the range boundaries on each evaluation.
    """
    order = [-col("n"), col("word")]
    partitioned = materialize(
        counts.repartitionByRange(*order).withColumn("part", spark_partition_id())
    )
    window = OrderedGroups(keys=[], order=order, piece=col("part"), crowded=lit(True))
    ranked = window.annotate(
        partitioned, totals={"position": lit(1), "running_n": col("n")}
    )
    coverage = col("running_n") / partitioned.agg(F.sum("n")).scalar()
    return ranked.select(
        "word", "n", "position", "running_n", coverage.alias("coverage")
    )


def trending_words(daily_counts: DataFrame, limit: int = 20) -> DataFrame:
    """For each ``day``, return the words whose count grew most since the previous calendar day.

    Growth is ``(n + 1) / (n_before + 1)``; add-one smoothing keeps it finite for new words. Each
    word's window partition holds one row per day.
    """
    window = Window.partitionBy("word").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(window)) == 1
    increased = (
        daily_counts.withColumn("n_before", when(is_consecutive, lag("n").over(window)))
        .fillna(0, ["n_before"])
        .filter("n > n_before")
        .withColumn("growth", expr("(n + 1) / (n_before + 1)"))
    )
    top = top_n_per_group(
        increased, ["day"], [desc("growth"), desc("n"), "word"], limit
    )
    return top.select("day", "position", "word", "n", "n_before", "growth")


def fit_power_law(counts: DataFrame, group_column: str) -> DataFrame:
    """Fit ``ln(n) = intercept - exponent * ln(rank)`` to each group by least squares.

    Words with equal counts are interchangeable, so they need no sorting: each distinct count
    maps to a range of ranks. N occurrences yield at most sqrt(2N) distinct counts, which bounds
    the window size. Long ranges are split into chunks and repartitioned before being exploded.
    """
    rank_window = Window.partitionBy(group_column).orderBy(desc("n"))
    chunk_starts = expr(f"sequence(last - tied + 1, last, {_RANKS_PER_CHUNK})")
    # Set the partition count, or Spark would coalesce partitions based on their pre-explode size.
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    points = (
        counts.groupBy(group_column, "n")
        .agg(count("*").alias("tied"))
        .withColumn("last", F.sum("tied").over(rank_window))
        .withColumn("start", explode(chunk_starts))
        .repartition(num_partitions, group_column, "start")
        .withColumn("stop", expr(f"least(start + {_RANKS_PER_CHUNK - 1}, last)"))
        .selectExpr(group_column, "n", "explode(sequence(start, stop)) as rank")
    )
    return points.groupBy(group_column).agg(
        count("*").alias("distinct_words"),
        expr("if(min(n) < max(n), -regr_slope(ln(n), ln(rank)), null) as exponent"),
        expr("if(min(n) < max(n), regr_intercept(ln(n), ln(rank)), null) as intercept"),
        expr("if(min(n) < max(n), regr_r2(ln(n), ln(rank)), null) as r_squared"),
    )
