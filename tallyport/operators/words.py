"""Tokenization and counting. The same transformations work on batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sort_array,
)

from tallyport.functions.columns import with_pushdown_barrier
from tallyport.functions.text import Splitter, WordMapping, zip_with_next, words
from tallyport.operators.skew import semi_join_keys


def tokenize(
    texts: DataFrame, column: str = "line", split: Splitter = words
) -> DataFrame:
    """Replace a text column with ``word``, one row per word. Other columns are preserved."""
    return texts.withColumn(column, explode(split(col(column)))).withColumnRenamed(
        column, "word"
    )


def count_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the row count ``n`` for each distinct value of ``columns``.

    Partial aggregation runs before the shuffle, so frequent values cause no skew.
    """
    return df.groupBy(*columns).agg(count("*").alias("n"))


def count_words(
    texts: DataFrame,
    column: str = "line",
    by: Sequence[Column | str] = (),
    split: Splitter = words,
    mapping: WordMapping | None = None,
) -> DataFrame:
    """Count the words in a text column, optionally grouped by the ``by`` columns.

    With a ``mapping``, words are counted under their mapped form, ``spellings`` is the number of
    distinct words with that form, and words mapped to null are dropped. The mapping is applied
    after counting, so it runs once per distinct word rather than once per occurrence.
    """
    counts = count_values(tokenize(texts, column, split), *by, "word")
    if mapping is None:
        return counts
    return (
        counts.withColumn("word", with_pushdown_barrier(mapping(col("word"))))
        .filter("word is not null")
        .groupBy(*counts.drop("n").columns)
        .agg(F.sum("n").alias("n"), count("*").alias("spellings"))
    )


def count_with_doc_frequency(
    df: DataFrame, items: Column, name: str, holders: str, **aggregates: Column
) -> DataFrame:
    """Compute the occurrence count ``n`` and the document frequency of each array element.

    ``holders`` names the document frequency column: the number of rows containing the element.
    It is computed by counting only the element's last occurrence in each row, which avoids the
    second shuffle that a distinct count of row ids would need. Elements must not be null.
    """
    return (
        df.withColumn("_items", sort_array(items))
        .select("*", inline(zip_with_next("_items")))
        .groupBy(col("item").alias(name))
        .agg(
            count("*").alias("n"),
            expr("count_if(item is distinct from successor)").alias(holders),
            *(aggregate.alias(alias) for alias, aggregate in aggregates.items()),
        )
    )


def compare_word_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the words in several sources of lines, per source (``n_<source>``) and in total (``n``)."""
    tagged = [
        lines.select("line", lit(index).alias("source")).transform(tokenize)
        for index, lines in enumerate(sources.values())
    ]
    per_source = [
        count_if(col("source") == index).alias(f"n_{name}")
        for index, name in enumerate(sources)
    ]
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("word")
        .agg(*per_source, count("*").alias("n"))
    )


def look_up_words(lines: DataFrame, text_files: DataFrame) -> DataFrame:
    """Look up each word from ``lines`` in the bodies of ``text_files``.

    ``listed`` is its count in ``lines``, ``n`` its count in the file bodies, and ``files`` the
    number of files containing it.
    """
    query_counts = count_words(lines).withColumnRenamed("n", "listed")
    occurrences = tokenize(text_files.select("file_id", "body"), "body")
    match_counts = (
        semi_join_keys(occurrences, query_counts.select("word"))
        .groupBy("word")
        .agg(count("*").alias("n"), count_distinct("file_id").alias("files"))
    )
    return query_counts.join(match_counts, "word", "left").fillna(0, ["n", "files"])
