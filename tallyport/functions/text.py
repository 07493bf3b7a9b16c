"""Column expressions for line splitting, tokenization and word normalization."""

import unicodedata
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    split,
)

from tallyport.functions.columns import as_column

# A Splitter maps a text column to an array of words; a WordMapping maps one word to another.
Splitter = Callable[[Column], Column]
WordMapping = Callable[[Column], Column]

# Whitespace is Unicode White_Space plus U+001C to U+001F, matching Python's str.split().
WORD_CHAR_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_CHAR_PATTERN + "+"), 0)


def letter_runs(text: Column | str) -> Column:
    """Extract runs of letters, marks and numbers. Punctuation and whitespace are delimiters."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return coalesce(array_size(words(text)), lit(0))


def lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF, dropping the terminators. A lone CR is preserved.

    Text after the last terminator counts as a line only if it is non-empty.
    """
    text = as_column(text)
    parts = split(text, r"\r?\n")
    has_empty_tail = text.endswith("\n") | (text == "")
    return F.slice(parts, 1, array_size(parts) - has_empty_tail.cast("int"))


def zip_with_next(items: Column | str) -> Column:
    """Pair each array element with the next one, as ``(item, successor)`` structs.

    The last element's successor is null.
    """
    items = as_column(items)
    successors = F.slice(items, 2, array_size(items))
    return arrays_zip(items.alias("item"), successors.alias("successor"))


def make_splitter_udf(split_fn: Callable[[str], Iterable[str]]) -> Splitter:
    """Wrap a Python function that splits a line into words as a pandas UDF."""

    def split_batch(texts):
        return texts.map(lambda text: list(split_fn(text)), na_action="ignore")

    return pandas_udf(split_batch, "array<string>")


def make_mapping_udf(map_fn: Callable[[str], str | None]) -> WordMapping:
    """Wrap a Python string-to-string function as a pandas UDF."""

    def map_batch(texts):
        return texts.map(map_fn, na_action="ignore")

    return pandas_udf(map_batch, "string")


def fold_spelling(word: Column) -> Column:
    """Lowercase and NFC-normalize a word. Uses a UDF because Spark has no built-in for NFC."""
    return make_mapping_udf(lambda text: unicodedata.normalize("NFC", text.lower()))(
        word
    )
