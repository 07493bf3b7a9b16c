"""Quality rules whose limits adapt to each language and source.

A fixed cutoff, say for the mean word length, that suits English rejects good German. Here every
signal is summarised by a mergeable quantile sketch per language and source, and a document fails
if it lies far outside the usual range of its own group. No fixed share is cut off, so a clean
group loses nothing. All of it is built-in SQL functions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyport.llm.frames import (
    bind,
    join_lookup,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from tallyport.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A sketch is exact up to this many values, and beyond that within about 0.2 % of the rank.
SKETCH_SIZE = 2048

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The key of the group of all documents, which names neither a language nor a source.
_CORPUS_GROUP_KEY = "[]"


class QualityRule(NamedTuple):
    """A signal, as the ratio of two measures, and how its limits follow from its quantiles.

    The usual range runs from the quantile ``tail`` to ``1 - tail``, and is taken to be at least
    ``least_spread`` wide. The limits lie some multiple of that width beyond it.
    """

    name: str
    numerator: str
    denominator: str
    tail: float
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        """The ratio, which is 0 for a text without words."""
        return col(self.numerator) / greatest(col(self.denominator), lit(1))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.25, 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.25, 0.03),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.25, 0.07),
    QualityRule("capitals", "n_capitals", "word_chars", 0.25, 0.07),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.25, 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.25, 0.13),
)


def _filter_adjacent_duplicates(
    values: Column, are_twins: Callable[[Column, Column], Column]
) -> Column:
    """Those elements that have a twin, which sorting puts right next to them."""

    def neighbours(ordered: Column) -> Column:
        def has_twin(value: Column, i: Column) -> Column:
            return are_twins(value, get(ordered, i - 1)) | are_twins(
                value, get(ordered, i + 1)
            )

        return F.filter(ordered, has_twin)

    return bind(sort_array(values), neighbours)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice.

    Each window is first one number, with a hash in its upper half and its start in the lower. Only
    the windows whose hash recurs are then compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def as_number(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def as_words(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = transform(F.slice(words, 3, size(words)), as_number)
    suspects = _filter_adjacent_duplicates(
        numbers, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    starts = _filter_adjacent_duplicates(
        transform(suspects, as_words), lambda a, b: a["words"] == b["words"]
    )
    places = transform(
        starts["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(places)))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use. Words are what lies between ASCII white space.

    They are ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_non_letters``,
    ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words``. Each covers the whole text, and is 0 for a null or empty one.
    """
    text = text_or_empty()

    def characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": characters("[#*$%&|<>]+"),
            "n_non_letters": characters(rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]+"),
            "n_capitals": characters(r"\p{Lu}+"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind(words, _count_repeated_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    return with_struct_fields(docs, bind(parts, counts))


def _fails_base_rule() -> Column:
    """Whether a text is too short or too repetitive to be of use in any group."""
    words = col("n_words")
    return (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    )


def _group_key(*columns: str) -> Column:
    """A key that is never null, so that a missing language or source is a group like any other."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def sketch_signals(measured: DataFrame) -> DataFrame:
    """One row per ``lang`` and ``source``: the number of usable ``documents`` and their sketches.

    Tasks sketch their own rows before the shuffle. Such tables can be stored, and the union of
    several, for example one per crawl, is as good as one made from all documents at once.
    """
    sketches = (
        kll_sketch_agg_double(r.signal(), SKETCH_SIZE).alias(r.name) for r in RULES
    )
    groups = measured.filter(~_fails_base_rule()).groupBy("lang", "source")
    return groups.agg(count("*").alias("documents"), *sketches)


def derive_thresholds(
    sketches: DataFrame, fence: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """The ``limits`` of each ``group``: a language and source, a language, or the whole corpus.

    Limits lie ``fence`` times the usual range beyond that range. A group with fewer than
    ``min_documents`` says too little about what is usual and gets none. The corpus gets limits
    whatever its size, as there is no wider group to fall back on.
    """

    def limits(rule: QualityRule) -> Column:
        merged = kll_merge_agg_double(rule.name, SKETCH_SIZE)
        low = kll_sketch_get_quantile_double(merged, lit(rule.tail))
        high = kll_sketch_get_quantile_double(merged, lit(1 - rule.tail))
        margin = fence * greatest(high - low, lit(rule.least_spread))
        lowest = low - margin if rule.two_sided else lit(0.0)
        return struct(lowest.alias("low"), (high + margin).alias("high")).alias(
            rule.name
        )

    groups = explode(
        array(_group_key("lang", "source"), _group_key("lang"), lit(_CORPUS_GROUP_KEY))
    )
    return (
        sketches.withColumn("group", groups)
        .groupBy("group")
        .agg(
            F.sum("documents").alias("documents"),
            struct(*map(limits, RULES)).alias("limits"),
        )
        .filter(
            (col("documents") >= min_documents) | (col("group") == _CORPUS_GROUP_KEY)
        )
    )


def apply_thresholds(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Join stored limits to measured rows and add ``base_failed``, ``broken_rules`` and ``kept``.

    A row is held to the limits of its language and source, or else to those of its language, or
    else to those of the corpus. A signal exactly on a limit passes.
    """
    key, own, shared, overall = (temp_column_name() for _ in range(4))
    for name, group in (
        (own, _group_key("lang", "source")),
        (shared, _group_key("lang")),
    ):
        lookup = limits.select(col("group").alias(key), col("limits").alias(name))
        measured = join_lookup(measured.withColumn(key, group), lookup, key).drop(key)
    corpus = limits.filter(col("group") == _CORPUS_GROUP_KEY).select("limits")
    measured = measured.withColumn(overall, corpus.scalar())

    def if_broken(rule: QualityRule) -> Column:
        allowed = coalesce(own, shared, overall)[rule.name]
        return when(~rule.signal().between(allowed["low"], allowed["high"]), rule.name)

    broken = F.filter(array(*map(if_broken, RULES)), isnotnull)
    verdict = {
        "base_failed": _fails_base_rule(),
        "broken_rules": broken,
        "kept": ~_fails_base_rule() & (size(broken) == 0),
    }
    return measured.withColumns(verdict).drop(own, shared, overall)


def evaluate_quality(
    docs: DataFrame, fence: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Judge documents by limits learned from themselves. Returns their rows without the text.

    Each text is read once. Null and empty texts fail the base rule, repeated rows all count and
    share a verdict, and no rows give no rows. Sketches of large groups are randomised, so a
    document very near a limit may fare differently in another run.
    """
    measured = materialize(with_quality_metrics(docs).drop("text"))
    limits = materialize(
        derive_thresholds(sketch_signals(measured), fence, min_documents)
    )
    return apply_thresholds(measured, limits)
