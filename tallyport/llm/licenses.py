"""Detect licence notices by classifying each paragraph and checking it against templates.

The trained model is small enough to inline in a single SQL expression, so scanning runs row by
row, uses only built-in functions and requires no shuffle.
"""

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    coalesce,
    concat,
    crc32,
    exp,
    explode,
    from_json,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyport.llm.frames import bind, hash_sample, text_or_empty, with_struct_fields
from tallyport.llm.license_model import LicenseModel, train
from tallyport.llm.license_texts import HARD_NEGATIVES, TEMPLATES

UNKNOWN = "unknown"
# Many open licences begin with "All rights reserved", so any other family takes precedence.
FALLBACK_FAMILY = "proprietary"

# Split on a blank line or a line break after the end of a sentence. Wrapped lines are not split.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


def _split_paragraphs() -> Column:
    return split(text_or_empty(), _PARAGRAPH_BREAK_PATTERN)


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = 1500,
    max_length: int = 4000,
) -> LicenseModel:
    """Train on each family's ``templates``, using corpus paragraphs as negative examples.

    Samples at most ``max_paragraphs`` paragraphs of up to ``max_length`` characters. If ``docs``
    is empty, only the built-in negatives are used.
    """
    sampled_docs = hash_sample(
        docs.select("doc_id", "text"), max_paragraphs // 4, "doc_id", "text"
    )
    paragraphs = sampled_docs.select(explode(_split_paragraphs()).alias("paragraph"))
    short_paragraphs = paragraphs.filter(length("paragraph") <= max_length)
    sample = (
        short_paragraphs.orderBy(xxhash64("paragraph")).limit(max_paragraphs).collect()
    )
    return train(templates, HARD_NEGATIVES, [row.paragraph for row in sample])


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))


def _log_odds(ngrams: Column, model: LicenseModel) -> Column:
    """Compute log-odds per family. Weights are hash-bucketed because Spark map lookups are O(n)."""
    buckets = [{} for _ in range(len(model.weights) // 4 + 1)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = _typed_literal(buckets, "array<map<string, array<double>>>")

    def add_weights(acc: Column, ngram: Column) -> Column:
        weights = weight_table[crc32(ngram) % len(buckets)][ngram]
        return zip_with(acc, weights, lambda a, b: a + b)

    return aggregate(ngrams, _typed_literal(model.bias, "array<double>"), add_weights)


def _template_overlap(bigrams: Column, templates: Column) -> Column:
    """Return the highest bigram overlap coefficient between a paragraph and any template."""

    def overlap_coefficient(template: Column) -> Column:
        min_size = least(size(template), greatest(size(bigrams), lit(4)))
        return try_divide(size(array_intersect(bigrams, template)), min_size)

    return array_max(transform(templates, overlap_coefficient))


def _classify_paragraph(
    paragraph: Column, index: Column, model: LicenseModel, min_overlap: float
) -> Column:
    """Return the prediction for a paragraph, or null if "unknown" is its most probable class."""

    def classify(words: Column) -> Column:
        def predict(log_odds: Column) -> Column:
            max_logit = array_max(log_odds)
            family_id = array_position(log_odds, max_logit) - 1
            sum_exp = aggregate(
                log_odds, exp(-max_logit), lambda acc, x: acc + exp(x - max_logit)
            )
            templates = _typed_literal(model.templates, "array<array<array<string>>>")[
                family_id
            ]
            bigrams = array_distinct(_bigrams(words))

            def build_notice(overlap: Column) -> Column:
                return struct(
                    index.alias("paragraph"),
                    lit(model.families)[family_id].alias("family"),
                    (1 / sum_exp).alias("probability"),
                    overlap.alias("template_overlap"),
                    (overlap >= min_overlap).alias("confirmed"),
                    paragraph.alias("text"),
                )

            overlap = bind(bigrams, lambda bound: _template_overlap(bound, templates))
            return when(max_logit > 0, bind(overlap, build_notice))

        ngrams = concat(words, _bigrams(words))
        features = array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
        )
        return bind(_log_odds(features, model), predict)

    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return bind(regexp_extract_all(normalized, lit(r"[a-z\p{L}\p{N}]+"), 0), classify)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = 0.6
) -> DataFrame:
    """Add ``notices``, confirmed ``families``, the primary ``license`` and its ``probability``.

    A notice is a paragraph for which some family is more probable than "unknown". It is confirmed
    if its bigram overlap with a template of that family is at least ``min_overlap``. The most
    probable confirmed notice determines the licence, with ties going to the earliest. The
    "proprietary" family is used only if no other is confirmed. With no confirmed notice, the
    licence is "unknown" and its probability is null.

    Every paragraph of every row is classified, so duplicate rows get the same result. Null or
    empty texts have no notices.
    """

    def sort_key(notice: Column) -> Column:
        is_fallback = notice["family"] == FALLBACK_FAMILY
        return struct(is_fallback, -notice["probability"], notice.alias("notice"))

    def summarize(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        primary_notice = array_min(transform(confirmed, sort_key))["notice"]
        return struct(
            coalesce(primary_notice["family"], lit(UNKNOWN)).alias("license"),
            primary_notice["probability"].alias("probability"),
            sort_array(array_distinct(confirmed["family"])).alias("families"),
            notices.alias("notices"),
        )

    predictions = transform(
        _split_paragraphs(),
        lambda text, i: _classify_paragraph(text, i, model, min_overlap),
    )
    return with_struct_fields(docs, bind(F.filter(predictions, isnotnull), summarize))
