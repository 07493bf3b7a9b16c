"""Language identification for monolingual and multilingual documents.

Each language is a distribution over character n-grams, and each word of a document comes from one
language. Expectation-maximisation estimates the proportions for a set of languages. Starting from
the best single language, more are added greedily while the log-likelihood gain exceeds a
penalty. See Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyport.llm.frames import with_struct_fields
from tallyport.llm.words import (
    character_ngrams,
    iter_text_chunks,
    split_normalized_words,
    apply_text_udf,
)

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 5)
BUCKET_BITS = 18

# Interpolation weight of the cross-language average, so that no n-gram has zero probability.
_SMOOTHING = 0.01
# Cap on one word's evidence against a language, in nats, to limit the effect of names and typos.
_MAX_WORD_EVIDENCE = 8.0
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3

_LANGUAGE_SHARES_TYPE = pa.list_(pa.struct({"lang": "string", "share": "double"}))
_PREDICTION_ARROW_TYPE = pa.struct(
    {"lang_pred": "string", "score": "double", "languages": _LANGUAGE_SHARES_TYPE}
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-probabilities of every n-gram bucket for each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def _word_evidence(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        evidence = np.zeros((len(vocabulary), len(self.languages)))
        for word_ids, buckets in character_ngrams(vocabulary, NGRAM_SIZES, BUCKET_BITS):
            for lang_id, log_probs in enumerate(self.log_probabilities):
                evidence[:, lang_id] += np.bincount(
                    word_ids, log_probs[buckets], len(vocabulary)
                )
        evidence -= evidence.max(axis=1, keepdims=True, initial=-np.inf)
        # Average over the n-gram sizes, since they all cover the same characters.
        return np.maximum(evidence / len(NGRAM_SIZES), -_MAX_WORD_EVIDENCE)

    def verdicts(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Predict the primary language, confidence score and language shares of each text."""
        words = split_normalized_words(texts)
        evidence = self._word_evidence(words.vocabulary)
        rows, codes, counts = words.distinct()
        weights = counts * _word_weights(words.vocabulary)[codes]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        spans = map(slice, offsets[:-1], offsets[1:])
        predictions = [
            self._verdict(evidence[codes[span]], weights[span], penalty)
            for span in spans
        ]
        return pa.array(predictions, _PREDICTION_ARROW_TYPE)

    def _verdict(
        self, evidence: np.ndarray, weights: np.ndarray, penalty: float
    ) -> tuple:
        if not self.languages or not weights.any():
            return UNDETERMINED, 0.0, []
        selected, shares = select_mixture(evidence, weights, penalty)
        ranked = sorted(
            zip(selected, shares.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        log_likelihoods = weights @ evidence
        other_likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
        other_likelihoods[selected] = 0
        primary_id, share = ranked[0]
        language_shares = [
            (self.languages[lang_id], share) for lang_id, share in ranked
        ]
        return (
            self.languages[primary_id],
            share / (1 + other_likelihoods.sum()),
            language_shares,
        )


def _word_weights(vocabulary: pa.Array) -> np.ndarray:
    """Weight each word: 0 if it has no letters, else 1, or more for long runs of unspaced scripts."""
    extra_bytes = (
        pc.binary_length(vocabulary).to_numpy() - pc.utf8_length(vocabulary).to_numpy()
    )
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return has_letter * np.maximum(1, extra_bytes / 4)


def estimate_shares(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate mixture proportions by EM from words x languages likelihoods and word weights."""
    weights = weights / weights.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * (weights / (likelihoods @ shares) @ likelihoods)
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares / shares.sum()


def select_mixture(
    evidence: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select languages by penalised likelihood and return their indices and shares."""
    selected = [int(np.argmax(weights @ evidence))]
    shares = np.ones(1)
    log_likelihoods = evidence[:, selected[0]]
    min_gain = penalty * np.log1p(weights.sum())
    while True:
        # Estimate each language's gain from the words it fits better than the current mixture.
        estimated_gains = weights @ np.maximum(evidence - log_likelihoods[:, None], 0)
        estimated_gains[selected] = 0
        best, best_gain = None, min_gain
        for lang_id in np.argsort(-estimated_gains, kind="stable").tolist():
            if estimated_gains[lang_id] <= best_gain:
                break
            likelihoods = np.exp(evidence[:, [*selected, lang_id]])
            trial_shares = estimate_shares(likelihoods, weights)
            trial_log_likelihoods = np.log(likelihoods @ trial_shares)
            if (
                gain := weights @ (trial_log_likelihoods - log_likelihoods)
            ) > best_gain:
                best = ([*selected, lang_id], trial_shares, trial_log_likelihoods)
                best_gain = gain
        if best is None:
            return selected, shares
        selected, shares, log_likelihoods = best


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language within one partition."""
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_normalized_words(texts)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_ids, buckets in character_ngrams(
                    words.vocabulary, NGRAM_SIZES, BUCKET_BITS
                ):
                    counts[language] += np.bincount(
                        buckets, word_counts[word_ids], 1 << BUCKET_BITS
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            bucket_counts[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "uses"])


def fit_language_model(docs: DataFrame, max_languages: int = 128) -> LanguageModel:
    """Fit a model on the n-gram counts of all rows that have both a ``text`` and a ``lang``.

    Counts are pre-aggregated per partition to handle language skew. Model size depends only on the
    number of languages. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    labelled = docs.select("text", col("lang").cast("string")).dropna(subset="lang")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    lang_ids = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_ids, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    mean_probs = (lang_probs.sum(axis=0) + 0.01 / (1 << BUCKET_BITS)) / (
        len(languages) + 0.01
    )
    smoothed = (1 - _SMOOTHING) * lang_probs + _SMOOTHING * mean_probs
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add ``languages`` with their shares, the primary language as ``lang_pred``, and a ``score``.

    The score is the primary language's share, reduced if an unselected language fits about as well.
    Each additional language must raise the log-likelihood by ``penalty`` times the log word count.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Predictions use the full text and no other
    column, so duplicate rows get the same result. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: model.verdicts(texts, penalty), _PREDICTION_SCHEMA
        ),
    )
