"""A bag-of-subwords toxicity classifier.

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that to a toxicity probability. A misspelling not seen in training still shares most of
its n-grams with the original word, so it gets a similar vector. See Joulin et al., "Bag of
Tricks for Efficient Text Classification" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallyport.llm.frames import hash_sample, text_or_empty, workspace
from tallyport.llm.words import (
    character_ngrams,
    iter_text_chunks,
    split_normalized_words,
    apply_text_udf,
)
from tallyport.sources.memory import from_rows

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
# Number of zero vectors added to every bag so that one word cannot dominate a very short text.
PADDING = 400

# An informative n-gram is about a thousandth of its bag, so scale embeddings up to compensate.
_EMBEDDING_SCALE = 1000
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Embeddings for the selected n-gram hash ``buckets``, and the softmax output layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        Mean pooling and the output layer are both linear, so each embedding is first reduced to
        its contribution to the log-odds.
        """
        bucket_logits = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        tokenized = split_normalized_words(texts)
        word_logits, ngram_counts = np.zeros((2, len(tokenized.vocabulary)))
        for word_ids, buckets in character_ngrams(
            tokenized.vocabulary, NGRAM_SIZES, BUCKET_BITS
        ):
            word_logits += np.bincount(
                word_ids, bucket_logits[buckets], len(word_logits)
            )
            ngram_counts += np.bincount(word_ids, minlength=len(ngram_counts))
        mean_logits = tokenized.totals(word_logits) / (
            tokenized.totals(ngram_counts) + PADDING
        )
        return _sigmoid(mean_logits + self.bias[1] - self.bias[0])

    def score(self) -> Column:
        """Return a column with the toxicity probability of ``text``."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty
    text has no n-grams and is scored on the bias alone. No shuffle is required.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.score() < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = 5000, max_bytes: int = 48 << 20
) -> ToxicityModel:
    """Train on a sample of labelled documents. ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    The sample is capped at ``max_texts`` untruncated texts and ``max_bytes``, half for each class.
    Identical texts are deduplicated and treated as toxic if any of their labels is. Null ids and
    null labels are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), xxhash64("text").alias("hash")
    )
    sizes = texts.select(
        "doc_id", "hash", octet_length("text").alias("size")
    ).distinct()
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    labelled = sizes.join(doc_labels, "doc_id").groupBy("hash", "size")
    sampled_rows = []
    with workspace(spark, "toxicity") as materialize:
        candidates = materialize(labelled.agg(F.max("toxic").alias("toxic")))
        for label in (0, 1):
            remaining_bytes = max_bytes // 2
            class_candidates = candidates.filter(col("toxic") == label)
            for row in hash_sample(class_candidates, max_texts // 2, "hash").collect():
                if row.size <= remaining_bytes:
                    remaining_bytes -= row.size
                    sampled_rows.append((row.hash, label))
    sample_labels = broadcast(from_rows(spark, sampled_rows, "hash long, toxic int"))
    sample = (
        texts.join(sample_labels, "hash")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("hash")
    )
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def train(
    texts: pa.Array,
    labels: np.ndarray,
    max_features: int = 8192,
    embedding_dim: int = 8,
    epochs: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by gradient descent on cross-entropy loss.

    Class weights are balanced. Only a few words make a text toxic and the model would overfit to
    the rest, so only the ``max_features`` most informative n-grams get an embedding, each learning
    at a rate scaled by its feature score. If a class has no examples, the model always predicts
    the smoothed fraction of toxic examples, which is below 0.5 for an empty training set.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        bias = np.log(class_counts + [1.5, 0.5])
        return ToxicityModel(np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), bias)
    buckets, feature_scores = _select_ngram_features(texts, labels, max_features)
    bags = _BagOfNgrams(texts, buckets)
    feature_scales = (
        _EMBEDDING_SCALE * feature_scores / feature_scores.max(initial=1e-9)
    )
    sample_weights = 0.5 / class_counts[labels]
    embeddings = np.zeros((len(buckets), embedding_dim))
    weights = np.random.default_rng(seed).normal(0, 0.3, (embedding_dim, 2))
    bias = np.zeros(2)
    class_signs = np.array([-1.0, 1.0])
    optimizer = _Adam(embeddings, weights, bias)
    for _ in range(epochs):
        log_odds = (
            bags.average(embeddings @ weights @ class_signs * feature_scales)
            + bias @ class_signs
        )
        errors = (_sigmoid(log_odds) - labels) * sample_weights
        ngram_gradients = bags.spread(errors) * feature_scales
        optimizer.step(
            np.outer(ngram_gradients, weights @ class_signs)
            + _WEIGHT_DECAY * embeddings,
            np.outer(ngram_gradients @ embeddings, class_signs)
            + _WEIGHT_DECAY * weights,
            errors.sum() * class_signs,
        )
    return ToxicityModel(buckets, embeddings * feature_scales[:, None], weights, bias)


def _sigmoid(difference: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, given the logit difference."""
    return 0.5 * (1 + np.tanh(difference / 2))


def _select_ngram_features(
    texts: pa.Array, labels: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose frequency differs most between classes, with their feature scores.

    The score is the absolute log ratio of the frequencies, weighted by G-test significance.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    row_offset = 0
    for chunk in iter_text_chunks(texts):
        tokenized = split_normalized_words(chunk)
        rows, codes, _ = tokenized.distinct()
        doc_freqs = np.zeros((2, len(tokenized.vocabulary)), np.float32)
        np.add.at(doc_freqs, (labels[row_offset + rows], codes), 1)
        for word_ids, buckets in character_ngrams(
            tokenized.vocabulary, NGRAM_SIZES, BUCKET_BITS
        ):
            for label in (0, 1):
                np.add.at(counts[label], buckets, doc_freqs[label][word_ids])
        row_offset += len(chunk)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, seen_buckets].astype(float)
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log((counts + 1e-9) / (counts.sum(axis=0) * priors))
    ).sum(axis=0)
    log_rates = np.log(counts / priors + 2)
    scores = np.abs(log_rates[1] - log_rates[0]) * np.sqrt(g_statistic.clip(0))
    top_indices = np.argsort(-scores, kind="stable")[:limit]
    return seen_buckets[top_indices], scores[top_indices]


class _BagOfNgrams:
    """A sparse mean-pooling matrix over selected n-grams, factored as texts x words x n-grams."""

    def __init__(self, texts: pa.Array, selected_buckets: np.ndarray):
        feature_ids = np.full(1 << BUCKET_BITS, -1, np.int32)
        feature_ids[selected_buckets] = np.arange(len(selected_buckets))
        self._text_count = 0
        self._word_count = 0
        self._ngram_count = len(selected_buckets)
        word_ngram_entries, text_word_entries = [], []
        for chunk in iter_text_chunks(texts):
            tokenized = split_normalized_words(chunk)
            ngrams = character_ngrams(tokenized.vocabulary, NGRAM_SIZES, BUCKET_BITS)
            word_ids, buckets = map(np.concatenate, zip(*ngrams))
            bag_sizes = (
                tokenized.totals(
                    np.bincount(word_ids, minlength=len(tokenized.vocabulary))
                )
                + PADDING
            )
            is_selected = feature_ids[buckets] >= 0
            used_word_ids, word_indices = np.unique(
                word_ids[is_selected], return_inverse=True
            )
            word_ngram_entries.append(
                (word_indices + self._word_count, feature_ids[buckets[is_selected]])
            )
            entries = tokenized.distinct()
            rows, codes, counts = np.stack(entries)[
                :, np.isin(entries[1], used_word_ids)
            ]
            word_indices = np.searchsorted(used_word_ids, codes) + self._word_count
            text_word_entries.append(
                (rows + self._text_count, word_indices, counts / bag_sizes[rows])
            )
            self._text_count += len(chunk)
            self._word_count += len(used_word_ids)
        self._owners, self._ngrams = map(np.concatenate, zip(*word_ngram_entries))
        self._texts, self._words, self._shares = map(
            np.concatenate, zip(*text_word_entries)
        )

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        """Average per-n-gram values over each text's bag."""
        word_values = np.bincount(
            self._owners, ngram_values[self._ngrams], self._word_count
        )
        return np.bincount(
            self._texts, word_values[self._words] * self._shares, self._text_count
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``average`` to backpropagate gradients to the n-grams."""
        word_values = np.bincount(
            self._words, text_values[self._texts] * self._shares, self._word_count
        )
        return np.bincount(self._ngrams, word_values[self._owners], self._ngram_count)


class _Adam:
    """Adam with one step size per parameter array, so that rare n-grams are not favoured."""

    def __init__(self, *parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [0.0] * len(parameters)

    def step(self, *gradients: np.ndarray) -> None:
        """Update the parameters in place."""
        self._steps += 1
        for i, (parameter, gradient) in enumerate(zip(self._parameters, gradients)):
            self._means[i] = 0.9 * self._means[i] + 0.1 * gradient
            self._squares[i] = 0.95 * self._squares[i] + 0.05 * np.max(
                gradient**2, initial=0
            )
            denom = np.sqrt(self._squares[i] / (1 - 0.95**self._steps)) + 1e-9
            parameter -= (
                _LEARNING_RATE * self._means[i] / (1 - 0.9**self._steps) / denom
            )
