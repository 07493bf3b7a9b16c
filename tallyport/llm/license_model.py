"""Train the licence scanner's paragraph classifier on a small labelled sample.

The model is a multinomial logistic regression on binary unigram and bigram features. "unknown" is
the reference class and has no weights. The other classes have sparse, non-negative weights, so a
paragraph is classified as unknown unless its features indicate a licence family.
"""

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

_VARIANTS_PER_TEMPLATE = 16
_EPOCHS = 150
_LEARNING_RATE = 0.3
_L1_PENALTY = 1e-4
_LABEL_SMOOTHING = 0.01


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated log-odds coefficients (relative to "unknown") and template bigrams per family."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def _bigrams(words: Sequence[str]) -> set[str]:
    return {f"{first} {second}" for first, second in pairwise(words)}


def _augment_template(
    words: list[str], negatives: list[list[str]], rng: random.Random
) -> list[str]:
    """Augment a template with random truncation, word deletion and appended background text."""
    if len(words) > 12:
        length = rng.randint(max(12, len(words) // 3), len(words))
        words = words[rng.choice([0, len(words) - length]) :][:length]
        del words[rng.randrange(len(words))]
    return words + (rng.choice(negatives) if rng.random() < 0.5 else [])


def _softmax_with_unknown(log_odds: np.ndarray) -> np.ndarray:
    """Compute the softmax over the families, with "unknown" appended as the last column."""
    logits = np.pad(log_odds, ((0, 0), (0, 1)))
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by projected gradient descent with momentum and an L1 penalty."""
    inputs = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    weights = np.zeros((inputs.shape[1], targets.shape[1] - 1), np.float32)
    weights[-1] = -4
    velocity = np.zeros_like(weights)
    scale = np.zeros_like(weights)
    for _ in range(_EPOCHS):
        errors = (_softmax_with_unknown(inputs @ weights) - targets)[:, :-1]
        gradient = (errors.T @ inputs).T / len(inputs) + _L1_PENALTY * (1 + weights)
        velocity = 0.8 * velocity + 0.2 * gradient
        scale = np.maximum(0.95 * scale, np.abs(gradient))
        weights -= _LEARNING_RATE * velocity / (scale + 10 * _L1_PENALTY)
        weights[:-1] = weights[:-1].clip(0)
    return weights[:-1], weights[-1]


def _calibrate(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the log-odds scale and shift that minimise cross-entropy on held-out examples."""
    smoothed = (1 - _LABEL_SMOOTHING) * targets + _LABEL_SMOOTHING / targets.shape[1]

    def loss(params: tuple[float, float]) -> float:
        scale, shift = params
        return -(
            smoothed * np.log(_softmax_with_unknown(scale * log_odds + shift) + 1e-12)
        ).sum()

    return min(product(np.arange(0.5, 2.1, 0.125), np.arange(-3, 3.1, 0.5)), key=loss)


def train(
    templates: Mapping[str, Sequence[str]],
    hard_negatives: Sequence[str],
    background: Sequence[str],
    seed: int = 0,
) -> LicenseModel:
    """Train on augmented ``templates``, with ``hard_negatives`` and ``background`` as negatives.

    Background paragraphs that resemble a template are excluded, since they may be real notices.
    A quarter of the examples are held out for probability calibration.
    """
    rng = random.Random(seed)
    families = list(templates)
    tokenized = [[_words(text) for text in templates[family]] for family in families]
    bigram_sets = [_bigrams(words) for family in tokenized for words in family]

    def is_negative(bigrams: set[str]) -> bool:
        return all(
            len(bigrams & template) < max(2, 0.3 * len(template))
            for template in bigram_sets
        )

    negatives = [
        words
        for words in map(_words, ["", *background])
        if is_negative(_bigrams(words))
    ]
    examples = [(words, len(families)) for words in negatives]
    for label, family in enumerate([*tokenized, map(_words, hard_negatives)]):
        for words, _ in product(family, range(_VARIANTS_PER_TEMPLATE)):
            examples.append((_augment_template(words, negatives, rng), label))

    ngrams = sorted(
        set().union(*bigram_sets, *(words for family in tokenized for words in family))
    )
    ngram_ids = {ngram: index for index, ngram in enumerate(ngrams)}
    features = np.zeros((len(examples), len(ngrams)), np.float32)
    for row, (words, _) in enumerate(examples):
        features[
            row, [ngram_ids[n] for n in _bigrams(words).union(words) if n in ngram_ids]
        ] = 1
    targets = np.eye(len(families) + 1, dtype=np.float32)[
        [label for _, label in examples]
    ]

    held_out = np.arange(len(examples)) % 4 == 3
    weights, bias = _fit_logistic_regression(features[~held_out], targets[~held_out])
    scale, shift = _calibrate(features[held_out] @ weights + bias, targets[held_out])
    calibrated_weights = (scale * weights.astype(float)).round(2)
    return LicenseModel(
        families,
        (scale * bias.astype(float) + shift).round(2).tolist(),
        {
            ngram: row.tolist()
            for ngram, row in zip(ngrams, calibrated_weights)
            if row.any()
        },
        [[sorted(_bigrams(words)) for words in family] for family in tokenized],
    )
