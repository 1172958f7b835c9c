"""Classify paragraphs by licence family, with logistic regression on sparse word n-grams."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from triplake.llm.arrays import run_start_mask, sorted_unique
from triplake.llm.licence_notices import (
    HARD_NEGATIVE_SENTENCES,
    NAME_TEMPLATES,
    OTHER_LICENCE_NAMES,
    TAG_TEMPLATES,
    templates,
)
from triplake.llm.words import WordOffsets, ngram_hashes

# Class labels for non-licence text and for licence text of no known family.
NONE, UNKNOWN = "none", "unknown"
# This family applies only when the paragraph grants no licence.
_RIGHTS_RESERVED = "proprietary"

# Maps ASCII letters to lower case, and ASCII punctuation to spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_CLASS = 300
_STEPS = 1000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.5
_PENALTY = 1e-4


class Finding(NamedTuple):
    paragraph: int
    family: str
    probability: float
    # Fraction of the features in the family's best-matching template that occur in the paragraph.
    template_match: float
    confirmed: bool


class _SparseFeatureMatrix(NamedTuple):
    """A binary feature matrix for `size` paragraphs, in COO format and sorted by paragraph."""

    size: int
    rows: np.ndarray
    features: np.ndarray

    def dense(self, num_features: int) -> np.ndarray:
        matrix = np.zeros((self.size, num_features), bool)
        matrix[self.rows, self.features] = True
        return matrix


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier. Its features are the n-grams of known notices, so its size is fixed."""

    classes: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    # Binary feature matrix for each family, with one row per template.
    templates: dict[str, np.ndarray]
    # Features of each family's notices, excluding those of the generic sentence templates.
    own_features: dict[str, np.ndarray]

    @classmethod
    def fit(cls, background: Sequence[str]) -> Self:
        """Train on synthetic notices, both standalone and embedded in `background` paragraphs.

        `background` should be non-licence text. The model is then calibrated on held-out examples
        that include licence names not seen in training.
        """
        notices = templates()
        unknown_notices = [
            fmt.format(name) for name in OTHER_LICENCE_NAMES for fmt in NAME_TEMPLATES
        ]
        known_notices = [text for texts in notices.values() for text in texts]
        vocabulary = _build_vocabulary(
            [*known_notices, *unknown_notices, *HARD_NEGATIVE_SENTENCES]
        )
        classes = (NONE, UNKNOWN, *notices)
        num_features = len(vocabulary)

        def build_dataset(seed: int) -> tuple[np.ndarray, np.ndarray]:
            examples = _ExampleGenerator(
                seed, background[seed::2], OTHER_LICENCE_NAMES[seed::2]
            ).of(notices)
            texts, labels = zip(*examples)
            matrix = _extract_features(pa.array(texts), vocabulary).dense(num_features)
            return matrix, np.array([classes.index(label) for label in labels])

        weights, bias = _fit_logistic_regression(*build_dataset(0), len(classes))
        template_features = {
            family: _extract_features(pa.array(texts), vocabulary, longest=2).dense(
                num_features
            )
            for family, texts in notices.items()
        }
        fragments = [
            part
            for fmt in (*NAME_TEMPLATES, *TAG_TEMPLATES)
            for part in fmt.split("{}")
        ]
        generic_features = _extract_features(pa.array(fragments), vocabulary).features
        family_features = {
            family: np.setdiff1d(
                _extract_features(pa.array(texts), vocabulary).features,
                generic_features,
            )
            for family, texts in notices.items()
        }
        model = cls(
            classes, vocabulary, weights, bias, template_features, family_features
        )
        return model._calibrated(*build_dataset(1))

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per class."""
        return self._probabilities(_extract_features(paragraphs, self.vocabulary))

    def scan(
        self, paragraphs: pa.Array, min_probability: float, min_template_match: float
    ) -> Iterator[Finding]:
        """Yield findings for each paragraph whose probability of stating a licence exceeds 0.5.

        A paragraph may offer several licences. Once a family is confirmed, its features are removed
        and the remainder is reclassified, until no new family is confirmed.
        """

        def classify(row: int, features: np.ndarray) -> Finding:
            (probs,) = self._probabilities(
                _SparseFeatureMatrix(1, np.zeros_like(features), features)
            )
            best_class = 1 + probs[1:].argmax()
            family = self.classes[best_class]
            if family != UNKNOWN:
                template_matrix = self.templates[family]
                match = float(
                    (
                        template_matrix[:, features].sum(axis=1)
                        / template_matrix.sum(axis=1)
                    ).max()
                )
                confirmed = match >= min_template_match
                # The probability mass is split across families when a paragraph has several.
                if (
                    probs[2:].sum() if confirmed else probs[best_class]
                ) >= min_probability:
                    return Finding(row, family, probs[best_class], match, confirmed)
            return Finding(row, UNKNOWN, probs[1], 0.0, False)

        matrix = _extract_features(paragraphs, self.vocabulary)
        for row in np.flatnonzero(self._probabilities(matrix)[:, 0] < 0.5):
            features = matrix.features[
                slice(*np.searchsorted(matrix.rows, [row, row + 1]))
            ]
            finding = classify(row, features)
            yield finding
            excluded_families = {_RIGHTS_RESERVED}
            while finding.confirmed:
                excluded_families.add(finding.family)
                excluded_features = np.concatenate(
                    [self.own_features[family] for family in excluded_families]
                )
                finding = classify(row, np.setdiff1d(features, excluded_features))
                if not finding.confirmed or finding.family in excluded_families:
                    break
                yield finding

    def _probabilities(self, matrix: _SparseFeatureMatrix) -> np.ndarray:
        logits = np.tile(self.bias, (matrix.size, 1))
        starts = np.flatnonzero(run_start_mask(matrix.rows))
        logits[matrix.rows[starts]] += np.add.reduceat(
            self.weights[matrix.features], starts
        )
        return _softmax(logits)

    def _calibrated(self, matrix: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy whose temperature and unknown-class bias minimise held-out log loss."""
        logits = matrix @ self.weights + self.bias
        is_unknown = np.array(self.classes) == UNKNOWN

        def log_loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits / params[0] + params[1] * is_unknown)
            return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

        temperature, shift = min(
            product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 17)), key=log_loss
        )
        bias = self.bias / temperature + shift * is_unknown
        return replace(self, weights=self.weights / temperature, bias=bias)


class _ExampleGenerator:
    """Generates synthetic labelled paragraphs."""

    def __init__(
        self, seed: int, background: Sequence[str], other_names: Sequence[str]
    ) -> None:
        self._random = random.Random(seed)
        self._ordinary = [*background, ""]
        self._other_names = other_names

    def of(self, notices: dict[str, list[str]]) -> Iterator[tuple[str, str]]:
        choose = self._random.choice
        yield from ((text, NONE) for text in self._ordinary)
        for i in range(_EXAMPLES_PER_CLASS):
            for family, texts in notices.items():
                yield self._in_context(self._with_owner(texts[i % len(texts)])), family
            name = choose(
                [*self._other_names, "Unheard-of License", "Unheard-of License 2.0"]
            )
            tag = choose(
                ["Unheard", "Unheard-1.0", "Unheard-2.0", "Unheard-3.0", "Unheard-4.0"]
            )
            yield self._in_context(choose(NAME_TEMPLATES[1:]).format(name)), UNKNOWN
            yield self._in_context(choose(TAG_TEMPLATES[:2]).format(tag)), UNKNOWN
            yield self._in_context(choose(HARD_NEGATIVE_SENTENCES)), NONE
            # Negative example: the first word of a notice alone does not indicate a licence.
            notice = choose(choose(list(notices.values())))
            yield self._in_context(notice.split()[0]), NONE
            yield choose(self._ordinary), NONE

    def _with_owner(self, notice: str) -> str:
        """Randomly prepend a copyright line to the notice.

        "All rights reserved" often precedes a licence, and should not determine the class then.
        """
        return (
            self._random.choice(["", "", "", "Copyright 2020. All rights reserved. "])
            + notice
        )

    def _in_context(self, text: str) -> str:
        prefix, suffix = (
            self._random.choice(self._ordinary) * (self._random.random() < 0.3)
            for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"


def _hash_normalised_words(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of each word, ignoring ASCII case and punctuation."""
    words = WordOffsets(paragraphs, lambda data: data.translate(_NORMALISATION_TABLE))
    return np.repeat(np.arange(len(paragraphs)), words.counts), words.hashes()


def _build_vocabulary(texts: list[str]) -> np.ndarray:
    rows, hashes = _hash_normalised_words(pa.array(texts))
    ngrams = [
        ngram_hashes(hashes, n)[rows[n - 1 :] == rows[: len(rows) - n + 1]]
        for n in range(1, _MAX_NGRAM_SIZE + 1)
    ]
    return sorted_unique(np.concatenate(ngrams))


def _extract_features(
    paragraphs: pa.Array, vocabulary: np.ndarray, longest: int = _MAX_NGRAM_SIZE
) -> _SparseFeatureMatrix:
    rows, hashes = _hash_normalised_words(paragraphs)
    starts, flat_indices = np.arange(len(rows)), []
    for n in range(1, longest + 1):
        # An n-gram can be in the vocabulary only if its prefix is.
        starts = starts[starts + n <= len(rows)]
        starts = starts[rows[starts] == rows[starts + n - 1]]
        ngrams = ngram_hashes(hashes, n)[starts]
        feature_indices = np.searchsorted(vocabulary, ngrams) % len(vocabulary)
        in_vocabulary = vocabulary[feature_indices] == ngrams
        starts = starts[in_vocabulary]
        flat_indices.append(
            rows[starts] * len(vocabulary) + feature_indices[in_vocabulary]
        )
    return _SparseFeatureMatrix(
        len(paragraphs),
        *np.divmod(sorted_unique(np.concatenate(flat_indices)), len(vocabulary)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    matrix: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression with AdaGrad and return its weights and biases."""
    matrix = np.column_stack([matrix, np.ones(len(matrix), bool)])
    weights = np.zeros((matrix.shape[1], num_classes), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    for batch in np.random.default_rng(0).integers(
        len(matrix), size=(_STEPS, _BATCH_ROWS)
    ):
        inputs = matrix[batch].astype(np.float32)
        errors = _softmax(inputs @ weights)
        errors[np.arange(_BATCH_ROWS), labels[batch]] -= 1
        grads = inputs.T @ errors / _BATCH_ROWS + _PENALTY * weights
        squared_grad_sums += grads**2
        weights -= _LEARNING_RATE * grads / np.sqrt(squared_grad_sums)
    return weights[:-1], weights[-1]
