"""Text quality classifier: logistic regression on simple text statistics."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hivegauge.llm import characters
from hivegauge.llm.arrays import (
    to_code_points,
    find_equal_runs,
    hash_spans,
    hash_windows,
    lengths_to_parent_indices,
    find_true_runs,
)
from hivegauge.llm.subword_model import binary_softmax

_KNOT_QUANTILES = (0.1, 0.5, 0.9)
_NEWTON_STEPS = 25
_RIDGE_PENALTY = 1.0


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Return a matrix of language-independent features, with one row per text."""
    n_texts = len(texts)
    code_points, offsets = to_code_points(texts)
    classes = characters.classify_code_points(code_points)
    bin_indices = (
        np.repeat(np.arange(n_texts) * (characters.UPPER + 1), np.diff(offsets))
        + classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=n_texts * (characters.UPPER + 1)
    ).reshape(n_texts, -1)
    starts, ends = find_true_runs(classes >= characters.DIGIT)
    n_words = np.diff(np.searchsorted(starts, offsets))
    word_hashes = hash_spans(characters.fold_case(code_points), starts, ends)
    text_ids = lengths_to_parent_indices(n_words)

    def average_per_word(value_text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(value_text_ids, values, n_texts) / np.maximum(n_words, 1)

    word_text_ids, word_counts = _count_hashes_by_text(word_hashes, text_ids)
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_text_ids, trigram_counts = _count_hashes_by_text(
        hash_windows(word_hashes, 3)[in_same_text], text_ids[2:][in_same_text]
    )
    ratios = [
        *(class_counts.T / np.diff(offsets)),
        average_per_word(text_ids, ends - starts <= 3),
        average_per_word(
            text_ids[1:],
            (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1]),
        ),
        average_per_word(word_text_ids, word_counts - 1),
        average_per_word(word_text_ids, word_counts * (word_counts - 1))
        / np.maximum(n_words - 1, 1),
        average_per_word(trigram_text_ids, trigram_counts - 1),
    ]
    n_lines = np.array([text.count("\n") + 1 for text in texts])
    sizes = [n_words, n_words / n_lines, average_per_word(text_ids, ends - starts)]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(sizes)])


def _count_hashes_by_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort((text_ids << 44) | (hashes >> 20).view(np.int64))
    run_starts, counts = find_equal_runs(keys)
    return keys[run_starts] >> 44, counts


class QualityModel(NamedTuple):
    """Logistic model, piecewise linear in each statistic since either extreme can be bad."""

    knots: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def design(self, statistics: np.ndarray) -> np.ndarray:
        knot_offsets = [(statistics - knot) / self.spread for knot in self.knots]
        return np.column_stack(
            [np.ones(len(statistics)), knot_offsets[0], *np.maximum(knot_offsets, 0)]
        )

    def evidence(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's log-likelihood ratio of high quality to low quality."""
        return self.design(compute_text_statistics(texts)) @ self.weights


def fit_quality_model(
    statistics: np.ndarray, labels: np.ndarray
) -> QualityModel | None:
    """Fit the model with balanced class weights, so its output excludes the class prior.

    Returns None if either class is missing.
    """
    if len(np.unique(labels)) < 2:
        return None
    knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0)
    scale = statistics.std(axis=0) + 1e-3
    design = QualityModel(knots, scale, np.empty(0)).design(statistics)
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = binary_softmax(design @ weights)
        gradient = (
            design.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return QualityModel(knots, scale, weights)
