"""A fastText-style binary text classifier over bags of character n-grams, in NumPy.

Implements Joulin et al., "Bag of tricks for efficient text classification" (2017), with the subword
features of Bojanowski et al. (2017). Each n-gram of each word, including word boundaries, is hashed
to a row of an embedding table. A text's embeddings are mean-pooled and passed to a linear softmax
layer. A misspelt word keeps most of its n-grams, which makes the model robust to typos.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hivegauge.llm import characters
from hivegauge.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    to_code_points,
    lengths_to_parent_indices,
)

_WORD_BOUNDARY = ord(" ")
_CHARS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    A few words can determine the label of a long text, so a uniform learning rate would mostly
    overfit to the other words. Each embedding's learning rate is therefore scaled by how much its
    n-gram's frequency differs between the two classes, beyond ``doubt`` standard errors (following
    Wang and Manning, "Baselines and bigrams").
    """

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 20
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.3
    doubt: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier with ``embeddings`` for the trained ``buckets``; all others are zero."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Logit margin per bucket. The output layer is linear, so it can precede mean pooling."""
        margins = np.zeros(1 << self.settings.bucket_bits, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's class 1 probability. Texts without words embed as the zero vector."""
        margin_sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for text_idx, bucket_ids in _iter_subword_buckets(texts, self.settings):
            margin_sums += np.bincount(
                text_idx, self._margins.take(bucket_ids), len(texts)
            )
            counts += np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
        return binary_softmax(
            margin_sums / np.maximum(counts, 1) + self.bias[1] - self.bias[0]
        )


def binary_softmax(margin: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1, given its logit margin over class 0."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_subword_model(
    texts: Sequence[str],
    labels: np.ndarray,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with Adam, using balanced class weights."""
    lr_scales = _compute_learning_rate_scales(texts, labels, settings)
    buckets = np.flatnonzero(lr_scales)
    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for bag in _iter_ngram_bags(texts, settings):
        batches.append(tuple(column[lr_scales[bag[1]] > 0] for column in bag))
    text_idx, bucket_ids, freqs = map(np.concatenate, zip(*batches))
    embedding_idx = np.searchsorted(buckets, bucket_ids)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]

    embeddings = np.zeros((len(buckets), settings.dimensions))
    bias = np.zeros(2)
    weights = np.random.default_rng(settings.seed).normal(size=(settings.dimensions, 2))
    learning_rate = settings.learning_rate
    class_signs = np.array([-1.0, 1.0])
    optimisers = [
        _Adam(embeddings, learning_rate * lr_scales[buckets, None]),
        _Adam(weights, learning_rate),
        _Adam(bias, learning_rate / 3),
    ]
    for _ in range(settings.steps):
        margins = np.bincount(
            text_idx,
            freqs * (embeddings @ weights @ class_signs).take(embedding_idx),
            len(texts),
        )
        errors = (
            binary_softmax(margins + bias @ class_signs) - labels
        ) * sample_weights
        logit_grads = np.outer(
            np.bincount(embedding_idx, freqs * errors.take(text_idx), len(buckets)),
            class_signs,
        )
        gradients = (
            logit_grads @ weights.T,
            embeddings.T @ logit_grads,
            errors.sum() * class_signs,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return SubwordModel(settings, buckets, embeddings, weights, bias)


class _Adam:
    """Adam optimiser that updates one parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._rate = values, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / denominator


def _compute_learning_rate_scales(
    texts: Sequence[str], labels: np.ndarray, settings: SubwordSettings
) -> np.ndarray:
    """Return each bucket's squared, soft-thresholded class log-count ratio, scaled to [0, 1]."""
    doc_freqs = np.zeros((2, 1 << settings.bucket_bits))
    for text_idx, bucket_ids, _ in _iter_ngram_bags(texts, settings):
        np.add.at(
            doc_freqs.reshape(-1),
            labels[text_idx] * doc_freqs.shape[1] + bucket_ids,
            1.0,
        )
    totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    doc_freqs += 2 * totals / totals.sum()
    log_ratio = np.abs(np.diff(np.log(doc_freqs / totals), axis=0)[0])
    scales = (
        np.maximum(log_ratio - settings.doubt * np.sqrt((1 / doc_freqs).sum(axis=0)), 0)
        ** 2
    )
    return scales / (scales.max() or 1)


def _iter_ngram_bags(
    texts: Sequence[str], settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse COO batches of (text index, bucket id, relative frequency within the text)."""
    bits = settings.bucket_bits
    for batch_slice in iter_bounded_slices(
        [len(text) + 1 for text in texts], _CHARS_PER_BATCH
    ):
        keys = [
            (text_idx << bits) | bucket_ids
            for text_idx, bucket_ids in _iter_subword_buckets(
                texts[batch_slice], settings
            )
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx, bucket_ids = np.divmod(unique_keys, 1 << bits)
        yield batch_slice.start + text_idx, bucket_ids, counts / np.bincount(
            text_idx, counts
        )[text_idx]


def _iter_subword_buckets(
    texts: Sequence[str], settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text indices and hash buckets of all n-grams, one n-gram length at a time."""
    code_points, offsets = to_code_points(
        [" " + characters.normalize_unicode(text) for text in texts]
    )
    is_word_char = characters.classify_code_points(code_points) >= characters.DIGIT
    chars = np.where(
        is_word_char, characters.fold_case(code_points), _WORD_BOUNDARY
    ).astype(np.uint64)
    text_idx = lengths_to_parent_indices(np.diff(offsets))
    hashes = chars * GOLDEN_GAMMA
    within_word = np.ones(len(chars), bool)
    for length in range(2, settings.longest + 1):
        hashes = (
            (hashes[:-1] >> 29) ^ hashes[:-1] ^ chars[length - 1 :]
        ) * GOLDEN_GAMMA
        within_word = within_word[:-1] & (
            is_word_char[length - 2 : -1] if length > 2 else True
        )
        if length >= settings.shortest:
            starts = np.flatnonzero(within_word)
            yield text_idx[starts], (
                hashes[starts] >> (64 - settings.bucket_bits)
            ).view(np.int64)
