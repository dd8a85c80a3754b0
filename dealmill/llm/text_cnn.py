"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word and some of its prefixes are hashed into an embedding table. Filters of several widths slide
over the whole text, and each keeps its top activations (k-max pooling), so the output layer can
distinguish one isolated match from several. Besides its learned embedding, each hash has a static
channel with its log-odds in the training set, which helps when positive examples are scarce. Dropout
is applied to that channel during training, so the embeddings also learn the task independently.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dealmill.llm.batches import tokenize_lowercase
from dealmill.llm.optimizer import Adam, minibatches, sigmoid

BUCKETS = 1 << 19
EMBEDDING_SIZE = 4
# Prefix length in characters for each of a word's hashes; None hashes the whole word.
PREFIX_LENGTHS = (None, 3, 5, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOLED = 4

_CHANNELS = len(PREFIX_LENGTHS) + EMBEDDING_SIZE
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are padded to the maximum width. This mask zeroes the padding of narrower filters.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _CHANNELS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * _CHANNELS
)
_PRIOR_DOC_COUNT = 8
_WORDS_AT_ONCE = 1 << 16
_EMBEDDING_LEARNING_RATE = 0.03
# Embeddings train at about half rate at this document frequency. Those in one text are frozen to avoid memorizing it.
_COMMON_DOC_FREQUENCY = 10


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hash buckets for each text, with one row per word."""
    words, offsets = tokenize_lowercase(texts)
    dict_encoded = words.dictionary_encode()
    vocab = [
        word.lower() for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    hashes = [
        [zlib.crc32(word[:size].encode(), seed) for word in vocab]
        for seed, size in enumerate(PREFIX_LENGTHS)
    ]
    buckets = (np.array(hashes, np.int64).T % BUCKETS).astype(np.int32, order="C")
    rows = buckets.take(dict_encoded.indices.to_numpy(), axis=0)
    return [rows[start:end] for start, end in pairwise(offsets)]


@dataclass(frozen=True)
class TextCNN:
    log_odds: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def probability(self, words: np.ndarray) -> float:
        """Return the positive-class probability for a text of any length, given its ``hash_words`` matrix."""
        pooled = np.zeros((len(self.filters), POOLED), np.float32)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            chunk = words[start : start + _WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1]
            activations = self._responses(
                self._windows(chunk, self.log_odds.take(chunk))[:_WORDS_AT_ONCE]
            )
            pooled = np.partition(np.hstack([pooled, activations]), -POOLED)[
                :, -POOLED:
            ]
        return float(
            sigmoid(self.output @ _build_output_features(np.sort(pooled), len(words)))
        )

    def with_odds_times(self, factor: float) -> "TextCNN":
        """Return a copy with predicted odds scaled by ``factor``, to correct for a different class prior."""
        return replace(
            self,
            output=np.append(
                self.output[:-1], self.output[-1] + np.log(np.float32(factor))
            ),
        )

    def gradients(
        self, words: np.ndarray, log_odds: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], tuple]:
        """Return log-loss gradients for the filters, biases and output, and (buckets, gradients) for embeddings."""
        windows = np.vstack(
            [
                self._windows(words, log_odds),
                np.zeros((POOLED, _FILTER_MASK.shape[1]), np.float32),
            ]
        )
        activations = self._responses(windows)
        activations[:, len(words) :] = 0
        top_indices = np.argpartition(activations, -POOLED)[:, -POOLED:]
        top_indices = np.take_along_axis(
            top_indices, np.argsort(np.take_along_axis(activations, top_indices, 1)), 1
        )
        pooled = np.take_along_axis(activations, top_indices, 1)
        features = _build_output_features(pooled, len(words))

        error = sigmoid(self.output @ features) - label
        pooled_grad = (
            error * self.output[: pooled.size].reshape(pooled.shape) * (pooled > 0)
        )
        filter_grad = (
            np.einsum("fk,fkw->fw", pooled_grad, windows[top_indices]) * _FILTER_MASK
        )
        input_grad = (pooled_grad[:, :, None] * self.filters[:, None, :]).reshape(
            -1, _CHANNELS
        )
        indices = (top_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        embedding_grad = (
            words[indices[indices < len(words)]],
            input_grad[indices < len(words), None, len(PREFIX_LENGTHS) :],
        )
        return [filter_grad, pooled_grad.sum(axis=1), error * features], embedding_grad

    def _windows(self, words: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Return the maximum-width input window at each word, zero-padded past the end of the text."""
        inputs = np.zeros((len(words) + _MAX_FILTER_WIDTH, _CHANNELS), np.float32)
        inputs[: len(words), : len(PREFIX_LENGTHS)] = log_odds
        inputs[: len(words), len(PREFIX_LENGTHS) :] = self.embeddings.take(
            words.T, axis=0
        ).sum(axis=0)
        return sliding_window_view(inputs.ravel(), _MAX_FILTER_WIDTH * _CHANNELS)[
            :-1:_CHANNELS
        ].copy()

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.T + self.filter_bias[:, None]


def fit_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    epochs: int = 20,
    max_steps: int = 400,
    use_odds: bool = True,
) -> TextCNN:
    """Fit a model on the output of ``hash_words`` with labels 0 and 1. Training is deterministic.

    Args:
        use_odds: If False, the log-odds stay at zero and the model uses only the embeddings.
    """
    counts = np.zeros((2, BUCKETS), np.float32)
    doc_buckets = [_distinct_words_by_bucket(words) for words in texts]
    doc_frequency = np.zeros(BUCKETS, np.float32)
    for (used_buckets, word_counts), label in zip(doc_buckets, labels):
        counts[label, used_buckets] += word_counts
        doc_frequency[used_buckets] += 1
    learning_rates = (
        _EMBEDDING_LEARNING_RATE
        * (doc_frequency - 1)
        / (doc_frequency + _COMMON_DOC_FREQUENCY)
    )
    prior = (counts.sum(axis=1) + 1) / (counts.sum() + 2) * _PRIOR_DOC_COUNT

    def compute_log_odds(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return (
            np.maximum(
                np.log((1 + positives / prior[1]) / (1 + negatives / prior[0])), 0
            )
            * use_odds
        )

    rng = np.random.default_rng(0)
    model = _init_model(rng, compute_log_odds(*counts))
    optimizer = Adam([model.filters, model.filter_bias, model.output], rate=0.02)
    batches = list(minibatches(rng, len(texts), 32, epochs, max_steps))
    for step, batch in enumerate(batches):
        # Disable dropout for the final steps so that probabilities are calibrated for inference.
        batch_gradients, dropout = [], 0.5 if step < 0.75 * len(batches) else 0
        for index in batch:
            words, label, (used_buckets, word_counts) = (
                texts[index],
                int(labels[index]),
                doc_buckets[index],
            )
            # Use leave-one-out counts so that a training text gets the same features as an unseen one.
            counts[label, used_buckets] -= word_counts
            held_out_log_odds = compute_log_odds(*counts.take(words, axis=1)) * (
                rng.random() >= dropout
            )
            counts[label, used_buckets] += word_counts
            gradients, (buckets, embedding_grad) = model.gradients(
                words, held_out_log_odds, label
            )
            np.subtract.at(
                model.embeddings,
                buckets,
                learning_rates[buckets, None] * embedding_grad,
            )
            batch_gradients.append(gradients)
        optimizer.step(
            [np.mean(gradients, axis=0) for gradients in zip(*batch_gradients)]
        )
    return model


def _distinct_words_by_bucket(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct words per bucket. Repeats add no evidence, but different words with the same stem do."""
    _, first_indices = np.unique(words[:, 0], return_index=True)
    buckets, counts = np.unique(words[first_indices], return_counts=True)
    return buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _init_model(rng: np.random.Generator, log_odds: np.ndarray) -> TextCNN:
    """Initialize a model biased toward the negative class. Half the filters start on log-odds, half on embeddings."""
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filters[:, : len(PREFIX_LENGTHS)] += rng.dirichlet(
        np.ones(len(PREFIX_LENGTHS)), len(filters)
    )
    biases = rng.uniform(-1.5, -0.5, len(filters))
    filters[::2] *= 3 * np.tile(
        np.arange(_CHANNELS) >= len(PREFIX_LENGTHS), _MAX_FILTER_WIDTH
    )
    biases[::2] = 0.05
    weights = (
        np.zeros((BUCKETS, EMBEDDING_SIZE)),
        filters * _FILTER_MASK,
        biases,
        np.append(np.full(len(filters) * POOLED, 0.1), [0, -3]),
    )
    return TextCNN(log_odds, *(values.astype(np.float32) for values in weights))


def _build_output_features(pooled: np.ndarray, words: int) -> np.ndarray:
    """Concatenate the pooled activations, the log length (long texts have more chance matches) and a bias term."""
    return np.append(pooled, np.array([np.log1p(words / 100), 1], np.float32))
