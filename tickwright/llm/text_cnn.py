"""A small convolutional text classifier in NumPy (after Kim, EMNLP 2014).

Each word embedding is the sum of several embedding table rows, indexed by hashes of the word and
its stem. The network applies convolutional filters of several widths, global max pooling and a
logistic output layer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickwright.llm.arrays import lengths_to_offsets
from tickwright.llm.words import mix64, split_off_punctuation

_STEM_BYTES = 5
_POSITIONS_PER_CHUNK = 2**12
# Embedding index used to pad each text. Its embedding is always zero.
_PADDING = 0


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters."""

    table_rows: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class EncodedTexts:
    """Embedding indices of shape (position, hash), with each text padded for the widest filter."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: TextCnnConfig) -> EncodedTexts:
        """Encode texts without truncation, lowercasing ASCII and splitting off punctuation."""
        words = split_off_punctuation(texts)
        pad_length = max(config.widths)
        word_hashes = words.hashes()
        stem_hashes = mix64(words.hashes(_STEM_BYTES))
        hashes = np.stack(
            [word_hashes >> 32, word_hashes & 0xFFFFFFFF, stem_hashes >> 32], axis=1
        )
        indices = (hashes * np.uint64(config.table_rows - 1) >> 32).astype(np.int32) + 1
        padded = np.insert(
            indices, np.repeat(words.offsets[1:], pad_length), _PADDING, axis=0
        )
        return cls(padded, words.offsets + pad_length * np.arange(len(words.offsets)))

    @classmethod
    def join(cls, texts: Sequence[np.ndarray]) -> EncodedTexts:
        """Concatenate individually encoded texts into a batch."""
        return cls(
            np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
        )

    def split(self) -> list[np.ndarray]:
        """Split the batch into one array of embedding indices per text."""
        return np.split(self.rows, self.offsets[1:-1])


class TextCnn:
    """A text CNN whose weights are views of `flat`, loaded from a buffer or randomly initialised."""

    def __init__(self, config: TextCnnConfig, buffer: pa.Buffer | None = None) -> None:
        self.architecture = config
        self._reach = max(config.widths)
        embedding_dim = config.dimensions
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters share one matrix, so narrower filters are right-padded with zeros.
        self._mask = (
            np.arange(self._reach * embedding_dim) < widths[:, None] * embedding_dim
        )
        sizes = [
            config.table_rows * embedding_dim,
            self._mask.size,
            len(widths),
            len(widths),
            1,
        ]
        self.flat = (
            np.zeros(sum(sizes), "<f4")
            if buffer is None
            else np.frombuffer(buffer, "<f4")
        )
        table, filters, *rest = np.split(self.flat, np.cumsum(sizes[:-1]))
        self.table, self.filters = table.reshape(-1, embedding_dim), filters.reshape(
            self._mask.shape
        )
        self.filter_biases, self.weights, self.bias = rest
        if buffer is None:
            rng = np.random.default_rng(config.seed)
            rng.standard_normal(dtype=np.float32, out=self.flat[: sum(sizes[:2])])
            self.table /= 100
            self.table[_PADDING] = 0
            self.filters *= self._mask / 4

    @property
    def parameters(self) -> list[np.ndarray]:
        """The embedding table, followed by the dense weights."""
        return [self.table, self.filters, self.filter_biases, self.weights, self.bias]

    def scores(self, texts: EncodedTexts) -> np.ndarray:
        """Return the positive class probability for each text."""
        return self._probabilities(self._pool(texts))

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimise log loss on encoded `texts`, with Adam for dense weights and SGD for embeddings.

        Training is skipped unless both classes are present. Every text then scores the smoothed
        positive rate, which is below 0.5 for an empty training set.
        """
        positives = int(labels.sum())
        self.bias[:] = np.log((positives + 1) / (len(labels) - positives + 2))
        if positives in (0, len(labels)):
            return
        self.table[:, 0] = _compute_log_odds(texts, labels, len(self.table))
        dense_params = self.parameters[1:]
        first_moments, second_moments = (
            [np.zeros_like(p) for p in dense_params] for _ in range(2)
        )
        config = self.architecture
        order = np.random.default_rng(config.seed).permutation(len(texts))
        for step, batch in enumerate(
            np.resize(order, (config.steps, config.batch_texts)), 1
        ):
            lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
            encoded = EncodedTexts.join([texts[index] for index in batch])
            dense_grads, indices, embedding_grads = self.gradients(
                encoded, labels[batch]
            )
            for param, m, v, grad in zip(
                dense_params, first_moments, second_moments, dense_grads
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-3)
                )
            np.subtract.at(self.table, indices, lr * embedding_grads)
            self.table[_PADDING] = 0

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return dense gradients, embedding indices and embedding gradients for the mean log loss.

        Only each filter's maximum-activation window in a text contributes to the loss.
        """
        max_positions = np.zeros((len(labels), len(self.weights)), np.int64)
        pooled = self._pool(texts, max_positions)
        errors = ((self._probabilities(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        conv_grads = errors[:, None] * self.weights * (pooled > 0)
        indices = texts.rows[max_positions[..., None] + np.arange(self._reach)]
        windows = self.table[indices].sum(axis=3).reshape(*max_positions.shape, -1)
        filter_grads = np.einsum("tf,tfi->fi", conv_grads, windows) * self._mask
        embedding_grads = (conv_grads[..., None] * self.filters).reshape(
            *indices.shape[:3], 1, -1
        )
        return (
            [filter_grads, conv_grads.sum(axis=0), errors @ pooled, errors.sum()],
            indices,
            embedding_grads,
        )

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        return np.exp(-np.logaddexp(0, -logits))

    def _pool(
        self, texts: EncodedTexts, max_positions: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply global max pooling and ReLU, writing each argmax to `max_positions` if given."""
        pooled = np.full(
            (len(texts.offsets) - 1, len(self.weights)), -np.inf, np.float32
        )
        filter_indices = np.arange(len(self.weights))
        for i, start, activations in self._responses(texts):
            argmax = activations.argmax(axis=1)
            values = activations[filter_indices, argmax]
            if max_positions is not None:
                max_positions[i] = np.where(
                    values > pooled[i], start + argmax, max_positions[i]
                )
            np.maximum(pooled[i], values, out=pooled[i])
        return np.maximum(pooled + self.filter_biases, 0)

    def _responses(self, texts: EncodedTexts) -> Iterator[tuple[int, int, np.ndarray]]:
        """Convolve in chunks, yielding text index, start offset and (filter, window) activations."""
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - self._reach + 1
        for chunk_start in range(0, ends[-1], _POSITIONS_PER_CHUNK):
            chunk_end = min(chunk_start + _POSITIONS_PER_CHUNK, ends[-1])
            indices = texts.rows[chunk_start : chunk_end + self._reach - 1]
            embeddings = sum(self.table.take(column, axis=0) for column in indices.T)
            windows = sliding_window_view(embeddings.ravel(), self.filters.shape[1])[
                :: embeddings.shape[1]
            ]
            activations = self.filters @ np.ascontiguousarray(windows).T
            for i in range(
                np.searchsorted(ends, chunk_start, "right"),
                np.searchsorted(starts, chunk_end),
            ):
                start = max(starts[i], chunk_start)
                yield i, start, activations[
                    :, start - chunk_start : ends[i] - chunk_start
                ]


def _compute_log_odds(
    texts: Sequence[np.ndarray], labels: np.ndarray, table_rows: int
) -> np.ndarray:
    """Return each embedding row's positive class log odds ratio, floored at 0 and scaled by tanh.

    Rows that occur in only one text score 0. Max pooling only propagates gradients to the highest
    activations, so purely random initialisation seldom finds a rare predictive word in a long text.
    """
    doc_counts = np.zeros((2, table_rows), np.float32)
    for text, label in zip(texts, labels):
        doc_counts[label, text.ravel()] += 1
    pos_rate = labels.mean()
    neg_counts = doc_counts[0] + (1 - pos_rate) / pos_rate
    pos_counts = np.maximum(doc_counts[1], 1)
    log_odds = np.maximum(
        np.log(pos_counts / neg_counts * (1 - pos_rate) / pos_rate), 0
    )
    log_odds[_PADDING] = 0
    return np.tanh(log_odds / 2)
