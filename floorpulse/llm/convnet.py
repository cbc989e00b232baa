"""A small convolutional text classifier in numpy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): word
embeddings, filters of several widths, global max pooling, and a logistic output. Feature hashing
replaces the vocabulary: a word's embedding is the sum of three rows of one embedding table, two
indexed by hashes of the word and one by the hash of its stem.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorpulse.llm.texts import (
    CHUNK_BYTES,
    NOT_ALPHANUMERIC,
    hash_strings,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    slice_by_size,
    split_words,
)
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# Number of positions convolved at a time, regardless of text length.
TILE = 8192


@dataclass(frozen=True)
class NetworkSettings:
    table_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: int = 6
    steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class Encoded(NamedTuple):
    """Concatenated, left-padded texts. `rows[words]` gives the embedding table rows for each position."""

    rows: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: list["Encoded"]) -> "Encoded":
        word_id_offsets = counts_to_offsets([len(part.rows) for part in parts]).tolist()
        words = np.concatenate(
            [part.words + offset for part, offset in zip(parts, word_id_offsets)]
        )
        lengths = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.vstack([part.rows for part in parts]), words, counts_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> "Encoded":
        lengths = np.diff(self.offsets)[indices]
        used_ids, words = np.unique(
            self.words[concat_ranges(self.offsets[indices], lengths)],
            return_inverse=True,
        )
        return Encoded(self.rows[used_ids], words, counts_to_offsets(lengths))


class ConvNet:
    """Binary CNN text classifier. Before training, it predicts the same low probability for every text."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        self.settings = settings
        self.span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # Narrower filters are zero-padded to the maximum width; this mask excludes the padding.
        self._in_filter = (
            np.arange(self.span * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.table = np.zeros(
            (1 << settings.table_bits, settings.dimensions), np.float32
        )
        self.filters = np.zeros(self._in_filter.shape, np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.full(1, -3, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        encoded = self.encode(texts)
        return self._predict(self._pool(self._embed(encoded), encoded.offsets)).astype(
            float
        )

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ConvNet":
        """Minimize the logistic loss, using Adam for the filters and output layer and SGD for the embeddings."""
        if not len(texts):
            return self
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        encoded = Encoded.joined([self.encode(texts[chunk]) for chunk in chunks])
        self._initialize(encoded, labels, rng)
        weights = [self.filters, self.filter_bias, self.output, self.output_bias]
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, settings.steps + 1):
            batch_indices = rng.integers(len(labels), size=settings.batch_texts)
            dense_grads, rows, embedding_grads = self.gradients(
                encoded.take(batch_indices), labels[batch_indices]
            )
            decay = 1 - step / (settings.steps + 1)
            np.subtract.at(
                self.table,
                rows,
                (decay * settings.embedding_rate * embedding_grads).astype(np.float32),
            )
            self.table[0] = 0
            for weight, grad, (first_moment, second_moment) in zip(
                weights, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )
                weight -= decay * settings.learning_rate * update
        return self

    def encode(self, texts: pa.Array) -> Encoded:
        words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        distinct_words = pc.dictionary_encode(words.values)
        word_hashes = hash_strings(distinct_words.dictionary)
        stem_hashes = hash_strings(
            pc.binary_slice(distinct_words.dictionary, 0, self.settings.stem_bytes)
        )
        rows = (
            np.column_stack([word_hashes, word_hashes >> 32, stem_hashes >> 16])
            % np.uint64(len(self.table) - 1)
            + 1
        )
        # Padding prevents a window from spanning two texts. It uses word ID 0 and embedding row 0.
        offsets = counts_to_offsets(words.counts + self.span)
        padded = np.zeros(offsets[-1], np.int32)
        padded[concat_ranges(offsets[:-1] + self.span, words.counts)] = (
            distinct_words.indices.to_numpy() + 1
        )
        return Encoded(np.pad(rows.astype(np.int32), ((1, 0), (0, 0))), padded, offsets)

    def gradients(
        self, batch: Encoded, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean loss and return (dense gradients, embedding row indices, embedding gradients)."""
        embedded = self._embed(batch)
        conv_out = self.filters @ self._windows(embedded, np.arange(len(batch.words))).T
        max_indices = np.array(
            [
                a + conv_out[:, a:b].argmax(axis=1)
                for a, b in zip(batch.offsets, batch.offsets[1:])
            ]
        )
        pooled = np.maximum(
            np.take_along_axis(conv_out.T, max_indices, 0) + self.filter_bias, 0
        )

        logit_grads = (self._predict(pooled) - labels) / len(labels)
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", conv_grads, self._windows(embedded, max_indices))
            * self._in_filter
        )
        positions = np.minimum(
            max_indices[..., None] + np.arange(self.span), len(batch.words) - 1
        )
        embedding_grads = (conv_grads[..., None] * self.filters).reshape(
            *positions.shape, 1, -1
        )
        dense_grads = [
            filter_grads,
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, batch.rows[batch.words[positions]], embedding_grads

    def _initialize(
        self, encoded: Encoded, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialize embeddings with each row's log-count ratio for label 1, and filters to detect that feature.

        Max pooling passes gradients to one window per filter, so random initialization rarely finds the
        few discriminative words in long texts. See Li et al., "Initializing Convolutional Filters
        with Semantic Features for Text Classification" (2017).
        """
        doc_freq = np.zeros((2, len(self.table)), np.float32)
        for label, start, end in zip(labels, encoded.offsets, encoded.offsets[1:]):
            doc_freq[label, encoded.rows[encoded.words[start:end]]] += 1
        neg_freq, pos_freq = doc_freq
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        seen_rows = np.flatnonzero(neg_freq + pos_freq)[1:]
        self.table[seen_rows] = rng.normal(
            0, 0.01, (len(seen_rows), self.settings.dimensions)
        )
        self.table[seen_rows, 0] = (
            np.log((pos_freq[seen_rows] + 1) / (neg_freq[seen_rows] * prior_odds + 1))
            / 3
        )

        self.filters[:] = rng.normal(0, 0.1, self.filters.shape)
        self.filters[:, :: self.settings.dimensions] += (
            self.settings.dimensions / self._in_filter.sum(1)[:, None]
        )
        self.filters *= self._in_filter
        self.filter_bias[:] = -rng.uniform(0, 1.5, len(self.filter_bias))
        self.output[:] = 0.2

    def _embed(self, encoded: Encoded) -> np.ndarray:
        return (
            self.table[encoded.rows]
            .sum(axis=1)
            .take(np.pad(encoded.words, (0, self.span)), axis=0)
        )

    def _windows(self, embedded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return embedded.take(starts[..., None] + np.arange(self.span), axis=0).reshape(
            *starts.shape, -1
        )

    def _pool(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_ids = counts_to_run_ids(np.diff(offsets))
        running_max = np.full(
            (len(self.filters), len(offsets) - 1), -np.inf, np.float32
        )
        for start in range(0, len(text_ids), TILE):
            end = min(start + TILE, len(text_ids))
            text_slice = slice(text_ids[start], text_ids[end - 1] + 1)
            conv_out = self.filters @ self._windows(embedded, np.arange(start, end)).T
            tile_max = np.maximum.reduceat(
                conv_out, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            running_max[:, text_slice] = np.maximum(
                running_max[:, text_slice], tile_max
            )
        return np.maximum(running_max.T + self.filter_bias, 0)

    def _predict(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled @ self.output + self.output_bias).astype(float) / 2
        )
