"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer to produce a logit. The text's logit is the mean over its chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ranklake.llm.arrays import flatten_bytes, ragged_indices
from ranklake.llm.training import Adam, sigmoid

CHUNK_BYTES = 256
FILTER_BYTES = 6
# Chunks overlap by more than the filter width, so every filter window is fully contained in some chunk.
_STRIDE = CHUNK_BYTES - 16
_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_NUM_FILTERS = 32
_HIDDEN_SIZE = 32
_CHUNKS_PER_PASS = 8
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""
        layers = (
            rng.normal(0, 1, (_PADDING_ID + 1, _EMBEDDING_SIZE)),
            rng.normal(0, 0.1, (FILTER_BYTES * _EMBEDDING_SIZE, _NUM_FILTERS)),
            rng.normal(0, 0.05, (2 * _NUM_FILTERS + 1, _HIDDEN_SIZE)),
            np.full(_HIDDEN_SIZE, 0.5),
            np.zeros(_HIDDEN_SIZE),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one probability per text, using all its bytes. Null is treated as empty: one chunk of padding."""
        data, offsets = flatten_bytes(texts)
        text_idx, starts = chunk_starts(np.diff(offsets))
        chunks = _extract_chunks(
            data, offsets[text_idx] + starts, offsets[text_idx + 1]
        )
        batch_starts = range(0, len(chunks), _CHUNKS_PER_PASS)
        pooled = [
            _pool(self._convolve(chunks[start : start + _CHUNKS_PER_PASS])[1])
            for start in batch_starts
        ]
        _, _, logits = self._vote(np.concatenate(pooled).astype(np.float64), chunks)
        return sigmoid(np.bincount(text_idx, logits) / np.bincount(text_idx))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return each field's gradient of the mean log loss. Each label needs the same number of consecutive chunks."""
        windows, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        inputs, activations, logits = self._vote(_pool(feature_maps), chunks)
        residuals = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(residuals, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_maxima = grad_hidden @ self.hidden[:_NUM_FILTERS].T

        chunk_idx = np.arange(len(chunks))[:, None]
        grad_filters = np.einsum(
            "cfw,cf->wf", windows[max_positions, chunk_idx], grad_maxima
        )
        max_window_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_idx, max_positions
        ].ravel()
        grad_bytes = (grad_maxima[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [
                np.bincount(max_window_bytes, grad, _PADDING_ID + 1)
                for grad in grad_bytes.T
            ]
        )
        grad_head = [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]
        return [grad_embedding, grad_filters, *grad_head]

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the feature maps, indexed by position and chunk."""
        byte_ids = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        windows = self.embedding.take(byte_ids, axis=0).reshape(-1, len(self.filters))
        output_shape = (*byte_ids.shape[:2], -1)
        return windows.reshape(output_shape), (windows @ self.filters).reshape(
            output_shape
        )

    def _vote(
        self, pooled: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Short and repetitive texts both have low pooled maxima. The padding fraction distinguishes them.
        inputs = np.column_stack([pooled, (chunks == _PADDING_ID).mean(axis=1)])
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, activations, activations @ self.output + self.output_bias


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, learning_rate: float, seed: int
) -> ByteNetwork:
    """Train a network on class-balanced batches, sampling chunks at random positions in each text.

    If either class is missing, skip training and predict the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output_bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return network

    data, offsets = flatten_bytes(texts)
    optimizer = Adam(list(vars(network).values()))
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        starts = np.repeat(offsets[batch], _CHUNKS_PER_TEXT)
        ends = np.repeat(offsets[batch + 1], _CHUNKS_PER_TEXT)
        starts = rng.integers(
            starts, np.maximum(starts, ends - CHUNK_BYTES), endpoint=True
        )
        optimizer.step(
            network.gradients(_extract_chunks(data, starts, ends), labels[batch]),
            learning_rate * (1 - step / steps),
        )
    return network


def chunk_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's text index and start offset. Final chunks are end-aligned, so only short texts are padded."""
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    text_idx, chunk_idx = ragged_indices(1 + -(-last_starts // _STRIDE))
    return text_idx, np.minimum(chunk_idx * _STRIDE, last_starts[text_idx])


def _pool(feature_maps: np.ndarray) -> np.ndarray:
    """Return each filter's maximum per chunk and its log occurrence count, as max pooling alone misses repetition."""
    maxima = feature_maps.max(axis=0)
    counts = (feature_maps >= maxima - 1e-3).view(np.uint8).sum(axis=0, dtype=np.uint8)
    return np.hstack([maxima, np.log(counts, dtype=np.float32)])


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    byte_ids = data.take(positions, mode="clip") if len(data) else 0
    return np.where(positions < text_ends[:, None], byte_ids, np.int16(_PADDING_ID))
