"""A small convolutional network over byte windows (Kim, 2014), implemented in NumPy.

The model embeds bytes, applies convolution filters of several widths, max-pools each filter's
activations over time, and produces class probabilities with a softmax layer.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_PADDING_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.25


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return `texts` as padded windows of `WINDOW_BYTES` byte IDs, and each text's window count."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)
    byte_ids = np.full(counts.sum() * WINDOW_BYTES, _PADDING_ID, np.int16)
    for text, start in zip(texts, (counts.cumsum() - counts) * WINDOW_BYTES):
        byte_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return byte_ids.reshape(-1, WINDOW_BYTES), counts


def get_unpadded_lengths(windows: np.ndarray) -> np.ndarray:
    """Return the length of each window, excluding padding."""
    return (windows != _PADDING_ID).sum(axis=1)


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. Narrow filters are zero-padded so all widths share one matmul."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with small random weights."""
        mask = _build_filter_mask()
        weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, mask.shape) * mask,
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, n_steps: int
    ) -> "ByteNetwork":
        """Train a network by minimizing cross-entropy with Adam. Training is deterministic."""
        rng = np.random.default_rng(0)
        network = cls.untrained(labels.max() + 1, rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
            gradients = network.gradients(
                _randomly_truncate(windows[batch_indices], rng), labels[batch_indices]
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-7
                weight -= learning_rate * m / (1 - 0.9**step) / scale
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window, in batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._responses(_extract_patches(windows[batch])).max(
                axis=0
            )
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in dataclass field order."""
        patches = _extract_patches(windows)
        activations = self._responses(patches)
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        row_indices = np.arange(len(windows))
        grad_logits = self._classify(features)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)

        # Max pooling backpropagates only to the patch with each filter's highest activation.
        grad_features = (grad_logits @ self.output.T) * (features > 0)
        max_patches = patches[activations.argmax(axis=0), row_indices[:, None]]
        inputs = self.embedding[max_patches].reshape(*grad_features.shape, -1)
        grad_inputs = grad_features[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding, max_patches.ravel(), grad_inputs.reshape(-1, EMBEDDING_SIZE)
        )
        grad_filters = (
            np.einsum("wfi,wf->if", inputs, grad_features) * _build_filter_mask()
        )
        return [
            grad_embedding,
            grad_filters,
            grad_features.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return the byte IDs in each receptive field, with shape (position, window, offset)."""
    padded = np.full(
        (WINDOW_BYTES + _MAX_FILTER_WIDTH - 1, len(windows)), _PADDING_ID, np.intp
    )
    padded[:WINDOW_BYTES] = windows.T
    return np.stack(
        [padded[offset : offset + WINDOW_BYTES] for offset in range(_MAX_FILTER_WIDTH)],
        axis=2,
    )


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly truncate some windows so the network learns to be less confident on short inputs."""
    lengths = rng.integers(1, WINDOW_BYTES / _TRUNCATION_RATE, (len(windows), 1))
    return np.where(np.arange(WINDOW_BYTES) < lengths, windows, _PADDING_ID)
