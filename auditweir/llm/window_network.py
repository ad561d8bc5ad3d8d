"""A NumPy feed-forward network that predicts a token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a two-level hierarchical
softmax (Goodman, 2001): it predicts the token's group, then the token within that group, which costs two small
softmaxes instead of one large one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from auditweir.llm import ragged

# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum first.
SAFE_LOGIT = 60


@dataclass(frozen=True)
class Architecture:
    """The context size on each side (`reach`) and the layer sizes. Token 0 pads text boundaries."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 23
    groups: int = 32
    group_size: int = 32

    @property
    def symbols(self) -> int:
        return self.groups * self.group_size

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context window of each token in a batch of texts, excluding the token itself."""
        positions = np.arange(len(tokens)) + self.reach * (
            ragged.segment_ids(np.diff(offsets)) + 1
        )
        padded = np.zeros(len(tokens) + self.reach * len(offsets), tokens.dtype)
        padded[positions] = tokens
        return np.column_stack(
            [
                padded[positions + shift]
                for shift in range(-self.reach, self.reach + 1)
                if shift
            ]
        )


class Weights:
    """Named views into the flat parameter vector that is updated and averaged. A dense layer's last row is its bias."""

    def __init__(self, architecture: Architecture, flat: np.ndarray | None = None):
        shapes = [
            (architecture.symbols, architecture.embedding),
            (2 * architecture.reach * architecture.embedding + 1, architecture.hidden),
            (architecture.hidden + 1, architecture.groups),
            (architecture.groups, architecture.hidden + 1, architecture.group_size),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.flat = (
            np.zeros(ends[-1], np.float32) if flat is None else flat.astype(np.float32)
        )
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends[:-1]), shapes, strict=True)
        )
        self.embeddings, self.to_hidden, self.to_group, self.to_member = views

    @classmethod
    def initial(
        cls, architecture: Architecture, counts: np.ndarray, seed: int
    ) -> Weights:
        """Initialise the lower layers randomly and the output layers to the unigram model of the token `counts`."""
        weights = cls(architecture)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        weights.to_hidden[:-1] = rng.normal(
            0, math.sqrt(2 / len(weights.to_hidden)), weights.to_hidden[:-1].shape
        )
        weights.to_hidden[-1] = 0.1
        smoothed_counts = counts.reshape(architecture.groups, -1) + 0.5
        weights.to_group[-1] = np.log(
            smoothed_counts.sum(axis=1) / smoothed_counts.sum()
        )
        weights.to_member[:, -1] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return weights


class _Activations(NamedTuple):
    """Forward-pass results for a batch sorted by group.

    Layers have one column per example, so that softmax sums add whole rows. Each of the two `outputs` pairs a
    logit matrix with the flat indices of the targets in it.
    """

    order: np.ndarray
    spans: list[tuple[int, slice]]
    windows: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    outputs: tuple[tuple[np.ndarray, np.ndarray], ...]


class WindowNetwork:
    """Scores batches and trains on them with the Adam optimiser."""

    def __init__(self, architecture: Architecture, flat: np.ndarray):
        self.architecture = architecture
        self.weights = Weights(architecture, flat)
        self._mean, self._square = np.zeros((2, len(flat)), np.float32)
        self._steps = 0

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        batch = self._forward(windows, targets)
        log_probs = np.empty(len(targets))
        log_probs[batch.order] = sum(
            logits.take(indices) - np.log(np.exp(logits, out=logits).sum(axis=0))
            for logits, indices in batch.outputs
        )
        return log_probs

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the batch."""
        weights = self.weights
        gradient = Weights(self.architecture)
        batch = self._forward(windows, targets)
        group_grad, member_grad = (
            _softmax_gradient(logits, indices) for logits, indices in batch.outputs
        )
        gradient.to_group[:] = batch.hidden @ group_grad.T
        hidden_grad = np.empty_like(batch.hidden[:-1])
        for group, span in batch.spans:
            span_grad = member_grad[:, span]
            np.matmul(batch.hidden[:, span], span_grad.T, out=gradient.to_member[group])
            np.matmul(
                weights.to_member[group, :-1], span_grad, out=hidden_grad[:, span]
            )
        hidden_grad += weights.to_group[:-1] @ group_grad
        hidden_grad *= batch.hidden[:-1] > 0
        gradient.to_hidden[:-1] = (hidden_grad @ batch.inputs).T
        gradient.to_hidden[-1] = hidden_grad.sum(axis=1)
        _scatter_add_rows(
            gradient.embeddings,
            batch.windows.ravel(),
            hidden_grad.T @ weights.to_hidden[:-1].T,
        )
        return gradient.flat

    def learn(
        self, windows: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        gradient = self.gradient(windows, targets) / len(targets)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.weights.flat -= step_size * self._mean / (np.sqrt(self._square) + 1e-4)

    def _forward(self, windows: np.ndarray, targets: np.ndarray) -> _Activations:
        weights, batch_size = self.weights, len(targets)
        order = np.argsort(targets, kind="stable")
        windows = windows.take(order, axis=0)
        targets = targets.take(order).astype(np.intp)
        groups = targets // self.architecture.group_size
        members = targets - groups * self.architecture.group_size
        bounds = np.searchsorted(
            groups, np.arange(self.architecture.groups + 1)
        ).tolist()
        spans = [
            (group, slice(start, end))
            for group, (start, end) in enumerate(zip(bounds, bounds[1:]))
            if end > start
        ]
        inputs = weights.embeddings.take(windows, axis=0).reshape(batch_size, -1)
        hidden = np.empty((self.architecture.hidden + 1, batch_size), np.float32)
        units, hidden[-1] = hidden[:-1], 1
        np.matmul(weights.to_hidden[:-1].T, inputs.T, out=units)
        units += weights.to_hidden[-1][:, None]
        np.maximum(units, np.zeros(batch_size, np.float32), out=units)
        group_logits = weights.to_group.T @ hidden
        member_logits = np.empty((self.architecture.group_size, batch_size), np.float32)
        for group, span in spans:
            np.matmul(
                weights.to_member[group].T, hidden[:, span], out=member_logits[:, span]
            )
        for logits in (group_logits, member_logits):
            if max(logits.max(), -logits.min()) > SAFE_LOGIT:
                logits -= logits.max(axis=0)
        columns = np.arange(batch_size)
        outputs = (group_logits, groups * batch_size + columns), (
            member_logits,
            members * batch_size + columns,
        )
        return _Activations(order, spans, windows, inputs, hidden, outputs)


def _softmax_gradient(logits: np.ndarray, target_indices: np.ndarray) -> np.ndarray:
    gradient = np.exp(logits, out=logits)
    gradient *= 1 / gradient.sum(axis=0)
    gradient.ravel()[target_indices] -= 1
    return gradient


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to the given rows of `table` in place.

    An even number of columns is viewed as complex numbers, so that each addition covers two columns.
    """
    view_dtype = np.float32 if table.shape[1] % 2 else np.complex64
    table_view = table.view(view_dtype)
    flat_indices = (
        np.arange(table_view.size).reshape(table_view.shape).take(row_indices, axis=0)
    )
    np.add.at(table_view.ravel(), flat_indices.ravel(), values.view(view_dtype).ravel())
