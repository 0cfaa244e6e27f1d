"""Gated attention network for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

Each instance is embedded as ``h`` and gets the attention score ``w . (tanh(V h) * sigmoid(U h))``.
A softmax within the bag turns the scores into weights, and the weighted sum of the embeddings is
classified. Only bags have labels; the attention learns which instances determine them.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from geospend.llm.batches import sizes_to_offsets, concat_ranges
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_BAGS_PER_STEP = 64
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class Bags(NamedTuple):
    """Concatenated rows of byte features, with each bag's row count and label."""

    instances: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


class PoolingResult(NamedTuple):
    """Per-instance weights, and each bag's weighted sum and log-sum-exp of attention scores."""

    weights: np.ndarray
    sums: np.ndarray
    log_totals: np.ndarray


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def pool(
    vectors: np.ndarray, attention: np.ndarray, sizes: np.ndarray
) -> PoolingResult:
    """Pool each bag's vectors, weighted by the softmax of their attention. Bags must be non-empty.

    Pooling can be done in stages: pool parts of a bag, then pool their ``sums`` by ``log_totals``.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    max_scores = np.maximum.reduceat(attention, starts)
    weights = np.exp(attention - np.repeat(max_scores, sizes))
    totals = np.add.reduceat(weights, starts)
    weights /= np.repeat(totals, sizes)
    sums = np.add.reduceat(vectors * weights[:, None], starts)
    return PoolingResult(weights, sums, max_scores + np.log(totals))


@dataclass(frozen=True)
class AttentionNetwork:
    """Network parameters stored as a flat vector of ``values``, with the layers' ``shapes``."""

    values: np.ndarray
    shapes: tuple[tuple[int, ...], ...]

    @classmethod
    def untrained(
        cls, num_features: int, hidden_dim: int, gate_dim: int, prior: float, seed: int
    ) -> "AttentionNetwork":
        """Initialize a network that predicts the probability ``prior`` for every bag."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        layers = (
            init_weights(num_features, hidden_dim),
            np.zeros(hidden_dim),
            init_weights(hidden_dim, 2 * gate_dim),
            np.zeros(2 * gate_dim),
            init_weights(gate_dim),
            np.zeros(hidden_dim),
            np.array([math.log(prior / (1 - prior))]),
        )
        return cls(_flatten_layers(*layers), tuple(layer.shape for layer in layers))

    def embed(self, instances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each instance's embedding and its pre-softmax attention score."""
        _, embeddings, _, _, attention = self._forward(instances)
        return embeddings, attention

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each bag's pooled embedding."""
        *_, w_output, b_output = self._layers()
        return logistic(pooled @ w_output + b_output)

    def gradient(self, bags: Bags) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy with respect to ``values``."""
        _, _, w_gating, _, w_attention, w_output, _ = self._layers()
        inputs, embeddings, signal, gate, attention = self._forward(bags.instances)
        weights, pooled, _ = pool(embeddings, attention, bags.sizes)

        grad_logits = (self.classify(pooled) - bags.labels) / len(bags.labels)
        weighted_grad = weights * np.repeat(grad_logits, bags.sizes)
        grad_attention = weighted_grad * (
            embeddings @ w_output - np.repeat(pooled @ w_output, bags.sizes)
        )
        grad_signal = np.outer(grad_attention, w_attention) * gate
        grad_gating = np.hstack(
            [grad_signal * (1 - signal**2), grad_signal * signal * (1 - gate)]
        )
        grad_hidden = (np.outer(weighted_grad, w_output) + grad_gating @ w_gating.T) * (
            1 - embeddings**2
        )
        return _flatten_layers(
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            embeddings.T @ grad_gating,
            grad_gating.sum(axis=0),
            grad_attention @ (signal * gate),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def trained(
        self,
        bags: Bags,
        min_steps: int,
        learning_rate: float,
        l2_penalty: float,
        seed: int,
    ) -> "AttentionNetwork":
        """Return a copy trained with Adam for enough full epochs to reach ``min_steps``."""
        rng = np.random.default_rng(seed)
        starts = sizes_to_offsets(bags.sizes)
        steps_per_epoch = math.ceil(len(bags.sizes) / _BAGS_PER_STEP)
        index_batches = (
            bag_indices
            for _ in range(math.ceil(min_steps / steps_per_epoch))
            for bag_indices in np.array_split(
                rng.permutation(len(bags.sizes)), steps_per_epoch
            )
        )
        network, (first_moment, second_moment) = self, np.zeros((2, len(self.values)))
        for step, bag_indices in enumerate(index_batches, start=1):
            rows = concat_ranges(starts[bag_indices], bags.sizes[bag_indices])
            minibatch = Bags(
                bags.instances[rows], bags.sizes[bag_indices], bags.labels[bag_indices]
            )
            gradient = network.gradient(minibatch) + l2_penalty * network.values
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8
            update = learning_rate * first_moment / (1 - _MOMENTUM**step) / denominator
            network = AttentionNetwork(network.values - update, self.shapes)
        return network

    def _forward(self, instances: np.ndarray) -> tuple[np.ndarray, ...]:
        w_embedding, b_embedding, w_gating, b_gating, w_attention, _, _ = self._layers()
        inputs = instances / 255
        embeddings = np.tanh(inputs @ w_embedding + b_embedding)
        signal, gate = np.hsplit(embeddings @ w_gating + b_gating, 2)
        signal, gate = np.tanh(signal), logistic(gate)
        return inputs, embeddings, signal, gate, (signal * gate) @ w_attention

    def _layers(self) -> list[np.ndarray]:
        parts = np.split(
            self.values, np.cumsum([math.prod(shape) for shape in self.shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self.shapes)]


def _flatten_layers(*layers: np.ndarray) -> np.ndarray:
    return np.concatenate([layer.ravel() for layer in layers])
