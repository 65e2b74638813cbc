"""A small neural network that predicts the class of a masked token from its left and right context."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: context token embeddings, one tanh hidden layer, and a softmax output.

    Weights are stored separately in a flat float32 vector, which makes them easy to distribute and average.
    """

    radius: int = 2
    inputs: int = 4096
    embedding: int = 16
    hidden: int = 32
    classes: int = 64

    def initial_weights(self, class_log_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights so that the network predicts the class priors for any input."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), dtype=np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = class_log_priors
        return weights

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its ``2 * radius`` context tokens."""
        *_, logits = self._forward(weights, windows)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
        _, hidden_weights, _, output_weights, _ = self._layers(weights)
        embedded, hidden, logits = self._forward(weights, windows)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / (len(targets) * logit_grad.sum(axis=0))
        logit_grad[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grad = (output_weights.T @ logit_grad) * (1 - hidden * hidden)
        embedding_grad = np.zeros(self.inputs * self.embedding, dtype=weights.dtype)
        flat_indices = (
            np.arange(len(embedding_grad))
            .reshape(self.inputs, -1)
            .take(windows, axis=0)
        )
        np.add.at(
            embedding_grad,
            flat_indices.ravel(),
            (hidden_grad.T @ hidden_weights).ravel(),
        )
        layer_grads = (
            hidden_grad @ embedded,
            hidden_grad.sum(axis=1),
            logit_grad @ hidden.T,
            logit_grad.sum(axis=1),
        )
        return np.concatenate([embedding_grad, *layer_grads], axis=None)

    def trained(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> np.ndarray:
        """Run one Adam step per batch of windows and targets, and return the updated weights."""
        weights, first_moment, second_moment = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        for step, (windows, targets) in enumerate(batches, 1):
            gradient = self.gradient(weights, windows, targets)
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            bias_corrected_rate = (
                learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            weights -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
        return weights

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return [
            part.reshape(shape) for part, shape in zip(parts, self._shapes, strict=True)
        ]

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded windows as rows, and the hidden activations and max-shifted logits as columns."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        embedded = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.tanh(hidden_weights @ embedded.T + hidden_bias)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits
