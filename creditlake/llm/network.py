"""A two-layer softmax classifier in NumPy, for small models trained on a bounded sample."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class MLPClassifier:
    """A classifier with standardised inputs, one ReLU hidden layer and temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0)
        return hidden @ w2 + b2

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return softmax(self.logits(inputs) / self.temperature)

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> Self:
        """Return this network with the temperature that minimises cross-entropy on the given held-out examples."""
        if not len(inputs):
            return self
        logits = self.logits(inputs)
        temperatures = np.geomspace(1 / 8, 8, 241)
        losses = [
            -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
            for temperature in temperatures
        ]
        return replace(self, temperature=float(temperatures[np.argmin(losses)]))


def train_network(
    inputs: np.ndarray,
    targets: np.ndarray,
    hidden: int,
    steps: int,
    penalty: float,
    seed: int,
) -> MLPClassifier:
    """Train on per-row class probabilities using Adam, cross-entropy loss and an L2 `penalty` on the weights."""
    rng = np.random.default_rng(seed)
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0)
    scale = np.where(std > 1e-6, std, 1)
    inputs = ((inputs - mean) / scale).astype(np.float32)
    targets = targets.astype(np.float32)
    num_features = inputs.shape[1]
    num_classes = targets.shape[1]
    params = w1, b1, w2, b2 = (
        rng.normal(0, num_features**-0.5, (num_features, hidden)).astype(np.float32),
        np.zeros(hidden, np.float32),
        np.zeros((hidden, num_classes), np.float32),
        np.zeros(num_classes, np.float32),
    )
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]

    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(inputs), size=_BATCH_SIZE)
        activations = np.maximum(inputs[batch_idx] @ w1 + b1, 0)
        dz2 = (softmax(activations @ w2 + b2) - targets[batch_idx]) / _BATCH_SIZE
        dz1 = (dz2 @ w2.T) * (activations > 0)
        grads = (
            inputs[batch_idx].T @ dz1 + penalty * w1,
            dz1.sum(0),
            activations.T @ dz2 + penalty * w2,
            dz2.sum(0),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return MLPClassifier(mean, scale, params)
