"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
BATCH_ROWS = 128
EPOCHS = 12
MIN_STEPS = 1500
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
CALIBRATION_SHARE = 0.2
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with inputs standardized by ``centre`` and ``scale``, a ReLU layer and a ``temperature``-scaled logit."""

    centre: np.ndarray
    scale: float
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on 80% of the rows and fit the temperature on the rest. With no rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    w1 = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    weights = (w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1))
    if len(labels) == 0:
        return Network(np.zeros(n_features), 1.0, weights)

    calib_idx, train_idx = np.split(
        rng.permutation(len(labels)), [int(CALIBRATION_SHARE * len(labels))]
    )
    mean = features[train_idx].mean(axis=0, dtype=float)
    # A single scale for all features preserves vector geometry and avoids amplifying low-variance dimensions.
    scale = float((features[train_idx] - mean).std()) or 1.0
    _train(weights, (features[train_idx] - mean) / scale, labels[train_idx], rng)
    network = Network(mean, scale, weights)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[calib_idx]), labels[calib_idx]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature minimizing log loss. Platt's label smoothing prevents overconfidence on separable data."""
    if len(labels) == 0:
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda t: np.mean(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


def _train(
    weights: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss with Adam, updating ``weights`` in place and decaying the learning rate to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_ROWS)
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch_idx], labels[batch_idx])
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += WEIGHT_DECAY * weight
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    error = (_sigmoid(hidden @ w2 + b2) - labels) / len(labels)
    hidden_error = np.outer(error, w2) * (hidden > 0)
    return (
        inputs.T @ hidden_error,
        hidden_error.sum(axis=0),
        hidden.T @ error,
        error.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
