"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_L2_PENALTY = 1e-3
_INPUT_NOISE = 0.3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


class Network(NamedTuple):
    """A network with standardized inputs, one hidden ReLU layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.layers, (features - self.center) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    seed: int,
    target_std: np.ndarray | float = 1.0,
) -> Network:
    """Fit the weights on 80% of the examples and calibrate the temperature on the rest.

    Features are scaled to a standard deviation of ``target_std``; larger values weaken the effect
    of input noise and the L2 penalty. With no examples, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = rng.normal(0, 0.1 / n_features**0.5, (n_features, _HIDDEN_UNITS))
    layers = [
        weights,
        np.full(_HIDDEN_UNITS, 0.1),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_features = features[~is_held_out]
    center = train_features.mean(axis=0)
    scale = (train_features.std(axis=0) + 1e-3) / target_std
    _train_with_adam(
        layers, (train_features - center) / scale, labels[~is_held_out], rng
    )
    network = Network(center, scale, layers)
    temperature = fit_temperature(
        network.logits(features[is_held_out]), labels[is_held_out]
    )
    return network._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss (Guo et al., 2017).

    Uses Platt's label smoothing, since perfectly classified examples would cause overconfidence.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=log_loss))


def _train_with_adam(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize log loss in place using Adam, noisy mini-batches and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = inputs[indices] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, inputs.shape[1])
        )
        hidden, logits = _forward(layers, batch)
        d_logits = (_sigmoid(logits) - labels[indices]) / _BATCH_ROWS
        d_hidden = np.outer(d_logits, layers[2]) * (hidden > 0)
        d_weights = np.einsum("rf,rh->fh", batch, d_hidden)
        grads = [
            d_weights,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        ]
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(layers, grads, first_moments, second_moments):
            grad += _L2_PENALTY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Unlike matmul, einsum returns bitwise-identical results for a row regardless of batch size.
    hidden = np.maximum(
        np.einsum("rf,fh->rh", inputs.astype(float), layers[0]) + layers[1], 0
    )
    return hidden, (hidden * layers[2]).sum(axis=1) + layers[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
