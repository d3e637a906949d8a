"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_CALIBRATION_STRIDE = 5
# Prior odds of the positive class, chosen so that an untrained filter accepts everything.
_PRIOR_ODDS = 3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """Standardises its input, applies one ReLU hidden layer, and divides the logit by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> Network:
    """Fit the weights on 80% of each class and calibrate the temperature on the held-out 20%.

    If either class has no examples, the network predicts the smoothed positive rate.
    """
    num_features = features.shape[1]
    num_positives = int(labels.sum())
    prior_logit = np.log(
        [(num_positives + _PRIOR_ODDS) / (len(labels) - num_positives + 1)]
    )
    weights = np.random.default_rng(seed).normal(
        0, num_features**-0.5, (num_features, hidden_units)
    )
    network = Network(
        np.zeros(num_features),
        np.ones(num_features),
        weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        prior_logit,
    )
    if num_positives in (0, len(labels)):
        return network

    is_holdout = (
        np.where(labels, labels.cumsum(), (~labels).cumsum()) % _CALIBRATION_STRIDE == 0
    )
    network = replace(
        network, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    _train_with_adam(
        network, features[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    # Label smoothing prevents a separable sample from driving the temperature to zero.
    targets = (labels[is_holdout] * len(labels) + 1) / (len(labels) + 2)
    return replace(
        network,
        temperature=fit_temperature(network.layers(features[is_holdout])[2], targets),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy. Return 1 if ``logits`` is empty."""
    if not len(logits):
        return 1.0
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise the cross-entropy with Adam, updating the network's weights in place."""
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch_indices])
        error = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * parameter
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
