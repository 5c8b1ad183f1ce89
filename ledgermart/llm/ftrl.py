"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 400)


class Example(NamedTuple):
    label: int
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with per-weight learning rates ``alpha / (beta + ...)`` and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> np.ndarray:
        """Fit a (features, classes) weight matrix. Weights whose accumulated gradients stay within ``l1`` are exactly zero."""
        linear_accum, squared_accum = np.zeros((2, features, classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for label, feature_indices, values in map(
                examples.__getitem__, rng.permutation(len(examples))
            ):
                z = linear_accum.take(feature_indices, axis=0)
                n = squared_accum.take(feature_indices, axis=0)
                weights = self._weights(z, n)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                updated_n = n + gradient * gradient
                linear_accum[feature_indices] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_accum[feature_indices] = updated_n
        return self._weights(linear_accum, squared_accum)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out ``labels`` (Guo et al., 2017), or 1 if there are none.

    Labels are Laplace-smoothed; otherwise an error-free sample would push every prediction to full confidence.
    """
    if not len(labels):
        return 1.0
    targets = np.ones(logits.shape)
    targets[np.arange(len(labels)), labels] += len(labels)

    def compute_log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            targets
            * (
                np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
                - scaled_logits
            )
        ).sum()

    return float(min(_TEMPERATURES, key=compute_log_loss))
