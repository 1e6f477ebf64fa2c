"""Shared training utilities for the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(log_odds, np.float64) / 2)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * min(1, 2 - 2 * self._done / self._steps)
        self._done += 1
        for parameter, gradient, (mean, mean_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            parameter -= (
                lr
                * mean
                / (1 - 0.9**self._done)
                / (np.sqrt(mean_sq / (1 - 0.99**self._done)) + 1e-8)
            )
