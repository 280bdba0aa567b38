"""Platt scaling: calibrate classifier margins into probabilities (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.5
    ) -> Calibration:
        """Fit on held-out margins by damped Newton steps; ``l2_penalty`` keeps small-sample fits near the plain sigmoid."""
        inputs = np.column_stack([margins, np.ones(len(margins))])
        prior = np.array([1.0, 0.0])
        coefs = prior
        for _ in range(100):
            predicted = sigmoid(inputs @ coefs)
            gradient = inputs.T @ (predicted - labels) + l2_penalty * (coefs - prior)
            step = np.linalg.solve(
                inputs.T * (predicted * (1 - predicted)) @ inputs
                + l2_penalty * np.eye(2),
                gradient,
            )
            coefs = coefs - step / (1 + 2 * np.abs(step).max())
        return cls(*coefs.tolist())
