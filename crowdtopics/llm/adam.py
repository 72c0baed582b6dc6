"""The Adam optimiser (Kingma and Ba, 2015) for the small networks trained in this package."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_EPSILON = 1e-8


class Adam:
    """Updates ``weights`` in place. Clips the global gradient norm to ``max_norm``, as recurrent networks require."""

    def __init__(self, weights: Weights, max_norm: float = 1.0) -> None:
        self._weights = weights
        self._max_norm = max_norm
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the gradients of the loss."""
        self._n_steps += 1
        global_norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = self._max_norm / max(global_norm, self._max_norm)
        learning_rate *= (1 - _SQUARE_DECAY**self._n_steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._n_steps
        )
        for name, gradient in gradients.items():
            gradient = clip_factor * gradient
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
