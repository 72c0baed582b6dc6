"""Numerical gradient checks for backpropagation."""

import numpy as np
import pytest

FINITE_DIFFERENCE_STEP = 1e-6


def assert_gradients_match_finite_differences(weights, loss_and_gradients):
    gradients = loss_and_gradients()[1]
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (FINITE_DIFFERENCE_STEP, -2 * FINITE_DIFFERENCE_STEP):
                values[index] += delta
                losses.append(loss_and_gradients()[0])
            values[index] += FINITE_DIFFERENCE_STEP
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / (2 * FINITE_DIFFERENCE_STEP), abs=1e-5
            ), name
