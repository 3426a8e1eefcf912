"""The Adam optimizer shared by the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam optimizer, from Kingma and Ba, "Adam: a method for stochastic optimization" (2015).

    The learning rate decays linearly from ``learning_rate`` to zero over ``total_steps``. ``damping`` is Adam's
    epsilon: parameters whose gradients are small relative to it receive smaller updates.
    """

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        total_steps: int,
        damping: float = 1e-8,
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = total_steps
        self._damping = damping
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step. ``gradients`` must be in the same order as the parameters."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.999**self._taken)) + self._damping
            )
            param -= learning_rate * first_moment / (1 - 0.9**self._taken) / denominator
