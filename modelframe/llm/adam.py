"""The Adam optimiser (Kingma and Ba, 2015), for small models stored as NumPy arrays."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place, with linear learning rate decay over the last half of steps."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(steps):
        step_size = rate * min(1, 2 * (1 - step / steps))
        step_size *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradient_fn(step), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
