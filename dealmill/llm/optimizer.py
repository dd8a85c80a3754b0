"""Optimizer, minibatching and sigmoid utilities shared by the small NumPy classifiers."""

from collections.abc import Iterator, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minibatches(
    rng: np.random.Generator,
    num_examples: int,
    batch_size: int,
    epochs: int,
    max_steps: int,
) -> Iterator[np.ndarray]:
    """Yield shuffled index batches for up to ``epochs`` full epochs. ``max_steps`` caps this, but never below one epoch."""
    steps_per_epoch = -(-num_examples // batch_size)
    for _ in range(
        min(epochs, max(1, max_steps // steps_per_epoch)) if num_examples else 0
    ):
        yield from np.array_split(rng.permutation(num_examples), steps_per_epoch)


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = rate, 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        rate = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-6)
