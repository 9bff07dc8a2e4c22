"""Adam optimizer shared by the trainable models."""

import numpy as np

MOMENTUM = 0.9
EPSILON = 1e-8


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the ``parameters`` arrays in place.

    ``memory`` is the decay rate of the second moment estimate (beta2).
    """

    def __init__(self, parameters: list[np.ndarray], memory: float = 0.99):
        self.parameters = parameters
        self.memory = memory
        self.n_steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - self.memory**self.n_steps) ** 0.5 / (
            1 - MOMENTUM**self.n_steps
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            # The epsilon terms keep unused parameters' moments out of the slow subnormal range.
            first_moment += (1 - MOMENTUM) * (gradient + EPSILON**3 - first_moment)
            second_moment += (1 - self.memory) * (
                gradient * gradient + EPSILON**2 - second_moment
            )
            parameter -= learning_rate * first_moment / np.sqrt(second_moment)
