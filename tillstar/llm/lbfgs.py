"""Limited-memory BFGS (L-BFGS) optimizer for fitting small models (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MEMORY = 10
_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-10


def minimize(
    objective: Objective, num_weights: int, penalty: float, tolerance: float
) -> np.ndarray:
    """Minimize a convex loss plus ``penalty / 2`` times the squared L2 norm of the weights.

    ``objective`` returns the loss and its gradient. Optimization starts at zero and stops when the
    relative loss improvement over the last few iterations falls below ``tolerance``.
    """

    def regularized_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalty / 2 * (weights @ weights), gradient + penalty * weights

    weights = np.zeros(num_weights)
    loss, gradient = regularized_objective(weights)
    history = deque(maxlen=_MEMORY)
    losses = deque([np.inf], maxlen=_MEMORY // 2)
    while gradient.any() and losses[0] - loss > tolerance * max(loss, 1):
        step = -_newton_step(gradient, history)
        new_loss, new_gradient = regularized_objective(weights + step)
        while not new_loss <= loss + _SUFFICIENT_DECREASE * gradient @ step:
            step /= 2
            if np.abs(step).max() < _SMALLEST_STEP:
                return weights
            new_loss, new_gradient = regularized_objective(weights + step)
        history.append((step, new_gradient - gradient))
        losses.append(loss)
        weights, loss, gradient = weights + step, new_loss, new_gradient
        if step @ history[-1][1] <= 0:
            break
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
