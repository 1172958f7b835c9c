"""L-BFGS minimization of a convex loss, independent of where the vectors are stored."""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from operator import matmul
from typing import Protocol

import numpy as np

log = logging.getLogger(__name__)

HISTORY_SIZE = 20
# The solver stops when the loss converges. The step limit only guards against non-convergence.
_TOLERANCE, MAX_STEPS = 1e-8, 1000

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Optimizer(Protocol):
    """Optimizer state: the current point, its `loss` and the step history."""

    loss: float

    def propose(self) -> tuple[np.ndarray, float]:
        """Return the next step and the directional derivative of the loss along it."""

    def advance(self, step: np.ndarray, loss_limit: float) -> bool:
        """Apply the step unless the new loss exceeds `loss_limit`; return whether it was applied."""


def run_to_convergence(optimizer: Optimizer) -> None:
    """Iterate with backtracking line search until the expected loss decrease is within tolerance."""
    for _ in range(MAX_STEPS):
        step, slope = optimizer.propose()
        while -slope > _TOLERANCE * max(optimizer.loss, _TOLERANCE):
            if optimizer.advance(step, optimizer.loss + 1e-4 * slope):
                break
            step, slope = step / 4, slope / 4
        else:
            return
    log.warning("the model has not converged in %d steps", MAX_STEPS)


class LocalOptimizer:
    """An optimizer for vectors small enough to hold in local NumPy arrays."""

    def __init__(
        self, objective: Objective, point: np.ndarray, scale: np.ndarray
    ) -> None:
        self._objective = objective
        self.point = point
        self._scale = scale
        self._history = deque(maxlen=HISTORY_SIZE)
        self.loss, self._gradient = objective(point)

    def propose(self) -> tuple[np.ndarray, float]:
        step = compute_descent_direction(self._gradient, self._history, self._scale)
        return step, self._gradient @ step

    def advance(self, step: np.ndarray, loss_limit: float) -> bool:
        loss, gradient = self._objective(self.point + step)
        if accepted := loss <= loss_limit:
            if step @ (grad_diff := gradient - self._gradient) > 0:
                self._history.append((step, grad_diff))
            self.point, self.loss, self._gradient = self.point + step, loss, gradient
        return accepted


def compute_descent_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    scale: np.ndarray | float = 1.0,
    dot: Callable[[np.ndarray, np.ndarray], float] = matmul,
) -> np.ndarray:
    """Approximate the Newton step by two-loop recursion over past steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= scale
    if history:
        step, grad_diff = history[-1]
        direction *= dot(step, grad_diff) / dot(grad_diff, scale * grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction
