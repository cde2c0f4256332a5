"""Least-squares solvers that operate on moment matrices.

Spark aggregates the data into a moment matrix: the summed cross products of each row's terms and
target, with the target last. Its size depends only on the model, not on the row count.
"""

import logging
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

RANK_TOLERANCE = 1e-12


def least_norm_solution(moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares weights."""
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    # Determine the rank on normalized terms, but minimize the norm in the original units.
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    rank_mask = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
    basis = eigenvectors[:, rank_mask]
    weights = basis @ (basis.T @ (target / scale) / eigenvalues[rank_mask]) / scale
    row_space, _ = np.linalg.qr(basis * scale[:, None] * (gram.diagonal() > 0)[:, None])
    return row_space @ (row_space.T @ weights)


def squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    """Return the residual sum of squares for the given weights."""
    augmented = np.append(weights, -1.0)
    return max(float(augmented @ moments @ augmented), 0.0)


def gauss_newton(
    moments_fn: Callable[[np.ndarray], np.ndarray],
    n_params: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, float]:
    """Minimize the residual sum of squares (RSS) with Gauss-Newton, starting from zero weights.

    `moments_fn` returns the moment matrix of the Jacobian and residuals at the given weights.
    Iteration stops when the predicted relative improvement falls below `tolerance`, and a step
    that increases the RSS is halved. Returns the weights and their RSS, logging a warning if
    `max_passes` is reached before convergence.
    """
    weights = np.zeros(n_params)
    moments = moments_fn(weights)
    step = -least_norm_solution(moments)
    n_passes = 0
    while -step @ moments[:-1, -1] > tolerance * moments[-1, -1]:
        if n_passes == max_passes:
            log.warning("the fit has not converged after %d passes", max_passes)
            break
        n_passes += 1
        trial_moments = moments_fn(weights + step)
        if trial_moments[-1, -1] <= moments[-1, -1]:
            weights, moments = weights + step, trial_moments
            step = -least_norm_solution(moments)
        else:
            step = step / 2
    return weights, float(moments[-1, -1])
