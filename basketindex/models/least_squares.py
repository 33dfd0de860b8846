"""Batched Levenberg-Marquardt solver for many small, independent least-squares problems."""

from collections.abc import Callable

import numpy as np

Residuals = Callable[[np.ndarray], np.ndarray]

_FINITE_DIFF_STEP = 1e-6
# An objective with no minimum decreases indefinitely. Such problems are reported as unconverged.
MAX_ITERATIONS = 1000
_TOLERANCE = 1e-7


def column_sums(rows: np.ndarray) -> np.ndarray:
    """Sum sequentially along axis 0, so each column's result is independent of other columns."""
    return sum(rows, np.zeros(rows.shape[1:]))


def compute_gram_matrices(
    residual_fn: Residuals, coefficients: np.ndarray
) -> np.ndarray:
    """Compute each problem's Gram matrix of the residuals and their derivatives.

    Entry ``[0, 0]`` is the sum of squares, ``[0, 1:]`` is half its gradient and ``[1:, 1:]`` is
    half its approximate Hessian. The matrices are additive across problems that share coefficients.
    """
    residuals = residual_fn(coefficients)
    steps = _FINITE_DIFF_STEP * np.eye(len(coefficients))[:, :, None]
    jacobian = [
        (residual_fn(coefficients + step) - residuals) / _FINITE_DIFF_STEP
        for step in steps
    ]
    terms = np.stack([residuals, *jacobian], axis=1)
    return sum(term[:, None] * term[None, :] for term in terms).transpose(2, 0, 1)


def damped_step(
    coefficients: np.ndarray, gram: np.ndarray, damping: np.ndarray, bound: float
) -> np.ndarray:
    """Return the next trial coefficients, fixing any whose bound constraint is active."""
    gradient = gram[:, 0, 1:]
    is_free = ~((np.abs(coefficients.T) >= bound) & (coefficients.T * gradient < 0))
    hessian = gram[:, 1:, 1:] * is_free[:, :, None] * is_free[:, None, :]
    scale = np.maximum(np.trace(gram, axis1=1, axis2=2), np.finfo(float).tiny)[
        :, None, None
    ]
    damped_hessian = hessian / scale + damping[:, None, None] * np.eye(
        len(coefficients)
    )
    step = np.linalg.solve(damped_hessian, (gradient * is_free)[:, :, None] / scale)
    return np.clip(coefficients - step[:, :, 0].T, -bound, bound)


def minimise(
    make_residual_fn: Callable[[np.ndarray], Residuals],
    start: np.ndarray,
    bound: float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local minimum of each column's sum of squares, with ``start`` as the initial guess.

    Return the coefficients and a convergence flag per column. ``make_residual_fn`` builds the
    residual function for the selected columns, so converged problems can be skipped. A step is
    accepted only if it reduces the sum of squares.
    """
    coefficients = start.copy()
    damping = np.full(start.shape[1], 0.05)
    gram = compute_gram_matrices(
        make_residual_fn(np.arange(start.shape[1])), coefficients
    )
    active = np.flatnonzero(np.isfinite(gram).all(axis=(1, 2)) & (gram[:, 0, 0] > 0))
    for _ in range(MAX_ITERATIONS):
        if not active.size:
            break
        trial = damped_step(
            coefficients[:, active], gram[active], damping[active], bound
        )
        trial_gram = compute_gram_matrices(make_residual_fn(active), trial)

        step = np.vstack([np.ones(active.size), trial - coefficients[:, active]]).T
        sse = gram[active, 0, 0]
        pred_reduction = sse - (gram[active] * step[:, :, None] * step[:, None, :]).sum(
            2
        ).sum(1)
        reduction = sse - trial_gram[:, 0, 0]
        accepted = (reduction > 0) & np.isfinite(trial_gram).all(axis=(1, 2))
        coefficients[:, active[accepted]] = trial[:, accepted]
        gram[active[accepted]] = trial_gram[accepted]

        low_gain = ~accepted | (reduction < 0.25 * pred_reduction)
        high_gain = reduction > 0.75 * pred_reduction
        damping[active] = np.maximum(
            damping[active] * np.select([low_gain, high_gain], [4, 0.25], 1), 1e-10
        )
        converged = (np.abs(pred_reduction) < _TOLERANCE * sse) & (
            reduction < _TOLERANCE * sse
        )
        active = active[~converged]
    return coefficients, ~np.isin(np.arange(start.shape[1]), active)
