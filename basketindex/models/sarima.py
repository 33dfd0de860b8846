"""SARIMA(1,1,1)(0,1,1) with period 12, fitted by conditional least squares.

With B as the backshift operator, the model is (Box and Jenkins, *Time Series Analysis*, 1970)::

    z = (1 - B)(1 - B^12) y
    (1 - phi B) z = (1 + theta B)(1 + seasonal_theta B^12) e

Series of different lengths are aligned on their last row. Pre-sample values of z and e are 0,
as the estimator already assumes, so padding does not affect the results.
"""

from typing import NamedTuple

import numpy as np

from basketindex.models.least_squares import column_sums, minimise

PERIOD = 12
DIFFERENCING_MONTHS = PERIOD + 1
COEFFICIENT_BOUND = 0.99

# Estimating three coefficients and a variance requires four differenced values.
MIN_MONTHS = DIFFERENCING_MONTHS + 4


class Panel(NamedTuple):
    """Differenced series, one per column, with the values needed to invert the differencing."""

    z: np.ndarray
    points: np.ndarray
    last_values: np.ndarray


def difference(values: np.ndarray, lengths: np.ndarray) -> Panel:
    """Build a differenced, zero-padded panel from concatenated series."""
    offsets = np.arange(lengths.max(), 0, -1)[:, None]
    y = values[np.maximum(np.cumsum(lengths) - offsets, 0)]
    z = np.diff(y[PERIOD:] - y[:-PERIOD], axis=0)
    points = lengths - DIFFERENCING_MONTHS
    return Panel(
        np.where(offsets[DIFFERENCING_MONTHS:] <= points, z, 0.0),
        points,
        y[-DIFFERENCING_MONTHS:],
    )


def add_lag(x: np.ndarray, factor: np.ndarray, lag: int) -> np.ndarray:
    """Apply ``1 + factor * B^lag``."""
    result = x.copy()
    result[lag:] += factor * x[:-lag]
    return result


def moving_average(e: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Apply the non-seasonal and seasonal MA polynomials (the model's right-hand side)."""
    return add_lag(add_lag(e, coefficients[1], 1), coefficients[2], PERIOD)


def impulse_response(coefficients: np.ndarray, length: int) -> np.ndarray:
    """Return the response of the MA component to a unit shock over ``length`` months."""
    impulse = np.zeros((length, coefficients.shape[1]))
    impulse[0] = 1
    return moving_average(impulse, coefficients)


def residuals(z: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Solve the model for the shocks e."""
    phi, theta, seasonal_theta = coefficients
    e = add_lag(z, -phi, 1)
    for t in range(1, len(e)):
        e[t] -= theta * e[t - 1]
    for t in range(PERIOD, len(e), PERIOD):
        year = e[t : t + PERIOD]
        year -= seasonal_theta * e[t - PERIOD : t][: len(year)]
    return e


def fit(panel: Panel) -> np.ndarray:
    """Estimate phi, theta and seasonal_theta per series, as three rows; NaN if not converged."""

    def make_residual_fn(columns):
        z = panel.z.take(columns, axis=1)
        return lambda coefficients: residuals(z, coefficients)

    coefficients, converged = minimise(
        make_residual_fn, np.zeros((3, len(panel.points))), COEFFICIENT_BOUND
    )
    return np.where(converged, coefficients, np.nan)


def integrate(
    ma_terms: np.ndarray, phi: np.ndarray, panel: Panel | None = None
) -> np.ndarray:
    """Apply the AR recursion to future ``ma_terms`` and invert the differencing.

    Continues the series in ``panel``, or starts from zero if no panel is provided.
    """
    y = [0.0] * DIFFERENCING_MONTHS if panel is None else list(panel.last_values)
    z = 0.0 if panel is None else panel.z[-1]
    for term in ma_terms:
        z = phi * z + term
        y.append(z + y[-1] + y[-PERIOD] - y[-DIFFERENCING_MONTHS])
    return np.array(y[DIFFERENCING_MONTHS:])


def forecast(
    panel: Panel, steps: int, given: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Forecast each series with fitted or ``given`` coefficients, assuming zero future shocks."""
    n_series = len(panel.points)
    coefficients = fit(panel) if given is None else given
    phi, theta, seasonal_theta = coefficients
    e = residuals(panel.z, coefficients)
    sse = column_sums(e * e)
    ma_terms = moving_average(
        np.vstack([e, np.zeros((steps, n_series))]), coefficients
    )[-steps:]
    psi = integrate(impulse_response(coefficients, steps), phi)
    return {
        "phi": phi,
        "theta": theta,
        "seasonal_theta": seasonal_theta,
        "sse": sse,
        "sse_zero": column_sums(panel.z * panel.z),
        "variance": sse / panel.points,
        "mean": integrate(ma_terms, phi, panel),
        "error": np.sqrt(sse / panel.points * np.cumsum(psi * psi, axis=0)),
    }
