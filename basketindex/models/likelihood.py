"""Fit the SARIMA model by state-space maximum likelihood with unconstrained coefficients.

Neither stationarity nor invertibility is enforced, so all 27 states use diffuse initialisation
and the likelihood excludes a burn-in period. From the 15th month on, ``w = (1 - phi B) z`` is
independent of the initial states and is a pure MA(13) process. It is passed through a Kalman
filter whose gains follow the Chandrasekhar recursions (Morf, Sidhu and Kailath, 1974), which
propagate vectors instead of the standard filter's covariance matrices.
"""

from functools import partial

import numpy as np

from basketindex.models import sarima
from basketindex.models.least_squares import column_sums, minimise

_ORDER = sarima.DIFFERENCING_MONTHS

# The standard burn-in is one month per diffuse state. The minimum skips only months with no w.
BURN_IN = 27
SHORTEST_BURN_IN = _ORDER + 1


def min_months(burn_in: int = BURN_IN) -> int:
    """Return the minimum series length that gives one likelihood term per model parameter."""
    if burn_in < SHORTEST_BURN_IN:
        raise ValueError(
            f"the burn-in must be at least {SHORTEST_BURN_IN} months, not {burn_in}"
        )
    return burn_in + sarima.MIN_MONTHS - sarima.DIFFERENCING_MONTHS


def _shift_state(vector: np.ndarray) -> np.ndarray:
    return np.concatenate([vector[1:], np.zeros_like(vector[:1])])


class _KalmanFilter:
    """Track one-step predictions of w and their variances, in units of the shock variance."""

    def __init__(self, coefficients: np.ndarray):
        weights = sarima.impulse_response(coefficients, _ORDER + 1)
        lagged = [
            weights[lag:] * weights[: _ORDER + 1 - lag] for lag in range(_ORDER + 1)
        ]
        covariances = np.array([column_sums(products) for products in lagged])
        self.variance = covariances[0]
        self.gain = covariances[1:]
        self._change = covariances[1:]
        self.state = np.zeros_like(self.gain)

    def update(self, innovation: np.ndarray, started: np.ndarray) -> None:
        """Advance the filter by one month, leaving series that have not started unchanged."""
        self.state = _shift_state(self.state) + self.gain * (innovation / self.variance)
        reflection = started * self._change[0] / self.variance
        change = np.where(started, _shift_state(self._change), self._change)
        self.gain, self._change = (
            self.gain - reflection * change,
            change - reflection * self.gain,
        )
        self.variance = self.variance * (1 - reflection * reflection)


def _run_filter(
    z: np.ndarray, lengths: np.ndarray, n_obs: np.ndarray, coefficients: np.ndarray
):
    """Return the post-burn-in standardised errors and mean log variance, and the final filter."""
    w = sarima.add_lag(z, -coefficients[0], 1)[1 - lengths.max() :]
    kalman = _KalmanFilter(coefficients)
    errors = []
    log_variance = 0.0
    for remaining, value in zip(range(len(w), 0, -1), w):
        started = remaining < lengths
        past_burn_in = remaining <= n_obs
        innovation = started * (value - kalman.state[0])
        errors.append(past_burn_in * innovation / np.sqrt(kalman.variance))
        log_variance = log_variance + past_burn_in * np.log(kalman.variance)
        kalman.update(innovation, started)
    return np.array(errors), log_variance / n_obs, kalman


def fit(panel: sarima.Panel, n_obs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of each series' last ``n_obs`` months.

    Optimisation starts from the least-squares fit. Concentrating out the shock variance reduces
    the objective to a sum of squares.
    """

    def scaled_errors(z, lengths, n_obs, coefficients):
        errors, log_variance, _ = _run_filter(z, lengths, n_obs, coefficients)
        return errors * np.exp(log_variance / 2)

    def make_residual_fn(columns):
        z = panel.z.take(columns, axis=1)
        return partial(scaled_errors, z, panel.points[columns], n_obs[columns])

    return minimise(make_residual_fn, sarima.fit(panel))


def forecast(
    panel: sarima.Panel,
    steps: int,
    given: np.ndarray | None = None,
    burn_in: int = BURN_IN,
) -> dict[str, np.ndarray]:
    """Forecast each series from the filter state, using fitted or ``given`` coefficients."""
    n_obs = panel.points + sarima.DIFFERENCING_MONTHS - burn_in
    coefficients, converged = fit(panel, n_obs) if given is None else (given, n_obs > 0)
    phi, theta, seasonal_theta = coefficients
    errors, log_variance, kalman = _run_filter(
        panel.z, panel.points, n_obs, coefficients
    )
    variance = column_sums(errors * errors) / n_obs

    zeros = np.zeros((steps, len(n_obs)))
    mean = sarima.integrate(np.vstack([kalman.state, zeros])[:steps], phi, panel)
    variance_factor = zeros
    for month in range(steps):
        response = np.vstack([zeros[:month], kalman.variance, kalman.gain, zeros])[
            :steps
        ]
        variance_factor = (
            variance_factor + sarima.integrate(response, phi) ** 2 / kalman.variance
        )
        kalman.update(0.0, True)
    return {
        "phi": phi,
        "theta": theta,
        "seasonal_theta": seasonal_theta,
        "variance": variance,
        "log_likelihood": -n_obs
        / 2
        * (np.log(2 * np.pi * variance) + 1 + log_variance),
        "converged": converged,
        "mean": mean,
        "error": np.sqrt(variance * variance_factor),
    }


def settled_forecast(
    panel: sarima.Panel, steps: int, given: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """The :func:`forecast`, in which a fit that has not converged counts as failed."""
    result = forecast(panel, steps, given)
    return result | {"mean": np.where(result["converged"], result["mean"], np.nan)}
