"""Fit a pooled SARIMA model with coefficients shared across all cards.

Each pass over the checkpointed series aggregates a 4x4 Gram matrix for each of a few candidate
coefficient vectors. Only these sums are collected to the driver, which picks the next candidates.
"""

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from basketindex.models import batches, sarima
from basketindex.models.least_squares import damped_step
from basketindex.operators.forecast import COEFFICIENTS
from basketindex.operators.series import build_filled_series
from basketindex.sources.workspace import materialize

_INITIAL_GRID = np.array(list(product((0.0, -0.5, 0.5), repeat=3)))
_DAMPINGS = np.array([1e-6, 1e-3, 0.01, 0.1, 0.5, 3.0, 30.0])
_GRAM_SCHEMA = "candidate long, gram array<double>"
_GRAM_SIZE = len(COEFFICIENTS) + 1


class _Evaluation(NamedTuple):
    sse: float
    coefficients: np.ndarray
    gram: np.ndarray


def _evaluate(card_series: DataFrame, candidates: np.ndarray) -> list[_Evaluation]:
    sums_sql = ", ".join(f"sum(gram[{i}])" for i in range(_GRAM_SIZE * _GRAM_SIZE))
    gram_totals = (
        card_series.select("series")
        .mapInArrow(partial(batches.pooled_moments, candidates), _GRAM_SCHEMA)
        .groupBy("candidate")
        .agg(expr(f"array({sums_sql})"))
    )
    return [
        _Evaluation(gram[0], candidates[i], np.reshape(gram, (_GRAM_SIZE, _GRAM_SIZE)))
        for i, gram in sorted(gram_totals.collect())
    ]


def _next_candidates(best: _Evaluation) -> np.ndarray:
    """Generate one candidate per damping factor, so a single pass also does the line search."""
    ones = np.ones(len(_DAMPINGS))
    start_points = np.outer(best.coefficients, ones)
    grams = ones[:, None, None] * best.gram
    return damped_step(start_points, grams, _DAMPINGS, sarima.COEFFICIENT_BOUND).T


def fit_pooled_model(
    index: DataFrame, tolerance: float = 1e-6, max_passes: int = 1000
) -> DataFrame:
    """Fit shared coefficients to all cards with enough history.

    Returns one row, or an empty DataFrame if no card qualifies. The search starts at the best
    point of a coarse grid and converges when the relative decrease in ``sse`` is at most
    ``tolerance``. Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    eligible_series = build_filled_series(index).filter(
        col("n_months") >= sarima.MIN_MONTHS
    )
    card_series = materialize(eligible_series.select("n_months", "series"))
    empty_evaluation = _Evaluation(
        0.0, _INITIAL_GRID[0], np.zeros((_GRAM_SIZE, _GRAM_SIZE))
    )
    grid_evaluations = _evaluate(card_series, _INITIAL_GRID) or [empty_evaluation]

    best = min(grid_evaluations, key=lambda result: result.sse)
    for _ in range(max_passes):
        previous = best
        best = min(
            [best, *_evaluate(card_series, _next_candidates(best))],
            key=lambda result: result.sse,
        )
        if previous.sse - best.sse <= tolerance * previous.sse:
            break
    else:
        raise RuntimeError(
            f"the pooled fit has not converged after {max_passes} passes"
        )

    fit_result = {**dict(zip(COEFFICIENTS, best.coefficients)), "sse": best.sse}
    return (
        card_series.selectExpr(
            "count(*) AS cards",
            f"sum(n_months - {sarima.DIFFERENCING_MONTHS}) AS points",
        )
        .filter("cards > 0")
        .withColumns({name: lit(float(value)) for name, value in fit_result.items()})
        .withColumn("sse_zero", lit(grid_evaluations[0].sse))
    )


def pooled_coefficients(index: DataFrame) -> tuple[float, ...] | None:
    """Return ``(phi, theta, seasonal_theta)`` from :func:`fit_pooled_model`.

    Returns None if no card has enough history.
    """
    row = fit_pooled_model(index).select(*COEFFICIENTS).first()
    return row and tuple(row)
