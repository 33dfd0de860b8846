"""Adapters between Arrow batches of time series and the NumPy model routines."""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from basketindex.models import sarima
from basketindex.models.least_squares import compute_gram_matrices

Estimator = Callable[..., dict[str, np.ndarray]]


def _flatten_values(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _to_panel(series: pa.Array) -> sarima.Panel:
    return sarima.difference(_flatten_values(series), series.value_lengths().to_numpy())


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, mask=~np.isfinite(values))
    offsets = np.arange(0, values.size + 1, len(values), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.T.ravel())


def estimate(
    cards: pa.StructArray, estimator: Estimator, result_type: pa.StructType
) -> pa.Array:
    """Return a ``result_type`` struct of estimates per card, or null for a null card or failed fit.

    Each card has a ``series`` and, optionally, ``given`` coefficients to use instead of fitting. A
    fit fails if its forecast is not finite. If the estimator raises an arithmetic or value error,
    the batch is recursively bisected to isolate the failing card, so other cards are unaffected.
    """
    if cards.null_count == len(cards):
        return pa.nulls(len(cards), result_type)
    if cards.null_count:
        is_valid = cards.is_valid().to_numpy(zero_copy_only=False)
        result_idx = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return estimate(cards.drop_null(), estimator, result_type).take(result_idx)

    fixed_coefficients = None
    if cards.type.get_field_index("given") >= 0:
        fixed_coefficients = (
            _flatten_values(cards.field("given")).reshape(len(cards), -1).T
        )
    try:
        with np.errstate(all="ignore"):
            results = estimator(
                _to_panel(cards.field("series")), given=fixed_coefficients
            )
    except (ArithmeticError, ValueError) as error:
        if len(cards) == 1:
            logging.getLogger("basketindex").warning(
                "a series could not be fitted: %s", error
            )
            return pa.nulls(1, result_type)
        halves = cards[: len(cards) // 2], cards[len(cards) // 2 :]
        return pa.concat_arrays(
            [estimate(half, estimator, result_type) for half in halves]
        )

    failed = pa.array(
        ~(np.isfinite(results["mean"]) & np.isfinite(results["error"])).all(axis=0)
    )
    columns = [_to_arrow(results[field.name]) for field in result_type]
    return pa.StructArray.from_arrays(columns, fields=list(result_type), mask=failed)


def pooled_moments(
    candidates: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the least-squares Gram matrices over each batch for every candidate coefficient set."""
    for batch in batches:
        residual_fn = partial(sarima.residuals, _to_panel(batch.column("series")).z)
        grams = [
            compute_gram_matrices(residual_fn, candidate[:, None]).sum(axis=0)
            for candidate in candidates
        ]
        yield pa.record_batch(
            {
                "candidate": np.arange(len(grams)),
                "gram": [gram.ravel() for gram in grams],
            }
        )
