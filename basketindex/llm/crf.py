"""Batched forward-backward algorithm for linear-chain conditional random fields.

The sequences are concatenated and split into chunks of equal length. Each chunk is first reduced
to one transfer matrix. Multiplying these matrices gives the exact messages at the chunk boundaries,
so the recursion can be vectorised across chunks, and one very long sequence costs no more than many
short ones.
"""

from math import isqrt

import numpy as np

# Clip each label's potential to at least e^-40 times the maximum to prevent underflow.
_SCORE_RANGE = 40.0


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward (filtered) and posterior (smoothed) label probabilities per position.

    ``scores`` has shape (labels, positions), ``is_start`` marks the start of each sequence, and
    ``transitions[i, j]`` is the score of label ``j`` following label ``i``.
    """
    num_labels, num_positions = scores.shape
    chunk_size = isqrt(num_positions // 4) + 1
    num_chunks = num_positions // chunk_size + 1
    padding = chunk_size * num_chunks - num_positions
    potential = np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE))
    potential = np.pad(potential, ((0, 0), (0, padding)), constant_values=1)
    potential = np.ascontiguousarray(
        potential.reshape(num_labels, num_chunks, chunk_size).transpose(2, 0, 1)
    )
    starts = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(num_chunks, chunk_size)
        .T
    )
    starts = [np.flatnonzero(row) for row in starts]
    exp_transitions = np.exp(transitions)

    def propagate(matrix: np.ndarray, message: np.ndarray, step: int) -> np.ndarray:
        propagated = matrix @ message
        propagated[..., starts[step]] = message[..., starts[step]].sum(
            axis=-2, keepdims=True
        )
        return propagated

    transfer = np.repeat(np.eye(num_labels)[:, :, None], num_chunks, axis=2)
    for step in range(chunk_size):
        transfer = propagate(exp_transitions.T, transfer, step) * (
            potential[step] / transfer.sum(axis=(0, 1))
        )

    alpha, beta = np.ones((2, num_labels, num_chunks))
    for chunk in range(1, num_chunks):
        alpha[:, chunk] = _normalize(alpha[:, chunk - 1] @ transfer[:, :, chunk - 1])
        beta[:, -chunk - 1] = _normalize(transfer[:, :, -chunk] @ beta[:, -chunk])

    forward, posterior = np.empty((2, chunk_size, num_labels, num_chunks))
    for step in range(chunk_size):
        forward[step] = alpha = _normalize(
            propagate(exp_transitions.T, alpha, step) * potential[step]
        )
    for step in reversed(range(chunk_size)):
        posterior[step] = _normalize(forward[step] * beta)
        beta = _normalize(propagate(exp_transitions, beta * potential[step], step))

    def merge_chunks(chunked: np.ndarray) -> np.ndarray:
        return chunked.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]

    return merge_chunks(forward), merge_chunks(posterior)


def compute_gradients(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    true_labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for ``true_labels``: observed minus expected counts."""
    forward, posterior = forward_backward(scores, is_start, transitions)
    observed = np.eye(len(transitions))[:, true_labels]
    exp_transitions = np.exp(transitions)
    non_starts = np.flatnonzero(~is_start)
    prev_alpha = forward[:, non_starts - 1]
    expected_transitions = exp_transitions * (
        prev_alpha @ (posterior[:, non_starts] / (exp_transitions.T @ prev_alpha)).T
    )
    return (
        observed - posterior,
        observed[:, non_starts - 1] @ observed[:, non_starts].T - expected_transitions,
    )


def _normalize(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)
