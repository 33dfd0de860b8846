"""Locality-preserving orderings of profiles and exact nearest-neighbour search within a block."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def _to_profile_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def z_order_keys(profiles: np.ndarray, ordering: int) -> pa.Array:
    """Compute Z-order keys after a random rotation and shift seeded by ``ordering``.

    Share vectors have a norm of at most 1, so the transformed points fit in the unit cube. Each
    dimension is quantised to 16 bits.
    """
    rng = np.random.default_rng(ordering)
    n_rows, n_dims = profiles.shape
    rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    scaled = (
        np.einsum("ij,jk->ik", profiles, rotation) + 1 + 2 * rng.random(n_dims)
    ) / 4
    cells = (scaled * 2**16).astype(">u2", order="C")
    bits = np.unpackbits(cells.view(np.uint8), axis=1).reshape(n_rows, n_dims, 16)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(n_rows, -1), axis=1)
    key_array = pa.Array.from_buffers(
        pa.binary(2 * n_dims), n_rows, [None, pa.py_buffer(keys.tobytes())]
    )
    return key_array.cast(pa.binary())


def on_curves(
    n_orderings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch once per ordering, adding ``ordering`` and ``curve_key`` columns."""
    for batch in batches:
        profiles = np.nan_to_num(_to_profile_matrix(batch.column("profile")))
        for ordering in range(n_orderings):
            tagged = batch.append_column(
                "ordering", pa.array(np.full(len(profiles), ordering))
            )
            yield tagged.append_column("curve_key", z_order_keys(profiles, ordering))


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Find each card's ``k`` nearest neighbours in the block, with exact Euclidean distances."""
    block = block.sort_by("cc_num")
    cards = block["cc_num"]
    profiles = _to_profile_matrix(block["profile"].combine_chunks())
    k = min(k, len(profiles) - 1)

    centred = np.nan_to_num(profiles - profiles[0])
    distance_scores = (centred * centred).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    peer_idx = np.argpartition(distance_scores, max(k - 1, 0), axis=1)[:, :k].ravel()
    card_idx = np.repeat(np.arange(len(profiles)), k)
    distance = np.linalg.norm(profiles[card_idx] - profiles[peer_idx], axis=1)
    return pa.table(
        {
            "cc_num": cards.take(card_idx),
            "peer": cards.take(peer_idx),
            "distance": distance,
        }
    )
