"""Column-wise construction of the suffix array and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). The strings are treated as rows
of a table whose columns are processed from last to first. Each pass inserts one symbol per string
into the partial Burrows-Wheeler transform (BWT). The BWT and its longest common prefix (LCP) values
are stored in a file, which each pass reads sequentially, block by block, while writing the next
version. Suffixes are never compared directly.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketindex.llm.batches import binary_array, lengths_to_offsets, concat_ranges
from basketindex.sources.task_files import resolve_filesystem

# LCP values are stored in one byte and capped at this value.
MAX_PREFIX = 255
# Sentinel that precedes the start of a string. UTF-8 never uses this byte.
_START_SYMBOL = 0xFF
# File entry: the symbol preceding a suffix in the low byte, and its LCP value in the high byte.
_ENTRY_DTYPE = np.dtype("<u2")
_SYMBOLS = np.arange(_START_SYMBOL + 1, dtype=np.uint8)


class _Edits(NamedTuple):
    """Edits for the next pass: suffix insertions, or LCP-only updates where ``string`` is -1."""

    symbol: np.ndarray
    place: np.ndarray
    prefix: np.ndarray
    string: np.ndarray


class _Scan:
    """A single pass over the BWT that computes insert positions for the extended suffixes."""

    def __init__(self, bucket_starts: np.ndarray):
        self._next_place = bucket_starts
        # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
        self._shortest = np.full(_START_SYMBOL, -1, np.int16)

    def read(
        self, entries: np.ndarray, is_new: np.ndarray, string_ids: np.ndarray
    ) -> _Edits:
        """Process the next block and return the edits produced by its new entries.

        By the LF mapping, the k-th occurrence of a symbol maps to the k-th suffix starting with it.
        That suffix's LCP is one plus the minimum LCP between this occurrence and the previous one.
        """
        symbols = entries.astype(np.uint8)
        lcp = (entries >> 8).astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        offsets = np.searchsorted(symbols, _SYMBOLS, sorter=order)
        present = np.flatnonzero(np.diff(offsets))

        is_inserted = np.take(is_new, order[: offsets[_START_SYMBOL]])
        is_affected = is_inserted.copy()
        is_affected[1:] |= is_inserted[:-1]
        is_affected[offsets[present]] = True
        ranks = np.flatnonzero(is_affected)
        edit_offsets = np.searchsorted(ranks, offsets)
        symbol = np.repeat(_SYMBOLS[:_START_SYMBOL], np.diff(edit_offsets))
        first = edit_offsets[present]

        indices = order[ranks]
        range_starts = order[ranks - 1] + 1
        range_starts[first] = 0
        min_lcp = _range_minima(lcp, range_starts, indices).astype(np.int16)
        min_lcp[first] = np.minimum(min_lcp[first], self._shortest[present])
        positions = ranks + np.repeat(
            self._next_place - offsets[:_START_SYMBOL], np.diff(edit_offsets)
        )

        self._next_place += np.diff(offsets)
        self._shortest = np.minimum(self._shortest, lcp.min())
        self._shortest[present] = _suffix_minima(
            lcp, order[offsets[present + 1] - 1] + 1
        )
        next_lcp = np.minimum(min_lcp + 1, MAX_PREFIX).astype(np.uint8)
        return _Edits(
            symbol,
            positions,
            next_lcp,
            np.where(is_inserted[ranks], string_ids[indices], -1),
        )


def _sort_edits(block_edits: list[_Edits]) -> _Edits:
    """Combine the edits of all blocks in position order. Each symbol's edits are already sorted."""
    edits = _Edits(*map(np.concatenate, zip(*block_edits)))
    order = np.argsort(edits.symbol, kind="stable")
    return _Edits(*(column[order] for column in edits))


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    minima = values[last]
    # Pass the ranges in descending order so that reduceat skips the gaps between them.
    wide_ranges = np.flatnonzero(first < last)[::-1]
    partial_minima = np.minimum.reduceat(
        values, np.column_stack([first[wide_ranges], last[wide_ranges]]).ravel()
    )
    minima[wide_ranges] = np.minimum(minima[wide_ranges], partial_minima[::2])
    return minima


def _suffix_minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sorted_starts = np.sort(starts)
    segment_minima = np.minimum.reduceat(
        np.append(values, np.uint8(MAX_PREFIX)), sorted_starts
    )
    return np.minimum.accumulate(segment_minima[::-1])[::-1][
        np.searchsorted(sorted_starts, starts)
    ]


def _merge_edits(
    source: pa.NativeFile, edits: _Edits, column: np.ndarray, size: int, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block of the next BWT as entries, a new-entry mask and new entries' string ids."""
    for start in range(0, size, block_size):
        length = min(block_size, size - start)
        edit_slice = slice(*np.searchsorted(edits.place, [start, start + length]))
        positions = edits.place[edit_slice] - start
        edit_string_ids = edits.string[edit_slice]
        inserts = np.flatnonzero(edit_string_ids >= 0)
        insert_positions = positions[inserts]
        edit_string_ids = edit_string_ids[inserts]
        is_new = np.zeros(length, bool)
        string_ids = np.empty(length, np.int32)
        is_new[insert_positions], string_ids[insert_positions] = True, edit_string_ids

        entries = np.empty(length, _ENTRY_DTYPE)
        existing_bytes = source.read(
            (length - len(insert_positions)) * _ENTRY_DTYPE.itemsize
        )
        entries[~is_new] = np.frombuffer(existing_bytes, _ENTRY_DTYPE)
        entries.view(np.uint8)[0::2][insert_positions] = column[edit_string_ids]
        entries.view(np.uint8)[1::2][positions] = edits.prefix[edit_slice]
        yield entries, is_new, string_ids


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, temp_dir: str, block_size: int = 1 << 17
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LCP array of the strings in ``data`` delimited by ``offsets``.

    Empty suffixes sort first, and ties between equal suffixes are broken by string order.
    Intermediate files are written to ``temp_dir`` with unique names, so task retries do not
    collide, and each is deleted once it has been read.
    """
    filesystem, root = resolve_filesystem(temp_dir)
    filesystem.create_dir(root)
    path_prefix = f"{root}/{uuid.uuid4().hex}"
    filesystem.open_output_stream(f"{path_prefix}-0").close()

    lengths = np.diff(offsets)
    num_passes = int(lengths.max(initial=-1)) + 1
    symbol_counts = np.zeros(_START_SYMBOL, np.int64)
    size = 0
    pending_edits = []
    for pass_idx, column_idx in enumerate(reversed(range(num_passes))):
        # A string becomes active, starting with its empty suffix, when the column index hits its end.
        active = np.flatnonzero(lengths >= column_idx)
        newly_active = np.flatnonzero(lengths[active] == column_idx)
        zeros = np.zeros(len(newly_active), np.uint8)
        edits = _sort_edits(
            [_Edits(zeros, newly_active, zeros, active[newly_active]), *pending_edits]
        )

        column = np.full(len(lengths), _START_SYMBOL, np.uint8)
        if column_idx:
            column[active] = data[offsets[active] + column_idx - 1]
            symbol_counts += np.bincount(column[active], minlength=_START_SYMBOL)
        size += len(active)
        scan = _Scan(
            np.count_nonzero(lengths >= column_idx - 1)
            + lengths_to_offsets(symbol_counts)[:-1]
        )
        with (
            filesystem.open_input_stream(f"{path_prefix}-{pass_idx}") as source,
            filesystem.open_output_stream(f"{path_prefix}-{pass_idx + 1}") as sink,
        ):
            pending_edits = []
            for entries, is_new, string_ids in _merge_edits(
                source, edits, column, size, block_size
            ):
                sink.write(entries)
                pending_edits.append(scan.read(entries, is_new, string_ids))
        filesystem.delete_file(f"{path_prefix}-{pass_idx}")

    with filesystem.open_input_stream(f"{path_prefix}-{num_passes}") as source:
        entries = np.frombuffer(source.read(), np.uint8)
    filesystem.delete_file(f"{path_prefix}-{num_passes}")
    return entries[0::2], entries[1::2]


def suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    temp_dir: str,
    block_size: int = 1 << 17,
    shortest: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions in ``data`` and LCP values of the sorted non-empty suffixes.

    Identical strings would repeat the same work in every pass, so they are deduplicated before
    `build_bwt`. Each suffix is then expanded into a run of equal suffixes, one per copy. Suffixes
    with fewer than ``shortest`` symbols are excluded from the result.
    """
    codes = binary_array(data, offsets).dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    lengths = np.diff(offsets)[first_indices]
    unique_data = data[concat_ranges(offsets[first_indices], lengths)]
    unique_offsets = lengths_to_offsets(lengths)
    starts, lcp = _build_suffix_array(unique_data, unique_offsets, temp_dir, block_size)

    string_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[starts]
    suffix_lengths = unique_offsets[1:][string_ids] - starts
    selected = np.flatnonzero(suffix_lengths >= shortest)
    segment_offsets = np.append(0, selected + 1)
    lcp = np.minimum.reduceat(lcp[: segment_offsets[-1]], segment_offsets[:-1])
    string_ids = string_ids[selected]
    suffix_lengths = suffix_lengths[selected]

    repeats = counts[string_ids]
    ends = offsets[1:][np.argsort(codes, kind="stable")]
    # Equal suffixes share the high 32 bits of the key, so sorting only orders them by position.
    keys = np.repeat((np.cumsum(lcp < suffix_lengths) << 32) - suffix_lengths, repeats)
    keys += ends[concat_ranges(lengths_to_offsets(counts)[string_ids], repeats)]
    keys.sort(kind="stable")
    expanded_lcp = np.repeat(
        np.minimum(suffix_lengths, MAX_PREFIX).astype(np.uint8), repeats
    )
    expanded_lcp[lengths_to_offsets(repeats)[:-1]] = lcp
    return keys.astype(np.int32), expanded_lcp


def _build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, temp_dir: str, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Recover suffix positions from the BWT by following the LF mapping for all strings at once."""
    symbols, lcp = build_bwt(data, offsets, temp_dir, block_size)
    num_strings = len(offsets) - 1
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        num_strings, num_strings + len(symbols)
    )
    starts = np.empty(len(symbols), np.int32)
    rows = np.arange(num_strings)
    positions = offsets[1:]
    while len(rows):
        starts[rows] = positions
        has_previous = symbols[rows] != _START_SYMBOL
        rows = lf_mapping[rows[has_previous]]
        positions = positions[has_previous] - 1
    return starts[num_strings:], lcp[num_strings:]
