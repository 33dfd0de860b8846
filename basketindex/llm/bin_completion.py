"""Bin packing by bin completion (Korf, 2003), for the item lengths of one shard.

The branch-and-bound search fills one bin at a time, starting with the longest remaining item. It
branches only on undominated completions, and prunes a branch once it wastes too much space to beat
the incumbent. Best-fit decreasing supplies the first incumbent, so a complete packing is available
whenever the search stops.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Sort completions by waste in batches, since a bin with a lot of free space can have millions.
_COMPLETIONS_PER_BATCH = 16


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_idx = open_bins.pop(position)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute the wasted-space lower bound on the number of bins.

    Free space beside long items counts as waste if shorter items cannot fill it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    below_half = slice((capacity + 1) // 2)
    min_waste = np.cumsum((sizes * (counts[::-1] - counts))[below_half]).max(initial=0)
    return -(-int(sum(lengths) + min_waste) // capacity)


class RemainingItems:
    """Multiset of unpacked items. Bit ``n`` of ``present`` is set while one of length n remains."""

    def __init__(self, lengths: Sequence[int], steps: int):
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)
        self.steps_left = steps

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length

    def put_back(self, items: Bin) -> None:
        for length in items:
            self.counts[length] += 1
            self.present |= 1 << length

    def completions(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the longest item and waste at most ``max_waste``."""
        batch: list[Bin] = []
        for items in self._maximal_bins(capacity, max_waste):
            if sum(items) == capacity:
                yield items
                continue
            batch.append(items)
            if len(batch) == _COMPLETIONS_PER_BATCH:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _maximal_bins(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        longest = self.present.bit_length() - 1
        free_space = capacity - longest
        available = self._without(self.present, (longest,))
        if available >> free_space & 1:
            yield longest, free_space
            return
        yield from self._filled_by_two(longest, free_space, available)
        # Each entry is (partial bin, free space, bitmask of available lengths, max length to try).
        stack = [((longest,), free_space, available, free_space)]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            items, free_space, available, max_length = stack.pop()
            if not _mask_up_to(available, free_space):
                is_new = free_space > 0 or len(items) != 3
                if (
                    is_new
                    and free_space <= max_waste
                    and not _is_dominated(items[1:], free_space, available)
                ):
                    yield items
            elif candidates := _mask_up_to(available, max_length):
                length = candidates.bit_length() - 1
                extended = (*items, length)
                space_left = free_space - length
                stack.append((items, free_space, available, length - 1))
                stack.append(
                    (
                        extended,
                        space_left,
                        self._without(available, extended),
                        min(length, space_left),
                    )
                )

    def _filled_by_two(
        self, longest: int, free_space: int, available: int
    ) -> Iterator[Bin]:
        """Yield bins filled exactly by two more items, most balanced pair first.

        This order saves short items for the last bins, which are the hardest to fill.
        """
        shorter = free_space // 2 + 1
        while (shorter := _mask_up_to(available, shorter - 1).bit_length() - 1) > 0:
            self.steps_left -= 1
            if (
                self._without(available, (longest, shorter)) >> (free_space - shorter)
                & 1
            ):
                yield longest, free_space - shorter, shorter

    def _without(self, mask: int, items: Bin) -> int:
        is_exhausted = items.count(items[-1]) == self.counts[items[-1]]
        return mask ^ (is_exhausted << items[-1])


def _mask_up_to(mask: int, max_length: int) -> int:
    return mask & ((2 << max_length) - 1)


def _is_dominated(completion: Bin, free_space: int, available: int) -> bool:
    """Check whether an available item could replace a shorter one, or several no longer in total."""
    single_lengths = subset_sums = 0
    for length in completion:
        subset_sums |= (single_lengths | subset_sums) << length
        single_lengths |= 1 << length
    dominating_lengths = subset_sums
    if free_space:
        reachable = (single_lengths | subset_sums) << 1
        width = 1
        while width < free_space:
            step = min(width, free_space - width)
            reachable |= reachable << step
            width += step
        dominating_lengths |= reachable
    return bool(dominating_lengths & available)


def pack_bins(
    lengths: Sequence[int], capacity: int, steps: int
) -> tuple[list[Bin], bool]:
    """Return the best packing found in ``steps`` search steps and whether it is proven optimal."""
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    remaining = RemainingItems(lengths, steps)
    path: list[Bin] = []
    waste = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_length - waste

    branches = [remaining.completions(capacity, get_waste_budget())]
    while branches and len(best) > lower_bound and remaining.steps_left > 0:
        remaining.steps_left -= 1
        items = (
            next(branches[-1], None)
            if remaining.present and get_waste_budget() >= 0
            else None
        )
        if items is None:
            branches.pop()
            if path:
                waste -= capacity - sum(path[-1])
                remaining.put_back(path.pop())
        elif capacity - sum(items) <= get_waste_budget():
            remaining.take(items)
            path.append(items)
            waste += capacity - sum(items)
            if not remaining.present:
                best = list(path)
            branches.append(remaining.completions(capacity, get_waste_budget()))
    return best, len(best) == lower_bound or remaining.steps_left > 0
