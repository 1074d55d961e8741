"""Bin packing with the bin completion branch-and-bound algorithm (Korf, 2003; Schreiber and Korf, 2013).

Each search level completes the bin containing the largest remaining item, considering only undominated completions. A
branch is pruned once it wastes too much capacity to beat the incumbent solution. Incumbents come from best-fit
decreasing, applied first to all items and later to the items that the search has not yet packed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

COMPLETION_BATCH_SIZE = 48
STEPS_PER_ITEM = 20
MIN_SEARCH_STEPS = 50_000


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> list[Bin]:
    """Pack each item, largest first, into the fullest bin it fits in. ``counts[size]`` is the item count per size."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if feasible_mask := residual_mask >> size:
                residual = size + _min_size(feasible_mask)
                target_bin = bins_by_residual[residual].pop()
                residual_mask ^= (not bins_by_residual[residual]) << residual
            else:
                residual, target_bin = capacity, []
                bins.append(target_bin)
            target_bin.append(size)
            bins_by_residual[residual - size].append(target_bin)
            residual_mask |= 1 << residual - size
    return list(map(tuple, bins))


def waste_lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Return a lower bound on wasted capacity.

    This is the space next to items larger than half a bin that cannot be filled because too few items are small enough.
    """
    counts = np.asarray(counts)
    residuals = np.arange((capacity + 1) // 2)
    return int(
        (residuals * (counts[capacity - residuals] - counts[residuals])).cumsum().max()
    )


def is_dominated(added_sizes: Bin, residual: int, available_mask: int) -> bool:
    """Check whether an available item could be added, or replace a subset of ``added_sizes``, without increasing waste.

    ``available_mask`` is a bitset of unpacked item sizes, and ``residual`` is the bin's remaining capacity.
    """
    single_item_sums, multi_item_sums = 0, 0
    for size in added_sizes:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    if available_mask & multi_item_sums:
        return True
    larger_mask = (1 | single_item_sums | multi_item_sums) << 1
    max_shift = 1
    while max_shift < residual:
        step = min(max_shift, residual - max_shift)
        larger_mask = larger_mask | larger_mask << step
        max_shift = max_shift + step
    return residual > 0 and bool(available_mask & larger_mask)


def _min_size(size_mask: int) -> int:
    return (size_mask & -size_mask).bit_length() - 1


def _max_size_up_to(size_mask: int, bound: int) -> int:
    """Return the largest size in the bitset that is at most ``bound``, or 0 if there is none."""
    return (size_mask & (2 << bound) - 1 | 1).bit_length() - 1 if bound > 0 else 0


class _BinCompletionSearch:
    def __init__(self, counts: list[int], capacity: int, max_steps: int):
        self.counts = counts
        self.capacity = capacity
        self.steps = max_steps
        self.sizes = sum(1 << size for size, count in enumerate(counts) if count)
        self.items = sum(counts)
        self.total = sum(size * count for size, count in enumerate(counts))
        self.best = best_fit_decreasing(counts, capacity)
        self.bins, self.waste = [], 0

    def spare_room(self) -> int:
        """Return how much more capacity this branch can waste while still using fewer bins than the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def book(self, completion: Bin, sign: int) -> None:
        """Mark a completion's items as packed when ``sign`` is 1, or restore them when it is -1."""
        for size in completion:
            self.counts[size] -= sign
            self.sizes = (
                self.sizes | 1 << size
                if self.counts[size]
                else self.sizes & ~(1 << size)
            )
        self.items -= sign * len(completion)
        self.waste += sign * (self.capacity - sum(completion))

    def fillings(self) -> Iterator[Bin]:
        """Yield undominated completions containing the largest item, in small batches each sorted fullest first."""
        min_size = _min_size(self.sizes)
        batch = []
        num_tried = 0
        stack = [((), self.capacity, self.sizes, self.sizes.bit_length() - 1)]
        while stack and self.steps > 0:
            self.steps -= 1
            selected, residual, available_mask, size = stack.pop()
            # A smaller item at this position can only be better if it leaves space for another item.
            if selected and (
                alternative_size := _max_size_up_to(
                    available_mask, min(size - 1, residual - min_size)
                )
            ):
                stack.append((selected, residual, available_mask, alternative_size))
            selected = (*selected, size)
            residual = residual - size
            if selected.count(size) == self.counts[size]:
                available_mask ^= 1 << size
            if next_size := _max_size_up_to(available_mask, min(size, residual)):
                stack.append((selected, residual, available_mask, next_size))
                continue
            num_tried += 1
            if residual <= self.spare_room() and not is_dominated(
                selected[1:], residual, available_mask
            ):
                batch.append(selected)
            if batch and (
                residual == 0 or num_tried >= COMPLETION_BATCH_SIZE or not stack
            ):
                yield from sorted(batch, key=sum, reverse=True)
                batch, num_tried = [], 0

    def run(self) -> list[Bin]:
        min_bins = -(
            -(self.total + waste_lower_bound(self.counts, self.capacity))
            // self.capacity
        )
        stack = [self.fillings()]
        heuristic_threshold = self.items // 2
        while stack and len(self.best) > min_bins and self.steps > 0:
            completion = (
                next(stack[-1], None) if self.items and self.spare_room() >= 0 else None
            )
            if completion is None:
                stack.pop()
                if self.bins:
                    self.book(self.bins.pop(), -1)
                continue
            self.bins.append(completion)
            self.book(completion, 1)
            stack.append(self.fillings())
            if self.items <= heuristic_threshold:
                self.best = min(
                    self.best,
                    self.bins + best_fit_decreasing(self.counts, self.capacity),
                    key=len,
                )
                heuristic_threshold = self.items // 2
        return self.best


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, minimizing the bin count within a step budget linear in the item count.

    The result is optimal if the search finishes within the budget, and is never worse than best-fit decreasing.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1).tolist()
    if counts[0] or len(counts) > capacity + 1:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    return _BinCompletionSearch(
        counts, capacity, max(MIN_SEARCH_STEPS, STEPS_PER_ITEM * len(sizes))
    ).run()
