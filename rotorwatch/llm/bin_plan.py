"""Plan a bin packing from the histogram of item sizes.

Items of equal size are interchangeable, so the plan is a list of patterns, each with a bin count.
Runtime and plan size depend only on the bin capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). Item set A dominates set B if B can be partitioned into subsets that each
weigh no more than a distinct item of A. If a set dominates every feasible set with the same first
item, some optimal packing contains it as a bin.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by `bins` bins. `items` lists each bin's contents as `(size, copies)`."""

    bins: int
    items: tuple[tuple[int, int], ...]


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Repeatedly pack dominant sets of up to three items; return patterns and remaining counts.

    `counts[size]` is the item count for each size from 0 to the capacity. `counts[0]` must be 0.
    """
    counts, patterns = counts.copy(), []
    while True:
        previous_count = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (dominant_set := _find_dominant_set(counts, size)):
                # Removing items adds no feasible sets, so this one stays dominant until exhausted.
                items = tuple(Counter(dominant_set).items())
                num_bins = min(
                    int(counts[item_size]) // copies for item_size, copies in items
                )
                for item_size, copies in items:
                    counts[item_size] -= num_bins * copies
                patterns.append(Pattern(num_bins, items))
        if len(patterns) == previous_count:
            return patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    open_bins = [(capacity, Pattern(int(counts.sum()), ()))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, (num_bins, items) = open_bins.pop(
                bisect_left(open_bins, (size,))
            )
            copies = min(free_space // size, remaining)
            used_bins = min(num_bins, remaining // copies)
            insort(
                open_bins,
                (
                    free_space - copies * size,
                    Pattern(used_bins, (*items, (size, copies))),
                ),
            )
            if used_bins < num_bins:
                insort(open_bins, (free_space, Pattern(num_bins - used_bins, items)))
            remaining -= used_bins * copies
    return [pattern for _, pattern in open_bins if pattern.items]


def _find_dominant_set(counts: np.ndarray, size: int) -> list[int] | None:
    """Return the item sizes of a set dominating all feasible sets containing `size`, or None."""
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [size, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest equal or smaller one that fits.
    pair_bounds = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        range(len(candidates)),
    )
    larger = candidates[pair_bounds > 0]
    smaller = candidates[pair_bounds[pair_bounds > 0] - 1]
    undominated = smaller[larger + smaller > largest]
    if not len(undominated):
        return [size, largest]
    if larger[-1] == largest and undominated.max() <= smaller[-1]:
        return [size, largest, int(smaller[-1])]
    return None
